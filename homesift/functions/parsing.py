"""Parse numbers and timestamps from scraped text. Malformed input returns null and never raises.

Spark's casts accept values that are invalid in a listing ('NaN', '50d', '2024', non-ASCII digits), so
each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A\s*+{_MANTISSA}\s*+\z"
_NUMBER = rf"\A\s*+{_MANTISSA}(?:[eE][+-]?[0-9]++)?\s*+\z"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_OFFSET = r"Z|[+-][0-9]{2}:[0-9]{2}"
_TIMESTAMP = rf"\A({_DATE}(?:{_TIME_OF_DAY}|\z))(?:{_OFFSET})?\z"

# Unit suffixes that portals append to numbers.
_TRAILING_UNIT = r"(?:Kč|,-|m²|m2)\z"


def is_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding whitespace."""
    return text.rlike(_NUMBER)


def to_double(text: Column) -> Column:
    """Parse a numeric string as a double, without rounding."""
    return F.when(is_number(text), text.try_cast("double"))


def to_amount(text: Column, scale: int = 0) -> Column:
    """Parse a numeric string as a decimal with ``scale`` places, rounding half away from zero."""
    decimal_type = f"decimal(38,{scale})"
    # Rounding '1e-999999999' as a decimal would first expand a billion digits.
    is_negligible = F.abs(text.try_cast("double")) < 0.1 ** (scale + 1)
    scientific_text = F.when(is_negligible, "0").otherwise(text)
    return (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(is_number(text), scientific_text)
        .try_cast(decimal_type)
    )


def price_per_m2(price: Column, area: Column, scale: int = 0) -> Column:
    """Parse and divide price by area, to six decimal places. Returns null if either is invalid or the area is 0."""
    return F.try_divide(to_amount(price, scale), to_amount(area, scale))


def from_local_style(text: Column) -> Column:
    """Parse a locale-formatted number, such as '4 500 000 Kč' or '54,5 m²'."""
    stripped = F.regexp_replace(
        F.translate(text, " \N{NO-BREAK SPACE}", ""), _TRAILING_UNIT, ""
    )
    return to_double(F.translate(stripped, ",", "."))


def to_time(text: Column) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``. Any offset is dropped, so time zones have no effect."""
    return F.regexp_extract(text, _TIMESTAMP, 1).try_cast("timestamp_ntz")
