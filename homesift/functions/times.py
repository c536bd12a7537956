"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("long")
