"""Extract attributes from a listing's free-text description. The full text is always searched."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from homesift.rules import RENT, SALE, Range

# A match can start inside a run of digits only right after an 'm2'. Enforcing this with a lookbehind
# keeps matching linear on long runs of digits.
_AREA_MENTION = r"([0-9](?<![^m][0-9][0-9])[0-9]*+(?:[.,][0-9]++)?)[ \xA0]?m[²2]"

# Layouts such as '2+kk' (two rooms with a kitchenette) and '3+1' (three rooms and a kitchen).
_LAYOUT = r"(?<![0-9])([1-9]\+(?:kk|1))(?![0-9])"

# An area directly after the layout, as in '2+kk, 54 m²'. Areas elsewhere may refer to a garden or cellar.
_PROPERTY_AREA = rf"{_LAYOUT}\W{{1,3}}{_AREA_MENTION}"

# Czech keywords that identify a listing's offer type.
OFFER_WORDS = {RENT: "pronájem", SALE: "prodej"}

# Czech word stems for the condition, construction type and amenities that affect a property's price.
FEATURE_STEMS = {
    "new_build": "novostavb",
    "renovated": "po rekonstrukci",
    "unrenovated": "původní",
    "brick": "cihl",
    "prefab": "panel",
    "lift": "výtah",
    "balcony": "balk",
    "terrace": "teras",
    "garage": "garáž",
    "garden": "zahrad",
    "cellar": "sklep",
}


def area_mentions(description: Column) -> Column:
    """Extract the unparsed numeric part of each area mention, such as '54 m²' or '54,5m2', in order."""
    return F.regexp_extract_all(
        F.coalesce(description, F.lit("")), F.lit(_AREA_MENTION), 1
    )


def first_plausible_area(mentions: Column, bounds: Range) -> Column:
    """Return the first area that is within ``bounds`` after rounding to whole m²."""
    areas = F.transform(
        mentions,
        lambda mention: F.translate(mention, ",", ".").try_cast("decimal(9,0)"),
    )
    return F.get(F.filter(areas, lambda area: area.between(*bounds)), 0).cast("int")


def layout(description: Column) -> Column:
    """Extract the first room layout in the description, or null if there is none."""
    return F.regexp_substr(description, F.lit(_LAYOUT))


def mentions_property_area(description: Column) -> Column:
    return description.rlike(_PROPERTY_AREA)


def extract_property_area(description: Column, bounds: Range) -> Column:
    """Extract the first plausible area of the property itself, or null if there is none."""
    return first_plausible_area(
        F.regexp_extract_all(description, F.lit(_PROPERTY_AREA), 2), bounds
    )


def announced_offer(description: Column) -> Column:
    """Return the offer type mentioned in the description, or null unless exactly one type matches."""
    matched_offers = extract_topics(description, OFFER_WORDS)
    return F.when(matched_offers.isin(*OFFER_WORDS), matched_offers)


def extract_topics(description: Column, stems: Mapping[str, str]) -> Column:
    """Return the space-separated topics whose stems occur in the description, ignoring case."""
    lowercased = F.lower(description)
    return F.concat_ws(
        " ",
        *[F.when(lowercased.contains(stem), topic) for topic, stem in stems.items()],
    )
