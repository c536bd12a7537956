"""Data quality predicates for listings, shared by all jobs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.parsing import is_number
from homesift.rules import Box, Rules


def is_missing(col_name: str, rules: Rules) -> Column:
    """Check whether the column is null or a missing-value sentinel. Never returns null."""
    return F.coalesce(F.col(col_name).isin(*rules.sentinels), F.isnull(col_name))


def is_residential(rules: Rules) -> Column:
    """Check whether the property type exactly matches a residential type."""
    return F.col(C.TYPE).isin(*rules.residential_types)


def has_location(rules: Rules) -> Column:
    """Check whether the district or both coordinates are populated, without validating their values."""
    missing_coordinates = is_missing(C.LAT, rules) | is_missing(C.LON, rules)
    return ~(is_missing(C.DISTRICT, rules) & missing_coordinates)


def in_bounding_box(lat: Column, lon: Column, box: Box) -> Column:
    """Check whether numeric coordinates are within the bounding box, bounds inclusive."""
    return lat.between(*box.lat) & lon.between(*box.lon)


def has_point(rules: Rules) -> Column:
    """Check whether the coordinate strings are numbers within the country's bounding box. Never returns null."""
    lat, lon = F.col(C.LAT), F.col(C.LON)
    in_bounds = in_bounding_box(
        lat.try_cast("double"), lon.try_cast("double"), rules.box
    )
    return F.coalesce(is_number(lat) & is_number(lon) & in_bounds, F.lit(False))


def has_numeric_district() -> Column:
    """Check whether the district is all digits, which indicates shifted columns. Never returns null."""
    return F.coalesce(F.col(C.DISTRICT).rlike(r"\A[0-9]++\z"), F.lit(False))


def in_price_band(price_per_m2: Column, rules: Rules) -> Column:
    """Check whether the price per m² is within the band for the listing's offer type."""
    offer = F.col(C.OFFER)
    conditions = [
        (offer == offer_type) & price_per_m2.between(*band)
        for offer_type, band in rules.price_bands.items()
    ]
    return reduce(or_, conditions)
