"""Match the district names of listings to the register of districts (okres) and regions (kraj)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.errors import DataError
from homesift.functions.names import district_key, normalize_key
from homesift.operators.skew import join_lookup
from homesift.rules import DEFAULT_RULES, Rules


def build_region_lookup(territory: DataFrame, validate: bool = False) -> DataFrame:
    """Return the register's distinct district and region pairs with the join key ``okres_norm``.

    A key is ``ambiguous`` if several rows share it, in which case a join duplicates its listings
    once per row. If ``validate`` is set, an ambiguous key raises ``DataError``.
    """
    join_key = F.col("okres_norm")
    lookup = (
        territory.select("okres_text", "kraj_text")
        .distinct()
        .withColumn("okres_norm", normalize_key(F.col("okres_text")))
        .withColumn(
            "ambiguous", F.count(join_key).over(Window.partitionBy(join_key)) > 1
        )
    )
    if validate and (ambiguous_row := lookup.filter("ambiguous").first()):
        raise DataError(
            f"several districts of the register have the key {ambiguous_row.okres_norm!r}"
        )
    return lookup


def attach_region(
    listings: DataFrame, lookup: DataFrame, at_most: DataFrame | None = None
) -> DataFrame:
    """Left join listings to the lookup on ``okres_norm``, adding ``okres_stat`` and ``kraj_text``.

    A listing appears once per matching lookup row. Unmatched listings are kept, with nulls.
    """
    regions = lookup.selectExpr(
        "okres_norm AS _key", "okres_text AS okres_stat", "kraj_text"
    )
    keyed = listings.withColumn("_key", F.trim("okres_norm"))
    return join_lookup(keyed, regions, ["_key"], at_most=at_most).drop("_key")


def with_region(
    df: DataFrame, territory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``okres`` and an upper-cased ``kraj`` to each listing, or nulls if there is no match.

    Unlike ``attach_region``, this never duplicates rows: if a key has several spellings, the one
    that sorts first is used.
    """
    regions = territory.groupBy(normalize_key(F.col("okres_text")).alias("_key")).agg(
        F.min("okres_text").alias("okres"), F.min(F.upper("kraj_text")).alias("kraj")
    )
    keyed = df.withColumn(
        "_key", district_key(F.col(C.DISTRICT), rules.district_aliases)
    )
    return join_lookup(keyed, regions, ["_key"], at_most=territory).drop("_key")
