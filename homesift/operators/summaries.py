"""Summary reports on the tables produced by the staged cleaning.

Averages are means of each listing's price per m², not total price divided by total area.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators.cleaning import filter_price_bands, with_price_per_m2
from homesift.rules import DEFAULT_RULES, RENT, Rules


def listings_by_price(
    df: DataFrame, offer_type: str = RENT, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings of one offer type within its price band, sorted by ascending price per m²."""
    single_band_rules = replace(
        rules, price_bands={offer_type: rules.price_bands[offer_type]}
    )
    return filter_price_bands(df, single_band_rules).orderBy("price_per_m2")


def price_stats(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with the min, max and mean price per m² across all offer types."""
    return with_price_per_m2(df, rules).agg(*_price_aggregates())


def count_by_offer(df: DataFrame) -> DataFrame:
    """Count listings per raw offer type value."""
    return df.groupBy(C.OFFER).agg(F.count("*").alias("count_rows"))


def price_stats_by_offer(listings: DataFrame) -> DataFrame:
    """Compute the min, max and mean ``price_per_m2`` per offer type."""
    return listings.groupBy(F.col(C.OFFER).alias("offer_type")).agg(
        *_price_aggregates()
    )


def offer_summary(listings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean ``price_per_m2`` and listing count, grouped by offer type and ``extra_keys``."""
    return listings.groupBy(F.col(C.OFFER).alias("offer_type"), *extra_keys).agg(
        _mean_price(), F.count("*").alias("count_rows")
    )


def _mean_price() -> Column:
    return F.avg(F.col("price_per_m2").cast("double")).alias("avg_price_per_m2")


def _price_aggregates() -> list[Column]:
    return [
        F.min("price_per_m2").alias("min_price_per_m2"),
        F.max("price_per_m2").alias("max_price_per_m2"),
        _mean_price(),
    ]
