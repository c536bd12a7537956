"""Exploratory jobs on raw and cleaned listings, for verifying a load and evaluating the cleaning rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators import profiling, sampling, summaries
from homesift.operators.dedup import find_duplicate_keys
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, RENT, Rules


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and populated row count of each column in the listings and territory tables."""
    data = DatasetViews(spark, data_dir)
    listings_profile, territory_profile = (
        profiling.column_profile(data.read(table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("listings_raw", "territory")
    )
    return listings_profile.union(territory_profile)


def preview_listings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return ``n`` raw listings to verify that the right table was loaded."""
    return profiling.preview(DatasetViews(spark, data_dir).raw, n)


def property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct property types in the raw listings, to decide which to exclude."""
    return profiling.distinct_values(DatasetViews(spark, data_dir).raw, C.TYPE)


def duplicate_ids(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ids of homes that were scraped more than once, with their row counts."""
    return find_duplicate_keys(DatasetViews(spark, data_dir, rules).residential(C.TYPE))


def rents_by_price(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sort all plausible rentals by ascending price per square metre, to inspect both extremes."""
    return summaries.listings_by_price(
        DatasetViews(spark, data_dir, rules).logical(), RENT, rules
    )


def price_extremes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the min, max and mean price per square metre before price band filtering."""
    return summaries.price_stats(DatasetViews(spark, data_dir, rules).logical(), rules)


def suspicious_districts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, n: int = 20
) -> DataFrame:
    """Return the first ``n`` district values that pass cleaning but are blank or start with a digit."""
    return profiling.suspicious_districts(
        DatasetViews(spark, data_dir, rules).logical(), n, True, rules
    )


def count_by_offer(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count homes per offer type before price band filtering."""
    return summaries.count_by_offer(DatasetViews(spark, data_dir, rules).logical())


def price_range_by_offer(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the min, max and mean price per square metre of cleaned rental and sale listings."""
    return summaries.price_stats_by_offer(DatasetViews(spark, data_dir, rules).priced())


def sample_listings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    percents: Sequence[float] = (0.001, 5),
    seed: int = 0,
) -> DataFrame:
    """Draw reproducible random samples of homes before price band filtering, for manual review."""
    return sampling.independent_samples(
        DatasetViews(spark, data_dir, rules).logical(), percents, seed
    )


def stratified_review_sample(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample the same number of cleaned homes per region and offer type, regardless of region size."""
    market = (
        DatasetViews(spark, data_dir, rules)
        .market()
        .select(C.ID, "kraj", "offer_type", "ppm")
    )
    return sampling.stratified_sample(market, ["kraj", "offer_type"], size, seed)
