"""Data quality audits for missing values, implausible values and duplicate listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators import distribution, monitoring, profiling, repeats
from homesift.operators.cleaning import passes_logical_stage
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, Rules


def quality_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Audit deduplicated homes for missing and implausible prices, areas, districts and coordinates."""
    return profiling.audit(DatasetViews(spark, data_dir, rules).unique(), rules)


def missing_profile(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of deduplicated homes missing each required field, highest first."""
    return profiling.missing_profile(
        DatasetViews(spark, data_dir, rules).unique(), rules=rules
    )


def area_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count deduplicated homes by whether their living area is missing, too small, too large or valid."""
    return profiling.area_quality(
        DatasetViews(spark, data_dir, rules).unique(C.AREA), rules
    )


def price_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count deduplicated homes by whether their price is missing, non-positive or valid."""
    return profiling.price_quality(
        DatasetViews(spark, data_dir, rules).unique(C.PRICE), rules
    )


def district_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count deduplicated homes by whether their district is populated."""
    return profiling.district_quality(
        DatasetViews(spark, data_dir, rules).unique(C.DISTRICT), rules
    )


def gps_quality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count deduplicated homes by whether their coordinates are missing, inside the country or outside it."""
    return profiling.gps_quality(DatasetViews(spark, data_dir, rules).unique(), rules)


def duplicate_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count conflicts per column between duplicate scrapes of the same home."""
    return repeats.count_column_conflicts(
        DatasetViews(spark, data_dir, rules).residential(C.DESCRIPTION)
    )


def duplicate_bias(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the bias in yearly counts and mean prices if scrapes were not deduplicated."""
    return repeats.measure_duplicate_bias(
        DatasetViews(spark, data_dir, rules).residential(C.AREA), rules
    )


def workflow_disagreement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find listings that pass either the staged or the regional cleaning rules, but not both."""
    return repeats.compare_rule_sets(DatasetViews(spark, data_dir).raw, rules)


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the sensitivity of counts and mean prices to alternative area limits and wider price bands."""
    return monitoring.threshold_scenarios(
        DatasetViews(spark, data_dir, rules).homes(C.AREA), rules
    )


def quality_by_portal_month(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report invalid values by portal and month, flagging spikes that suggest a broken scraper."""
    return monitoring.portal_quality(
        DatasetViews(spark, data_dir, rules).residential(C.URL), rules
    )


def price_on_request_share(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of price-on-request homes by location, and compare their size with priced homes."""
    return monitoring.on_request_share(
        DatasetViews(spark, data_dir, rules).placed(), rules
    )


def local_price_outliers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag homes that are within the national price bands but are outliers in their own district."""
    return distribution.flag_local_outliers(
        DatasetViews(spark, data_dir, rules).market()
    )


def clipped_price_bands(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive price bands for each region by iteratively trimming outliers until none remain."""
    data = DatasetViews(spark, data_dir, rules)
    valid_homes = data.placed().filter(
        passes_logical_stage(rules) & F.col("offer_type").isin(rules.offer_types)
    )
    return distribution.clipped_bands(valid_homes, ["kraj", "offer_type"])
