"""Approximate aggregation jobs that trade a small, bounded error for much lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators import sketches
from homesift.operators.dedup import deduplicate
from homesift.operators.regional import REPORT_KEYS, select_report_homes
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.scratch import scratch_path
from homesift.sources.tables import save_table


def approx_regional_medians(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate price quartiles by year and region, with a rank error of at most 0.2%."""
    data = DatasetViews(spark, data_dir)
    homes = select_report_homes(deduplicate(data.scrapes()), data.territory, rules)
    return sketches.approximate_quartiles(homes, REPORT_KEYS)


def approx_value_tails(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate tail quantiles of uncleaned price, area and price per square metre, to tune cleaning thresholds."""
    homes = DatasetViews(spark, data_dir, rules).homes(C.AREA)
    return sketches.approximate_tail_quantiles(
        homes.filter(F.col("offer_type").isin(rules.offer_types))
    )


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct listings per portal by month, year and overall, from persisted monthly sketches."""
    monthly_sketches = sketches.monthly_id_sketches(
        DatasetViews(spark, data_dir).scrapes(C.URL)
    )
    return sketches.estimate_distinct_ids(
        save_table(monthly_sketches, output or scratch_path(spark, "id-sketches"))
    )


def frequent_placeholder_values(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find ids, prices and coordinates frequent enough to suggest placeholders or promoted listings."""
    return sketches.find_frequent_values(DatasetViews(spark, data_dir).raw, rules)
