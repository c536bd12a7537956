"""Price and supply analysis of cleaned listings by geography and time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from homesift import columns as C
from homesift.operators import distribution, history, indicators, indices, trends
from homesift.operators.survival import compute_lifetimes, survival_curve
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.scratch import scratch_path
from homesift.sources.tables import save_table


def price_rollup(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Save mean and median prices by country, region and district, per year and across all years."""
    rollup = trends.geographic_rollup(DatasetViews(spark, data_dir, rules).market())
    return save_table(rollup, output or scratch_path(spark, "rollup"))


def year_on_year_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute year-on-year growth of the median price per square metre in each region."""
    return trends.year_on_year(DatasetViews(spark, data_dir, rules).market())


def rolling_median_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, months: int = 12
) -> DataFrame:
    """Compute each region's monthly rolling median price over the trailing ``months``."""
    return trends.rolling_median(DatasetViews(spark, data_dir, rules).market(), months)


def price_histogram(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    bucket_widths: Mapping[str, int] = distribution.BUCKET_WIDTHS,
) -> DataFrame:
    """Build a histogram of price per square metre for each price band, for charts and for reviewing its limits."""
    return distribution.price_band_histogram(
        DatasetViews(spark, data_dir, rules).cleaned(), rules, bucket_widths
    )


def listing_price_ranks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each home by price per square metre, nationally and within its district."""
    return distribution.compute_price_ranks(
        DatasetViews(spark, data_dir, rules).market()
    )


def rental_yield(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute gross rental yield by district and year from asking rents and asking sale prices."""
    return trends.gross_yield(DatasetViews(spark, data_dir, rules).market())


def wage_affordability(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ratio of price per square metre to monthly wage by region and year."""
    data = DatasetViews(spark, data_dir, rules)
    return indicators.affordability(data.market(), data.indicators)


def price_indicator_correlation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the correlation of prices with wages and fertility across regions."""
    data = DatasetViews(spark, data_dir, rules)
    return indicators.indicator_correlation(data.market(), data.indicators)


def mix_adjusted_price_index(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a yearly price index that controls for the mix of districts, sizes and property types."""
    return indices.mix_adjusted_index(DatasetViews(spark, data_dir, rules).market())


def repeat_listing_index(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a yearly repeat-sales price index from homes listed in multiple years."""
    return indices.repeat_sales_index(DatasetViews(spark, data_dir, rules).cleaned())


def active_stock(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly inventory: new, active and removed listings, and their time on the market."""
    return history.monthly_inventory(
        DatasetViews(spark, data_dir, rules).residential(C.TYPE), rules
    )


def listing_price_history(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Save each listing's asking prices with their validity intervals (SCD Type 2)."""
    versions = history.price_history(
        DatasetViews(spark, data_dir).scrapes(C.PRICE), rules
    )
    return save_table(versions, output or scratch_path(spark, "price-history"))


def time_to_withdrawal(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the survival curve of new listings by days on the market, treating active ones as right-censored."""
    data = DatasetViews(spark, data_dir, rules)
    return survival_curve(
        compute_lifetimes(data.updates, data.raw, rules),
        ["offer_type", "property_type"],
    )
