"""Intermediate results of the staged and regional pipelines, for inspecting a step without writing output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.names import apply_aliases, normalize_key
from homesift.operators import cleaning, regional
from homesift.operators.dedup import deduplicate, key_uniqueness
from homesift.operators.profiling import row_count
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, Rules


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw scrapes, as a baseline for later stages."""
    return row_count(DatasetViews(spark, data_dir).raw)


def residential_scrapes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all scrapes of apartments and houses."""
    return cleaning.keep_residential(DatasetViews(spark, data_dir).raw, rules)


def residential_id_counts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count residential scrapes and their distinct ids to show how many rows deduplication will remove."""
    return key_uniqueness(residential_scrapes(spark, data_dir, rules))


def latest_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scrape of each listing with all columns, regardless of property type."""
    return deduplicate(DatasetViews(spark, data_dir).raw)


def located_homes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the deduplicated homes that have a location and a plausible area, with all columns."""
    return cleaning.filter_geo_area(
        deduplicate(residential_scrapes(spark, data_dir, rules)), rules
    )


def reduced_homes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the located homes with only the seven columns needed for price analysis."""
    return cleaning.core_columns(
        cleaning.filter_geo_area(DatasetViews(spark, data_dir, rules).unique(), rules)
    )


def logical_homes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reduced homes that have a positive price and whose district is not just a number."""
    return DatasetViews(spark, data_dir, rules).logical()


def unit_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the price per m² of each deduplicated home with its raw price and area, before filtering."""
    priced_df = cleaning.with_price_per_m2(
        DatasetViews(spark, data_dir, rules).unique(C.AREA), rules
    )
    return priced_df.select(C.ID, C.PRICE, C.AREA, "price_per_m2")


def cleaned_homes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the result of the staged cleaning pipeline as a single lazy plan."""
    return cleaning.clean_listings(DatasetViews(spark, data_dir).raw, rules)


def district_spellings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each scraped district spelling with its row count, alias and normalized join key."""
    spellings_df = (
        DatasetViews(spark, data_dir)
        .raw.groupBy(C.DISTRICT)
        .agg(F.count("*").alias("n_rows"))
    )
    aliased_df = spellings_df.withColumn(
        "okres", apply_aliases(F.col(C.DISTRICT), rules.district_aliases)
    )
    return aliased_df.withColumn("okres_norm", normalize_key(F.col("okres")))


def reportable_listings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the typed listings that pass the regional report's filters, before the join to regions."""
    latest_df = deduplicate(DatasetViews(spark, data_dir).scrapes())
    return regional.filter_regional(
        regional.to_typed_listings(latest_df, rules, strict=False), rules
    )
