"""Jobs for the price report by year and region, and for its intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.operators import regional
from homesift.operators.dedup import deduplicate
from homesift.operators.regions import build_region_lookup
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.dataset import Dataset
from homesift.sources.tables import read_table


def build_regional_report(
    spark: SparkSession,
    listings: str,
    territory: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Build the regional report from listings and a territory register, each given as a table name or path.

    With ``strict``, a non-null ``createdat`` that is not a valid timestamp fails the job instead of
    producing a null year.
    """
    raw_df = read_table(spark, listings, schemas.SCRAPES)
    territory_df = read_table(spark, territory, schemas.DISTRICTS)
    return regional.regional_report(raw_df, territory_df, rules, strict, exact)


def regional_price_report(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Mean and median price per m² by year, region, offer type and property type."""
    dataset = Dataset(spark, data_dir)
    return build_regional_report(
        spark,
        dataset.location("listings_raw"),
        dataset.location("territory"),
        rules,
        strict,
    )


def typed_listings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return the latest scrape of each listing with its parsed year, price, area and district join key."""
    return regional.to_typed_listings(
        deduplicate(Dataset(spark, data_dir).scrapes()), rules, strict
    )


def regional_listings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the listings used in the regional report, with official district, region and price per m²."""
    dataset = Dataset(spark, data_dir)
    return regional.select_report_listings(
        dataset.raw, dataset.territory, rules
    ).select(
        "id_inzerat",
        "rok",
        "typ_nabidky",
        "typ_nemovitosti",
        "cena_celkem",
        "plocha",
        "cena_za_m",
        "okres_stat",
        "kraj_text",
    )


def district_lookup(
    spark: SparkSession, data_dir: str, validate: bool = False
) -> DataFrame:
    """Build the district-to-region lookup, flagging join keys that would duplicate listings."""
    return build_region_lookup(Dataset(spark, data_dir).territory, validate)
