"""Jobs that repair or impute missing listing values instead of dropping the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift import columns as C
from homesift.operators import districts, repair, repeats
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, Rules


def consolidate_scrapes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest scrape of each home, with missing values filled from earlier scrapes."""
    return repeats.consolidate(
        DatasetViews(spark, data_dir, rules).residential(), rules
    )


def repair_number_text(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List unparseable prices, areas and coordinates, with repaired values for locale-formatted numbers."""
    return repair.repair_numbers(
        DatasetViews(spark, data_dir, rules).unique(), rules=rules
    )


def area_from_description(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract missing living areas from the listing descriptions."""
    return repair.extract_description_areas(
        DatasetViews(spark, data_dir, rules).residential(C.DESCRIPTION), rules
    )


def rescued_listings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rejected homes that pass all rules once price and area are repaired from their own text fields."""
    return repair.recover_rejected_homes(
        DatasetViews(spark, data_dir, rules).homes(C.DESCRIPTION), rules
    )


def impute_living_area(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Impute missing and implausible living areas with the median of similar homes nearby."""
    return repair.impute_area(DatasetViews(spark, data_dir, rules).placed(), rules)


def unmatched_districts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List district spellings that match no region, with the closest official name as a candidate alias."""
    views = DatasetViews(spark, data_dir, rules)
    return districts.suggest_aliases(views.unique(C.DISTRICT), views.territory, rules)


def district_from_city(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer the district of unmatched homes from the municipality name, where it is unambiguous."""
    views = DatasetViews(spark, data_dir, rules)
    return districts.infer_district_from_city(
        views.placed(), views.municipalities, rules
    )


def district_from_coordinates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer the district and region of unmatched homes with a point-in-polygon lookup."""
    views = DatasetViews(spark, data_dir, rules)
    return districts.infer_district_from_point(
        views.placed(), views.borders, views.municipalities, rules
    )


def region_from_nearby_listings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Infer the region of unmatched homes by majority vote of nearby homes, without using border data."""
    return districts.infer_region_by_majority_vote(
        DatasetViews(spark, data_dir, rules).placed(), rules
    )
