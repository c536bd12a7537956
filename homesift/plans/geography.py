"""Geospatial analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.operators import districts, maps
from homesift.operators.comparables import value_by_comparables
from homesift.operators.linking import cluster_duplicate_listings
from homesift.operators.smoothing import smooth_prices
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, SALE, Rules


def district_coordinate_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a confusion matrix of stated districts against districts derived from coordinates."""
    data = DatasetViews(spark, data_dir, rules)
    return districts.district_confusion_matrix(
        data.placed(), data.borders, data.municipalities, rules
    )


def nearest_municipality(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each home with coordinates to its nearest municipality, and check its stated city against it."""
    data = DatasetViews(spark, data_dir, rules)
    return districts.match_nearest_municipality(
        data.homes(), data.municipalities, rules
    )


def price_map_grid(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate price per square metre by grid cell at three zoom levels."""
    return maps.aggregate_zoom_levels(DatasetViews(spark, data_dir, rules).cleaned())


def smoothed_price_map(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a sale price grid, smoothing sparse and empty cells with their neighbours' prices."""
    return smooth_prices(
        DatasetViews(spark, data_dir, rules)
        .cleaned()
        .filter(F.col("offer_type") == SALE)
    )


def listing_hotspots(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find contiguous areas of high listing density and their price levels, ignoring district borders."""
    return maps.find_hotspots(DatasetViews(spark, data_dir, rules).cleaned(), rules)


def comparable_listings(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each home's value from its five nearest comparables."""
    return value_by_comparables(DatasetViews(spark, data_dir, rules).cleaned(), rules)


def same_property_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster listings of the same property under different ids, which deduplication by id misses."""
    return cluster_duplicate_listings(
        DatasetViews(spark, data_dir, rules).cleaned(), rules
    )
