"""Market segmentation: k-means clustering of listings by area and price level."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.models.training import warn_if_not_converged
from homesift.operators.skew import join_lookup
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.scratch import materialize

Centroids = Sequence[Sequence[float]]


def segment_market(
    cleaned_df: DataFrame, rules: Rules = DEFAULT_RULES, k: int = 6, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split each offer type into ``k`` segments by k-means on standardised log area and log price.

    Returns each listing's ``segment``, numbered from 1 by ascending mean price per m², and each segment's
    size, mean area and mean price. There are fewer than ``k`` segments only if there are fewer distinct points.
    """
    features_df = cleaned_df.selectExpr(
        C.ID, "offer_type", "double(area) AS area", "double(ppm) AS ppm"
    )
    listings_df = materialize(features_df, "segmented-homes")
    offer_dfs = [
        listings_df.filter(F.col("offer_type") == offer_type)
        for offer_type in rules.offer_types
    ]
    clustered_df = reduce(
        DataFrame.union, [_with_cluster(offer_df, k, seed) for offer_df in offer_dfs]
    )

    price_window = Window.partitionBy("offer_type").orderBy("mean_ppm", "cluster")
    segments_df = materialize(
        clustered_df.groupBy("offer_type", "cluster")
        .agg(
            F.count("*").alias("n_listings"),
            F.avg("area").alias("mean_area"),
            F.avg("ppm").alias("mean_ppm"),
        )
        .withColumn("segment", F.row_number().over(price_window)),
        "segments",
    )
    assignments_df = join_lookup(
        clustered_df, segments_df, ["offer_type", "cluster"], at_most=k * len(offer_dfs)
    )
    return (
        assignments_df.select(C.ID, "offer_type", "segment"),
        segments_df.select(
            "offer_type", "segment", "n_listings", "mean_area", "mean_ppm"
        ),
    )


def _with_cluster(listings_df: DataFrame, k: int, seed: int) -> DataFrame:
    feature_cols = ("area", "ppm")
    feature_stats = listings_df.selectExpr(
        *[
            f"array(avg(ln({name})), if(min({name}) < max({name}), stddev_pop(ln({name})), 0))"
            for name in feature_cols
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return listings_df.withColumn("cluster", F.lit(0))
    standardised = [
        (F.log(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, feature_stats)
    ]
    scaled_df = listings_df.withColumn("position", F.array(*standardised))

    # Prices and areas repeat often, so k-means iterates over distinct points weighted by their counts.
    points_df = materialize(scaled_df.groupBy("position").count(), "positions")
    kmeans = KMeans(k=k, seed=seed, weightCol="count", maxIter=200, tol=0.005)
    model = kmeans.fit(points_df.withColumn("features", array_to_vector("position")))
    warn_if_not_converged(kmeans, model.summary.numIter)
    centroids = _reseed_empty_clusters(
        points_df, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return scaled_df.select(
        *listings_df.columns, _nearest_centroid(centroids).cluster.alias("cluster")
    )


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Drop empty clusters and add the farthest point as a centroid until there are ``k`` or no points remain."""
    while True:
        assigned_df = points_df.select(
            "position", _nearest_centroid(centroids).alias("near")
        )
        non_empty_clusters, farthest = assigned_df.selectExpr(
            "collect_set(near.cluster)", "max(struct(near.gap, position))"
        ).first()
        centroids = [centroids[cluster] for cluster in sorted(non_empty_clusters)]
        if len(centroids) == k or farthest.gap == 0:
            return centroids
        centroids.append(farthest.position)


def _nearest_centroid(centroids: Centroids) -> Column:
    distance_exprs = [
        f"struct(pow(position[0] - ({x!r}D), 2) + pow(position[1] - ({y!r}D), 2) AS gap, {cluster} AS cluster)"
        for cluster, (x, y) in enumerate(centroids)
    ]
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")
