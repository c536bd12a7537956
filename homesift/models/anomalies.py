"""Anomaly scores for listings that pass every cleaning rule but have inconsistent values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.descriptions import (
    announced_offer,
    area_mentions,
    layout,
    mentions_property_area,
)
from homesift.functions.geo import METRES_PER_DEGREE, distance_m
from homesift.functions.names import normalize_key
from homesift.operators.skew import join_lookup
from homesift.sources.scratch import materialize

SIGNALS = ("price", "size", "text_area", "place", "offer")

# Every signal is a standardised deviation. Magnitudes up to the tolerance add nothing to the score,
# and those above the cap are clipped, so that several moderate signals outweigh one extreme one.
_TOLERATED, _CAP = 2.0, 8.0

# Scales for cases the data cannot estimate: the typical log ratio of a stated to a mentioned area, the
# minimum standard deviation of log prices or areas, and the minimum spread of towns around a district centroid.
_TYPICAL_MENTION_DEVIATION = 0.1
_MIN_LOG_SPREAD = 0.05
_MIN_DISTRICT_RADIUS_M = 12_000

# Prior strength: a group's mean has the same weight as its parent group's at this many listings.
_PRIOR_ADVERTS = 5


def score_adverts(
    market_df: DataFrame, municipalities_df: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Return an anomaly ``score`` for every cleaned listing (0 if none is detected) and the underlying signals.

    - ``price_signal``: price per m² relative to peers by offer type, property type, year and location.
    - ``size_signal``: area relative to peers by property type and the layout in the description.
    - ``text_area_signal``: area relative to the closest one in the description, if that states the property's area.
    - ``place_signal``: distance of the coordinates from the towns of the stated district.
    - ``offer_signal``: the description announces the other offer type.

    A signal is null if the listing lacks the data to compute it. ``main_reason`` names the largest
    contributor to the score, and ``needs_review`` is true if the score is at least ``threshold``.
    """
    description = F.col(C.DESCRIPTION)
    area_log_errors = F.transform(
        area_mentions(description),
        lambda mention: F.abs(
            F.log(F.translate(mention, ",", ".").cast("double") / F.col("area"))
        ),
    )
    listings_df = materialize(
        market_df.select(
            C.ID,
            "offer_type",
            "property_type",
            "rok",
            "kraj",
            "okres",
            "area",
            "ppm",
            "lat",
            "lon",
            layout(description).alias("layout"),
            F.when(
                mentions_property_area(description),
                F.array_min(area_log_errors) / _TYPICAL_MENTION_DEVIATION,
            ).alias("text_area_signal"),
            (
                (announced_offer(description) != F.col("offer_type")).cast("double")
                * _CAP
            ).alias("offer_signal"),
        ),
        "scored-adverts",
    )
    price_hierarchy = [["offer_type"], ["property_type", "rok"], ["kraj"], ["okres"]]
    signals_df = _with_peer_deviation(
        listings_df, listings_df, "ppm", price_hierarchy, "price_signal"
    )
    signals_df = _with_peer_deviation(
        signals_df, listings_df, "area", [["property_type"], ["layout"]], "size_signal"
    )
    signals_df = _with_place_signal(signals_df, municipalities_df)

    contributions = {
        name: _signal_contribution(F.col(f"{name}_signal")) for name in SIGNALS
    }
    top_signal = F.greatest(
        *[
            F.struct(contributions[name].alias("doubt"), F.lit(name).alias("reason"))
            for name in SIGNALS
        ]
    )
    return signals_df.withColumn("score", reduce(add, contributions.values())).select(
        C.ID,
        "offer_type",
        "okres",
        "ppm",
        "expected_ppm",
        *[f"{name}_signal" for name in SIGNALS],
        "score",
        F.when(F.col("score") > 0, top_signal.reason).alias("main_reason"),
        (F.col("score") >= threshold).alias("needs_review"),
    )


def _signal_contribution(signal: Column) -> Column:
    """Return a signal's contribution to the score, or 0 if the signal is null."""
    return (
        F.least(F.greatest(F.abs(signal), F.lit(_TOLERATED)), F.lit(_CAP)) - _TOLERATED
    )


def _with_peer_deviation(
    df: DataFrame,
    population_df: DataFrame,
    measure: str,
    hierarchy: Sequence[Sequence[str]],
    signal_name: str,
) -> DataFrame:
    """Add ``expected_<measure>`` and the signed log deviation from it, in standard deviations.

    Each entry of ``hierarchy`` subdivides the groups. A small group's mean is shrunk towards its
    parent's, so that an outlier alone in its group is still detected. Parents are rolled up from
    the finest-grained aggregates, whose size does not depend on the number of listings.
    """
    group_keys = [name for names in hierarchy for name in names]
    log_value = F.log(measure)
    group_stats_df = population_df.groupBy(*group_keys).agg(
        F.count("*").alias("n"),
        F.sum(log_value).alias("total"),
        F.var_pop(log_value).alias("spread"),
    )

    def sum_at_depth(expr: str, depth: int) -> Column:
        return F.sum(F.expr(expr)).over(
            Window.partitionBy(*[name for names in hierarchy[:depth] for name in names])
        )

    shrunk_mean = sum_at_depth("total", 1) / sum_at_depth("n", 1)
    for depth in range(2, len(hierarchy) + 1):
        shrunk_mean = (sum_at_depth("total", depth) + shrunk_mean * _PRIOR_ADVERTS) / (
            sum_at_depth("n", depth) + _PRIOR_ADVERTS
        )
    pooled_stddev = F.sqrt(
        F.try_divide(sum_at_depth("n * spread", 1), sum_at_depth("n - 1", 1))
    )
    scale = F.greatest(pooled_stddev, F.lit(_MIN_LOG_SPREAD)).alias("usual")
    baselines_df = materialize(
        group_stats_df.select(
            F.struct(*group_keys).alias("peers"), shrunk_mean.alias("level"), scale
        ),
        "peer-norms",
    )

    joined_df = join_lookup(
        df.withColumn("peers", F.struct(*group_keys)), baselines_df, ["peers"]
    )
    z_score = (F.log(measure) - F.col("level")) / F.col("usual")
    return joined_df.select(
        *df.columns,
        F.exp("level").alias(f"expected_{measure}"),
        z_score.alias(signal_name),
    )


def _with_place_signal(df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Add ``place_signal``: the distance from the district centroid, divided by the RMS distance of its towns."""
    rms_radius_sql = f"{METRES_PER_DEGREE}D * sqrt(var_pop(lat) + var_pop(lon) * pow(cos(radians(avg(lat))), 2))"
    districts_df = (
        municipalities_df.dropna(subset=["okres_text", "lat", "lon"])
        .groupBy(normalize_key(F.col("okres_text")).alias("key"))
        .agg(
            F.avg("lat").alias("middle_lat"),
            F.avg("lon").alias("middle_lon"),
            F.expr(f"greatest({rms_radius_sql}, {_MIN_DISTRICT_RADIUS_M}) AS radius"),
        )
    )
    keyed_df = df.withColumn("key", normalize_key(F.col("okres")))
    centroid_distance_m = distance_m(
        F.col("lat"), F.col("lon"), F.col("middle_lat"), F.col("middle_lon")
    )
    signal = F.when(F.isnotnull("lat"), centroid_distance_m / F.col("radius")).alias(
        "place_signal"
    )
    return join_lookup(
        keyed_df, districts_df, ["key"], at_most=municipalities_df
    ).select(*df.columns, signal)
