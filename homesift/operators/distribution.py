"""Histograms, ranks and outlier detection for the price per square metre."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators.quantiles import exact_quantiles, value_ranks
from homesift.operators.skew import HotKeys, join_lookup, join_salted
from homesift.rules import DEFAULT_RULES, RENT, SALE, Range, Rules
from homesift.sources.scratch import materialize, release_materialized

BUCKET_WIDTHS = {RENT: 50, SALE: 5_000}
PEER_GROUP_KEYS = ("okres", "rok", "offer_type", "property_type")


def price_band_histogram(
    cleaned: DataFrame,
    rules: Rules = DEFAULT_RULES,
    widths: Mapping[str, int] = BUCKET_WIDTHS,
) -> DataFrame:
    """Return counts and cumulative shares for equal-width buckets of each price band, including empty buckets.

    The last bucket includes the band's upper bound. An offer type missing from ``widths`` gets about 50 buckets.
    """
    layout = F.coalesce(
        *[
            F.when(
                F.col("offer_type") == offer_type,
                _bucket_layout(band, widths.get(offer_type)),
            )
            for offer_type, band in rules.price_bands.items()
        ]
    )
    group_keys = ["offer_type", "property_type"]
    bucket = F.expr("int(least((ppm - layout.low) div layout.width, layout.last))")
    counts = (
        cleaned.withColumn("layout", layout)
        .groupBy(*group_keys, bucket.alias("bucket"))
        .count()
        .groupBy(*group_keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(bucket, count))) AS counts"),
            F.sum("count").alias("size"),
        )
        .withColumn("layout", layout)
    )
    buckets = counts.selectExpr(
        "*", "explode(sequence(0, layout.last)) AS bucket"
    ).selectExpr(
        *group_keys,
        "int(layout.low + bucket * layout.width) AS bucket_from",
        "coalesce(counts[bucket], 0) AS n_listings",
        "size",
    )
    cumulative_count = F.sum("n_listings").over(
        Window.partitionBy(*group_keys).orderBy("bucket_from")
    )
    return buckets.withColumn(
        "cumulative_share", cumulative_count / F.col("size")
    ).drop("size")


def _bucket_layout(band: Range, width: int | None) -> Column:
    """Return a struct with the band's lower bound, bucket width and last bucket index."""
    span = band.high - band.low
    width = width or max(math.ceil(span / 50), 1)
    last_index = max(math.ceil(span / width) - 1, 0)
    return F.expr(
        f"struct(cast({band.low} AS decimal(18,6)) AS low, {width:d} AS width, {last_index} AS last)"
    )


def compute_price_ranks(market: DataFrame) -> DataFrame:
    """Rank each home by price per square metre: its cumulative distribution value within its offer type,
    and its descending rank within its district, year, offer type and property type."""
    homes = materialize(market.select(C.ID, "ppm", *PEER_GROUP_KEYS), "ranked-homes")
    national_ranks = value_ranks(homes, ["offer_type"], "ppm").selectExpr(
        "offer_type", "ppm", "at_most / size AS national_share"
    )
    district_ranks = value_ranks(homes, PEER_GROUP_KEYS, "ppm").selectExpr(
        *PEER_GROUP_KEYS,
        "ppm",
        "size - at_most + 1 AS district_rank",
        "size AS district_size",
    )
    hot_keys = HotKeys.find(homes, ["offer_type", "ppm"])
    ranked = join_salted(homes, national_ranks, ["offer_type", "ppm"], "left", hot_keys)
    return join_salted(
        ranked, district_ranks, [*PEER_GROUP_KEYS, "ppm"], "left", hot_keys
    ).select(C.ID, "ppm", "national_share", "district_rank", "district_size")


def flag_local_outliers(
    market: DataFrame, iqr_multiplier: float = 1.5, min_peers: int = 5
) -> DataFrame:
    """Flag price outliers within each peer group using Tukey's fences.

    A home is 'low' or 'high' if it lies more than ``iqr_multiplier`` interquartile ranges outside the
    quartiles, 'unjudged' if its group has fewer than ``min_peers`` homes, and 'usual' otherwise.
    """
    homes = materialize(market.select(C.ID, "ppm", *PEER_GROUP_KEYS), "judged-homes")
    # Scaled by 1e6, prices are integers and quartiles are multiples of 0.25, which doubles represent exactly.
    scaled_ppm = F.expr("double(ppm * 1000000)")
    quartiles = exact_quantiles(
        homes.dropna(subset=PEER_GROUP_KEYS),
        PEER_GROUP_KEYS,
        scaled_ppm,
        {"q1": 0.25, "q3": 0.75},
    )
    valid_quartiles = materialize(
        quartiles.filter(F.col("n") >= min_peers).drop("n", "mean"), "quartiles"
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    outlier_label = (
        F.when(q1.isNull(), "unjudged")
        .when(scaled_ppm < q1 - margin, "low")
        .when(scaled_ppm > q3 + margin, "high")
        .otherwise("usual")
    )
    return join_lookup(homes, valid_quartiles, PEER_GROUP_KEYS).select(
        C.ID,
        "ppm",
        (q1 / 1e6).alias("q1"),
        (q3 / 1e6).alias("q3"),
        outlier_label.alias("verdict"),
    )


def clipped_bands(
    listings: DataFrame, keys: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Return each group's ``ppm`` range after iterative sigma clipping, and the number of clipping rounds.

    Clipping stops once no log price is more than ``sigmas`` standard deviations from the mean of those
    remaining. The remaining prices always form an interval, so no rows are rewritten: each iteration aggregates
    the distinct prices and their counts within the current interval of each group that has not converged.
    """
    price_counts = (
        listings.filter("ppm > 0").groupBy(F.struct(*keys).alias("grp"), "ppm").count()
    )
    prices = materialize(price_counts.withColumn("x", F.log("ppm")), "distinct-prices")

    initial_state = {"centre": F.lit(0.0), "n_rounds": F.lit(0)}
    iterations = [_compute_clip_interval(prices.withColumns(initial_state), sigmas)]
    while n_unconverged := iterations[-1].filter("is_open").count():
        intervals = iterations[-1].filter("is_open")
        remaining = join_lookup(
            prices, intervals, ["grp"], "inner", n_unconverged
        ).filter("ppm BETWEEN low_ppm AND high_ppm AND abs(x - centre) <= reach")
        iterations.append(_compute_clip_interval(remaining, sigmas))

    converged = reduce(DataFrame.unionByName, iterations).filter("NOT is_open")
    bands = converged.join(
        iterations[0].selectExpr("grp", "n AS n_start"), "grp"
    ).selectExpr(
        "grp.*", "n_start", "n AS n_kept", "n_rounds", "low_ppm", "high_ppm", "mean_ppm"
    )
    bands = materialize(bands, "clipped-bands")
    release_materialized(prices, *iterations)
    return bands


def _compute_clip_interval(remaining: DataFrame, sigmas: float) -> DataFrame:
    """Aggregate each group's remaining prices and compute the log-price interval to keep, ``centre`` +/- ``reach``.

    ``is_open`` is true if the group needs another iteration."""
    moments = remaining.groupBy("grp", "centre", "n_rounds").agg(
        F.expr("sum(count) AS n"),
        F.expr("sum(count * (x - centre)) / sum(count) AS shift"),
        F.expr("sum(count * pow(x - centre, 2)) / sum(count) AS square"),
        F.expr("sum(count * double(ppm)) / sum(count) AS mean_ppm"),
        F.expr("min(ppm) AS low_ppm"),
        F.expr("max(ppm) AS high_ppm"),
    )
    centre = F.expr("centre + shift")
    variance = F.expr("square - shift * shift")
    # A variance that is tiny relative to the shift suffers catastrophic cancellation. Recompute it around the new centre first.
    is_imprecise = variance < F.col("square") * 1e-5
    # The tolerance stops rounding error from clipping a price that lies exactly on a bound.
    half_width = F.when(is_imprecise, math.inf).otherwise(
        F.sqrt(variance) * (sigmas * (1 + 1e-9)) + 1e-13
    )
    has_spread = F.col("low_ppm") < F.col("high_ppm")
    has_outliers = has_spread & (
        F.greatest(F.log("high_ppm") - centre, centre - F.log("low_ppm")) > half_width
    )
    next_state = {
        "centre": centre,
        "reach": half_width,
        "is_open": has_outliers | (has_spread & is_imprecise),
        "n_rounds": F.col("n_rounds") + has_outliers.cast("int"),
    }
    return materialize(moments.withColumns(next_state), "clipping")
