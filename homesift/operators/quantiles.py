"""Exact quantiles and ranks of groups that are too large for one task.

Spark's ``median`` holds all distinct values of a group in the memory of a single task, and a
ranking window sorts the whole group in one task. This module first builds a histogram with narrow
logarithmic buckets. Cumulative counts over a group's few thousand buckets give each bucket's rank
range, so values only need to be sorted within a bucket. On large inputs, the buckets that contain
a quantile are subdivided into much narrower slices, and only the slices that contain it are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift.session import COARSE_QUANTILE_BYTES, source_bytes

# A bucket spans about a thousandth of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 1024
# A power of two, so that rounding cannot make a slice straddle two buckets.
_SLICES_PER_BUCKET = 1 << 16


def value_bucket(
    value: Column, buckets_per_log_unit: int = _BUCKETS_PER_LOG_UNIT
) -> Column:
    """Return a logarithmic bucket index that is non-decreasing in ``value``. Nulls map to bucket 0."""
    scaled = F.signum(value) * F.log1p(F.abs(value)) * buckets_per_log_unit
    return F.coalesce(F.floor(scaled), F.lit(0))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    groups: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute the row count ``n`` and the ``mean`` and named quantiles of ``value`` per group.

    Quantiles use linear interpolation. Null keys form groups; null values are counted in ``n`` and
    otherwise ignored.

    ``groups`` assigns each combination of ``keys`` to several groups, such as the levels of a
    rollup or overlapping periods: it lists one struct of output keys per group. Only the bucket
    counts are exploded, not the input rows.
    """
    value_counts = (
        df.groupBy(F.struct(*keys).alias("part"), value.cast("double").alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("bucket", value_bucket(F.col("value")))
    )
    # Zero-based position of each quantile among a group's `size` sorted values.
    positions = {name: f"({q!r}D * (size - 1))" for name, q in quantiles.items()}
    contains_quantile = " OR ".join(
        f"start <= ceil({pos}) AND floor({pos}) < stop" for pos in positions.values()
    )
    is_target = F.expr(f"size = 0 OR {contains_quantile}")
    candidates = value_counts.join(
        _bucket_rank_ranges(value_counts, groups).filter(is_target), ["part", "bucket"]
    )
    if source_bytes(df) > COARSE_QUANTILE_BYTES.of(df.sparkSession):
        candidates = _target_slices(candidates, is_target)

    bucket_window = Window.partitionBy("grp", "bucket").orderBy(
        F.asc_nulls_last("value")
    )
    running_count = F.sum("copies").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidates.repartition("grp")
        .withColumn("stop", F.col("start") + running_count)
        .groupBy("grp", "size")
        .agg(
            F.expr("max(n) AS n"),
            F.expr("try_divide(max(total), size) AS mean"),
            *[
                _interpolate_at_rank(position).alias(name)
                for name, position in positions.items()
            ],
        )
        .select("grp.*", "n", "mean", *quantiles)
    )


def _bucket_rank_ranges(
    value_counts: DataFrame, groups: Sequence[Column] | None
) -> DataFrame:
    """Return the rank range [``start``, ``stop``) of each bucket in each group, along with the
    group's row count ``n``, non-null value count ``size`` and sum of values ``total``.
    """
    histogram = value_counts.groupBy("part", "bucket").agg(
        F.expr("sum(copies) AS n"),
        F.expr("sum(if(value IS NULL, 0, copies)) AS n_values"),
        F.expr("sum(value * copies) AS total"),
    )
    if groups:
        flattened = histogram.select("part.*", F.struct("*").alias("_row"))
        histogram = flattened.select("_row.*", F.explode(F.array(*groups)).alias("grp"))
    else:
        histogram = histogram.withColumn("grp", F.col("part"))
    window_prefix = (
        "PARTITION BY grp ORDER BY bucket RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    return histogram.selectExpr(
        "grp",
        "part",
        "bucket",
        f"coalesce(sum(n_values) OVER ({window_prefix} 1 PRECEDING), 0) AS start",
        f"sum(n_values) OVER ({window_prefix} CURRENT ROW) AS stop",
        f"sum(n_values) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS size",
        f"sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n",
        f"sum(total) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
    )


def _target_slices(candidates: DataFrame, is_target: Column) -> DataFrame:
    """Keep the candidate values whose slice contains a target rank, and use the slice as their bucket."""
    sliced = candidates.withColumn(
        "slice",
        value_bucket(F.col("value"), _BUCKETS_PER_LOG_UNIT * _SLICES_PER_BUCKET),
    )
    targets = (
        sliced.groupBy("grp", "size", "bucket", "start", "slice")
        .agg(F.expr("sum(if(value IS NULL, 0, copies)) AS n_values"))
        .withColumn(
            "stop",
            F.expr(
                "start + sum(n_values) OVER (PARTITION BY grp, bucket ORDER BY slice)"
            ),
        )
        .withColumn("start", F.expr("stop - n_values"))
        .filter(is_target)
        .select("grp", "slice", "start")
    )
    return (
        sliced.drop("bucket", "start")
        .join(targets, ["grp", "slice"])
        .withColumnRenamed("slice", "bucket")
    )


def _interpolate_at_rank(position: str) -> Column:
    """Build an aggregate that linearly interpolates the value at a possibly fractional rank.

    Each input row covers the ranks [``stop - copies``, ``stop``).
    """
    low, high = (
        f"max(if({round_fn}({position}) BETWEEN stop - copies AND stop - 1, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({position} - floor({position})) * ({high} - {low})")


def ppm_summary(
    listings: DataFrame, keys: Sequence[str], groups: Sequence[Column] | None = None
) -> DataFrame:
    """Compute ``n_listings``, ``mean_ppm`` and the exact ``median_ppm`` per group of typed listings."""
    summary = exact_quantiles(listings, keys, F.col("ppm"), {"median_ppm": 0.5}, groups)
    return summary.withColumnsRenamed({"n": "n_listings", "mean": "mean_ppm"})


def value_ranks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """For each distinct combination of non-null keys and value, return the group's ``size`` and
    ``at_most``, the number of rows in the group with a lower or equal value."""
    value_counts = (
        df.groupBy(*keys, value)
        .count()
        .withColumn("bucket", value_bucket(F.col(value)))
    )
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("count").alias("n"))
        .select(
            *keys,
            "bucket",
            (F.sum("n").over(running_window) - F.col("n")).alias("start"),
            F.sum("n").over(group_window).alias("size"),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "bucket").orderBy(value)
    )
    return value_counts.join(offsets, [*keys, "bucket"]).select(
        *keys, value, (F.col("start") + running_count).alias("at_most"), "size"
    )
