"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.functions.names import portal_of
from homesift.functions.parsing import to_time
from homesift.functions.times import month_start
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, Rules

TAIL_PERMILLES = (1, 10, 50, 500, 950, 990, 999)

# Number of intermediate tasks that merge the map-side sketches before the final single-task merge.
_MERGE_TASKS = 256


def approximate_quartiles(
    listings: DataFrame, keys: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute the exact count and mean of ``ppm`` per group, and its quartiles to within ``rank_error``."""
    ppm = F.col("ppm").cast("double")
    quartiles = F.percentile_approx(ppm, [0.25, 0.5, 0.75], math.ceil(1 / rank_error))
    return (
        listings.filter("ppm IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_listings"),
            F.avg(ppm).alias("mean_ppm"),
            quartiles.alias("q"),
        )
        .selectExpr(
            *keys, "n_listings", "mean_ppm", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75"
        )
    )


def approximate_tail_quantiles(
    homes: DataFrame,
    permilles: Sequence[int] = TAIL_PERMILLES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate quantiles of price, area and price per m² for each offer type, to within ``rank_error``."""
    fields = ["price", "area", "ppm"]
    values = homes.selectExpr(
        "offer_type", *[f"double({name}) AS {name}" for name in fields]
    )
    estimates = F.percentile_approx(
        "value", [p / 1000 for p in permilles], math.ceil(1 / rank_error)
    )
    return (
        values.unpivot("offer_type", fields, "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("offer_type", "field_name")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimate"))
        .withColumn("permille", F.lit(list(permilles)))
        .select(
            "offer_type",
            "field_name",
            "n_values",
            F.inline(F.arrays_zip("permille", "estimate")),
        )
        .select("offer_type", "field_name", "permille", "n_values", "estimate")
    )


def monthly_id_sketches(scrapes: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the ids per portal and month.

    A sketch has 2**``precision`` registers; at 14 it takes about 8 KB and has an error under 1%.
    """
    with_id = scrapes.filter(F.col(C.ID).isNotNull())
    with_month = filter_not_null(
        with_id.withColumn("month", month_start(to_time(F.col(C.CREATED)))), "month"
    )
    # Hash ids first because the sketch ignores the empty string, which also counts as an id.
    return with_month.groupBy(portal_of(F.col(C.URL)).alias("portal"), "month").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(C.ID), precision).alias("sketch"),
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per portal by month, by year and overall, using only the monthly sketches."""
    periods = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods)
        .groupBy("portal", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_ids"),
        )
    )


def find_frequent_values(
    scrapes: DataFrame, rules: Rules = DEFAULT_RULES, min_share: float = 0.002
) -> DataFrame:
    """Find the ids, prices and coordinate pairs that occur in at least ``min_share`` of all rows, in one pass.

    Every value at or above the threshold is returned, and none below half of it. The error in
    ``approx_rows`` is less than a quarter of the threshold.
    """
    fields = {
        "id": F.when(~is_missing(C.ID, rules), F.col(C.ID)),
        "price": F.when(~is_missing(C.PRICE, rules), F.col(C.PRICE)),
        "coordinates": F.when(
            ~(is_missing(C.LAT, rules) | is_missing(C.LON, rules)),
            F.concat_ws(";", C.LAT, C.LON),
        ),
    }
    # The sketch's count error is at most 3.5 / `max_items` of the total row count.
    max_items = math.ceil(3.5 / (min_share / 4))
    merge_task_id = (F.spark_partition_id() % _MERGE_TASKS).alias("task")
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {max_items}) AS {name}")
        for name in fields
    ]
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    return (
        scrapes.select(
            merge_task_id, *[value.alias(name) for name, value in fields.items()]
        )
        .groupBy("task")
        .agg(F.count("*").alias("n"), *sketches)
        .unpivot("n", list(fields), "field_name", "sketch")
        .groupBy("field_name")
        .agg(F.sum("n").alias("n"), top_items.alias("items"))
        .select("n", "field_name", F.inline("items"))
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= F.col("n") * (0.75 * min_share))
        )
        .selectExpr("field_name", "item AS value_text", "count AS approx_rows")
    )
