"""Keyed state for streams with duplicate or arbitrarily late rows.

Each pattern pairs a streaming aggregation in update mode with a function that reads one micro-batch of its
output. Aggregations combine rows before the shuffle and touch only the keys in the batch, so the cost of a
batch depends on its size, regardless of how long the stream has run or how skewed it is towards one advert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.functions.times import epoch_micros

# A slot lasts 2**32 microseconds, about 72 minutes. Five levels of 16 branches span the years 1970 to 2112.
_SLOT_BITS = 32
_TREE_DEPTH = 5
_BRANCHING_FACTOR = 16


def track_seen_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with an ``is_new`` flag per key, for ``select_first_seen``. Only keys are kept as state."""
    # In a stream this is the batch timestamp, which stays the same if the batch is replayed after a restart.
    timestamped_df = stream_df.select(*keys, F.current_timestamp().alias("batch"))
    key_flags_df = timestamped_df.groupBy(*keys).agg(
        F.expr("min(batch) = max(batch) AS is_new")
    )
    return stream_df.select(*keys, F.struct("*").alias("row")).unionByName(
        key_flags_df, allowMissingColumns=True
    )


def select_first_seen(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row for each key that did not appear in an earlier batch."""
    flagged_df = batch_df.groupBy(*keys).agg(
        F.first("row", ignorenulls=True).alias("row"), F.max("is_new").alias("is_new")
    )
    return flagged_df.filter("is_new").select("row.*")


def with_time_slot(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``slot``, the index of the fixed-width time bucket that contains the row's timestamp."""
    return df.withColumn(
        "slot", F.shiftright(epoch_micros(F.col(time_col)), _SLOT_BITS)
    )


def track_event_order(
    stream_df: DataFrame, keys: Sequence[str], event_cols: Sequence[str]
) -> DataFrame:
    """Track the distinct events of each key, ordered by ``event_cols``, the first of which is a timestamp.

    State is a tree of time ranges. A leaf stores the events of one slot, and an internal node stores only the
    first and last event of each branch. Any two consecutive events are thus adjacent in exactly one node, and a
    new event updates one node per level. Timestamps outside the tree's range are clamped to its outermost leaves.
    """
    levels_df = with_time_slot(stream_df, event_cols[0]).select(
        *keys,
        F.struct(*event_cols).alias("event"),
        F.expr(
            f"least(greatest(slot, 0), {_BRANCHING_FACTOR**_TREE_DEPTH - 1}) * {_BRANCHING_FACTOR} AS path"
        ),
        F.explode(
            F.lit([_BRANCHING_FACTOR**level for level in range(_TREE_DEPTH + 1)])
        ).alias("width"),
    )
    branch_exprs = [
        f"if(width > 1 AND path div width % {_BRANCHING_FACTOR} = {branch}, event, NULL)"
        for branch in range(_BRANCHING_FACTOR)
    ]
    return levels_df.groupBy(
        *keys, "width", F.expr(f"path div width div {_BRANCHING_FACTOR} AS node")
    ).agg(
        F.expr("collect_set(if(width = 1, event, NULL)) AS events"),
        *[
            F.array(*[F.expr(f"{bound}({expr})") for expr in branch_exprs]).alias(bound)
            for bound in ("min", "max")
        ],
    )


def get_events_with_previous(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return events with the ``previous`` event of their key, including all whose predecessor changed in the batch."""
    firsts_expr, lasts_expr = (
        f"if(width = 1, sort_array(events), array_compact({bound}))"
        for bound in ("min", "max")
    )
    bounds_df = batch_df.selectExpr(
        *keys, f"{lasts_expr} AS lasts", f"{firsts_expr} AS firsts"
    )
    successors_df = bounds_df.selectExpr(
        *keys, "lasts", "posexplode(firsts) AS (place, event)"
    ).filter("place > 0")
    return successors_df.selectExpr(*keys, "event.*", "lasts[place - 1] AS previous")
