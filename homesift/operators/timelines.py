"""Skew-aware running aggregates over the preceding or following rows of each key.

A window partitioned by key sorts all of a key's rows in one task. That is the cheapest plan, so it
is used for non-skewed keys. Hot keys are range-partitioned into consecutive blocks instead: each
block is scanned by its own task, and only one row per block is shuffled to a common partition to
propagate the partial aggregates between blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift.operators.skew import MAX_SALT_BUCKETS, HotKeys

BLOCK = "_block"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine(far, near)``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def nearest(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the nearest non-null value."""
    return RunningAggregate(
        value,
        lambda c: F.last(c, ignorenulls=True),
        lambda far, near: F.coalesce(near, far),
    )


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is null if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda far, near: F.coalesce(far + near, far, near)
    )


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, which must have no ties. Its methods require the ``BLOCK`` column."""

    keys: Sequence[str]
    order: Sequence[str]
    in_blocks: bool

    def before(
        self, df: DataFrame, output_col: str, running_agg: RunningAggregate
    ) -> DataFrame:
        """Add an aggregate over the preceding rows of the same key."""
        return self._scan(df, output_col, running_agg, F.asc)

    def after(
        self, df: DataFrame, output_col: str, running_agg: RunningAggregate
    ) -> DataFrame:
        """Add an aggregate over the following rows of the same key."""
        return self._scan(df, output_col, running_agg, F.desc)

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        running_agg: RunningAggregate,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        order = [direction(column) for column in self.order]
        aggregate = running_agg.aggregate(running_agg.value)
        if not self.in_blocks:
            key_window = Window.partitionBy(*self.keys).orderBy(*order)
            return df.withColumn(
                output_col, aggregate.over(key_window.rowsBetween(*_PRECEDING_ROWS))
            )

        block_window = Window.partitionBy(*self.keys, BLOCK).orderBy(*order)
        # The first rows of a key's blocks share one window partition; all other rows are partitioned by block.
        head_window = Window.partitionBy(
            *self.keys, F.when(~F.col("_head"), F.col(BLOCK))
        )
        preceding_blocks = head_window.orderBy(direction(BLOCK)).rowsBetween(
            *_PRECEDING_ROWS
        )
        block_columns = {
            output_col: aggregate.over(block_window.rowsBetween(*_PRECEDING_ROWS)),
            "_whole": aggregate.over(block_window.rowsBetween(*_ALL_ROWS)),
            "_head": F.row_number().over(block_window) == 1,
        }
        return (
            df.withColumns(block_columns)
            .withColumn(
                "_carried",
                running_agg.aggregate(F.col("_whole")).over(preceding_blocks),
            )
            .withColumn(
                output_col,
                running_agg.combine(
                    F.first("_carried").over(block_window), F.col(output_col)
                ),
            )
            .drop("_whole", "_head", "_carried")
        )


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to the non-skewed and hot keys of ``df``, and union the results.

    If ``hot_keys`` is omitted, detecting them costs an extra scan of ``df``.
    """
    hot_keys = HotKeys.find(df, keys) if hot_keys is None else hot_keys
    regular_df, skewed_df = hot_keys.split(df) if hot_keys else (df, None)
    result = transform(
        regular_df.withColumn(BLOCK, F.lit(0)), Timeline(keys, order, in_blocks=False)
    )
    if not hot_keys:
        return result
    partitioned_df = skewed_df.repartitionByRange(
        min(hot_keys.total_pieces, MAX_SALT_BUCKETS), *keys, *order
    )
    blocks_df = partitioned_df.withColumn(BLOCK, F.spark_partition_id())
    return result.unionByName(
        transform(blocks_df, Timeline(keys, order, in_blocks=True))
    )
