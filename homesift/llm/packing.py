"""Pack document pieces into training sequences with bulk-synchronous best-fit bin packing.

Each iteration range-sorts the unplaced pieces together with the gaps (remaining capacity) of the open
sequences, by descending size. A sequential scan would push gaps onto a stack and pop one for each piece:
the smallest gap that fits and is not taken by a larger piece. The stack height is a cumulative sum, so
the scan can be partitioned by stack level, matching each piece to the preceding gap on its level. Pieces
competing for the same gap therefore get successive gaps in rank order. The gap sizes are then updated
for the next iteration.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.columns import is_comparable
from homesift.errors import DataError
from homesift.llm.columns import nest_row, quoted_col
from homesift.llm.tasks import materialize_text_pass
from homesift.llm.tokens import Encoder, tokenize_into_pieces
from homesift.sources.scratch import materialize, release_materialized

SEQUENCE_TOKENS = 2_048
ROWS_PER_TASK = 100_000
# Fraction of extra sequences allowed in order to place the last few pieces in a single iteration.
SLACK_RATIO = 0.0005

_MAX_TASKS = 20_000
_RUN_KEYS = ["stretch", "size", "is_piece"]
# `key` is the row id for a piece and the sequence id for a gap. Only placed pieces have `sequence_id` and `offset`.
_STATE_COLUMNS = ["size", "is_piece", "tie", "key", "sequence_id", "offset"]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns ``sequence_id``, ``length``, the token ``ids`` as little-endian uint32 bytes, and the source
    ``pieces``. See ``tokenize_into_pieces`` and ``pack_best_fit`` for edge cases.
    """
    placed = pack_best_fit(
        tokenize_into_pieces(docs, encoder, max_tokens, end_id, id_col, text_col),
        max_tokens,
    )
    origin = F.struct(quoted_col(id_col), "piece", "offset", "length").alias("origin")
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", origin, "ids"))).alias("parts"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), F.col("parts.origin").alias("pieces")
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    length_col: str = "length",
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    No sequence exceeds ``capacity``. Ties on length are broken by a hash of the row's values, so the
    result is independent of partitioning and ``task_rows``. Duplicate rows are placed separately. Input
    columns pass through, except that existing ``sequence_id`` and ``offset`` columns are overwritten.
    Empty input returns an empty DataFrame. Raises ``DataError`` if a length is null, below 1 or above
    ``capacity``.
    """
    tiebreaker = F.xxhash64(
        *[quoted_col(name) for name, dtype in pieces.dtypes if is_comparable(dtype)]
    )
    keyed = nest_row(
        pieces,
        size=quoted_col(length_col).cast("long"),
        tie=tiebreaker,
        key=F.monotonically_increasing_id(),
    )
    rows = materialize_text_pass(keyed, "pieces")
    unplaced = rows.selectExpr(
        "size", "true", "tie", "key", "bigint(NULL)", "bigint(NULL)"
    ).toDF(*_STATE_COLUMNS)
    states = [_range_sort(unplaced, _num_tasks(rows.count(), task_rows))]
    num_opened = 0
    while (runs := _collect_runs(states[-1], capacity)).is_piece.any():
        new_ids = range(
            num_opened, num_opened + _sequences_to_open(runs, capacity, num_opened)
        )
        num_tasks = _num_tasks(int(runs.n.sum()) + len(new_ids), task_rows)
        matched = _match_pieces_to_gaps(
            _assign_levels(states[-1], runs, new_ids, capacity), num_tasks
        )
        states.append(
            _range_sort(
                _apply_matches(matched, capacity, runs["size"][runs.is_piece].min()),
                num_tasks,
            )
        )
        num_opened = new_ids.stop
    placements = (
        reduce(DataFrame.union, states)
        .where("sequence_id IS NOT NULL")
        .select("key", "sequence_id", "offset")
    )
    placements = materialize(placements, "places")
    release_materialized(*states)
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return rows.join(placements, "key").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts by size.

    For every size, the pieces at least that large need both enough total capacity and enough slots.
    """
    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1])[::-1]

    capacity_bounds = (
        reverse_cumsum((piece_counts - gap_counts) * np.arange(capacity + 1))[sizes]
        / capacity
    )
    gaps_at_least = reverse_cumsum(gap_counts)
    slot_bounds = (
        reverse_cumsum(piece_counts)[sizes]
        - [gaps_at_least[size::size].sum() for size in sizes]
    ) / (capacity // sizes)
    return math.ceil(max(0, capacity_bounds.max(), slot_bounds.max()))


def _sequences_to_open(runs: pd.DataFrame, capacity: int, num_opened: int) -> int:
    piece_counts, gap_counts = (
        np.bincount(runs["size"], runs.n * mask, capacity + 1)
        for mask in (runs.is_piece, ~runs.is_piece)
    )
    lower_bound = min_new_sequences(piece_counts, gap_counts)
    upper_bound = math.ceil(
        piece_counts.sum() / (capacity // np.flatnonzero(piece_counts)[-1])
    )
    return (
        upper_bound
        if upper_bound - lower_bound <= SLACK_RATIO * num_opened
        else lower_bound
    )


def _num_tasks(num_rows: int, task_rows: int) -> int:
    return min(num_rows // task_rows + 1, _MAX_TASKS)


def _range_sort(state: DataFrame, num_tasks: int) -> DataFrame:
    sort_keys = [F.isnotnull("sequence_id"), F.desc("size"), "is_piece", "tie", "key"]
    ordered = state.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_cols = {
        "stretch": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(position_cols), "packing-step")


def _collect_runs(state: DataFrame, capacity: int) -> pd.DataFrame:
    """Collect the runs of equal-sized pieces or gaps, in order: at most two per size plus one per partition."""
    unplaced = state.where("sequence_id IS NULL")
    runs = unplaced.groupBy(*_RUN_KEYS).agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    runs = runs.toArrow().sort_by("first").to_pandas()
    if not runs["size"].between(1, capacity).all():
        raise DataError(f"every piece must have a length from 1 to {capacity}")
    return runs


def _assign_levels(
    state: DataFrame, runs: pd.DataFrame, new_ids: range, capacity: int
) -> DataFrame:
    """Assign a stack ``level`` to each unplaced piece and gap, with the ``new_ids`` sequences at the bottom.

    A gap spans one level for each time the largest piece fits in it, so that small pieces need few
    iterations. Levels that the scan never reaches are omitted, except for each gap's ``top`` level.
    """
    spark = state.sparkSession
    max_piece_size = int(runs["size"][runs.is_piece].max())
    slots = np.where(runs.is_piece, -1, np.maximum(1, runs["size"] // max_piece_size))
    end_heights = len(new_ids) * (capacity // max_piece_size) + np.cumsum(
        slots * runs.n.to_numpy()
    )
    min_heights = np.minimum.accumulate(end_heights[::-1])[::-1]
    heights = runs.assign(
        slots=slots, height=end_heights - slots * runs.n, floor=min_heights
    )
    existing = state.where("sequence_id IS NULL").join(
        F.broadcast(spark.createDataFrame(pa.table(heights))), _RUN_KEYS
    )
    existing = existing.selectExpr(
        *_STATE_COLUMNS[:4],
        "position",
        "slots",
        "floor",
        "height + (position - first) * slots AS below",
    )
    slots_per_seq = capacity // max_piece_size
    new_gaps = spark.range(
        new_ids.start,
        new_ids.stop,
        numPartitions=_num_tasks(len(new_ids), ROWS_PER_TASK),
    ).selectExpr(
        f"{capacity}L",
        "false",
        "id",
        "id",
        "-1L",
        f"{slots_per_seq}L",
        f"{min_heights[0]}L",
        f"(id - {new_ids.start}) * {slots_per_seq}",
    )
    combined = existing.union(new_gaps).withColumn(
        "top", F.expr("if(is_piece, below, below + slots) - 1")
    )
    return combined.selectExpr(
        "*", "explode(sequence(least(greatest(below, floor), top), top)) AS level"
    )


def _match_pieces_to_gaps(levels: DataFrame, num_tasks: int) -> DataFrame:
    """Match each piece to the preceding ``gap`` on its level. A level has at most two rows per size."""
    current_gap = F.expr("if(is_piece, NULL, struct(key, size))")
    previous_gap = F.lag(current_gap).over(
        Window.partitionBy("level").orderBy("position")
    )
    projected = levels.selectExpr(
        *_STATE_COLUMNS[:4], "position", "level", "level = top AS is_top"
    ).repartition(num_tasks, "level")
    return projected.withColumn("gap", F.coalesce(current_gap, previous_gap)).where(
        "is_top"
    )


def _apply_matches(matched: DataFrame, capacity: int, min_piece_size: int) -> DataFrame:
    """Assign matched pieces their sequence and offset, and keep the gaps that may still fit a piece."""
    sequence_window = Window.partitionBy(F.expr("coalesce(gap.key, -1 - key)")).orderBy(
        F.desc("is_piece"), "position"
    )
    used = F.sum(F.expr("if(is_piece, size, 0)")).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    updated = matched.withColumn("used", used).selectExpr(
        "if(is_piece, size, size - used) AS size",
        *_STATE_COLUMNS[1:4],
        "if(is_piece, gap.key, NULL) AS sequence_id",
        f"if(is_piece, {capacity} - gap.size + used - size, NULL) AS offset",
    )
    return updated.where(
        f"is_piece OR size BETWEEN {min_piece_size} AND {capacity - 1}"
    )
