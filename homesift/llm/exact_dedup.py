"""Exact deduplication with separate handling of heavy hitters.

Misra-Gries summaries identify candidate frequent digests, and an exact count verifies them. The id to
keep for each of those digests is broadcast, so their duplicates are resolved without a shuffle. All
other digests are known to be infrequent and go through a regular shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift.llm.columns import nest_row, quoted_col, text_or_empty, unnest_row
from homesift.llm.tasks import to_record_batch
from homesift.sources.scratch import materialize

NUM_COUNTERS = 16_384

_SUMMARY_SCHEMA = pa.schema([("digest", pa.binary()), ("n", pa.int64())])


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per duplicate group is kept: the one with the smallest id. Null text is treated as
    empty, null ids sort last, and ties are broken arbitrarily. Other columns are ignored, texts may
    have any length, and empty input gives an empty result.
    """
    digests = _compute_digests(docs, id_col, text_col)
    joined = digests.join(
        F.broadcast(frequent_digests(digests, counters)), "digest", "left"
    )
    group_window = _digest_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_duplicates = joined.filter(_is_duplicate()).select(
        "id", "digest", "keep_id", "group_size", F.lit(False).alias("kept")
    )
    remaining = joined.filter(~_is_duplicate()).select(
        "id",
        "digest",
        F.min("id").over(group_window).alias("keep_id"),
        F.coalesce("group_size", F.count("*").over(group_window)).alias("group_size"),
        (F.row_number().over(_digest_window()) == 1).alias("kept"),
    )
    return remaining.unionByName(known_duplicates).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = NUM_COUNTERS,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of name."""
    heavy_hitters = frequent_digests(_compute_digests(docs, id_col, text_col), counters)
    nested = nest_row(
        docs, id=quoted_col(id_col), digest=text_digest(text_or_empty(text_col))
    )
    remaining = nested.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        ~_is_duplicate()
    )
    return unnest_row(
        remaining.withColumn("rank", F.row_number().over(_digest_window())).filter(
            "rank = 1"
        )
    )


def frequent_digests(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return at most ``counters`` duplicated digests with their exact ``keep_id`` and ``group_size``.

    The result includes every duplicated digest that occurs in more than 1 / (``counters`` + 1) of the rows.
    """
    summaries = digests.select("digest").mapInArrow(
        partial(misra_gries, counters=counters), "digest binary, n long"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "digest")
        .limit(counters)
    )
    verified = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(verified.filter("group_size > 1"), "frequent-digests")


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of a digest stream. Counts are underestimated by at most rows / (``counters`` + 1)."""
    summary = pa.RecordBatch.from_pylist([], _SUMMARY_SCHEMA)
    for batch in batches:
        encoded = pa.concat_arrays(
            [summary["digest"], batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        weights = np.append(summary["n"].to_numpy(), np.ones(len(batch)))
        counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
        summary = to_record_batch(
            {"digest": encoded.dictionary, "n": counts}, _SUMMARY_SCHEMA
        ).filter(counts > 0)
    yield summary


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    digests = docs.select(
        quoted_col(id_col).alias("id"),
        text_digest(text_or_empty(text_col)).alias("digest"),
    )
    return materialize(digests, "digests")


def _is_duplicate() -> Column:
    return F.col("group_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("keep_id"))


def _digest_window() -> Window:
    return Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"))
