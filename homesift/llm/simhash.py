"""Near-duplicate detection by SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from homesift.llm.columns import (
    select_with_struct_fields,
    nest_row,
    document_key,
    unnest_row,
)
from homesift.llm.tasks import Arrays, make_text_udf, materialize_text_pass, valid_text
from homesift.llm.trie_join import LEAVES_PER_TASK, find_spanning_edges
from homesift.llm.words import LOWER_ASCII, WordBatch, block_slices, concat_ranges
from homesift.operators.components import connected_components
from homesift.operators.dedup import top_n_per_key
from homesift.operators.skew import join_lookup
from homesift.sources.scratch import materialize, release_materialized

SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_SHINGLES_PER_BLOCK = 1 << 15
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Arrays:
    """Compute each text's ``fingerprint`` by a strict bitwise majority vote over its shingles' XXH64 hashes.

    Texts are lower-cased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = WordBatch(texts, LOWER_ASCII)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    begin = concat_ranges(words.first[:-1], shingle_counts)
    votes = np.zeros((len(texts), 8, 8))
    for block in block_slices(len(begin), _SHINGLES_PER_BLOCK):
        text_idx = text_indices[block]
        shingles = words.phrases(
            begin[block],
            np.minimum(begin[block] + shingle_words, words.first[text_idx + 1]),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        block_votes = votes[text_idx[0] : text_idx[-1] + 1]
        bin_offsets = (text_idx - text_idx[0]) * 256
        for byte_idx, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            block_votes[:, byte_idx] += (
                np.bincount(
                    bin_offsets + byte, minlength=len(block_votes) * 256
                ).reshape(-1, 256)
                @ _BYTE_BITS
            )
    majority = 2 * votes.reshape(-1, 64) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    leaves_per_task: int = LEAVES_PER_TASK,
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the minimum id in its connected
    component. Two fingerprints are linked if their Hamming distance is at most ``max_distance``.

    Null and empty texts have fingerprint zero and are linked like any other text. Texts are not
    truncated, and duplicate input rows produce duplicate output rows. The minimum ignores null ids, so
    ``component_id`` is null only if every id in the component is null. Extra columns are ignored.
    Empty input returns an empty DataFrame.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, id_col, text_col, shingle_words, max_distance, leaves_per_task
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"]).select(
        F.col("key.id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("winner.id", "key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` component: the one with the lowest id, nulls last."""
    fingerprints, clusters = _cluster_fingerprints(
        docs, id_col, text_col, shingle_words, max_distance, LEAVES_PER_TASK
    )
    duplicate_keys = (
        join_lookup(fingerprints, clusters, ["fingerprint"], "inner")
        .filter("key <> winner")
        .select("key")
    )
    # Add the keys to drop as tombstones that sort before real rows, so one shuffle also removes exact duplicates.
    with_tombstones = nest_row(docs, key=document_key(id_col, text_col)).unionByName(
        duplicate_keys, allowMissingColumns=True
    )
    return unnest_row(
        top_n_per_key(with_tombstones, ["key"], [F.isnotnull("row")]).filter(
            F.isnotnull("row")
        )
    )


def _cluster_fingerprints(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    leaves_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and a lookup from fingerprint to the canonical key
    (``winner``) of its cluster. Single-row clusters are omitted from the lookup."""
    fingerprint_col = make_text_udf(
        partial(simhash, shingle_words=shingle_words), "fingerprint long"
    )(valid_text(text_col))
    fingerprints = materialize_text_pass(
        select_with_struct_fields(
            docs, fingerprint_col, key=document_key(id_col, text_col)
        ),
        "fingerprints",
    )
    min_key = F.expr("min(struct(key.id IS NULL, key)) AS own")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key, F.count("*").alias("n")),
        "distinct-fingerprints",
    )

    edges = find_spanning_edges(distinct, max_distance, leaves_per_task)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(components, "fingerprint", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    linked = materialize(
        linked.withColumn("component", F.coalesce("component", "fingerprint")),
        "linked-fingerprints",
    )
    canonical_keys = linked.groupBy("component").agg(F.expr("min(own).key AS winner"))
    clusters = join_lookup(
        linked, canonical_keys, ["component"], at_most=linked
    ).select("fingerprint", "winner")
    clusters = materialize(clusters, "near-copy-groups")
    release_materialized(distinct, edges, linked)
    return fingerprints, clusters
