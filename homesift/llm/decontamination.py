"""Detect benchmark contamination in documents using greedy string tiling.

Tokens are lower-cased runs of letters and digits, and a seed is an n-gram of ``min_match`` tokens.
Documents and benchmark items are joined on shared seeds. Each candidate pair is then tiled by repeatedly
marking the longest common run of unmarked tokens as a tile. Tiles may appear in any order, so an item is
detected even if its sentences are reordered or interleaved with other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import (
    select_with_struct_fields,
    nest_row,
    document_key,
    unnest_row,
)
from homesift.llm.tasks import (
    Arrays,
    arrow_schema,
    to_record_batch,
    to_list_array,
    make_text_udf,
    share,
    materialize_text_pass,
    valid_text,
)
from homesift.llm.words import (
    LETTERS_AND_DIGITS,
    RollingHash,
    WordBatch,
    plain,
    concat_ranges,
)
from homesift.operators.skew import join_lookup, join_salted
from homesift.sources.scratch import materialize, release_materialized

# Executors hold a 2**26-bit bitmap of seed hashes, which takes 8 MB regardless of benchmark size.
_FILTER_BITS = 26
_TILES_SCHEMA = "tiles array<struct<item_start: long, doc_start: long, length: long>>"


@dataclass(frozen=True)
class TilingConfig:
    """A document leaks an item if tiles of at least ``min_match`` tokens cover ``min_coverage`` of the item."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                f"{self} needs a positive match length and a coverage above 0, up to 1"
            )


class _TokenSequence:
    """One of the two token sequences being tiled."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens.astype(np.uint64))

    def open_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and Karp-Rabin hashes of all windows of ``length`` unmarked tokens."""
        marked_cumsum = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._rolling.of(starts, starts + length)


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item start, document start, length), ordered by descending length and then by
    start offset. Tiles do not overlap in either sequence."""
    item_seq = _TokenSequence(item)
    doc_seq = _TokenSequence(document)
    tiles = []

    def has_match(length: int) -> bool:
        return bool(
            np.isin(
                item_seq.open_windows(length)[1], doc_seq.open_windows(length)[1]
            ).any()
        )

    max_length = min(len(item), len(document))
    while max_length >= min_match and has_match(min_match):
        length, probe = min_match, max_length
        while length < max_length:
            length, max_length = (
                (probe, max_length) if has_match(probe) else (length, probe - 1)
            )
            probe = (length + max_length + 1) // 2
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_seq.open_windows(
            length
        ), doc_seq.open_windows(length)
        is_match = np.isin(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[is_match].tolist(), item_hashes[is_match]
        ):
            item_span = slice(item_start, item_start + length)
            for doc_start in (
                []
                if item_seq.marked[item_span].any()
                else doc_starts[doc_hashes == item_hash].tolist()
            ):
                doc_span = slice(doc_start, doc_start + length)
                if not doc_seq.marked[doc_span].any() and np.array_equal(
                    item[item_span], document[doc_span]
                ):
                    item_seq.marked[item_span] = doc_seq.marked[doc_span] = True
                    tiles.append((item_start, doc_start, length))
                    break
        max_length = length - 1
    return tiles


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_cols: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """Return each row's id, ``contaminated`` flag and number of leaked items (``n_items``), plus the ``item_id``,
    ``coverage`` and ``tiles`` (in token offsets) of the item with the highest coverage. Ties go to the smallest id.

    Clean rows have coverage 0 and a null item. A document or item that is null or has fewer than
    ``min_match`` tokens matches nothing. Texts are never truncated. Null ids are treated like any other
    id, duplicate items count once, and duplicate documents each get a result row. Other columns are
    ignored, empty input gives an empty result, and an empty benchmark marks every row clean.
    """
    doc_excerpts, leaks = _find_leaks(
        docs, benchmark, tiling, id_col, text_col, item_cols
    )
    return join_lookup(doc_excerpts.select("key"), leaks, ["key"]).select(
        F.col("key.id").alias(id_col),
        F.expr("n_items IS NOT NULL AS contaminated"),
        F.expr("coalesce(n_items, 0) AS n_items"),
        F.expr("best.item.id AS item_id"),
        F.expr("coalesce(best.coverage, 0) AS coverage"),
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_cols: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    _, leaks = _find_leaks(docs, benchmark, tiling, id_col, text_col, item_cols)
    return unnest_row(
        join_lookup(
            nest_row(docs, key=document_key(id_col, text_col)),
            leaks,
            ["key"],
            "left_anti",
        )
    )


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig,
    id_col: str,
    text_col: str,
    item_cols: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``key`` and excerpt, and the ``n_items`` and ``best`` match for each contaminated key."""
    items = _extract_seed_excerpts(
        benchmark, *item_cols, tiling.min_match
    ).dropDuplicates(["key"])
    items = materialize(
        items.selectExpr("key AS item", "seeds", "tokens AS item_tokens"),
        "benchmark-items",
    )
    doc_excerpts = materialize_text_pass(
        _extract_seed_excerpts(
            docs, id_col, text_col, tiling.min_match, _build_seed_filter(items)
        ),
        "excerpts",
    )
    docs_with_seeds = doc_excerpts.filter("size(seeds) > 0")
    candidates = materialize(
        _candidates(docs_with_seeds, items, tiling), "leak-candidates"
    )

    distinct_excerpts = docs_with_seeds.drop("seeds").dropDuplicates(["key"])
    pairs = join_salted(candidates, items.drop("seeds"), ["item"]).join(
        distinct_excerpts, "key"
    )
    schema = f"{candidates.schema.toDDL()}, coverage double, {_TILES_SCHEMA}"
    tiled = pairs.mapInArrow(
        partial(_tile_pairs, min_match=tiling.min_match, fields=arrow_schema(schema)),
        schema,
    )
    leaks = tiled.filter(F.col("coverage") >= tiling.min_coverage).groupBy("key")
    leaks = leaks.agg(
        F.expr("count(*) AS n_items"),
        F.expr("min(struct(-coverage, item, coverage, tiles)) AS best"),
    )
    leaks = materialize(leaks, "leaks")
    release_materialized(items, candidates)
    return doc_excerpts, leaks


def _extract_seed_excerpts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    min_match: int,
    seed_filter: np.ndarray | None = None,
) -> DataFrame:
    """Return each row's ``key``, the ``seeds`` that pass ``seed_filter``, and the ``tokens`` those seeds cover
    with their offsets (``places``). Tiles can only contain these tokens, so the rest of the text is dropped.
    """
    broadcast_filter = share(df, seed_filter)

    def extract_excerpts(texts: pa.Array) -> Arrays:
        words = WordBatch(plain(texts), LETTERS_AND_DIGITS)
        tokens = words.hashes()
        row_indices = words.owners()
        starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - min_match + 1, 0)
        )
        seeds = RollingHash(tokens).of(starts, starts + min_match)
        if broadcast_filter.value is not None:
            bit_indices = (seeds >> 64 - _FILTER_BITS).view(np.int64)
            hits = np.flatnonzero(
                broadcast_filter.value.take(bit_indices >> 6) >> (bit_indices & 63) & 1
            )
            starts, seeds = starts[hits], seeds[hits]
        covered = np.unique(starts[:, None] + np.arange(min_match))
        return {
            "seeds": to_list_array(
                seeds.view(np.int64), row_indices[starts], len(texts)
            ),
            "tokens": to_list_array(
                tokens[covered].view(np.int64), row_indices[covered], len(texts)
            ),
            "places": to_list_array(
                covered - words.first[row_indices[covered]],
                row_indices[covered],
                len(texts),
            ),
        }

    excerpt_col = make_text_udf(
        extract_excerpts, "seeds array<long>, tokens array<long>, places array<long>"
    )(valid_text(text_col))
    return select_with_struct_fields(
        df, excerpt_col, key=document_key(id_col, text_col)
    )


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    bit_indices = seeds.select(
        F.shiftrightunsigned("seed", 64 - _FILTER_BITS).alias("bit")
    )
    packed_bits = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    bitmap_words = (
        bit_indices.groupBy(F.expr("bit div 64 AS cell")).agg(packed_bits).toArrow()
    )
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _candidates(
    touched: DataFrame, items: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return the candidate (``key``, ``item``) pairs that could reach the coverage threshold.

    Uses prefix filtering: an item's most frequent seeds are excluded from the join as long as together they
    cannot reach the threshold. This causes no false negatives and stops common phrases from producing a cross join.
    """
    doc_seeds = touched.selectExpr("key", "explode(array_distinct(seeds)) AS seed")
    doc_frequencies = doc_seeds.groupBy("seed").agg(F.count("*").alias("documents"))
    item_seeds = items.selectExpr(
        "item", "size(item_tokens) AS size", "posexplode(seeds) AS (place, seed)"
    )
    ranked = join_salted(item_seeds, doc_frequencies, ["seed"]).groupBy("item", "size")
    ranked = ranked.agg(
        F.expr(
            "sort_array(collect_list(struct(documents, place, seed)), false) AS ranked"
        )
    )
    covered_sql = f"flatten(transform(ranked, own -> sequence(own.place, own.place + {tiling.min_match - 1})))"
    threshold_token_sql = f"get(array_distinct(covered), int(ceil(size * {tiling.min_coverage}D * (1 - 1e-12))) - 1)"
    first_seed_sql = f"int((array_position(covered, {threshold_token_sql}) - 1) div {tiling.min_match}) + 1"
    selective_seeds = ranked.withColumn("covered", F.expr(covered_sql)).selectExpr(
        "item",
        f"explode(array_distinct(slice(ranked.seed, {first_seed_sql}, size))) AS seed",
    )
    return (
        join_salted(doc_seeds, selective_seeds, ["seed"])
        .select("key", "item")
        .distinct()
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int, fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for item_tokens, doc_tokens, offsets in zip(
            *(
                batch[name].to_numpy(False)
                for name in ("item_tokens", "tokens", "places")
            )
        ):
            # Insert a zero sentinel at each gap in the excerpt so that tiles cannot span omitted tokens.
            gaps = np.flatnonzero(np.diff(offsets) > 1) + 1
            tiles, offsets = greedy_string_tiling(
                item_tokens, np.insert(doc_tokens, gaps, 0), min_match
            ), np.insert(offsets, gaps, -1)
            tilings.append(
                [
                    (item_start, offsets[excerpt_start], length)
                    for item_start, excerpt_start, length in sorted(tiles)
                ]
            )
            coverages.append(sum(length for *_, length in tiles) / len(item_tokens))
        yield to_record_batch(
            {
                "key": batch["key"],
                "item": batch["item"],
                "coverage": coverages,
                "tiles": tilings,
            },
            fields,
        )
