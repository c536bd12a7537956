"""Hash-based deduplication of lines and paragraphs across a corpus.

Each unit (line or paragraph) is normalised and hashed. Digests are grouped across the whole corpus, and
all but the first occurrence of each unit are removed.

Copied passages rarely align with line breaks, so paragraphs come from content-defined chunking rather
than layout. Every line end and sentence end is a boundary. In any window of ``BREAK_EVERY`` words without
one, a boundary is added at the word with the minimum hash. A paragraph extends from any boundary to the
first boundary at least ``paragraph_words`` words later. Two copies of a passage therefore share their
interior paragraphs regardless of position, and every duplicate of at least
``paragraph_words + 3 * BREAK_EVERY`` words is detected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from homesift.llm.columns import select_with_struct_fields, document_key, quoted_col
from homesift.llm.tasks import Arrays, to_list_array, make_text_udf, valid_text
from homesift.llm.words import AS_WRITTEN, WHITE_SPACE, WordBatch, block_slices
from homesift.operators.skew import HotKeys, join_salted
from homesift.session import configured
from homesift.sources.scratch import materialize, release_materialized

BREAK_EVERY = 10

_DIGEST_COLUMNS = ["high", "low"]
_UNITS_SCHEMA = (
    "units array<struct<high: long, low: long, start: int, end: int, again: boolean>>"
)
_CLEANED_SCHEMA = "text string, removed_chars long, longest_words long, removed array<struct<start: int, end: int>>"
_BLOCK_SIZE = 1 << 14
_WHITESPACE_CHARS = WHITE_SPACE.decode()
_WHITESPACE_RUN = re.compile(f"[{_WHITESPACE_CHARS}]*")
# Each pass shuffles roughly the size of the corpus, so delete its shuffle files once the result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class DedupUnits:
    """Units to deduplicate: lines of at least ``line_bytes`` UTF-8 bytes and paragraphs of at least
    ``paragraph_words`` words, compared after lower-casing and collapsing whitespace. Shorter units would
    match by chance."""

    line_bytes: int = 25
    paragraph_words: int = 20

    def digests(self, texts: pa.Array) -> Arrays:
        """Return each text's unit digests, with code point offsets and an ``again`` flag for repeats in that text."""
        words = WordBatch(pc.utf8_lower(texts), AS_WRITTEN)
        begin, end = self._bounds(words)
        unit_bytes = (
            unit
            for block in block_slices(len(begin), _BLOCK_SIZE)
            for unit in words.phrases(begin[block], end[block])
        )
        high, low = (
            np.frombuffer(b"".join(map(xxh3_128_digest, unit_bytes)), np.int64)
            .reshape(-1, 2)
            .T
        )
        text_indices = words.owners()[begin]
        first_indices = _first_occurrence_indices(high ^ text_indices, low)
        is_repeat = first_indices != np.arange(len(begin))
        # In repetitive text a repeat can overlap the first occurrence, so trim it to keep that occurrence intact.
        begin = np.where(is_repeat, np.maximum(begin, end[first_indices]), begin)
        # Repeats within a text are always removed, so merge overlapping ones before the shuffle.
        overlaps_previous = (
            is_repeat[1:]
            & is_repeat[:-1]
            & (begin[:-1] <= begin[1:])
            & (begin[1:] < end[:-1])
        )
        run_starts = np.flatnonzero(np.append(len(begin) > 0, ~overlaps_previous))
        high, low, text_indices, is_repeat, begin = (
            values[run_starts] for values in (high, low, text_indices, is_repeat, begin)
        )
        end = np.maximum.reduceat(end, run_starts)
        offsets = [
            words.code_points(byte_offsets).astype(np.int32)
            for byte_offsets in (words.starts[begin], words.starts[end] - 1)
        ]
        text_starts = words.code_points_before_texts()[text_indices].astype(np.int32)
        fields = {
            "high": high,
            "low": low,
            "start": offsets[0] - text_starts,
            "end": offsets[1] - text_starts,
            "again": is_repeat,
        }
        return {
            "units": to_list_array(
                pa.record_batch(fields).to_struct_array(), text_indices, len(texts)
            )
        }

    def _bounds(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) word indices of each unit, in sorted order."""
        line_starts = words.line_starts()
        is_long_line = (
            words.starts[line_starts[1:]] - words.starts[line_starts[:-1]]
            > self.line_bytes
        )
        boundaries = _find_paragraph_boundaries(words, line_starts)
        paragraph_ends = np.append(boundaries, len(words) + 1)[
            np.searchsorted(boundaries, boundaries[:-1] + self.paragraph_words)
        ]
        within_text = (
            paragraph_ends
            <= words.first[np.searchsorted(words.first, boundaries[:-1], "right")]
        )
        text_ends = words.first[1:][words.counts >= self.paragraph_words]
        begin = np.concatenate(
            [
                line_starts[:-1][is_long_line],
                boundaries[:-1][within_text],
                text_ends - self.paragraph_words,
            ]
        )
        end = np.concatenate(
            [line_starts[1:][is_long_line], paragraph_ends[within_text], text_ends]
        )
        packed_bounds = np.sort(begin << 32 | end)
        return np.divmod(packed_bounds[np.diff(packed_bounds, prepend=-1) > 0], 1 << 32)


def remove_duplicate_substrings(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines and paragraphs that already occurred earlier in the corpus.

    Returns each row's id, the deduplicated ``text``, a ``changed`` flag, the ``removed_chars`` count, and
    the ``removed`` spans as half-open code point ranges in the original text. ``longest_words`` is the
    maximum word count of a removed span, which distinguishes copied passages from boilerplate lines.

    Occurrences are ordered by id (nulls last), then by offset. Rows with the same id are not deduplicated
    against each other. Null texts, empty texts and texts without duplicates are returned unchanged.
    Texts are not truncated and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    key = document_key(id_col, text_col)
    occurrences = select_with_struct_fields(
        docs, make_text_udf(units.digests, _UNITS_SCHEMA)(valid_text(text_col)), key=key
    )
    occurrences = occurrences.select("key.*", F.inline("units"))
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        digest_counts = occurrences.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("id").alias("first_id"), F.count("*").alias("n")
        )
        duplicate_digests = materialize(digest_counts.filter("n > 1"), "repeated-units")
        hot_keys = HotKeys.from_counts(duplicate_digests, _DIGEST_COLUMNS, F.col("n"))
        matched = join_salted(
            occurrences,
            duplicate_digests.drop("n").hint("merge"),
            _DIGEST_COLUMNS,
            hot=hot_keys,
        )
        duplicates_by_doc = matched.filter("again OR NOT id <=> first_id").groupBy(
            F.struct("id", "version").alias("key")
        )
        packed_spans = F.expr(
            "sort_array(collect_set(shiftleft(bigint(start), 32) | end)) AS spans"
        )
        spans = materialize(duplicates_by_doc.agg(packed_spans), "repeated-spans")
    release_materialized(duplicate_digests)

    docs_with_spans = docs.select(
        key.alias("key"), quoted_col(text_col).alias("text")
    ).join(spans, "key", "left")
    cleaned_col = make_text_udf(_remove_spans, _CLEANED_SCHEMA)(
        valid_text("text"), "spans"
    )
    return select_with_struct_fields(
        docs_with_spans, cleaned_col, id=F.col("key.id"), absent=F.isnull("text")
    ).select(
        F.col("id").alias(id_col),
        F.expr("if(absent, NULL, text) AS text"),
        F.expr("removed_chars > 0 AS changed"),
        "removed_chars",
        "longest_words",
        "removed",
    )


def _find_paragraph_boundaries(words: WordBatch, line_starts: np.ndarray) -> np.ndarray:
    """Return the indices of the words before which a paragraph may start or end."""
    is_boundary = np.append(
        True, np.isin(words.data[words.starts[1:] - 2], list(b".!?"))
    )
    is_boundary[line_starts] = True
    prefix_counts = np.append(0, np.cumsum(is_boundary))
    hashes = words.hashes()
    window_starts = np.flatnonzero(
        prefix_counts[BREAK_EVERY:] == prefix_counts[:-BREAK_EVERY]
    )
    for block in block_slices(len(window_starts), _BLOCK_SIZE):
        is_boundary[
            window_starts[block]
            + hashes[window_starts[block, None] + np.arange(BREAK_EVERY)].argmin(axis=1)
        ] = True
    return np.flatnonzero(is_boundary)


def _first_occurrence_indices(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    _, first, inverse = np.unique(high, return_index=True, return_inverse=True)
    return np.where(low[first[inverse]] == low, first[inverse], np.arange(len(low)))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Arrays:
    cleaned_texts = []
    removed_spans = []
    longest_words = []
    for text, packed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        text_spans = _merge_spans(
            text, [divmod(span, 1 << 32) for span in packed_spans or ()]
        )
        offsets = [0, *(offset for span in text_spans for offset in span), len(text)]
        cleaned_texts.append(
            "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
        removed_spans.append(text_spans)
        longest_words.append(
            max((len(text[start:end].split()) for start, end in text_spans), default=0)
        )
    removed_chars = [
        sum(end - start for start, end in text_spans) for text_spans in removed_spans
    ]
    return {
        "text": cleaned_texts,
        "removed_chars": removed_chars,
        "longest_words": longest_words,
        "removed": removed_spans,
    }


def _merge_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted spans that overlap or are separated only by whitespace, and extend each over trailing
    whitespace. A span that ends a line extends over leading whitespace instead, to avoid joining two lines.
    """
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= _WHITESPACE_RUN.match(text, merged[-1][1]).end():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    extended, prev_end = [], 0
    for start, end in merged:
        extended_start = prev_end + len(text[prev_end:start].rstrip(_WHITESPACE_CHARS))
        extended_end = _WHITESPACE_RUN.match(text, end).end()
        ends_line = extended_end == len(text) or "\n" in text[end:extended_end]
        extended.append(
            (extended_start, end)
            if extended_start and ends_line
            else (start, extended_end)
        )
        prev_end = extended[-1][1]
    return extended
