"""Score texts with the context-mixing model and a unigram baseline."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import select_with_struct_fields, quoted_col
from homesift.llm.context_mixing import (
    BLOCK_BYTES,
    TABLE_BITS,
    ContextModel,
    fit_context_model,
)
from homesift.llm.tasks import (
    Arrays,
    to_list_array,
    map_text_batches,
    make_text_udf,
    share,
    valid_text,
)
from homesift.llm.words import AS_WRITTEN, LOWER_ASCII, WordBatch
from homesift.operators.skew import join_salted
from homesift.session import BROADCAST_ROWS
from homesift.sources.scratch import materialize

SMOOTHING = 0.5

_MAX_COMMON_WORD_LENGTH = 32


class CommonWords:
    """Lookup table of frequent-word counts, broadcast to every executor."""

    def __init__(self, table: pa.Table):
        self._words = table["word"].combine_chunks()
        self._counts = table["n"].to_numpy()

    def counts(self, words: WordBatch) -> np.ndarray:
        """Return each word's count, or 0 if it is not in the table."""
        index, rows = self._by_hash
        hash_positions = index.get_indexer(words.hashes())
        counts = np.zeros(len(words), np.int64)
        hit_indices = np.flatnonzero(hash_positions >= 0)
        rows = rows[hash_positions[hit_indices]]
        is_exact_match = pc.equal(
            self._words.take(rows), words.tokens().take(hit_indices)
        )
        counts[hit_indices] = self._counts[rows] * is_exact_match.to_numpy(
            zero_copy_only=False
        )
        return counts

    @cached_property
    def _by_hash(self) -> tuple[pd.Index, np.ndarray]:
        hashes, rows = np.unique(
            WordBatch(self._words, AS_WRITTEN).hashes(), return_index=True
        )
        return pd.Index(hashes), rows


@dataclass(frozen=True)
class Scorer:
    """Context-mixing and unigram models of a corpus. ``word_counts`` is a DataFrame because the vocabulary
    is unbounded. ``tokens`` and ``vocabulary`` include the end-of-text token appended to each text.
    """

    context_model: ContextModel
    word_counts: DataFrame
    common_words: CommonWords
    texts: int
    tokens: int
    vocabulary: int


def fit_scorer(
    docs: DataFrame, text_col: str = "text", table_bits: int = TABLE_BITS
) -> Scorer:
    """Train both models on all texts, untruncated, lower-casing A-Z and splitting on ASCII whitespace.

    Null texts are treated as empty and duplicate rows are counted each time. Empty input gives untrained models.
    """
    texts = docs.select(valid_text(text_col).alias("text"))
    counts = map_text_batches(
        texts, _count_words, "word binary, n long", 2 * BLOCK_BYTES
    )
    counts = materialize(
        counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )

    # Broadcast the most frequent words, up to the row limit, so that most token lookups avoid a shuffle.
    freq_bucket = F.floor(4 * F.log2("n")).alias("grade")
    histogram_df = counts.groupBy(freq_bucket).agg(
        F.count("*").alias("words"), F.sum("n").alias("n")
    )
    histogram = sorted(histogram_df.collect(), reverse=True)
    limit = BROADCAST_ROWS.of(docs.sparkSession)
    top_buckets = [
        row.grade
        for row, total in zip(histogram, accumulate(row.words for row in histogram))
        if total <= limit
    ]
    common_words_df = counts.where(
        freq_bucket.isin(top_buckets) & (F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    )
    num_texts = docs.count()
    return Scorer(
        fit_context_model(texts, table_bits),
        counts,
        CommonWords(common_words_df.toArrow()),
        texts=num_texts,
        tokens=num_texts + sum(row.n for row in histogram),
        vocabulary=min(num_texts, 1) + sum(row.words for row in histogram),
    )


def score_texts(
    docs: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score each text with both models.

    Returns the id, ``n_tokens`` (including the end-of-text token), ``n_known`` (tokens seen in training),
    the scorer's ``train_tokens``, the text's log10 probability under the unigram model (``base_score``)
    and the context-mixing model (``score``), and the latter expressed as ``bits_per_byte``.

    A null or empty text consists of only the end-of-text token. Rows are scored independently and without
    truncation, so null or duplicate ids, duplicate rows and extra columns do not affect the scores.
    Empty input returns an empty DataFrame.
    """
    broadcast_models = share(docs, (scorer.context_model, scorer.common_words))

    def score_batch(texts: pa.Array) -> Arrays:
        context_model, common_words = broadcast_models.value
        words = WordBatch(texts, LOWER_ASCII)
        bits, byte_counts = context_model.code_lengths(words)
        text_indices = words.owners()
        counts = common_words.counts(words)
        is_common = counts > 0
        return {
            "bits": bits,
            "bytes": byte_counts,
            "n_tokens": words.counts + 1,
            "known": np.bincount(text_indices[is_common], minlength=len(texts)),
            "gain": np.bincount(
                text_indices, np.log10(1 + counts / SMOOTHING), len(texts)
            ),
            "rare": to_list_array(
                words.tokens().filter(~is_common), text_indices[~is_common], len(texts)
            ),
        }

    # `gain` is the log10 likelihood ratio of a text's tokens to the same number of unseen tokens.
    schema = "bits double, bytes long, n_tokens long, known long, gain double, rare array<binary>"
    scored = select_with_struct_fields(
        docs,
        make_text_udf(score_batch, schema, BLOCK_BYTES)(valid_text(text_col)),
        id=quoted_col(id_col),
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts"
    )
    rare_counts = join_salted(
        scored.selectExpr("row", "explode(rare) AS word"),
        scorer.word_counts.hint("merge"),
        ["word"],
    )
    rare_stats = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("rare_gain"),
    )

    unseen_log_prob = math.log10(
        SMOOTHING / (scorer.tokens + SMOOTHING * (scorer.vocabulary + 1))
    )
    end_token_gain = math.log10(1 + scorer.texts / SMOOTHING)
    return scored.join(rare_stats, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        F.expr(f"known + coalesce(rare_known, 0) + {min(scorer.texts, 1)} AS n_known"),
        F.lit(scorer.tokens).cast("long").alias("train_tokens"),
        (
            F.col("n_tokens") * unseen_log_prob
            + F.expr("gain + coalesce(rare_gain, 0)")
            + end_token_gain
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        F.expr("bits / bytes AS bits_per_byte"),
    )


def _count_words(batch: pa.RecordBatch) -> Arrays:
    return dict(
        zip(
            ("word", "n"),
            pc.value_counts(WordBatch(batch["text"], LOWER_ASCII).tokens()).flatten(),
        )
    )
