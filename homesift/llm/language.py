"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts counts the n-grams they share, over all orders up to a
maximum, and is normalised so that self-similarity is 1. Classification is one-vs-rest, with one kernel
ridge regression per language. The Nystroem approximation restricts the regressions to the span of a few
landmark texts, so training only needs per-partition sums and inference only needs matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import (
    select_with_struct_fields,
    nest_row,
    quoted_col,
    unnest_row,
)
from homesift.llm.examples import sample_balanced_examples, limit_per_label
from homesift.llm.tasks import (
    Arrays,
    map_text_batches,
    make_text_udf,
    share,
    split_batches,
    valid_text,
)
from homesift.llm.words import LETTERS, SPACE, WordBatch, block_slices, plain

UNDETERMINED = "und"
MIN_SCORE = 0.3

# Added to the score denominator to account for languages the model was not trained on.
_UNKNOWN_LANGUAGE_WEIGHT = 0.1
_TEXTS_PER_MATMUL = 128
_BUCKETS_PER_MATMUL = 2_048
_CHARACTERS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash character n-grams (orders 1 to ``max_order``) of lower-cased words into 2**``bits`` buckets.

    Multi-megabyte texts can saturate most buckets; increase ``bits`` to distinguish them better.
    """

    max_order: int = 5
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean (text, bucket) matrix marking the buckets that each text's n-grams hash to."""
        characters, starts = WordBatch(plain(texts), LETTERS).characters()
        present = np.zeros((len(texts), 1 << self.bits), bool)
        # Left-pad each text with spaces so that n-grams never cross text boundaries.
        pad_width = self.max_order - 1
        padded = np.insert(characters, np.repeat(starts[:-1], pad_width), SPACE)
        bounds = starts + pad_width * np.arange(len(texts) + 1)
        for block in block_slices(len(padded) - pad_width, _CHARACTERS_PER_BLOCK):
            buckets = self._buckets(padded[block.start : block.stop + pad_width])
            begin = np.maximum(bounds[:-1] - block.start, 0)
            end = bounds[1:] - pad_width - block.start
            for text_idx in np.flatnonzero((begin < end) & (begin < buckets.shape[1])):
                present[text_idx][
                    buckets[:, begin[text_idx] : end[text_idx]].ravel()
                ] = True
        return present

    def _buckets(self, data: np.ndarray) -> np.ndarray:
        """Return the bucket indices of the n-grams ending in ``data[max_order - 1:]``, one row per order."""
        count = len(data) - self.max_order + 1
        buckets = np.empty((self.max_order, count), np.intp)
        hashes = np.zeros(count, np.uint32)
        for lag in range(self.max_order):
            hashes += data[self.max_order - 1 - lag :][:count]
            hashes *= np.uint32(0x9E3779B1)
            buckets[lag] = hashes >> np.uint32(32 - self.bits)
        return buckets


@dataclass(frozen=True)
class LanguageModel:
    """Bit-packed presence vectors of the landmark texts and their per-language regression ``coefficients``."""

    spectrum: CharNgramHasher
    languages: tuple[str, ...]
    landmarks: np.ndarray
    coefficients: np.ndarray

    def bucket_weights(self) -> np.ndarray:
        """Precompute a weight matrix with only one column per language, such that
        ``normalized_matmul(x, bucket_weights)`` equals ``presence_kernel(x, landmarks) @ coefficients``.
        """
        landmarks = _unpack_bits(self.landmarks)
        scaled = (self.coefficients / _row_norms(landmarks)).astype(np.float32)
        column_blocks = block_slices(landmarks.shape[1], _BUCKETS_PER_MATMUL)
        return np.concatenate(
            [
                landmarks[:, block].T.astype(np.float32) @ scaled
                for block in column_blocks
            ]
        )


def presence_kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the normalised presence kernel between each text and each landmark."""
    return normalized_matmul(presence, landmarks.T) / _row_norms(landmarks).T


def normalized_matmul(presence: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the L2-normalised rows of ``presence`` by ``matrix``."""
    product = np.zeros((len(presence), matrix.shape[1]))
    for block in block_slices(presence.shape[1], _BUCKETS_PER_MATMUL):
        product += presence[:, block].astype(np.float32) @ matrix[block].astype(
            np.float32, copy=False
        )
    return product / _row_norms(presence)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 12_000,
    num_landmarks: int = 256,
    ridge: float = 1e-5,
    hasher: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Train a language classifier on a class-balanced sample of about ``max_examples`` untruncated texts.

    Rows with a null label or no letters are ignored; if none remain, the model has no languages.
    ``num_landmarks`` is split evenly across languages, with at least one each. ``ridge`` is the L2
    penalty per example.
    """
    labelled = docs.select(
        valid_text(text_col).alias("text"),
        quoted_col(label_col).cast("string").alias("label"),
    )
    sample = sample_balanced_examples(labelled, max_examples)
    examples = sample.rows.filter(F.col("text").rlike(r"\p{L}"))

    def pack_presence(batch: pa.RecordBatch) -> Arrays:
        bits = np.packbits(hasher.presence(batch["text"]), axis=1)
        return {"label": batch["label"], "bits": list(map(bytes, bits))}

    landmark_df = limit_per_label(
        examples, max(1, num_landmarks // max(1, len(sample.totals)))
    )
    rows = sorted(
        map_text_batches(
            landmark_df,
            pack_presence,
            "label string, bits binary",
            max_rows=_TEXTS_PER_MATMUL,
        ).collect()
    )
    languages = tuple(dict.fromkeys(label for label, _ in rows))
    landmark_bits = np.frombuffer(b"".join(bits for _, bits in rows), np.uint8).reshape(
        -1, 1 << hasher.bits - 3
    )
    coefficients = (
        _solve_ridge(examples, hasher, landmark_bits, languages, ridge)
        if rows
        else np.zeros((0, 0))
    )
    return LanguageModel(hasher, languages, landmark_bits, coefficients)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, predicted language ``lang_pred`` and confidence ``score`` from 0 to 1.

    The score is the predicted language's share of the positive regression outputs, and is low if all
    outputs are small. Null texts and texts without letters get 'und' with score 0, as does every text if
    the model has no languages. Ties go to the language that sorts first. Rows are scored independently
    and without truncation, so null or duplicate ids, duplicate rows and extra columns do not affect the
    scores. Empty input returns an empty DataFrame.
    """
    return select_with_struct_fields(
        docs, _predict_language(docs, model, text_col), **{id_col: quoted_col(id_col)}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows, unchanged, for which ``identify_languages`` detects a language with at least ``min_score``."""
    predictions = nest_row(docs, guess=_predict_language(docs, model, text_col))
    return unnest_row(
        predictions.filter(
            (F.col("guess.lang_pred") != UNDETERMINED)
            & (F.col("guess.score") >= min_score)
        )
    )


def _solve_ridge(
    examples: DataFrame,
    hasher: CharNgramHasher,
    landmark_bits: np.ndarray,
    languages: tuple[str, ...],
    ridge: float,
) -> np.ndarray:
    """Solve the ridge regressions from K^T K and K^T Y, aggregated from per-partition sums."""
    num_landmarks = len(landmark_bits)

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmarks = _unpack_bits(landmark_bits)
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in split_batches(batches, max_rows=_TEXTS_PER_MATMUL):
            kernel = presence_kernel(hasher.presence(batch["text"]), landmarks)
            targets = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        examples.mapInArrow(sum_partition_products, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    sums = (
        cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(num_landmarks, -1)
    )
    # Whiten by the landmark kernel matrix to get Nystroem features. The eigenvalue cutoff handles duplicate landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(
        presence_kernel(_unpack_bits(landmark_bits), _unpack_bits(landmark_bits))
    )
    significant = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
    gram = whitening.T @ sums[
        :, :num_landmarks
    ] @ whitening + ridge * examples.count() * np.eye(significant.sum())
    return whitening @ np.linalg.solve(gram, whitening.T @ sums[:, num_landmarks:])


def _predict_language(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    # Safe to broadcast: the weight matrix has a fixed size (buckets x languages).
    weights = share(docs, model.bucket_weights())
    hasher = model.spectrum
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> Arrays:
        if len(labels) == 1:
            return {
                "lang_pred": np.repeat(labels, len(texts)),
                "score": np.zeros(len(texts)),
            }
        raw_scores = normalized_matmul(hasher.presence(texts), weights.value)
        clipped_scores = np.maximum(raw_scores, 1e-9)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": labels[np.where(has_letter, raw_scores.argmax(axis=1), -1)],
            "score": has_letter
            * clipped_scores.max(axis=1)
            / (clipped_scores.sum(axis=1) + _UNKNOWN_LANGUAGE_WEIGHT),
        }

    return make_text_udf(
        predict_batch, "lang_pred string, score double", max_rows=_TEXTS_PER_MATMUL
    )(valid_text(text_col))


def _unpack_bits(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).view(bool)


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum([np.count_nonzero(row) for row in presence], 1))[:, None]
