"""A text classifier over a bag of subword embeddings.

Words and their character n-grams are hashed to rows of an embedding table. A text is represented by the
mean of its embeddings, which a linear softmax layer maps to class probabilities. The embeddings and output
layer are trained jointly with stochastic gradient descent (SGD). An out-of-vocabulary word still shares
most of its n-grams, and therefore most of its embeddings, with similarly spelled words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.llm.columns import select_with_struct_fields, quoted_col
from homesift.llm.examples import sample_balanced_examples
from homesift.llm.tasks import Arrays, make_text_udf, share, split_batches, valid_text
from homesift.llm.words import SPACE, WordBatch, block_slices, plain
from homesift.sources.scratch import materialize, release_materialized

NUM_CLASSES = 2
MAX_EXAMPLES = 8_000

_BYTES_PER_BLOCK = 1 << 16
_PARAMETERS_PER_PAGE = 1 << 15
_PAGE_SCHEMA = "page long, values binary"
# Examples with fewer distinct features than this are down-weighted, as they give weaker evidence per feature.
_FULL_BAG_SIZE = 1_000
# A significant correlation must exceed _NOISE_STDDEVS standard errors and be supported by about _WITNESSES examples.
_NOISE_STDDEVS = 3
_WITNESSES = 2.5


class FeatureBag(NamedTuple):
    """A text's distinct hash ``buckets`` and their weights (``shares``) in its mean embedding."""

    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extract text features and hash them into 2**``bits`` buckets.

    Texts are lowercased if ``fold_case`` is set, then split into words using ``alphabet``. ``orders`` gives
    the n-gram lengths in UTF-8 bytes; n-grams include the word boundaries. ``word_pairs`` adds word bigrams
    and maps any word that repeats the previous one to a shared marker, so all repetitions get the same features.
    """

    alphabet: bytes
    fold_case: bool
    orders: range
    word_pairs: bool
    bits: int = 18

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the features of all texts in blocks of (text indices, hash buckets)."""
        words = WordBatch(plain(texts) if self.fold_case else texts, self.alphabet)
        text_indices = words.owners()
        hashes = words.hashes()
        not_repeated = np.ones(len(words), bool)
        if self.word_pairs:
            bigram_ends = np.flatnonzero(text_indices[1:] == text_indices[:-1]) + 1
            bigram_hashes = hashes[bigram_ends] - hashes[bigram_ends - 1]
            not_repeated[bigram_ends] = bigram_hashes != 0
            yield text_indices[bigram_ends], bigram_hashes >> 64 - self.bits
        yield text_indices, hashes * not_repeated >> 64 - self.bits
        not_repeated = np.repeat(not_repeated, np.diff(words.starts))
        max_order = max(self.orders)
        data = np.pad(words.data, (1, max_order), constant_values=SPACE)
        for block in block_slices(len(words.data), _BYTES_PER_BLOCK):
            sizes = np.diff(np.clip(words.text_starts, block.start, block.stop))
            text_indices = np.repeat(np.arange(len(texts)), sizes)
            ngram_hashes = np.zeros(len(text_indices), np.uint32)
            in_word = not_repeated[block].copy()
            for order in range(1, max_order + 1):
                next_bytes = data[block.start + order - 1 :][: len(text_indices)]
                ngram_hashes = (ngram_hashes + next_bytes) * np.uint32(0x9E3779B1)
                if order in self.orders:
                    valid_indices = np.flatnonzero(in_word)
                    yield text_indices[valid_indices], ngram_hashes[
                        valid_indices
                    ] >> 32 - self.bits
                if order > 1:
                    in_word &= next_bytes != SPACE

    def bag_bound(self, text: Column) -> Column:
        """Return an upper bound on bag size: each byte starts at most one n-gram per order, plus a word or bigram."""
        return F.least(
            (F.octet_length(text).cast("long") + 1) * (len(self.orders) + 1),
            F.lit(1 << self.bits),
        )

    def bags(self, texts: pa.Array) -> list[FeatureBag]:
        packed_keys = [
            text_indices << self.bits | buckets.astype(np.int64)
            for text_indices, buckets in self.features(texts)
        ]
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        offsets = np.searchsorted(unique_keys >> self.bits, np.arange(1, len(texts)))
        buckets = np.split((unique_keys % (1 << self.bits)).astype(np.int32), offsets)
        return [
            FeatureBag(text_buckets, (n / n.sum()).astype(np.float32))
            for text_buckets, n in zip(buckets, np.split(counts, offsets))
        ]


@dataclass(frozen=True)
class SGDConfig:
    """SGD settings. Each task runs ``steps`` updates on a shard of about ``shard_examples`` examples.

    Shards of long texts are smaller, so that a task holds at most about ``shard_features`` features (8 bytes each).
    """

    dimensions: int = 8
    steps: int = 6_000
    rate: float = 2.0
    shard_examples: int = 1_500
    shard_features: int = 30_000_000
    seed: int = 0

    def shards(self, num_examples: int, num_features: int) -> int:
        return max(
            1,
            math.ceil(num_examples / self.shard_examples),
            math.ceil(num_features / self.shard_features),
        )

    def run(
        self, bags: Sequence[FeatureBag], labels: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        """Minimise cross-entropy and return the embeddings, output weights and biases as one flat array."""
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((num_buckets, self.dimensions), np.float32)
        output = np.linalg.qr(rng.normal(size=(self.dimensions, NUM_CLASSES)))[
            0
        ].astype(np.float32)
        bias = np.log(np.bincount(labels, minlength=NUM_CLASSES) + 1, dtype=np.float32)
        bucket_rates = _bucket_learning_rates(bags, labels, num_buckets)
        shuffled_indices = chain.from_iterable(map(rng.permutation, repeat(len(bags))))
        for learning_rate, example_idx in zip(
            np.linspace(self.rate, 0, self.steps, endpoint=False).tolist(),
            shuffled_indices,
        ):
            buckets, feature_weights = bags[example_idx]
            vectors = embeddings.take(buckets, axis=0)
            mean = feature_weights @ vectors
            error = softmax(mean @ output + bias)
            error[labels[example_idx]] -= 1
            step_sizes = bucket_rates.take(buckets) * feature_weights
            # Clip the update: a very short text has few, heavily weighted features and would cause a huge step.
            step_sizes /= max(1.0, float(step_sizes @ feature_weights))
            embeddings[buckets] = vectors - step_sizes[:, None] * (
                learning_rate * output @ error
            )
            output -= np.outer(mean, error) * (
                0.1 * learning_rate / max(1.0, float(mean @ mean))
            )
            bias -= 0.1 * learning_rate * error
        return np.concatenate([embeddings.ravel(), output.ravel(), bias])


@dataclass(frozen=True)
class SubwordModel:
    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_subword_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurizer: SubwordFeaturizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    descent: SGDConfig = SGDConfig(),
) -> SubwordModel:
    """Train a binary classifier on the full texts of at most ``max_examples`` labelled ids, half per class.

    Each task runs SGD on one shard of the sample from the same initialisation, and the parameters are averaged.
    The biases are then corrected to match the class priors of the full label set. Labels other than 0 or 1,
    null ids and labels with no matching document are ignored, and duplicate texts count once. With no
    training examples, both classes are equally likely.
    """
    labels_df = labels.select(
        quoted_col(id_col).alias("id"),
        quoted_col(label_col).try_cast("int").alias("label"),
    )
    sample = sample_balanced_examples(
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)"), max_examples, by="id"
    )
    class_counts = np.array(
        [sample.totals.get(label, 0) for label in range(NUM_CLASSES)]
    )
    sampled_counts = np.minimum(class_counts, sample.quota)
    texts = docs.select(
        quoted_col(id_col).alias("id"), valid_text(text_col).alias("text")
    )
    examples = texts.join(F.broadcast(sample.rows), "id").select(
        "text",
        "label",
        F.xxhash64("text").alias("lot"),
        featurizer.bag_bound(F.col("text")).alias("features"),
    )
    examples = materialize(examples, "labelled-texts")
    num_shards = descent.shards(
        sampled_counts.sum(), examples.agg(F.sum("features")).first()[0] or 0
    )
    shards = examples.repartitionById(
        num_shards, F.pmod("lot", F.lit(num_shards)).cast("int")
    )
    num_buckets = 1 << featurizer.bits
    embedding_dim = descent.dimensions

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags = {}
        for batch in split_batches(batches):
            bags.update(
                zip(
                    zip(batch["lot"].to_pylist(), batch["label"].to_pylist()),
                    featurizer.bags(batch["text"]),
                )
            )
        if sorted_keys := sorted(bags):
            params = descent.run(
                [bags[key] for key in sorted_keys],
                np.array([label for _, label in sorted_keys]),
                num_buckets,
            )
            pages = [
                params[page].tobytes()
                for page in block_slices(len(params), _PARAMETERS_PER_PAGE)
            ]
            yield pa.record_batch({"page": range(len(pages)), "values": pages})

    pages = (
        shards.mapInArrow(train_shard, _PAGE_SCHEMA)
        .groupBy("page")
        .applyInArrow(_average_page, _PAGE_SCHEMA)
        .collect()
    )
    release_materialized(examples)
    mean_params = np.frombuffer(
        b"".join(values for _, values in sorted(pages)), np.float32
    )
    if not pages:
        mean_params = np.zeros(
            (num_buckets + NUM_CLASSES) * embedding_dim + NUM_CLASSES, np.float32
        )
    embeddings, output, bias = np.split(
        mean_params, [num_buckets * embedding_dim, -NUM_CLASSES]
    )
    prior_correction = np.log((class_counts + 1) / (sampled_counts + 1))
    return SubwordModel(
        featurizer,
        embeddings.reshape(-1, embedding_dim),
        output.reshape(embedding_dim, -1),
        bias + prior_correction,
    )


def classify(
    docs: DataFrame, model: SubwordModel, threshold: float, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's id, class 1 probability ``score``, and ``predicted`` (1 if ``score >= threshold``, else 0)."""
    # The output layer is linear, so apply it once to the embedding table instead of to every mean embedding.
    broadcast_logits = share(
        docs, model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    )
    featurizer, bias = model.subwords, model.bias

    def score_batch(texts: pa.Array) -> Arrays:
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for text_indices, buckets in featurizer.features(texts):
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            non_empty = np.flatnonzero(np.diff(offsets))
            sums[non_empty] += np.add.reduceat(
                broadcast_logits.value.take(buckets.astype(np.intp)),
                offsets[non_empty],
                dtype=float,
            )
            counts += np.diff(offsets)
        return {
            "score": softmax(np.outer(sums / np.maximum(counts, 1), [0, 1]) + bias)[
                :, 1
            ]
        }

    scored = select_with_struct_fields(
        docs,
        make_text_udf(score_batch, "score double")(valid_text(text_col)),
        **{id_col: quoted_col(id_col)},
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _average_page(page: pa.Table) -> pa.Table:
    mean = np.mean(
        [
            np.frombuffer(values, np.float32)
            for values in sorted(page["values"].to_pylist())
        ],
        axis=0,
    )
    return pa.table({"page": page["page"][:1], "values": [mean.tobytes()]})


def _bucket_learning_rates(
    bags: Sequence[FeatureBag], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return per-bucket learning rates, higher for buckets that correlate significantly with the label.

    A few predictive words barely affect the mean embedding of a long text. With a uniform learning rate,
    SGD would overfit to the examples' many rare words long before it learned the predictive ones.
    """
    example_weights = np.array(
        [min(len(bag.buckets), _FULL_BAG_SIZE) + 1 for bag in bags], float
    )
    example_weights /= example_weights.sum()
    centred_labels = labels - example_weights @ labels
    mean, second_moment, covariance, squared_cov_terms = np.zeros((4, num_buckets))
    for (buckets, feature_weights), weight, label in zip(
        bags, example_weights, centred_labels
    ):
        weighted_values = weight * np.sqrt(feature_weights, dtype=float)
        np.add.at(mean, buckets, weighted_values)
        np.add.at(second_moment, buckets, weighted_values**2 / weight)
        np.add.at(covariance, buckets, label * weighted_values)
        np.add.at(squared_cov_terms, buckets, (label * weighted_values) ** 2)
    std_error = np.sqrt(
        np.maximum(
            (second_moment - mean**2)
            * (example_weights @ centred_labels**2)
            / len(bags),
            1e-20,
        )
    )
    excess_z_score = np.maximum(np.abs(covariance) / std_error - _NOISE_STDDEVS, 0)
    rates = excess_z_score**2 * (covariance**2 >= _WITNESSES * squared_cov_terms) + 0.01
    median_step = np.median(
        [rates[buckets] @ feature_weights**2 for buckets, feature_weights in bags]
    )
    return (rates / max(median_step, 1e-12)).astype(np.float32)
