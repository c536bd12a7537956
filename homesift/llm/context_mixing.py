"""A byte-level language model based on online logistic context mixing.

Text is encoded bit by bit. For each order in ``ORDERS``, a hash of that many preceding bytes and of the
current byte's bit prefix indexes a slot, which counts the 0s and 1s that followed in training. Then:

1. A mixer computes a weighted sum of the slots' logits. A gate selects the weights by the bit's position
   in its byte, the byte's position in its word, and the confidence levels of the two longest contexts.
2. An adaptive probability map (APM) refines the result, conditioned on the bit prefix.
3. A second mixer combines that output with the slots' logits. It is reset for every scored text and
   updated online as the text is encoded, so it adapts to each text without carrying state between texts.

The first two stages are also trained online, in mini-batches. They depend only on a byte's window,
which is the byte plus its longest context. Spark therefore aggregates window counts over the whole
corpus, and work is done once per distinct window instead of once per byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.llm.tasks import Arrays, map_text_batches, share
from homesift.llm.words import LOWER_ASCII, SPACE, WordBatch, block_slices
from homesift.sources.scratch import materialize, release_materialized

ORDERS = (0, 1, 2, 3, 4, 5)
TABLE_BITS = 19
BLOCK_BYTES = 1 << 21
# Sentinel that never occurs in a word. It terminates every text and pads the context before the first word.
END_BYTE = 0x0A

_CONTEXT_BYTES = max(ORDERS)
_COUNT_LIMIT = 2_048
_PRIOR = 0.05
# Logits are quantized to 16-bit integers with this scale.
_LOGIT_SCALE = 1 / 512
_NUM_KNOTS = 25
_NUM_GATES = (_CONTEXT_BYTES + 1) * 8 * 4 * 4
# Inputs to the second mixer: one per order, one of padding to align rows to cache lines, and the APM output.
_NUM_TEXT_INPUTS = len(ORDERS) + 2
_MIXER_LEARNING_RATE = 0.05
_TEXT_LEARNING_RATE = 3e-4
# Out-of-distribution text produces large gradients. Clip updates to this size so the weights do not oscillate.
_TEXT_STEP = 0.02
_WINDOWS_PER_UPDATE = 512
_WINDOWS_PER_LEARNER = 400_000
_BYTES_PER_UPDATE = 128
_SLOTS_PER_PAGE = 1 << 16

# A 16-slot bucket stores the binary tree of one nibble. These tables give each byte's eight tree nodes and bits.
_NIBBLE_TREE_PATHS = np.hstack(
    [
        (16 + nibble[:, None]) >> np.arange(4, 0, -1)
        for nibble in np.divmod(np.arange(256), 16)
    ]
)
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.float32)
_BIT_PREFIXES = (256 + np.arange(256)[:, None]) >> np.arange(8, 0, -1)


class _Prediction(NamedTuple):
    """Forward-pass values for the eight target bits of each window. ``refined`` is the final logit of a 1."""

    inputs: np.ndarray
    gate: np.ndarray
    mixed: np.ndarray
    knot: np.ndarray
    between: np.ndarray
    refined: np.ndarray


class Mixer:
    """A gated mixer and adaptive probability map, stored as two views of one ``parameters`` vector."""

    def __init__(self, parameters: np.ndarray | None = None):
        defaults = np.repeat(
            [1 / len(ORDERS), 0], [len(ORDERS) * _NUM_GATES, 256 * _NUM_KNOTS]
        )
        self.parameters = (defaults if parameters is None else parameters).astype(
            np.float32
        )
        self._travelled = np.full(len(defaults), 1e-3, np.float32)

    def forecast(self, packed_logits: np.ndarray, windows: np.ndarray) -> _Prediction:
        weights, corrections = np.split(self.parameters, [len(ORDERS) * _NUM_GATES])
        inputs = (packed_logits & ~3) * np.float32(_LOGIT_SCALE)
        bit_position = _position_in_word(windows)[:, None] * 8 + np.arange(8)
        gate = bit_position * 16 + (
            (packed_logits[-1] & 3) * 4 + (packed_logits[-2] & 3)
        )
        mixed = np.einsum(
            "oij,oij->ij", weights.reshape(len(ORDERS), -1).take(gate, axis=1), inputs
        )
        knot_position = np.clip(mixed + _NUM_KNOTS // 2, 0, _NUM_KNOTS - 1.001)
        knot = _BIT_PREFIXES.take(
            _target_bytes(windows), axis=0
        ) * _NUM_KNOTS + knot_position.astype(np.int32)
        fraction = knot_position - np.floor(knot_position)
        refined = (
            mixed
            + corrections.take(knot) * (1 - fraction)
            + corrections[1:].take(knot) * fraction
        )
        return _Prediction(inputs, gate, mixed, knot, fraction, refined)

    def learn(
        self, packed_logits: np.ndarray, windows: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Take one AdaGrad step to reduce the log loss on a mini-batch of windows."""
        pred = self.forecast(packed_logits, windows)
        bits = _BYTE_BITS[_target_bytes(windows)]
        mixer_error, apm_error = (
            (bits - _sigmoid(logits)) * sample_weights[:, None]
            for logits in (pred.mixed, pred.refined)
        )
        weight_grads = [
            np.bincount(pred.gate.ravel(), (mixer_error * logits).ravel(), _NUM_GATES)
            for logits in pred.inputs
        ]
        knots = np.ravel([pred.knot, pred.knot + 1])
        knot_grads = np.ravel(
            [apm_error * (1 - pred.between), apm_error * pred.between]
        )
        gradient = np.concatenate(
            [*weight_grads, np.bincount(knots, knot_grads, 256 * _NUM_KNOTS)]
        )
        self._travelled += gradient**2
        self.parameters += _MIXER_LEARNING_RATE * gradient / np.sqrt(self._travelled)


@dataclass(frozen=True)
class ContextModel:
    """Per-slot logits, as packed by ``_pack_logits``, and the mixer trained on them."""

    opinions: np.ndarray
    mixer: Mixer

    def code_lengths(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its size in bytes, counting a space after every word and ``END_BYTE``."""
        stream, starts, sizes = _build_byte_stream(words)
        weights = np.tile(
            np.eye(_NUM_TEXT_INPUTS, dtype=np.float32)[-1], (len(sizes), 1)
        )
        bits = np.zeros(len(sizes))
        for block in block_slices(sizes.max(), BLOCK_BYTES):
            lengths = np.clip(sizes - block.start, 0, BLOCK_BYTES)
            window_ids, windows = pd.factorize(
                _extract_windows(stream, starts + block.start, lengths),
                size_hint=1 << 18,
            )
            bits += _adaptive_code_lengths(
                self._evidence(windows), window_ids, lengths, weights
            )
        return bits, sizes

    def _evidence(self, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each target bit's observed value under every order and the APM.
        An extra row of zeros is appended for padding."""
        # Arrow's memory pool aligns the rows and reuses the same pages across batches.
        buffer = pa.allocate_buffer(
            (len(windows) + 1) * 8 * _NUM_TEXT_INPUTS * np.int16().nbytes
        )
        features = np.frombuffer(buffer, np.int16).reshape(-1, 8, _NUM_TEXT_INPUTS)
        features[-1] = 0
        for block in block_slices(len(windows), 2_048):
            pred = self.mixer.forecast(
                self.opinions.take(_slot_indices(windows[block], len(self.opinions))),
                windows[block],
            )
            signed_scale = (
                2 * _BYTE_BITS.take(_target_bytes(windows[block]), axis=0) - 1
            ) / _LOGIT_SCALE
            features[block] = 0
            features[block, :, -1] = np.clip(pred.refined, -20, 20) * signed_scale
            for column, logits in enumerate(pred.inputs):
                features[block, :, column] = logits * signed_scale
        return features


def fit_context_model(texts: DataFrame, table_bits: int = TABLE_BITS) -> ContextModel:
    """Fit a model on every byte of the ``text`` column. The model size is 2**(``table_bits`` + 5) bytes."""
    partial_counts = map_text_batches(
        texts, _count_windows, "window long, n long", 2 * BLOCK_BYTES
    )
    window_counts = materialize(
        partial_counts.groupBy("window").agg(F.sum("n").alias("n")), "byte-windows"
    )
    bit_counts = _count_slot_bits(window_counts, 16 << table_bits)
    mixer = _train_mixer(window_counts, bit_counts)
    release_materialized(window_counts)
    packed_logits = [
        _pack_logits(*bit_counts[block].T)
        for block in block_slices(len(bit_counts), _SLOTS_PER_PAGE)
    ]
    return ContextModel(np.concatenate(packed_logits), mixer)


def _count_windows(batch: pa.RecordBatch) -> Arrays:
    stream, starts, sizes = _build_byte_stream(WordBatch(batch["text"], LOWER_ASCII))
    block_counts = []
    for block in block_slices(sizes.max(), 2 * BLOCK_BYTES):
        lengths = np.clip(sizes - block.start, 0, 2 * BLOCK_BYTES)
        block_counts.append(
            np.unique(
                _extract_windows(stream, starts + block.start, lengths),
                return_counts=True,
            )
        )
    return dict(zip(("window", "n"), map(np.concatenate, zip(*block_counts))))


def _count_slot_bits(window_counts: DataFrame, slots: int) -> np.ndarray:
    """Count the zeros and ones observed in each slot, rescaled to sum to at most ``_COUNT_LIMIT``."""
    page_size = min(slots, _SLOTS_PER_PAGE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * slots, np.int64)
        for batch in batches:
            values = batch["window"].to_numpy()
            counts = np.repeat(batch["n"].to_numpy(), 8)
            for indices in 2 * _slot_indices(values, slots) + _BYTE_BITS[
                _target_bytes(values)
            ].astype(np.int8):
                np.add.at(sums, indices.ravel(), counts)
        for page, values in enumerate(sums.reshape(-1, 2 * page_size)):
            indices = np.flatnonzero(values).astype(np.int32)
            yield pa.record_batch(
                {"page": [page], "cells": [indices], "n": [values[indices]]}
            )

    def merge_page_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((page_size, 2))
        for batch in batches:
            np.add.at(
                sums.ravel(),
                batch["cells"].flatten().to_numpy(),
                batch["n"].flatten().to_numpy().astype(float),
            )
        sums *= _COUNT_LIMIT / np.maximum(sums.sum(axis=1, keepdims=True), _COUNT_LIMIT)
        yield pa.record_batch(
            {"page": batch["page"][:1], "tallies": [sums.astype(np.float16).tobytes()]}
        )

    pages = window_counts.mapInArrow(
        count_partition, "page long, cells array<int>, n array<long>"
    ).groupBy("page")
    bit_counts = np.zeros((slots // page_size, page_size * 2), np.float16)
    for page, page_bytes in pages.applyInArrow(
        merge_page_counts, "page long, tallies binary"
    ).collect():
        bit_counts[page] = np.frombuffer(page_bytes, np.float16)
    return bit_counts.reshape(slots, 2)


def _train_mixer(window_counts: DataFrame, tallies: np.ndarray) -> Mixer:
    """Train one mixer online per partition of the shuffled windows, then average their parameters."""
    num_distinct, total_count = window_counts.agg(F.count("*"), F.sum("n")).first()
    if not num_distinct:
        return Mixer()
    broadcast_counts = share(window_counts, tallies)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, num_rows = Mixer(), 0
        for batch in batches:
            num_rows += len(batch)
            for block in block_slices(len(batch), _WINDOWS_PER_UPDATE):
                windows = batch["window"].to_numpy()[block]
                counts = broadcast_counts.value.take(
                    _slot_indices(windows, len(broadcast_counts.value)), axis=0
                )
                bits = _BYTE_BITS[_target_bytes(windows)]
                # Use leave-one-out counts, or target leakage would make the longest context look like a perfect predictor.
                zeros = np.maximum(counts[..., 0] + bits - 1, 0)
                ones = np.maximum(counts[..., 1] - bits, 0)
                mixer.learn(
                    _pack_logits(zeros, ones),
                    windows,
                    batch["importance"].to_numpy()[block],
                )
        num_params = len(mixer.parameters)
        yield pa.record_batch(
            {
                "cell": np.arange(num_params),
                "value": mixer.parameters,
                "rows": np.full(num_params, num_rows),
            }
        )

    # Split each frequent window's weight across several rows so that no single row dominates an update.
    mean_count = total_count / num_distinct
    num_partitions = math.ceil(num_distinct / _WINDOWS_PER_LEARNER)
    training_rows = (
        window_counts.selectExpr(
            "*",
            f"ceil(n / {mean_count}D) AS parts",
            f"explode(sequence(1, ceil(n / {mean_count}D))) AS part",
        )
        .selectExpr(
            "window",
            f"float(n / parts / {mean_count}D) AS importance",
            "xxhash64(window, part) AS lot",
        )
        .repartitionById(num_partitions, F.expr(f"int(pmod(lot, {num_partitions}))"))
        .sortWithinPartitions("lot")
    )
    partition_params = training_rows.mapInArrow(
        train_partition, "cell long, value float, rows long"
    )
    mean_params = (
        partition_params.groupBy("cell")
        .agg(F.expr("sum(double(value) * rows) / sum(rows) AS value"))
        .toArrow()
    )
    broadcast_counts.destroy()
    return Mixer(mean_params.sort_by("cell")["value"].to_numpy())


def _adaptive_code_lengths(
    features: np.ndarray,
    window_ids: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return each text's code length in bits, where ``window_ids`` maps its bytes to rows of ``features``.
    Texts are processed in lockstep, updating their weights after each chunk. Modifies ``weights`` in place.
    """
    num_chunks = -(-lengths // _BYTES_PER_UPDATE)
    padding = -lengths % _BYTES_PER_UPDATE
    window_ids = np.insert(
        window_ids, np.repeat(np.cumsum(lengths), padding), len(features) - 1
    ).reshape(-1, _BYTES_PER_UPDATE)
    longest_first = np.argsort(-num_chunks, kind="stable")
    sorted_weights = weights[longest_first, :, None]
    chunk_offsets = (np.cumsum(num_chunks) - num_chunks)[longest_first]
    nats = np.zeros(len(lengths))
    for step, num_active in enumerate(
        np.searchsorted(
            -num_chunks[longest_first], -np.arange(num_chunks.max())
        ).tolist()
    ):
        for block in block_slices(num_active, 32):
            inputs = features.take(
                window_ids[chunk_offsets[block] + step], axis=0
            ).astype(np.float32)
            inputs = inputs.reshape(len(inputs), -1, _NUM_TEXT_INPUTS)
            error_odds = np.exp(
                np.clip(inputs @ (sorted_weights[block] * -_LOGIT_SCALE), -30, 30)
            )
            nats[block] += np.log(1 + error_odds).sum(axis=(1, 2))
            gradient = (
                inputs.transpose(0, 2, 1)
                @ (error_odds / (1 + error_odds))
                * _LOGIT_SCALE
            )
            sorted_weights[block] += np.clip(
                _TEXT_LEARNING_RATE * gradient, -_TEXT_STEP, _TEXT_STEP
            )
    weights[longest_first] = sorted_weights[:, :, 0]
    # Padding has zero logits, so it contributes exactly eight bits per byte, which are subtracted here.
    return nats[np.argsort(longest_first)] / np.log(np.float32(2)) - 8 * padding


def _build_byte_stream(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts delimited by runs of eight ``END_BYTE``, their start offsets, and their sizes including one terminator."""
    stream = np.insert(words.data, np.repeat(words.text_starts, 8), END_BYTE)
    return (
        stream,
        words.text_starts[:-1] + 8 * np.arange(1, len(words.counts) + 1),
        np.diff(words.text_starts) + 1,
    )


def _extract_windows(
    stream: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each byte in the given ranges into an integer, with the target byte above its context bytes."""
    sliding_view = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
    windows = np.concatenate(
        [sliding_view[start - 7 :][:length] for start, length in zip(starts, lengths)]
    )
    windows >>= 8 * (7 - _CONTEXT_BYTES)
    return windows.view(np.int64)


def _target_bytes(windows: np.ndarray) -> np.ndarray:
    return windows >> 8 * _CONTEXT_BYTES


def _position_in_word(windows: np.ndarray) -> np.ndarray:
    """Return the number of context bytes in each window that belong to the current word."""
    position = np.zeros(len(windows), np.int64)
    for byte_index in range(_CONTEXT_BYTES):
        position = (position + 1) * (((windows >> 8 * byte_index) & 255) > SPACE)
    return position


def _slot_indices(windows: np.ndarray, slots: int) -> np.ndarray:
    """Return the hash table slot for each order, window and target bit.

    Most contexts use only a few slots of their bucket. Each context permutes its tree nodes by its own
    hash, so contexts that share a bucket rarely collide on a slot.
    """
    orders = np.array(ORDERS)[:, None]
    targets = _target_bytes(windows)
    context_bytes = (windows & (256**_CONTEXT_BYTES - 1)) >> 8 * (
        _CONTEXT_BYTES - orders
    )
    # Key layout: the context, three bits for its order, and five bits for the high nibble once it is known.
    contexts = (context_bytes << 8) | (orders << 5)
    keys = np.stack([contexts, contexts | (16 + (targets >> 4))], axis=-1).view(
        np.uint64
    )
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys >>= 65 - slots.bit_length()
    return np.repeat(keys.view(np.int64), 4, axis=2) ^ _NIBBLE_TREE_PATHS.take(
        targets, axis=0
    )


def _pack_logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Quantize the logit of a 1 to ``_LOGIT_SCALE`` units, with a count-based confidence level in the two lowest bits."""
    zeros, ones = zeros.astype(np.float32), ones.astype(np.float32)
    logits = np.rint(
        np.log((ones + _PRIOR) / (zeros + _PRIOR)) / (4 * _LOGIT_SCALE)
    ).astype(np.int16)
    return sum((zeros + ones > threshold for threshold in (0.5, 4.5, 24.5)), logits * 4)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
