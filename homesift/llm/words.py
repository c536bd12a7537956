"""Vectorised tokenisation of a batch of texts, stored as one contiguous byte buffer for NumPy."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

_HASH_BASE = 0x100000001B3
_WORDS_PER_BLOCK = 1 << 14


def alphabet(
    separators: bytes, lower: bool = False, replacements: dict[str, str] | None = None
) -> bytes:
    """Build a translation table that maps ``separators`` to spaces and optionally lowercases or replaces ASCII."""
    table = bytearray(bytes(range(256)).lower() if lower else range(256))
    for separator in separators:
        table[separator] = SPACE
    for old, new in (replacements or {}).items():
        table[ord(old)] = ord(new)
    return bytes(table)


def ascii_except(excluded_chars: str) -> bytes:
    return bytes(code for code in range(128) if chr(code) not in excluded_chars)


AS_WRITTEN = alphabet(WHITE_SPACE)
LOWER_ASCII = alphabet(WHITE_SPACE, lower=True)
LETTERS = alphabet(ascii_except(string.ascii_letters))
LETTERS_AND_DIGITS = alphabet(ascii_except(string.ascii_letters + string.digits))


class WordBatch:
    """A batch of texts tokenised with an ``alphabet`` translation table, each word followed by one space.

    Word ``w`` is ``data[starts[w]:starts[w + 1] - 1]``, and text ``t`` has the words from ``first[t]``
    up to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw, offsets = to_space_terminated_bytes(texts)
        translated = np.frombuffer(raw.translate(translation_table), np.uint8)
        is_space = translated == SPACE
        is_extra_space = is_space.copy()
        is_extra_space[1:] &= is_space[:-1]
        self.data = translated[~is_extra_space]
        self.starts = np.append(0, np.flatnonzero(self.data == SPACE) + 1)
        self._raw = np.frombuffer(raw, np.uint8)
        self._offsets = offsets
        self._dropped = np.flatnonzero(is_extra_space)
        self.first = self._words_from(offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def text_starts(self) -> np.ndarray:
        """The start offset of each text in ``data``, followed by the end offset of the last text."""
        return self.starts[self.first]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def tokens(self) -> pa.Array:
        """Return the words as a binary array, including their trailing spaces."""
        return split_at_offsets(self.data, self.starts)

    def phrases(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the words in each index range ``[start, end)``, joined by spaces."""
        if not len(start):
            return []
        byte_starts = self.starts[start]
        byte_ends = self.starts[end] - 1
        base_offset = byte_starts.min()
        data = self.data[base_offset : byte_ends.max()].tobytes()
        return [
            data[a:b]
            for a, b in zip(
                (byte_starts - base_offset).tolist(), (byte_ends - base_offset).tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        result = np.empty(len(self), np.uint64)
        for block in block_slices(len(self), _WORDS_PER_BLOCK):
            bounds = self.starts[block.start : block.stop + 1]
            result[block] = RollingHash(self.data[bounds[0] : bounds[-1]]).of(
                bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
            )
        return splitmix64(result)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return ``data`` and ``text_starts`` in code points instead of bytes."""
        decoded = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        return decoded, _to_code_point_offsets(self.data, self.text_starts)

    def line_starts(self) -> np.ndarray:
        """Return the indices of the words that start a line or a text, followed by the total word count."""
        return np.union1d(
            self.first, self._words_from(np.flatnonzero(self._raw == ord("\n")) + 1)
        )

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets in the original batch."""
        dropped_offsets = self._dropped - np.arange(len(self._dropped))
        return _to_code_point_offsets(
            self._raw,
            byte_offsets + np.searchsorted(dropped_offsets, byte_offsets, "right"),
        )

    def code_points_before_texts(self) -> np.ndarray:
        return _to_code_point_offsets(self._raw, self._offsets)

    def _words_from(self, raw_offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self.starts, raw_offsets - np.searchsorted(self._dropped, raw_offsets)
        )


class RollingHash:
    """Karp-Rabin hashes, modulo 2**64, of arbitrary slices of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hashes of ``values[start:end]``. Equal slices have equal hashes, even across sequences."""
        inverse_power = np.uint64(pow(_HASH_BASE, -len(self._powers), 1 << 64))
        return (
            (self._sums[end] - self._sums[start])
            * self._powers[::-1][start]
            * inverse_power
        )


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII punctuation mark or symbol with a space."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def to_space_terminated_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by a space, and their boundary offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    _, offsets, data = terminated.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def block_slices(length: int, block_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + block_size, length))
        for start in range(0, length, block_size)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _to_code_point_offsets(utf8: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_offsets = np.flatnonzero((utf8 >> 6) == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
