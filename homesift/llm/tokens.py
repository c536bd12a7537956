"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homesift.llm.columns import select_with_struct_fields, quoted_col
from homesift.llm.tasks import Arrays, to_list_array, make_text_udf, share, valid_text
from homesift.llm.words import (
    AS_WRITTEN,
    SPACE,
    WordBatch,
    block_slices,
    split_at_offsets,
    concat_ranges,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2_048


class Encoder:
    """A serializable wrapper around a ``tokenizers`` tokenizer that can be broadcast to executors.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and tokenizes independently across whitespace
    and between a letter and a following full stop or comma. Each worker then caches token ids per word,
    which is several times faster and produces identical ids.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._by_word = by_word
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def in_folder(
        cls, filename: str, folder: str | None = None, by_word: bool = False
    ) -> Encoder:
        """Load a tokenizer file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                f"name the folder that holds {filename}, or set TOKENIZER_DIR"
            )
        return cls(Path(folder, filename), by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and the text boundary offsets."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids_per_text = [
                np.array(encoding.ids, _TOKEN_ID_DTYPE) for encoding in encodings
            ]
            return np.concatenate(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])
        words, first_word_indices = _split_trailing_punctuation(
            WordBatch(texts, AS_WRITTEN)
        )
        dict_encoded = words.dictionary_encode()
        distinct_word_ids = self._ids_of(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(distinct_word_ids, pa.binary()).take(dict_encoded.indices)
        token_offsets = np.append(
            0, np.cumsum(pc.binary_length(ids).to_numpy() // _TOKEN_ID_DTYPE.itemsize)
        )
        return (
            np.frombuffer(ids.buffers()[2], _TOKEN_ID_DTYPE, token_offsets[-1]),
            token_offsets[first_word_indices],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        ids_per_word = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for block in block_slices(len(cache_misses), _WORDS_PER_CALL):
            decoded_words = [
                word.rstrip().decode() for word in words[cache_misses[block]]
            ]
            encoding = self._tokenizer.encode(
                decoded_words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
            byte_offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(decoded_words) + 1))
                * _TOKEN_ID_DTYPE.itemsize
            ).tolist()
            for i, start, end in zip(
                cache_misses[block], byte_offsets, byte_offsets[1:]
            ):
                ids_per_word[i] = ids[start:end]
        free_slots = _WORD_CACHE_SIZE - len(self._remembered)
        self._remembered.update(
            (words[i], ids_per_word[i])
            for i in cache_misses[:free_slots]
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return ids_per_word


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    max_tokens: int,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces of at most ``max_tokens``.

    Each output row has the document id, the ``piece`` index, its ``start`` and ``length`` within the document's
    tokens, and the token ``ids`` packed as little-endian uint32. A null or empty text yields one piece
    containing only ``eos_id``. All rows are processed, including those with null or duplicate ids.
    """

    def tokenize_batch(texts: pa.Array) -> Arrays:
        ids, text_offsets = broadcast_encoder.value.encode(texts)
        ids = np.insert(ids, text_offsets[1:], eos_id)
        text_offsets = text_offsets + np.arange(len(text_offsets))
        piece_counts = -(-np.diff(text_offsets) // max_tokens)
        text_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            text_offsets[text_indices] + piece_indices * max_tokens, len(ids)
        )
        fields = [
            piece_indices,
            piece_indices * max_tokens,
            np.diff(piece_offsets),
            split_at_offsets(ids, piece_offsets * _TOKEN_ID_DTYPE.itemsize),
        ]
        pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"])
        return {"pieces": to_list_array(pieces, text_indices, len(texts))}

    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    broadcast_encoder = share(docs, encoder)
    encoded = select_with_struct_fields(
        docs,
        make_text_udf(tokenize_batch, _PIECES_SCHEMA, _BATCH_BYTES)(
            valid_text(text_col)
        ),
        id=quoted_col(id_col),
    )
    return encoded.select(F.col("id").alias(id_col), F.inline("pieces"))


def _split_trailing_punctuation(words: WordBatch) -> tuple[pa.Array, np.ndarray]:
    """Split off a trailing full stop or comma after a letter. Return the words and each text's first word index."""
    data = words.data.copy()
    last_byte_offsets = words.starts[1:] - 2
    punct_offsets = last_byte_offsets[
        np.isin(data[last_byte_offsets], list(b".,"))
        & np.isin(data[last_byte_offsets - 1], list(string.ascii_letters.encode()))
    ]
    data[punct_offsets], data[punct_offsets + 1] = SPACE, data[punct_offsets]
    starts = np.sort(np.append(words.starts, punct_offsets + 1))
    return split_at_offsets(data, starts), np.searchsorted(starts, words.text_starts)
