import bisect
import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homesift import DataError
from homesift.llm import jobs
from homesift.llm.packing import pack_best_fit, pack_documents
from homesift.llm.tokens import Encoder
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

_EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "́",
        " ",
        "\x1c",
        "'s",
        "Σ",
        "İ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "a.",
    ]
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder.in_folder(jobs.TOKENIZER_FILE, by_word=True)


def check_and_count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def expected_pieces(rows, encode):
    for doc_id, text in rows:
        tokens = np.array([*encode(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(tokens), 2_048)):
            piece = tokens[start : start + 2_048]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes())


def test_sample_packing_is_lossless_and_close_to_sequential_best_fit(
    spark, sample_dir, encode
):
    placements = jobs.packed_sequences(spark, sample_dir).collect()
    rows = jobs.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert_same_rows([row[:5] for row in placements], expected_pieces(rows, encode))
    assert check_and_count_sequences(placements, 2_048) <= 1.005 * sequential_best_fit(
        [row.length for row in placements], 2_048
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(_EDGE_CASE_FRAGMENTS | st.text(max_size=4), max_size=8).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_does_not_change_token_ids(encoder, encode, texts):
    tokens, offsets = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, offsets[1:-1])
    ] == list(map(encode, texts))


def test_pieces_use_best_fit_and_fall_back_to_next_best_on_conflict(spark):
    pieces_df = spark.createDataFrame(
        [(length,) for length in (90, 70, 65, 55, 30, 29, 9)], "length int"
    )
    lengths_by_sequence = defaultdict(list)
    for row in pack_best_fit(pieces_df, 100).orderBy("offset").collect():
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert sorted(lengths_by_sequence.values()) == [[55], [65, 29], [70, 30], [90, 9]]


def test_packing_many_small_pieces_is_independent_of_task_count(spark):
    rng = Random(0)
    lengths = [1] * 500 + [
        min(200, 1 + int(rng.lognormvariate(3.5, 1))) for _ in range(1_000)
    ]
    pieces_df = spark.createDataFrame(enumerate(lengths), "key long, length long")
    single_task = pack_best_fit(pieces_df, 200).collect()
    multi_task = pack_best_fit(pieces_df.repartition(5), 200, task_rows=200).collect()
    assert sorted(single_task) == sorted(multi_task) and sorted(
        row.key for row in multi_task
    ) == list(range(len(lengths)))
    assert check_and_count_sequences(multi_task, 200) <= 1.01 * sequential_best_fit(
        lengths, 200
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark, encode):
    rows = [(n, generate_text(n, 3 * n)) for n in range(12)]
    pieces_by_doc = defaultdict(dict)
    for sequence in pack_documents(
        documents(spark, rows), Encoder.in_folder(jobs.TOKENIZER_FILE), 32, end_id=7
    ).collect():
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(tokens) == sequence.length <= 32
        for doc_id, piece_index, offset, length in sequence.pieces:
            pieces_by_doc[doc_id][piece_index] = tokens[offset : offset + length]
    reconstructed = {
        doc_id: [token for _, piece in sorted(pieces.items()) for token in piece]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {doc_id: [*encode(text), 7] for doc_id, text in rows}


def test_edge_case_rows_and_texts_at_sequence_length_limit(spark, encode):
    rows = [*EDGE_CASE_ROWS, (20, "a " * 2_047), (21, "a " * 2_048)]
    placements = jobs.build_sequence_layout(documents(spark, rows)).collect()
    assert_same_rows([row[:5] for row in placements], expected_pieces(rows, encode))
    assert check_and_count_sequences(placements, 2_048) == sequential_best_fit(
        [row.length for row in placements], 2_048
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(DataError, match="from 1 to 10"):
        pack_best_fit(spark.createDataFrame([(3,), (length,)], "length int"), 10)


def test_empty_input(spark):
    assert jobs.build_sequence_layout(documents(spark, [])).isEmpty()
