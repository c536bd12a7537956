import math
import zlib
from importlib import resources

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from homesift.llm import context_mixing, jobs
from homesift.llm.lm_scoring import fit_scorer, score_texts
from homesift.llm.words import LOWER_ASCII, WordBatch
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

UNIGRAM_SQL = (
    resources.files("homesift.llm") / "sql" / "unigram_scores.sql"
).read_text("utf-8")


def unigram_scores(docs_table, held_out):
    with duckdb.connect() as connection:
        connection.register("documents", docs_table)
        connection.register(
            "folds", pa.table({"doc_id": docs_table["doc_id"], "held_out": held_out})
        )
        return connection.sql(UNIGRAM_SQL).fetchall()


def code_lengths(scorer, *texts):
    return scorer.context_model.code_lengths(WordBatch(pa.array(texts), LOWER_ASCII))[0]


@pytest.fixture(scope="module")
def scorer(spark):
    return fit_scorer(
        documents(spark, [(n, generate_text(n, 300)) for n in range(100)]),
        table_bits=16,
    )


def test_sample_unigram_scores_match_sql_and_compression_beats_zlib(spark, sample_dir):
    scored = jobs.document_likelihoods(spark, sample_dir).collect()
    docs_table = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs_table["doc_id"].to_pylist()
    ]
    assert_same_rows([row[:6] for row in scored], unigram_scores(docs_table, held_out))
    held_out_bytes = (
        " ".join(docs_table.filter(held_out)["text"].to_pylist()).lower().encode()
    )
    total_bits = sum(row.score for row in scored if row.held_out) / -math.log10(2)
    assert total_bits < 0.85 * 8 * len(zlib.compress(held_out_bytes, 9))


def test_unigram_scores_match_sql_when_vocabulary_exceeds_broadcast_limit(
    spark, tiny_limits
):
    rows = [
        (n, f"{generate_text(n, 40)} É Ab aB {'x' * 50} {'rare ' * n}")
        for n in range(30)
    ]
    docs_df = documents(spark, rows)
    scored = score_texts(
        docs_df, fit_scorer(docs_df.filter("doc_id < 20"), table_bits=12)
    ).collect()
    docs_table = pa.table({"doc_id": range(30), "text": [text for _, text in rows]})
    expected = unigram_scores(docs_table, [doc_id >= 20 for doc_id in range(30)])
    assert_same_rows(
        [row[:5] for row in scored], [(row[0], *row[2:]) for row in expected]
    )


def test_next_byte_probabilities_sum_to_one(scorer):
    windows = np.array(
        [int.from_bytes(b" tako" + bytes([byte]), "little") for byte in range(256)]
    )
    logits = (
        scorer.context_model._evidence(windows)[:-1, :, -1]
        * context_mixing._LOGIT_SCALE
    )
    assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum() == pytest.approx(1)


def test_slot_bit_counts_match_brute_force(spark):
    text = f"{generate_text(3, 200)} é😀".encode()
    num_slots = 1 << 17
    windows = [int.from_bytes(text[i : i + 6], "little") for i in range(len(text) - 5)]
    expected = np.zeros((num_slots, 2))
    for window, window_slots in zip(
        windows,
        context_mixing._slot_indices(np.array(windows), num_slots).swapaxes(0, 1),
    ):
        for (_, bit_index), slot in np.ndenumerate(window_slots):
            expected[slot, window >> 47 - bit_index & 1] += 1
    windows_df = spark.createDataFrame(
        [(window, 1) for window in windows], "window long, n long"
    ).repartition(3)
    assert np.array_equal(
        context_mixing._count_slot_bits(windows_df, num_slots), expected
    )


def test_slot_collisions_are_rare_within_a_bucket():
    contexts = np.random.default_rng(0).integers(0, 1 << 40, 4_096)
    root_slots = context_mixing._slot_indices(contexts, 16 * 4_096)[-1, :, 0]
    assert len(set(root_slots // 16)) < 0.7 * len(contexts) and len(
        set(root_slots)
    ) > 0.95 * len(contexts)


def test_in_domain_text_compresses_better_and_model_adapts_to_foreign_text(scorer):
    in_domain_text = generate_text(500, 200)
    foreign_text = generate_text(500, 200, "xb")
    in_domain_bits, foreign_bits, repeated_bits = code_lengths(
        scorer, in_domain_text, foreign_text, f"{foreign_text} {foreign_text}"
    )
    assert (
        in_domain_bits / len(in_domain_text) < 2.2
        and foreign_bits / len(foreign_text.encode()) > 4
        and repeated_bits - foreign_bits < 0.99 * foreign_bits
    )


def test_score_is_independent_of_batch_contents_and_block_size(scorer, monkeypatch):
    text = generate_text(501, 2_000)
    (baseline_bits,) = code_lengths(scorer, text)
    assert code_lengths(scorer, "ta", text.upper().replace(" ", " \n"), "")[
        1
    ] == pytest.approx(baseline_bits, rel=1e-6)
    monkeypatch.setattr(context_mixing, "BLOCK_BYTES", 1_024)
    assert code_lengths(scorer, text)[0] == pytest.approx(baseline_bits, rel=1e-6)


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored = score_texts(docs_df, fit_scorer(docs_df, table_bits=14)).collect()
    assert sorted(row.n_tokens for row in scored) == [
        1,
        1,
        1,
        1,
        3,
        4,
        61,
        61,
        61,
        61,
        61,
        400_001,
    ]
    assert all(
        row.n_known == row.n_tokens and row.score < 0 and 0 < row.bits_per_byte < 99
        for row in scored
    )
    assert len({round(row.score, 4) for row in scored if row.n_tokens == 1}) == 1


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    scorer = fit_scorer(empty_df, table_bits=12)
    assert score_texts(empty_df, scorer).isEmpty()
    row = score_texts(documents(spark, [(1, "ta ko")]), scorer).first()
    assert row[:5] == (1, 3, 0, 0, 0) and row.bits_per_byte == pytest.approx(
        8, abs=1e-3
    )
