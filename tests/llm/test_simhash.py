from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from homesift.llm import jobs
from homesift.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from homesift.llm.trie_join import TrieForest, find_spanning_edges
from homesift.operators.components import least_roots
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, ids


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_links(fingerprints, budget):
    return np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= budget, 1)
    )


def make_clustered_fingerprints():
    """Return boundary values plus fingerprints from random bit-flip walks, half confined to the low 22 bits."""
    rng = Random(0)
    fingerprints = {0, 7, 2**63, 2**64 - 1}
    for walk in range(60):
        value, num_bits = (
            (rng.getrandbits(64), 64) if walk % 2 else (rng.getrandbits(22), 22)
        )
        for _ in range(8):
            fingerprints.add(
                value := value
                ^ sum(
                    1 << bit for bit in rng.sample(range(num_bits), rng.randint(1, 5))
                )
            )
    return np.array(sorted(fingerprints), np.uint64)


@settings(max_examples=200)
@given(st.lists(st.text("aAbÉé \t\n\x0b\x1c ", max_size=20), min_size=1, max_size=5))
def test_fingerprints_match_reference_implementation(texts):
    assert simhash(pa.array(texts))["fingerprint"].view(np.uint64).tolist() == list(
        map(plain_simhash, texts)
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            jobs.read_documents(spark, sample_dir).select("doc_id", "text").collect()
        )
    )
    fingerprints = np.array(list(map(plain_simhash, texts)), np.uint64)
    roots = least_roots(len(texts), brute_force_links(fingerprints, 3))
    expected = [
        (doc_id, f"{value:016x}", doc_ids[root])
        for doc_id, value, root in zip(doc_ids, fingerprints, roots)
    ]
    assert_same_rows(jobs.near_copies(spark, sample_dir).collect(), expected)


def test_trie_traversal_finds_each_edge_exactly_once():
    fingerprints = make_clustered_fingerprints()
    trie = TrieForest(fingerprints, np.array([0]))
    children = trie.child[trie.free > 0]
    edges = np.sort(np.concatenate(list(trie.links(children, children + 1, 3))), axis=1)
    assert sorted(edges.tolist()) == brute_force_links(fingerprints, 3).tolist()


@pytest.mark.parametrize(
    ("budget", "task_leaves"), [(3, 10_000), (3, 200), (4, 10_000), (0, 10_000)]
)
def test_spanning_edges_preserve_components_regardless_of_node_splitting(
    spark, budget, task_leaves
):
    fingerprints = make_clustered_fingerprints()
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)})),
        budget,
        task_leaves,
    )
    endpoints = np.searchsorted(
        fingerprints,
        np.array(edges_df.collect(), np.int64).reshape(-1, 2).view(np.uint64),
    )
    assert (
        least_roots(len(fingerprints), endpoints).tolist()
        == least_roots(
            len(fingerprints), brute_force_links(fingerprints, budget)
        ).tolist()
    )


def test_edge_case_rows(spark, tiny_limits):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (0, f"{VERY_LONG_TEXT} {VERY_LONG_TEXT[:999]}")]
    )
    actual = find_near_duplicates(docs_df).collect()
    assert {row.fingerprint for row in actual if row.doc_id == 6} == {
        f"{plain_simhash(VERY_LONG_TEXT):016x}"
    }
    blank_text_rows = [(n, 1) for n in (1, 2, 3, None)]
    component_7_rows = [(7, 7), (7, 7), (7, 7), (None, 7)]
    expected = [
        *blank_text_rows,
        *component_7_rows,
        (0, 0),
        (6, 0),
        (4, 4),
        (5, 5),
        (None, None),
    ]
    assert_same_rows([(row.doc_id, row.component_id) for row in actual], expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        ids(deduped_df) == [0, 1, 4, 5, 7, 7, None]
        and deduped_df.dtypes == docs_df.dtypes
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
