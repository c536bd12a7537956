import re
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from homesift.llm import decontamination, jobs
from homesift.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from homesift.sources.dataset import Dataset
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    ids,
    generate_text,
)

_TOKENS = st.lists(st.integers(1, 3), max_size=30)


def tokens(text):
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_tiles(item, document, min_match):
    item_tokens = list(item)
    doc_tokens = list(document)
    tiles = []

    def match_length(i, j):
        pairs = [*zip(item_tokens[i:], doc_tokens[j:]), (None, None)]
        return next(n for n, (x, y) in enumerate(pairs) if x is None or x != y)

    while item_tokens and doc_tokens:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(item_tokens))
            for j in range(len(doc_tokens))
        )
        if -neg_length < min_match:
            break
        item_tokens[i : i - neg_length] = doc_tokens[j : j - neg_length] = [
            None
        ] * -neg_length
        tiles.append((i, j, -neg_length))
    return tiles


@settings(max_examples=300)
@given(_TOKENS, _TOKENS, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, document, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.int64), np.array(document, np.int64), min_match
    )
    assert tiles == brute_force_tiles(item, document, min_match)


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    dataset = Dataset(spark, sample_dir)
    items = [" ".join(tokens(row.text)) for row in dataset.read("benchmark").collect()]
    texts = {
        row.doc_id: " ".join(tokens(row.text))
        for row in dataset.read("documents").collect()
    }
    expected_ids = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    assert (
        expected_ids
        and ids(jobs.benchmark_leaks(spark, sample_dir).filter("contaminated"))
        == expected_ids
    )


def test_seed_join_and_tiling_find_all_contaminated_pairs(spark, tiny_limits):
    rng = Random(1)
    docs, items = (
        [rng.choices("abcde", k=rng.randint(2, max_length)) for _ in range(25)]
        for max_length in (40, 14)
    )
    expected = []
    for doc_id, doc in enumerate(docs):
        tilings = [brute_force_tiles(item, doc, 3) for item in items]
        coverages = [
            sum(length for *_, length in tiles) / len(item)
            for tiles, item in zip(tilings, items)
        ]
        if num_leaked := sum(coverage >= 0.6 for coverage in coverages):
            best_item_id = coverages.index(max(coverages))
            expected.append(
                (
                    doc_id,
                    True,
                    num_leaked,
                    best_item_id,
                    coverages[best_item_id],
                    sorted(tilings[best_item_id]),
                )
            )
    input_dfs = (
        documents(spark, enumerate(map(" ".join, texts)), id_col)
        for texts, id_col in ((docs, "doc_id"), (items, "item_id"))
    )
    assert 5 < len(expected) < 25
    assert_same_rows(
        find_contamination(*input_dfs, TilingConfig(3, 0.6))
        .filter("contaminated")
        .collect(),
        expected,
    )


def test_flags_reordered_item_but_not_short_quotation(spark):
    item = [f"wörd{n}" for n in range(20)]
    reordered = [*item[14:], "filler", *item[7:14], "—", *item[:7]]
    rows = [
        (1, " ".join(reordered).upper()),
        (2, " ".join(item[:10])),
        (3, " ".join(item[:9] * 3)),
        (4, " ".join(item[::-1])),
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, [(8, ", ".join(item))], "item_id")
    )
    clean_values = (False, 0, None, 0.0, None)
    contaminated_rows = [
        (1, True, 1, 8, 1.0, [(0, 14, 7), (7, 7, 7), (14, 0, 6)]),
        (2, True, 1, 8, 0.5, [(0, 0, 10)]),
    ]
    assert_same_rows(
        result_df.collect(),
        [*contaminated_rows, (3, *clean_values), (4, *clean_values)],
    )


def test_boilerplate_phrase_does_not_explode_candidate_pairs(spark, monkeypatch):
    phrase = "which of the following is true"
    pair_counts = []
    original_candidates = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: pair_counts.append(original_candidates(*args).count())
        or original_candidates(*args),
    )
    items = [(n, f"{phrase} {generate_text(n, 12)}") for n in range(50)]
    rows = [(n, f"{generate_text(100 + n, 30)} {phrase}") for n in range(50)] + [
        (50, items[3][1])
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    assert ids(result_df.filter("contaminated")) == [50] and pair_counts == [1]


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    items = [
        (1, None),
        (2, ""),
        (3, "1234"),
        (4, VERY_LONG_TEXT[-200:]),
        (None, generate_text(7, 60)),
        (None, generate_text(7, 60)),
    ]
    result_df = find_contamination(docs_df, documents(spark, items, "item_id"))
    assert ids(result_df) == ids(docs_df) and ids(result_df.filter("n_items = 1")) == [
        6,
        7,
        7,
        None,
    ]
    clean_df = drop_contaminated(docs_df, documents(spark, items, "item_id"))
    assert (
        ids(clean_df) == [1, 2, 3, 4, 5, 7, None, None]
        and clean_df.dtypes == docs_df.dtypes
    )


def test_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_contamination(
        documents(spark, []), documents(spark, rows, "item_id")
    ).isEmpty()
    assert ids(
        drop_contaminated(documents(spark, rows), documents(spark, [], "item_id"))
    ) == [1]
