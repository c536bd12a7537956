from random import Random

import pytest

from homesift.llm import jobs
from homesift.llm.substring_dedup import DedupUnits, remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, VERY_LONG_TEXT, documents, generate_text

FOOTER = "Všechna práva 😀 vyhrazena, all rights reserved."


def normalise_text(text):
    return " ".join(text.lower().split())


def cleaned(spark, rows, *units):
    return {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows), *units).collect()
    }


def test_sample_removed_spans_match_output_and_cover_long_duplicate_lines(
    spark, sample_dir
):
    originals = dict(
        jobs.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    seen = set()
    results = sorted(jobs.texts_without_repeats(spark, sample_dir).collect())
    for row in results:
        original, removed_offsets = originals[row.doc_id], {
            i for start, end in row.removed for i in range(start, end)
        }
        assert row.text == "".join(
            char for i, char in enumerate(original) if i not in removed_offsets
        )
        assert row.removed_chars == len(removed_offsets) and row.changed == bool(
            removed_offsets
        )
        start = 0
        for line in original.split("\n"):
            if len(normalise_text(line)) >= 25 and normalise_text(line) in seen:
                assert removed_offsets >= {
                    start + i for i, char in enumerate(line) if not char.isspace()
                }
            seen.add(normalise_text(line))
            start += len(line) + 1
    assert (
        len(results) == len(originals)
        and 0.3 < sum(row.changed for row in results) / len(results) < 0.6
    )


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_line_deduplication_matches_sequential_reference(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = Random(0)
    lines = [
        FOOTER,
        FOOTER.upper().replace(" ", " \t"),
        "Too short.",
        *(generate_text(n, 9) for n in range(150)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, [40, 20, 20] + [1] * 150, k=4)))
        for n in range(90)
    ]
    seen, expected = set(), {}
    for doc_id, text in rows:
        expected[doc_id] = []
        for line in text.split("\n"):
            if line == "Too short." or normalise_text(line) not in seen:
                expected[doc_id].append(line)
            seen.add(normalise_text(line))
    results = cleaned(spark, rows, DedupUnits(paragraph_words=1_000))
    assert {doc_id: row.text for doc_id, row in results.items()} == {
        n: "\n".join(doc_lines) for n, doc_lines in expected.items()
    }


def test_detects_inline_fifty_word_duplicate_with_or_without_sentence_boundaries(spark):
    passages = [generate_text(n, 50).replace(".", "." * (n % 2)) for n in range(100)]
    rows = [
        (
            n,
            f"{generate_text(1_000 + n, n % 37)} {passages[n % 100]} {generate_text(2_000 + n, n % 23)}",
        )
        for n in range(200)
    ]
    results = cleaned(spark, rows)
    assert [n for n, row in sorted(results.items()) if row.changed] == list(
        range(100, 200)
    )
    for n, text in rows[100:]:
        assert all(
            text[start:end].strip() in rows[n - 100][1]
            for start, end in results[n].removed
        )
    assert sum(row.removed_chars for row in results.values()) > 0.75 * sum(
        map(len, passages)
    )


def test_keeps_first_occurrence_within_document(spark):
    results = cleaned(
        spark, [(1, f"{FOOTER}\nMiddle.\n{FOOTER}\nEnd."), (2, "la " * 500)]
    )
    assert results[1].text == f"{FOOTER}\nMiddle.\nEnd." and results[1].removed == [
        (len(FOOTER) + 8, 2 * len(FOOTER) + 9)
    ]
    assert results[2].text == "la " * 20 and [
        results[n].longest_words for n in (1, 2)
    ] == [7, 480]


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (8, VERY_LONG_TEXT)]
    results = (
        remove_duplicate_substrings(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        results,
        [
            (
                n,
                (
                    ""
                    if (n, text) in ((None, generate_text(7, 60)), (8, VERY_LONG_TEXT))
                    else text
                ),
            )
            for n, text in rows
        ],
    )


def test_empty_input(spark):
    assert not cleaned(spark, [])
