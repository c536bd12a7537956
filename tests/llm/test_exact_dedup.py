import hashlib
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from homesift.llm import jobs
from homesift.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    frequent_digests,
    misra_gries,
)
from tests.compare import assert_matches_definition, assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, ids


def test_sample_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(
        jobs.exact_copies(spark, sample_dir), jobs.exact_copies, sample_dir
    )


def test_misra_gries_bounds_summary_size_and_undercount():
    rng = Random(0)
    stream = [str(int(rng.paretovariate(0.5))).encode() for _ in range(5_000)]
    batches = (
        pa.record_batch({"digest": stream[start : start + 70]})
        for start in range(0, len(stream), 70)
    )
    (summary,) = misra_gries(batches, counters=9)
    counts = dict(zip(*summary.to_pydict().values()))
    assert len(counts) <= 9
    assert all(
        0 <= n - counts.get(digest, 0) <= len(stream) / 10
        for digest, n in Counter(stream).items()
    )


def test_frequent_digests_have_exact_counts(spark):
    digest_expr = "binary(string(CASE WHEN id % 3 = 2 THEN -1 WHEN id % 6 = 1 THEN -2 ELSE id END)) AS digest"
    heavy_hitters_df = frequent_digests(
        spark.range(900, numPartitions=7).selectExpr("id", digest_expr), counters=8
    )
    assert_same_rows(heavy_hitters_df.collect(), [(b"-1", 2, 300), (b"-2", 1, 150)])


@pytest.mark.parametrize("counters", [1, 100])
def test_normalizes_only_ascii_whitespace_runs_on_both_code_paths(spark, counters):
    texts = ["a b", "a \t\r\n\v\fb", " a b", "a b", "A b", "\n\na b", *["hot"] * 30]
    actual = find_exact_duplicates(
        documents(spark, enumerate(texts)), counters=counters
    ).collect()
    expected_groups = [(0, 2), (0, 2), (2, 2), (3, 1), (4, 1), (2, 2), *[(6, 30)] * 30]
    assert_same_rows(
        [row[:4] for row in actual],
        [(n, *group, n == group[0]) for n, group in enumerate(expected_groups)],
    )
    assert {row.text_sha256 for row in actual if row.keep_id == 0} == {
        hashlib.sha256(b"a b").hexdigest()
    }


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = find_exact_duplicates(docs_df)
    assert ids(result_df) == ids(docs_df)
    assert ids(result_df.filter("kept")) == [1, 3, 4, 5, 6, 7, 7, None]
    assert ids(result_df.filter("keep_id = 7 AND group_size = 3")) == [7, 7, None]
    deduped_df = drop_exact_duplicates(docs_df)
    assert (
        ids(deduped_df) == [1, 3, 4, 5, 6, 7, 7, None]
        and deduped_df.dtypes == docs_df.dtypes
        and deduped_df.first().digest == "digest"
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
