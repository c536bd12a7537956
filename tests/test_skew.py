"""Tests for the skew-handling operators, checked against simple reference implementations."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homesift.operators import quantiles
from homesift.operators.components import connected_components
from homesift.operators.quantiles import exact_quantiles, value_ranks
from homesift.operators.skew import SALT, HotKeys, join_lookup
from homesift.operators.timelines import apply_over_timelines, nearest, total
from homesift.session import (
    BROADCAST_ROWS,
    COARSE_QUANTILE_BYTES,
    HOT_KEY_ROWS,
    TASK_EDGES,
    configured,
)
from tests.compare import assert_same_rows

_VALUES = (
    st.none()
    | st.sampled_from([0.0, 100.0, 100.000001, 100.01])
    | st.integers(-(10**9), 10**9).map(float)
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 600 rows: a third share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN NULL ELSE id div 10 END AS key"
    return spark.range(600, numPartitions=6).selectExpr("id", key_expr)


@given(
    st.lists(
        st.tuples(st.sampled_from([None, "a", "b"]), _VALUES), min_size=40, max_size=120
    )
)
def test_quantiles_are_exact(spark, rows):
    rows = [*rows, ("one", 5.0), ("none", None)]
    fractions = {"least": 0.0, "q1": 0.25, "median": 0.5, "most": 1.0}
    df = spark.createDataFrame(rows, "key string, value double")
    expected = []
    for key in {key for key, _ in rows}:
        group = [value for row_key, value in rows if row_key == key]
        values = [value for value in group if value is not None]
        stats = (
            [np.mean(values), *np.quantile(values, list(fractions.values()))]
            if values
            else [None] * 5
        )
        expected.append((key, len(group), *stats))
    for limit in (0, 1 << 70):
        with configured(spark, {COARSE_QUANTILE_BYTES.key: limit}):
            assert_same_rows(
                exact_quantiles(df, ["key"], F.col("value"), fractions).collect(),
                expected,
            )


def test_dense_bucket_sorts_only_target_quantile_slices(
    spark, tiny_limits, monkeypatch
):
    target_slices = quantiles._target_slices
    captured = []
    monkeypatch.setattr(
        quantiles,
        "_target_slices",
        lambda *args: captured.append(target_slices(*args)) or captured[-1],
    )
    dense_df = spark.range(100_000).selectExpr(
        "id % 7 AS key", "50000 + id / 8192 AS value"
    )
    global_group = [F.struct(F.lit("all").alias("key"))]
    result = exact_quantiles(
        dense_df, ["key"], F.col("value"), {"q1": 0.25, "median": 0.5}, global_group
    ).first()
    assert (result.n, result.q1, result.median) == (
        100_000,
        50_000 + 24_999.75 / 8192,
        50_000 + 49_999.5 / 8192,
    )
    assert captured[0].count() < 30


def test_ranks_handle_ties_and_values_in_same_bucket(spark):
    values = [-5.0, 0.0, 100.0, 100.0, 100.000001, 1e30]
    ranks = value_ranks(
        spark.createDataFrame(
            [("a", value) for value in values], "key string, v double"
        ),
        ["key"],
        "v",
    )
    assert_same_rows(
        ranks.collect(),
        [("a", v, sum(other <= v for other in values), 6) for v in set(values)],
    )


def test_hot_keys_are_detected_and_salted(lopsided, tiny_limits):
    hot_keys = HotKeys.find(lopsided, ["key"])
    bucket_sizes = hot_keys.salted(lopsided).groupBy("key", SALT).count().collect()
    assert sorted(row["_pieces"] for row in hot_keys.table.collect()) == [3, 5]
    assert max(row["count"] for row in bucket_sizes) <= 80


@pytest.mark.parametrize("broadcast_rows", [2, 10_000])
def test_many_hot_keys_are_all_salted(spark, broadcast_rows):
    df = spark.range(1_500 * 100, numPartitions=4).selectExpr("id", "id % 1500 AS key")
    with configured(spark, {HOT_KEY_ROWS.key: 40, BROADCAST_ROWS.key: broadcast_rows}):
        salt_counts = (
            HotKeys.find(df, ["key"])
            .salted(df)
            .groupBy("key")
            .agg(F.count_distinct(SALT).alias("n"))
        )
        assert salt_counts.groupBy("n").count().collect() == [(3, 1_500)]


@pytest.mark.parametrize("other_column", ["id", "id AS price"])
def test_hot_key_in_single_partition_uses_all_salt_values(
    spark, tiny_limits, other_column
):
    df = spark.range(4_000, numPartitions=1).selectExpr(other_column, "7 AS key")
    assert HotKeys.find(df, ["key"]).salted(df).select(SALT).distinct().count() == 100


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    spark, lopsided, tiny_limits, how
):
    lookup = spark.createDataFrame(
        [(-1, "x"), (-1, "y"), (4, "z"), (None, "n")], "key bigint, label string"
    )
    assert_same_rows(
        join_lookup(lopsided, lookup, ["key"], how).collect(),
        lopsided.join(lookup, "key", how).collect(),
    )


def test_timelines_carry_values_across_blocks(lopsided, tiny_limits):
    def add_window_columns(df, timeline):
        df = timeline.before(df, "sum_before", total(F.col("id")))
        df = timeline.after(
            df, "next_marker", nearest(F.expr("if(id % 250 = 0, id, NULL)"))
        )
        return df.select("id", "sum_before", "next_marker")

    ids_by_key = defaultdict(list)
    for row_id, key in sorted(lopsided.collect()):
        ids_by_key[key].append(row_id)
    expected = [
        (
            row_id,
            sum(ids[:i]) if i else None,
            next((n for n in ids[i + 1 :] if n % 250 == 0), None),
        )
        for ids in ids_by_key.values()
        for i, row_id in enumerate(ids)
    ]
    assert_same_rows(
        apply_over_timelines(lopsided, ["key"], ["id"], add_window_columns).collect(),
        expected,
    )


@pytest.mark.parametrize("task_edges", [0, 100_000])
def test_connected_components_of_long_chain_star_and_isolated_node(spark, task_edges):
    chain = Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1100)],
        (7000, 7000),
    ]
    with configured(spark, {TASK_EDGES.key: task_edges}):
        labels = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    components = defaultdict(list)
    for node, component in sorted(labels):
        components[component].append(node)
    assert sorted(components.values()) == [
        list(range(150)),
        list(range(1000, 1100)),
        [7000],
    ]
