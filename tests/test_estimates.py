"""Tests that compare approximate aggregates with exact results, and samples with their populations."""

import math
from collections import Counter

import pytest

from homesift import columns as C
from homesift.operators.sampling import sample_rows, stratified_sample
from homesift.operators.sketches import find_frequent_values
from homesift.plans import estimates, inspection
from homesift.session import configured
from tests.compare import select


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(estimate, sorted_values, quantile, rank_error):
    rank_bounds = math.floor((quantile - rank_error) * len(sorted_values)), math.ceil(
        (quantile + rank_error) * len(sorted_values) + 1
    )
    low, high = (
        sorted_values[min(max(rank, 1), len(sorted_values)) - 1] for rank in rank_bounds
    )
    return float(low) <= estimate <= float(high)


def test_regional_quartiles_are_within_rank_error(spark, data):
    query = """
        SELECT rok, kraj, offer_type, property_type, list(ppm ORDER BY ppm) FROM latest WHERE is_reported GROUP BY ALL
    """
    exact = {row[:4]: row[4] for row in select(query, data)}
    for row in estimates.approx_regional_medians(spark, data).collect():
        values = exact.pop(row[:4])
        assert (row.n_listings, row.mean_ppm) == (
            len(values),
            pytest.approx(float(sum(values)) / len(values)),
        )
        assert all(
            is_within_rank_error(row[f"p{percent}"], values, percent / 100, 0.002)
            for percent in (25, 50, 75)
        )
    assert not exact


def test_tail_quantiles_are_within_rank_error(spark, data):
    query = """
        SELECT offer_type, field, list(value ORDER BY value)
        FROM (SELECT offer_type, unnest(['price', 'area', 'ppm']) AS field,
                  unnest([price::DECIMAL(38, 6), area::DECIMAL(38, 6), ppm]) AS value FROM homes WHERE is_offered)
        WHERE value IS NOT NULL GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in select(query, data)}
    tail_quantiles = estimates.approx_value_tails(spark, data).collect()
    assert len(tail_quantiles) == 7 * len(exact)
    for row in tail_quantiles:
        assert row.n_values == len(exact[row[:2]])
        assert is_within_rank_error(
            row.estimate, exact[row[:2]], row.permille / 1000, 0.0005
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    query = """
        SELECT portal, grain, start, count(*), count(DISTINCT id)
        FROM (SELECT portal, id, unnest(['month', 'year', 'all']) AS grain,
                  unnest([month_start, make_date(rok, 1, 1), NULL]) AS start
              FROM scrapes WHERE id IS NOT NULL AND rok IS NOT NULL)
        GROUP BY ALL
    """
    exact = {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05))
        for row in select(query, data)
    }
    assert {
        row[:3]: row[3:]
        for row in estimates.approx_distinct_listings(spark, data).collect()
    } == exact


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data):
    query = """
        SELECT unnest(['id', 'price', 'coordinates']), unnest([
            if(no_id, NULL, id), if(no_price, NULL, data_pricetotal),
            if(no_lat OR no_lon, NULL, data_gpscoord_lat || ';' || data_gpscoord_lon)
        ]) FROM scrapes
    """
    exact = Counter(select(query, data))
    rows_per_permille = exact.total() / 3 / 1000
    approx_counts = {
        row[:2]: row.approx_rows
        for row in estimates.frequent_placeholder_values(spark, data).collect()
    }
    assert approx_counts.keys() >= {
        key
        for key, n in exact.items()
        if key[1] is not None and n >= 2 * rows_per_permille
    }
    assert all(
        exact[key] >= rows_per_permille and abs(n - exact[key]) <= rows_per_permille
        for key, n in approx_counts.items()
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id_expr = "CASE WHEN id % 500 = 0 THEN 'frequent' WHEN id % 1100 = 1 THEN 'rare' ELSE string(id) END AS id"
    scrapes_df = spark.range(300_000, numPartitions=3).selectExpr(
        skewed_id_expr, *[f"'' AS {name}" for name in C.SCRAPE_COLUMNS[1:]]
    )
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        assert find_frequent_values(scrapes_df).collect() == [
            ("id", "frequent", pytest.approx(600, abs=150))
        ]


def test_samples_are_reproducible_subsets_of_expected_size(spark, sample_dir):
    population = set(
        select(f"SELECT {', '.join(C.CORE_COLUMNS)} FROM logical", sample_dir)
    )
    sample, same_seed_sample, other_seed_sample = (
        set(inspection.sample_listings(spark, sample_dir, seed=seed).collect())
        for seed in (1, 1, 2)
    )
    assert (
        sample == same_seed_sample != other_seed_sample
        and {row[1:] for row in sample} <= population
    )
    for percent in (0.001, 5):
        expected = len(population) * percent / 100
        assert abs(
            sum(float(row[0]) == percent for row in sample) - expected
        ) <= 3 + 4 * math.sqrt(expected)


@pytest.mark.parametrize("key", [None, "id"])
def test_sample_size_is_a_percentage(spark, key):
    sample_df = sample_rows(
        spark.range(100_000).selectExpr("id", "0 AS other"),
        0.5,
        ["id"],
        seed=1,
        key=key,
    )
    assert sample_df.columns == ["id"] and 400 < sample_df.count() < 600


def test_samples_up_to_twenty_rows_per_stratum_without_price_bias(spark, sample_dir):
    query = "SELECT kraj, offer_type, count(*), median(ratio), list(id) FROM cleaned GROUP BY ALL"
    strata = {row[:2]: row[2:] for row in select(query, sample_dir)}
    sample = inspection.stratified_review_sample(spark, sample_dir).collect()
    assert Counter(row[1:3] for row in set(sample)) == {
        key: min(20, size) for key, (size, _, _) in strata.items()
    }
    assert all(
        row.stratum_size == strata[row[1:3]][0] and row.id in strata[row[1:3]][2]
        for row in sample
    )
    num_above_median = sum(row.ppm > strata[row[1:3]][1] for row in sample)
    assert abs(2 * num_above_median - len(sample)) <= 4 * math.sqrt(len(sample))


def test_stratified_sample_is_independent_of_row_order(spark):
    input_df = spark.range(500).selectExpr("id", "nullif(id % 3, 0) AS stratum")
    first, second = (
        set(stratified_sample(df, ["stratum"], 4).collect())
        for df in (input_df, input_df.repartition(7))
    )
    assert first == second and len(first) == 12
