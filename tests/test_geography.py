"""Test spatial jobs on dense clusters, chains and boundaries against their all-pairs SQL definitions."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from homesift import DEFAULT_RULES
from homesift.functions.geo import METRES_PER_DEGREE
from homesift.operators import comparables, crowds
from homesift.operators.nearest import with_nearest
from homesift.operators.polygons import with_enclosing_district
from homesift.operators.skew import join_salted
from homesift.operators.typed import with_types
from homesift.plans.geography import (
    comparable_listings,
    listing_hotspots,
    same_property_clusters,
    smoothed_price_map,
)
from homesift.session import HOT_KEY_ROWS, configured
from tests.builders import make_advert, make_df, make_border, write_dataset
from tests.compare import assert_matches_definition, assert_same_rows, select
from tests.metrics import recorded_stages


def at(name, north_m=0.0, east_m=0.0, day=0.0, **overrides):
    """Build an advert offset in metres from a reference point in Brno and in days from 2024-01-01."""
    lat = 49.2 + north_m / METRES_PER_DEGREE
    lon = 16.6 + east_m / (METRES_PER_DEGREE * 0.65342)
    created = (datetime(2024, 1, 1) + timedelta(days=day)).isoformat()
    return make_advert(
        name, lat=f"{lat:.12f}", lon=f"{lon:.12f}", created=created, **overrides
    )


def run(job, spark, folder, adverts):
    data_dir = write_dataset(folder, adverts)
    result_df = job(spark, data_dir)
    assert_matches_definition(result_df, job, data_dir)
    return result_df.collect()


def test_comparables_match_definition_across_densities(spark, tmp_path):
    rng = Random(1)
    spreads = [0.25] * 900 + [0] * 50 + [3, 40, 600, 12_000] * 100
    adverts = [
        at(
            f"{rng.random():.8f}",
            rng.gauss(0, spread),
            rng.gauss(0, spread),
            price=3_000_000 + i,
        )
        for i, spread in enumerate(spreads)
    ]
    run(comparable_listings, spark, tmp_path, adverts)


def test_dense_cluster_with_spatially_ordered_ids_is_exact_and_scales_near_linearly(
    spark, tmp_path, monkeypatch
):
    pair_counts = Counter()

    def counting_join(df, other, on):
        joined_df = join_salted(df, other, on)
        pair_counts[size] += joined_df.count()
        return joined_df

    def counting_filter(joined_df, within_radius=comparables._within_radius):
        pair_counts[size] += joined_df.count()
        return within_radius(joined_df)

    for module in (comparables, crowds):
        monkeypatch.setattr(module, "join_salted", counting_join)
    monkeypatch.setattr(comparables, "_within_radius", counting_filter)
    for size in (1_000, 2_000):
        rng = Random(size)
        adverts = [
            at(f"{n:05}", n / size, rng.random(), price=3_000_000 + n)
            for n in range(size)
        ]
        run(comparable_listings, spark, tmp_path / str(size), adverts)
    assert pair_counts[2_000] < min(2.7 * pair_counts[1_000], 100 * 2_000)


def test_comparables_are_limited_to_ten_kilometres_and_same_market(spark, tmp_path):
    adverts = [
        at("a"),
        at("b", 10_000.4),
        at("c", -10_000.6),
        at("house", kind="house"),
        at("last year", day=-1),
    ]
    nearest_by_id = {
        row.id: row.nearest_id
        for row in run(comparable_listings, spark, tmp_path, adverts)
    }
    assert nearest_by_id == {
        "a": "b",
        "b": "a",
        "c": None,
        "house": None,
        "last year": None,
    }


def test_comparables_shuffle_few_records_per_listing(spark, tmp_path):
    rng = Random(2)
    adverts = [
        at(f"{n:04}", rng.gauss(0, 8_000), rng.gauss(0, 8_000), price=3_000_000 + n)
        for n in range(4_000)
    ]
    with recorded_stages(spark) as stages:
        run(comparable_listings, spark, tmp_path, adverts)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 12 * len(adverts)


@pytest.mark.parametrize("hot_key_rows", [100_000, 150])
def test_comparables_are_found_across_spatial_partitions_near_dense_area(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(comparables, "_HOMES_PER_STRETCH", 25)
    rng = Random(3)
    spreads = [0] * 30 + [100] * 300 + [15_000] * 270
    adverts = [
        at(
            f"{rng.random():.8f}",
            rng.gauss(0, spread),
            rng.gauss(0, spread),
            price=3_000_000 + i,
        )
        for i, spread in enumerate(spreads)
    ]
    with configured(spark, {HOT_KEY_ROWS.key: hot_key_rows}):
        run(comparable_listings, spark, tmp_path, adverts)


def test_valuation_keeps_duplicate_ids_and_drops_rows_missing_id_timestamp_or_coordinates(
    spark,
):
    with_duplicates = [
        *[at("a")] * 7,
        at("a", 100, area=100),
        at("", 300, price=4_000_000),
    ]
    null_offer_type = [at("b", offer=None), at("c", offer=None, price=None)]
    invalid = [
        at(None),
        make_advert("no time", created=None),
        make_advert("no point", lat=None),
    ]
    valued_df = comparables.value_by_comparables(
        with_types(make_df(spark, with_duplicates + null_offer_type + invalid))
    )
    expected_others = [
        ("", 5, "a", 300, 5e6),
        ("b", 1, "c", 0, None),
        ("c", 1, "b", 0, 5e6),
    ]
    assert_same_rows(
        valued_df.collect(), [("a", 0, None, None, None)] * 8 + expected_others
    )


def test_cluster_links_respect_thresholds_and_are_transitive(spark, tmp_path):
    boundary_cases = {
        60: ({"north_m": 50.4}, {"north_m": -50.6}),
        61: ({"east_m": 50.4}, {"east_m": -50.6}),
        62: ({"day": 30}, {"day": -30.00001}),
        63: ({"price": 5_250_000}, {"price": 4_761_904}),
    }
    adverts = [at(f"chain{n}", 40 * n, day=25 * n) for n in range(60)]
    for area, (inside, outside) in boundary_cases.items():
        variants = {"": {}, " in": inside, " out": outside}
        adverts += [
            at(f"{area}{suffix}", area=area, **overrides)
            for suffix, overrides in variants.items()
        ]
    sizes = {
        row.cluster_id: row.cluster_size
        for row in run(same_property_clusters, spark, tmp_path, adverts)
    }
    assert sizes == {
        "chain0": 60,
        **{f"{area}": 2 for area in boundary_cases},
        **{f"{area} out": 1 for area in boundary_cases},
    }


def test_dense_clusters_merge_only_when_at_least_one_pair_is_linked(spark, tmp_path):
    rng = Random(2)
    adverts = []
    for area, gap in ((60, 50.45), (61, 50.55)):
        for side, edge in ((-1, 0), (1, gap)):
            adverts.append(at(f"z{area}{side}", edge, area=area))
            adverts += [
                at(
                    f"{area}{side}{n}",
                    edge + side * rng.uniform(1, 20),
                    rng.uniform(-9, 9),
                    n % 9,
                    area=area,
                )
                for n in range(120)
            ]
    clusters = {
        (row.cluster_id, row.cluster_size)
        for row in run(same_property_clusters, spark, tmp_path, adverts)
    }
    assert sorted(size for _, size in clusters) == [121, 121, 242]


def test_hotspots_connect_diagonal_cells_and_split_at_gaps(spark, tmp_path):
    dense_cells = [(step, step % 2) for step in range(12)] + [(13, 0)]
    cells = dense_cells * 5 + [(40, 2 * step) for step in range(40)]
    adverts = [
        make_advert(f"a{n}", lat=49 + y / 32, lon=16 + x / 32)
        for n, (y, x) in enumerate(cells)
    ]
    assert sorted(
        row.n_cells for row in run(listing_hotspots, spark, tmp_path, adverts)
    ) == [1, 12]


def test_point_in_polygon_includes_boundaries_and_excludes_concavities(spark):
    concave_polygon = make_border(
        2, (49, 16), (49, 17), (50, 17), (49.2, 16.5), (50, 16)
    )
    borders_df = make_df(
        spark,
        [concave_polygon, make_border(1, (49, 17), (49, 18), (50, 17))],
        "district_borders",
    )
    expected = {
        (49.1, 16.5): 2,
        (49.2, 16.1): 2,
        (49.2, 16.5): 2,
        (49.6, 16.25): 2,
        (49.0, 16.3): 2,
        (50.0, 16.0): 2,
        (49.5, 17.0): 1,
        (49.200001, 16.5): None,
        (50.0, 16.5): None,
        (49.2, 15.9): None,
        (49.0, 15.99): None,
    }
    points_df = spark.createDataFrame(list(expected), "lat double, lon double")
    rows = with_enclosing_district(
        points_df, borders_df, "code", DEFAULT_RULES.box
    ).collect()
    assert {(row.lat, row.lon): row.code for row in rows} == expected


def test_nearest_centre_has_no_distance_limit_and_breaks_ties_by_lowest_code(spark):
    centres = [(3, -40.0, -170.0), (2, -40.0000001, -170.0), (1, 50.0, None)]
    nearest_df = with_nearest(
        spark.createDataFrame([(48.5, 12.0), (51.1, 18.9)], "lat double, lon double"),
        spark.createDataFrame(centres, "code int, lat double, lon double"),
        "nearest",
        DEFAULT_RULES.box,
    )
    assert [
        (row.nearest.code, row.nearest.distance_m > 18e6)
        for row in nearest_df.collect()
    ] == [(2, True), (2, True)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_smoothed_price_map_matches_direct_linear_solve(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT floor(lat * 16)::INTEGER, floor(lon * 16)::INTEGER, count(*), sum(ln(ratio))
        FROM cleaned WHERE offer_type = 'sale' AND has_point GROUP BY ALL
    """
    observed = {(y, x): (n, log_sum) for y, x, n, log_sum in select(query, data_dir)}

    def get_neighbours(y, x):
        return [(y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)]

    map_cells = {
        *observed,
        *(neighbour for cell in observed for neighbour in get_neighbours(*cell)),
    }
    cell_index = {cell: row for row, cell in enumerate(map_cells)}
    counts, log_sums = np.array([observed.get(cell, (0, 0.0)) for cell in cell_index]).T
    coefficients = np.diag(counts)
    for cell, row in cell_index.items():
        columns = [
            cell_index[neighbour]
            for neighbour in get_neighbours(*cell)
            if neighbour in cell_index
        ]
        coefficients[row, row] += len(columns)
        coefficients[row, columns] = -1
    solution = np.exp(np.linalg.solve(coefficients, log_sums))
    expected = [
        (*cell, int(counts[row]), solution[row]) for cell, row in cell_index.items()
    ]
    assert_same_rows(
        smoothed_price_map(spark, data_dir).collect(), expected, tolerance=1e-4
    )
