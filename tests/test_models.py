"""Test models against holdout labels, simple baselines and synthetic patterns."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from random import Random
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.models.forecast import forecast_prices
from homesift.models.supervised import AreaModel, PriceModel
from homesift.plans import learning
from homesift.plans.views import DatasetViews
from homesift.sources.tables import read_table
from tests.builders import make_advert, write_dataset
from tests.compare import assert_same_rows, select

HOLDOUT_CONDITION = "(day(created_at) % 5 = 0) IS TRUE"
SUPERVISED_JOBS = [
    learning.price_model,
    learning.living_area_model,
    learning.offer_type_model,
    learning.region_model,
]


def mean_absolute_log_error(pairs):
    return fmean(
        abs(math.log(float(predicted) / float(actual))) for actual, predicted in pairs
    )


def held_out(rows):
    return [row[2:4] for row in rows if row.row_kind == "held_out"]


def assert_covers_holdout_and_unlabelled(rows, label_expr, population_filter, data_dir):
    """Assert that the rows are exactly the population's holdout and unlabelled records, with matching labels."""
    query = f"""
        SELECT id, if(label IS NULL, 'unlabelled', 'held_out'), label
        FROM (SELECT *, {label_expr} AS label FROM homes WHERE {population_filter}) WHERE label IS NULL OR {HOLDOUT_CONDITION}
    """
    assert_same_rows([row[:3] for row in rows], select(query, data_dir))


def run_supervised_jobs(spark, data_dir):
    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(lambda job: job(spark, data_dir).collect(), SUPERVISED_JOBS)
        )


def test_price_model_beats_median_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    rows = learning.price_model(spark, sample_dir, output=str(tmp_path)).collect()
    expected_split = select(
        f"SELECT id, if({HOLDOUT_CONDITION}, 'held_out', 'train'), ppm FROM cleaned",
        sample_dir,
    )
    assert_same_rows([row[:3] for row in rows], expected_split)
    median_expr = (
        f"median(ratio) FILTER (NOT {HOLDOUT_CONDITION}) OVER (PARTITION BY offer_type)"
    )
    baseline = select(
        f"SELECT ratio, {median_expr} FROM cleaned QUALIFY {HOLDOUT_CONDITION}",
        sample_dir,
    )
    assert mean_absolute_log_error(held_out(rows)) <= 0.75 * mean_absolute_log_error(
        baseline
    )

    saved_model = PriceModel(spark, str(tmp_path))
    assert saved_model.report().first().mean_log_error == pytest.approx(
        mean_absolute_log_error(held_out(rows))
    )
    predictions_df = saved_model.predict(
        DatasetViews(spark, sample_dir).market(C.DESCRIPTION)
    )
    assert_same_rows(
        predictions_df.collect(), [(row.id, row.predicted_ppm) for row in rows]
    )


def test_area_model_beats_median_baseline(spark, sample_dir):
    rows = learning.living_area_model(spark, sample_dir).collect()
    assert_covers_holdout_and_unlabelled(
        rows, "area::INTEGER", "is_sized OR area IS NULL", sample_dir
    )
    median_expr = f"median(area::DOUBLE) FILTER (NOT {HOLDOUT_CONDITION}) OVER (PARTITION BY property_type)"
    baseline = select(
        f"SELECT area, {median_expr} FROM homes WHERE is_sized QUALIFY {HOLDOUT_CONDITION}",
        sample_dir,
    )
    assert mean_absolute_log_error(held_out(rows)) <= 0.5 * mean_absolute_log_error(
        baseline
    )
    assert all(16 <= row.predicted_area <= 500 for row in rows)


def test_vocabulary_covers_all_categorical_features_and_stays_bounded_on_free_text(
    spark, tmp_path
):
    adverts = [
        make_advert(
            n,
            district=f"Místo {n}",
            offer=f"offer {n}",
            created=f"{1500 + n // 2}-01-01",
        )
        for n in range(1_000)
    ]
    data_dir = write_dataset(tmp_path, adverts)
    model = AreaModel(spark, str(tmp_path / "out"))
    learning.living_area_model(spark, data_dir, output=model.output)
    feature_count = (
        DatasetViews(spark, data_dir)
        .homes(C.DESCRIPTION)
        .select(F.explode(model.features()["traits"]))
        .distinct()
        .count()
    )
    assert (
        600
        < len(
            PipelineModel.load(model.report().first().model_path).stages[0].vocabulary
        )
        == feature_count
        < 800
    )


def test_offer_type_model_accuracy(spark, sample_dir):
    rows = learning.offer_type_model(spark, sample_dir).collect()
    population_filter = "is_offered OR coalesce(offer_type, '') IN ('', '.')"
    assert_covers_holdout_and_unlabelled(
        rows, "if(is_offered, offer_type, NULL)", population_filter, sample_dir
    )
    assert fmean(actual == predicted for actual, predicted in held_out(rows)) >= 0.95
    assert all(
        (row.predicted_offer == "rent") == (row.rent_probability >= 0.5) for row in rows
    )


def test_region_model_accuracy(spark, sample_dir):
    rows = learning.region_model(spark, sample_dir).collect()
    assert_covers_holdout_and_unlabelled(rows, "kraj", "has_point", sample_dir)
    assert fmean(actual == predicted for actual, predicted in held_out(rows)) >= 0.9


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predict_probes(name, **holdout_labels):
        training = [make_advert(f"s{n}", area=40 + n) for n in range(9)]
        training += [
            make_advert(
                f"r{n}", offer="rent", price=9000 + n, district="Praha", lon=14.4
            )
            for n in range(9)
        ]
        probes = [
            make_advert("probe", created="2024-06-05"),
            make_advert("probe gaps", offer="", area="", district=""),
        ]
        holdout = [
            make_advert(f"h{n}", created="2024-06-10", **holdout_labels)
            for n in range(30)
        ]
        results = run_supervised_jobs(
            spark, write_dataset(tmp_path / name, training + probes + holdout)
        )
        return [[row for row in rows if row.id.startswith("probe")] for rows in results]

    relabelled = predict_probes(
        "changed", offer="rent", price=30_000, area=200, district="Ostrava"
    )
    for before, after in zip(predict_probes("usual"), relabelled):
        assert before
        assert_same_rows(before, after, tolerance=1e-6)


@pytest.mark.parametrize(
    "training", [[], [make_advert("only")]], ids=["nothing", "one advert"]
)
def test_predictions_are_null_only_without_training_data(spark, tmp_path, training):
    data_dir = write_dataset(
        tmp_path, [*training, make_advert("asked", created="2024-06-05", area=70)]
    )
    for rows in run_supervised_jobs(spark, data_dir):
        assert rows and all((row[3] is None) == (not training) for row in rows)


def test_segments_are_compact_and_numbered_by_price(spark, sample_dir, tmp_path):
    segment_by_id = dict(
        learning.market_segments(spark, sample_dir, output=str(tmp_path))
        .select("id", "segment")
        .collect()
    )
    rows = select("SELECT id, offer_type, area::DOUBLE, ratio FROM cleaned", sample_dir)
    homes = pd.DataFrame(
        [(segment_by_id[row[0]], *row[1:]) for row in rows],
        columns=["segment", "offer", "area", "ppm"],
    )
    assert len(segment_by_id) == len(homes)
    for _, group in homes.groupby("offer"):
        log_features = np.log(group[["area", "ppm"]])
        z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
        centroids = z_scores.groupby(group.segment).mean()
        sq_distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[np.arange(len(group)), group.segment - 1]
        assert list(group.groupby("segment").ppm.mean().sort_values().index) == [
            1,
            2,
            3,
            4,
            5,
            6,
        ]
        assert (
            assigned_sq_distances == sq_distances.min(axis=1)
        ).mean() >= 0.98 and assigned_sq_distances.mean() <= 0.6
    profiles = homes.groupby(["offer", "segment"]).agg(
        n=("ppm", "size"), area=("area", "mean"), ppm=("ppm", "mean")
    )
    assert_same_rows(
        read_table(spark, str(tmp_path)).collect(),
        profiles.reset_index().itertuples(index=False),
    )


def test_segment_count_drops_only_with_too_few_distinct_points(spark, tmp_path):
    sales = [
        make_advert(f"s{n}", price=5_000_000 + max(n - 293, 0)) for n in range(300)
    ]
    rents = [make_advert(f"r{n}", offer="rent", price=9000 + n % 2) for n in range(9)]
    segments_by_offer = defaultdict(set)
    for row in learning.market_segments(
        spark, write_dataset(tmp_path, sales + rents)
    ).collect():
        segments_by_offer[row.offer_type].add(row.segment)
    assert segments_by_offer == {"sale": {1, 2, 3, 4, 5, 6}, "rent": {1, 2}}


def test_forecast_backtest_beats_naive_baseline_with_calibrated_intervals(
    spark, sample_dir
):
    forecast = forecast_prices(
        DatasetViews(spark, sample_dir).market().where("rok < 2024")
    ).collect()
    query = (
        "SELECT kraj, offer_type, month_start, geomean(ratio) FROM cleaned GROUP BY ALL"
    )
    actuals = {row[:3]: row[3] for row in select(query, sample_dir)}
    matched = [(actuals[row[:3]], row) for row in forecast if row[:3] in actuals]
    assert (
        0.7
        <= fmean(row.low_80 <= actual <= row.high_80 for actual, row in matched)
        <= 0.9
    )
    assert fmean(row.low_95 <= actual <= row.high_95 for actual, row in matched) >= 0.9

    with_baseline = [
        (actual, row, actuals.get((*row[:2], date(2023, 12, 1))))
        for actual, row in matched
    ]
    forecast_error = mean_absolute_log_error(
        (actual, row.forecast_ppm)
        for actual, row, baseline in with_baseline
        if baseline
    )
    assert forecast_error < 0.9 * mean_absolute_log_error(
        (actual, baseline) for actual, _, baseline in with_baseline if baseline
    )


def test_forecast_extrapolates_trend_despite_misdated_advert(spark, tmp_path):
    trend_adverts = [
        make_advert(
            f"{month}/{n}",
            created=f"{2022 + month // 12}-{month % 12 + 1:02}-01",
            price=round(3e6 * 1.01**month),
        )
        for month in range(36)
        for n in range(20)
    ]
    data_dir = write_dataset(
        tmp_path, [*trend_adverts, make_advert("misdated", created="2099-01-01")]
    )
    forecast = (
        learning.regional_price_forecast(spark, data_dir)
        .orderBy("months_ahead")
        .collect()
    )
    assert [row.forecast_month for row in forecast] == [
        date(2025, month, 1) for month in range(1, 13)
    ]
    assert [row.forecast_ppm for row in forecast] == pytest.approx(
        [6e4 * 1.01**m for m in range(36, 48)], rel=0.001
    )


def test_forecast_start_ignores_bulk_load_is_shared_by_offer_types_and_respects_as_of(
    spark, tmp_path
):
    adverts = [
        make_advert(f"{month}/{n}", created=f"2024-{month:02}-01")
        for month in range(1, 13)
        for n in range(20)
    ]
    adverts += [make_advert(f"bulk{n}", created="2022-01-01") for n in range(800)]
    data_dir = write_dataset(
        tmp_path,
        [
            *adverts,
            make_advert("rent", offer="rent", price=9_000, created="2024-02-01"),
        ],
    )
    for as_of, start in ((None, date(2025, 1, 1)), ("2024-03-15", date(2024, 4, 1))):
        first_month_df = learning.regional_price_forecast(
            spark, data_dir, as_of=as_of
        ).where("months_ahead = 1")
        assert_same_rows(
            first_month_df.select("offer_type", "forecast_month").collect(),
            [("rent", start), ("sale", start)],
        )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = Random(3)

    def make_apartment(
        advert_id,
        area=50,
        price_per_m2=100_000,
        text_area=None,
        offer_word="Prodej",
        **overrides,
    ):
        return make_advert(
            advert_id,
            area=area,
            price=area * price_per_m2,
            text=f"{offer_word} bytu 2+kk, {text_area or area} m².",
            **overrides,
        )

    inliers = [
        make_apartment(f"a{n}", rng.randint(45, 55), rng.randint(90_000, 110_000))
        for n in range(300)
    ]
    anomalies = [
        make_apartment("price", price_per_m2=20_000),
        make_apartment("size", area=300),
        make_apartment("text_area", text_area=120),
        make_apartment("place", lat=50.08, lon=14.43),
        make_apartment("offer", offer_word="Pronájem"),
    ]
    incomplete_advert = make_advert("bare", created=None, district="Nikde", lat=None)
    scores = learning.suspicious_listing_scores(
        spark, write_dataset(tmp_path, [*inliers, *anomalies, incomplete_advert])
    ).collect()
    assert {row.id: row.main_reason for row in scores if row.needs_review} == {
        row[C.ID]: row[C.ID] for row in anomalies
    }
    assert len(scores) == 306 and all(
        row.score == 0 for row in scores if not row.needs_review
    )
