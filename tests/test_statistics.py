"""Tests for price indices, sigma clipping, outliers and correlations against reference calculations."""

import math

import numpy as np
import pandas as pd
import pytest

from homesift import Range, Rules
from homesift.plans.market import (
    mix_adjusted_price_index,
    price_histogram,
    price_indicator_correlation,
    repeat_listing_index,
)
from homesift.plans.quality import clipped_price_bands, local_price_outliers
from tests.builders import START, make_advert, write_dataset
from tests.compare import assert_same_rows, select


def sold(advert_id, year, price, **overrides):
    return make_advert(advert_id, created=f"{year}-06-01", price=price, **overrides)


def collect_price_index_by_year(df):
    return {row.rok: row.price_index for row in df.collect()}


def test_mix_adjusted_index_matches_least_squares_over_all_listings(spark, sample_dir):
    columns = ["offer_type", "rok", "okres", "property_type", "area", "ratio"]
    rows = select(
        f"SELECT {', '.join(columns)} FROM cleaned WHERE okres IS NOT NULL AND rok IS NOT NULL",
        sample_dir,
    )
    expected = []
    for offer, listings in pd.DataFrame(rows, columns=columns).groupby("offer_type"):
        dummies = [
            pd.get_dummies(listings[column])
            for column in ("rok", "okres", "property_type")
        ]
        design = np.column_stack([*dummies, np.log(listings.area.astype(float))])
        effects = np.linalg.lstsq(design, np.log(listings.ratio), rcond=None)[0]
        year_counts = listings.groupby("rok").size().items()
        expected += [
            (offer, year, n, 100 * math.exp(effect - effects[0]))
            for (year, n), effect in zip(year_counts, effects)
        ]
    assert_same_rows(mix_adjusted_price_index(spark, sample_dir).collect(), expected)


def test_mix_adjusted_index_is_null_for_years_confounded_with_covariates(
    spark, tmp_path
):
    adverts = [
        sold("a", 2019, 4_000_000),
        sold("b", 2020, 5_000_000),
        sold("c", 2021, 6_000_000, district="Praha"),
        sold("d", 2022, 6_000_000, kind="house"),
        sold("e", 2023, 6_000_000, area=51),
    ]
    index = collect_price_index_by_year(
        mix_adjusted_price_index(spark, write_dataset(tmp_path, adverts))
    )
    assert index == {
        2019: 100,
        2020: pytest.approx(125),
        2021: None,
        2022: None,
        2023: None,
    }


def test_repeat_index_matches_least_squares_over_all_pairs(spark, sample_dir):
    query = """
        SELECT offer_type, lag(rok) OVER home AS earlier, rok, avg(ln(ratio)) - lag(avg(ln(ratio))) OVER home
        FROM cleaned WHERE rok IS NOT NULL AND has_point
        GROUP BY offer_type, property_type, area, lat, lon, rok
        WINDOW home AS (PARTITION BY offer_type, property_type, area, lat, lon ORDER BY rok)
        QUALIFY earlier IS NOT NULL
    """
    expected = []
    for offer, pairs in pd.DataFrame(
        select(query, sample_dir), columns=["offer", "a", "b", "change"]
    ).groupby("offer"):
        years = sorted({*pairs.a, *pairs.b})
        design = np.array(
            [
                [(year == b) - (year == a) for year in years]
                for a, b in zip(pairs.a, pairs.b)
            ]
        )
        effects = [0, *np.linalg.lstsq(design[:, 1:], pairs.change, rcond=None)[0]]
        pair_counts = np.abs(design).sum(axis=0).tolist()
        expected += [
            (offer, year, n, 100 * math.exp(effect))
            for year, n, effect in zip(years, pair_counts, effects)
        ]
    assert_same_rows(repeat_listing_index(spark, sample_dir).collect(), expected)


def test_repeat_index_is_null_for_years_disconnected_from_base_year(spark, tmp_path):
    adverts = [
        sold("a", 2019, 4_000_000),
        sold("b", 2022, 6_000_000),
        sold("alone", 2018, 4_000_000, area=70),
    ]
    adverts += [
        sold("c", 2020, 4_000_000, area=60),
        sold("d", 2021, 5_000_000, area=60),
    ]
    index = collect_price_index_by_year(
        repeat_listing_index(spark, write_dataset(tmp_path, adverts))
    )
    assert index == {2019: 100, 2020: None, 2021: None, 2022: pytest.approx(150)}


def test_clipping_iterates_until_all_prices_are_within_three_sigma(spark, tmp_path):
    prices = {
        "Praha": [3_333_333] * 30,
        "Znojmo": [3_333_333] * 9 + [9_000_000],
        "Ostrava": [3_333_333] * 30 + [3_333_334, 9_000_000, 10**19],
        "České Budějovice": [333_333_333] * 20 + [333_333_334] * 20 + [333_333_350],
    }
    adverts = [
        make_advert(f"{district}{n}", district=district, price=price)
        for district in prices
        for n, price in enumerate(prices[district])
    ]
    bands = clipped_price_bands(spark, write_dataset(tmp_path, adverts)).select(
        "n_start", "n_kept", "n_rounds"
    )
    assert_same_rows(
        bands.collect(), [(30, 30, 0), (10, 10, 0), (33, 30, 3), (41, 40, 1)]
    )


def test_price_exactly_on_iqr_fence_is_not_an_outlier(spark, tmp_path):
    prices = {"Praha": [2_999_995, 3_000_001, 3_000_002, 3_000_005, 3_000_011]}
    prices["Znojmo"] = [2_999_994, *prices["Praha"][1:4], 3_000_012]
    prices["Ostrava"] = prices["Znojmo"][:4]
    adverts = [
        make_advert(f"{name} {price}", district=name, price=price)
        for name in prices
        for price in prices[name]
    ]
    classified_df = local_price_outliers(spark, write_dataset(tmp_path, adverts))
    verdicts = [row.verdict for row in classified_df.sort("id").collect()]
    assert verdicts == ["unjudged"] * 4 + ["usual"] * 5 + [
        "low",
        "usual",
        "usual",
        "usual",
        "high",
    ]


def test_correlation_is_null_for_equal_prices_in_regions_of_different_size(
    spark, tmp_path
):
    regions = {
        "Praha": "Hlavní město Praha",
        "Znojmo": "Jihomoravský kraj",
        "Ostrava": "Moravskoslezský kraj",
    }
    adverts = [
        make_advert(f"{name}{n}", district=name, area=73)
        for name in regions
        for n in range(len(name) ** 2)
    ]
    wages = [
        (region, 2024, "wage", 1000.0 * len(region), START.date())
        for region in regions.values()
    ]
    result = price_indicator_correlation(
        spark, write_dataset(tmp_path, adverts, region_indicators=wages)
    )
    assert [(row.n_regions, row.correlation) for row in result.collect()] == [(3, None)]


def test_histogram_uses_custom_price_band(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        [
            make_advert(f"a{price}", offer="auction", price=price)
            for price in (50, 149, 5050)
        ],
    )
    buckets = price_histogram(
        spark, data_dir, Rules(price_bands={"auction": Range(1.0, 101)})
    ).collect()
    assert len(buckets) == 50
    assert {row.bucket_from: row.n_listings for row in buckets if row.n_listings} == {
        1: 2,
        99: 1,
    }
