"""Boundary tests for the staged and regional cleaning pipelines, with hand-computed expected results."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from homesift import DataError, Range, Rules
from homesift import columns as C
from homesift.operators import cleaning, regional, summaries
from homesift.operators.dedup import deduplicate, flag_latest
from homesift.operators.regions import build_region_lookup
from homesift.plans.regional import build_regional_report
from tests.builders import TERRITORY, make_advert, make_df
from tests.compare import assert_same_rows

OLD_TIMESTAMP = "2023-01-01T00:00:00.000Z"

# Each input row with its expected staged cleaning result: a price per m² or a rejection reason.
EDGE_CASES = [
    (make_advert("plain"), 100_000),
    (make_advert("repriced", created=OLD_TIMESTAMP), "duplicate"),
    (make_advert("repriced", price=6_000_000), 120_000),
    (make_advert("retyped", created=OLD_TIMESTAMP), 100_000),
    (make_advert("retyped", kind="land"), "not_residential"),
    (make_advert("under", area="15.4"), "bad_area"),
    (make_advert("smallest", area="15.5", price=1_600_000), 100_000),
    (make_advert("largest", area="500.4"), 10_000),
    (make_advert("over", area="500.5"), "bad_area"),
    (make_advert("worded", area="n/a"), "bad_area"),
    (make_advert("nothing", area=0), "bad_area"),
    (make_advert("unpriced", price=""), "bad_price"),
    (make_advert("free", price="0.4"), "bad_price"),
    (make_advert("negative", price=-50), "bad_price"),
    (make_advert("cheapest rent", offer="rent", price=2500), 50),
    (make_advert("dear rent", offer="rent", price=75_001), "out_of_band"),
    (make_advert("dearest sale", price=15_000_000), 300_000),
    (make_advert("cheap sale", price=249_999), "out_of_band"),
    (make_advert("auction", offer="auction"), "other_offer_type"),
    (make_advert("no point", lat="", lon=""), 100_000),
    (make_advert("nowhere", lat=None, district="."), "no_location"),
    (make_advert("abroad", lat=45.8), 100_000),
    (make_advert("corner", lat=48.5, lon=18.9), 100_000),
    (
        make_advert("capital", district="HLAVNÍ MĚSTO PRAHA", area=30),
        Decimal("166666.666667"),
    ),
    (
        make_advert("alias", district="ostrava", created="2023-12-31T23:30:00-02:00"),
        100_000,
    ),
    (make_advert("spaced alias", district="Ostrava "), 100_000),
    (make_advert("house", district="Brno  -  město", kind="house"), 100_000),
    (make_advert("digits", district="602"), "numeric_district"),
    (make_advert("street", district="1. máje"), 100_000),
    (make_advert("no district", district=None), 100_000),
    (make_advert("blank district", district=" ", lat=None), 100_000),
    (make_advert(None, created=OLD_TIMESTAMP), "duplicate"),
    (make_advert(None), 100_000),
]


@pytest.fixture(scope="module")
def edge(spark):
    return make_df(spark, [row for row, _ in EDGE_CASES])


@pytest.fixture(scope="module")
def territory(spark):
    return make_df(spark, TERRITORY, "territory")


def test_staged_cleaning_at_boundary_values(edge):
    expected = [
        (row[C.ID], outcome)
        for row, outcome in EDGE_CASES
        if not isinstance(outcome, str)
    ]
    assert_same_rows(
        cleaning.clean_listings(edge).select(C.ID, "price_per_m2").collect(), expected
    )


def test_rejected_rows_are_labelled_with_first_failed_rule(edge):
    expected = [
        (row[C.ID], outcome if isinstance(outcome, str) else None)
        for row, outcome in EDGE_CASES
    ]
    assert_same_rows(
        cleaning.label_rejections(edge).select(C.ID, "reason").collect(), expected
    )


def test_stage_counts(edge):
    counts = cleaning.stage_counts(edge).collect()
    assert [row.total_rows for row in counts] == [33, 32, 30, 25, 25, 21, 18]
    assert [row.unique_ids for row in counts] == [29, 29, 29, 24, 24, 20, 17]
    assert [row.rows_lost for row in counts] == [0, 1, 2, 5, 0, 4, 3]


def test_offer_summary_uses_mean_of_ratios(edge):
    cleaned_df = cleaning.clean_listings(edge)
    assert_same_rows(
        summaries.offer_summary(cleaned_df).collect(),
        [("rent", 50.0, 1), ("sale", 111568.627451, 17)],
    )
    assert summaries.offer_summary(cleaned_df, [C.TYPE]).count() == 3


def test_listings_by_price_are_globally_sorted(spark):
    rentals_df = make_df(
        spark,
        [
            make_advert(f"r{n}", offer="rent", price=2000 + n * 7919 % 80_000)
            for n in range(300)
        ],
    )
    prices = [
        row.price_per_m2
        for row in summaries.listings_by_price(rentals_df.repartition(5)).collect()
    ]
    assert prices == sorted(prices) and 50 <= prices[0] < prices[-1] <= 1500


def test_applies_custom_rules(spark):
    rules = Rules(
        residential_types=("land",),
        area=Range(1, 15.5),
        price_bands={"swap": Range(1, 2)},
        number_scale=1,
    )
    land_adverts = [
        make_advert(area, kind="land", offer="swap", area=area, price=31)
        for area in ("15.5", "15.6")
    ]
    cleaned_df = cleaning.clean_listings(
        make_df(spark, [*land_adverts, make_advert("flat")]), rules
    )
    assert [(row.id, row.price_per_m2) for row in cleaned_df.collect()] == [("15.5", 2)]


@pytest.mark.parametrize(
    "settings", [{"area": [5, 1]}, {"price_bands": {}}, {"aera": [1, 5]}]
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules.from_dict(settings)


def test_deduplicate_keeps_one_intact_row_regardless_of_input_order(spark):
    expected = make_advert("a", price="1", city="\N{FULLWIDTH TILDE}", text="z")
    duplicates = [
        make_advert("a", created=None, price="0"),
        make_advert("a", price=None),
        make_advert("a", price="1", city="😀", text="a"),
    ]
    for rows in ([expected, *duplicates], [*duplicates, expected, expected]):
        deduped_df = deduplicate(make_df(spark, rows).repartition(3))
        assert [row.asDict() for row in deduplicate(deduped_df).collect()] == [expected]


def test_deduplicate_preserves_non_orderable_columns(spark):
    df = make_df(spark, [make_advert("a"), make_advert("a")]).withColumn(
        "seller.tags", F.expr("map('k', 1)")
    )
    assert [row["seller.tags"] for row in deduplicate(df).collect()] == [{"k": 1}]


def test_flag_latest_marks_exactly_one_of_many_identical_rows(spark, tiny_limits):
    df = make_df(
        spark,
        [make_advert("busy")] * 300
        + [make_advert("busy", created=OLD_TIMESTAMP), make_advert("quiet")],
    ).repartition(6)
    flagged = flag_latest(df, "latest").collect()
    assert len(flagged) == 302
    assert sorted(
        (row.id, row.createdat > OLD_TIMESTAMP) for row in flagged if row.latest
    ) == [("busy", True), ("quiet", True)]


def test_regional_report_boundary_values_and_sort_order(edge, territory):
    expected = [
        (2023, "MORAVSKOSLEZSKÝ KRAJ", "sale", "apartment", 100_000, 100_000),
        (2024, None, "sale", "apartment", 100_000, 100_000),
        (
            2024,
            "HLAVNÍ MĚSTO PRAHA",
            "sale",
            "apartment",
            166_666.666667,
            166_666.666667,
        ),
        (2024, "JIHOMORAVSKÝ KRAJ", "rent", "apartment", 775.01, 775.01),
        (2024, "JIHOMORAVSKÝ KRAJ", "sale", "apartment", 83_499.898, 100_000),
        (2024, "JIHOMORAVSKÝ KRAJ", "sale", "house", 100_000, 100_000),
    ]
    report = regional.regional_report(edge, territory).collect()
    assert [row[:4] for row in report] == [row[:4] for row in expected]
    assert_same_rows(report, expected, tolerance=1e-12)


def test_spelling_variants_double_count_districts_and_repeat_region_labels(spark):
    extra_rows = [
        (20, "Líšeň", 20, "Brno - město", "Jihomoravský kraj"),
        (21, "Hodonín", 70, "Hodonín", "JIHOMORAVSKÝ KRAJ"),
    ]
    territory_df = make_df(spark, TERRITORY + extra_rows, "territory")
    adverts = [
        make_advert("a"),
        make_advert("b", district="Znojmo", price=2_000_000),
        make_advert("c", district="Hodonín"),
    ]
    for exact in (True, False):
        report = regional.regional_report(
            make_df(spark, adverts), territory_df, exact=exact
        ).collect()
        assert sorted((row.kraj, *row[4:]) for row in report) == [
            ("JIHOMORAVSKÝ KRAJ", 80_000, 100_000),
            ("JIHOMORAVSKÝ KRAJ", 100_000, 100_000),
        ]
    with pytest.raises(DataError, match="brno-město"):
        build_region_lookup(territory_df, validate=True)


def test_region_lookup_with_unique_join_keys_passes_validation(territory):
    assert build_region_lookup(territory, validate=True).count() == 6


def test_empty_territory_table_yields_null_regions(spark, edge):
    assert {
        row.kraj
        for row in regional.regional_report(
            edge, make_df(spark, [], "territory")
        ).collect()
    } == {None}


def test_report_from_named_tables_validates_timestamps_and_schema(spark, territory):
    territory.createOrReplaceTempView("register")
    make_df(
        spark, [make_advert("a", created=None), make_advert("b")]
    ).createOrReplaceTempView("undated")
    make_df(
        spark, [make_advert("a", created="junk", kind="land"), make_advert("b")]
    ).createOrReplaceTempView("misdated")
    assert [
        row.rok
        for row in build_regional_report(
            spark, "undated", "register", strict=True
        ).collect()
    ] == [2024, None]
    with pytest.raises(SparkRuntimeException, match="createdat is no time: 'junk'"):
        build_regional_report(spark, "misdated", "register", strict=True).collect()
    with pytest.raises(DataError, match="okres_text"):
        build_regional_report(spark, "undated", "undated")
