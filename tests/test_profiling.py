"""Test data quality checks and their options."""

from decimal import Decimal

from homesift import columns as C
from homesift.operators import monitoring, profiling
from tests.builders import make_advert, make_df


def counts(histogram_df):
    return [tuple(row) for row in histogram_df.collect()]


def test_area_categories_are_sorted_by_descending_count(spark):
    areas = ["16", "16.4", "-3", "0", "16.5", "500.4", "n/a", None, ".", "500.5"]
    adverts_df = make_df(spark, [make_advert("a", area=area) for area in areas])
    expected = [
        ("suspiciously_small", 4),
        ("ok", 3),
        ("missing", 2),
        ("suspiciously_large", 1),
    ]
    assert counts(profiling.area_quality(adverts_df)) == expected
    assert ("unparseable", 1) in counts(
        profiling.area_quality(adverts_df, flag_unparseable=True)
    )
    assert [
        (row.category, row.n)
        for row in profiling.audit(adverts_df).collect()
        if row.check_name == "area"
    ] == expected


def test_non_numeric_price_is_ok_unless_flag_unparseable_is_set(spark):
    adverts_df = make_df(
        spark, [make_advert("a", price=price) for price in ("dohodou", " ", "0.4")]
    )
    assert counts(profiling.price_quality(adverts_df)) == [
        ("ok", 2),
        ("invalid_zero_or_neg", 1),
    ]
    assert counts(profiling.price_quality(adverts_df, flag_unparseable=True))[0] == (
        "unparseable",
        2,
    )


def test_only_null_coordinates_count_as_missing_gps(spark):
    adverts_df = make_df(
        spark,
        [
            make_advert("a", lat=""),
            make_advert("b", lon="."),
            make_advert("c", lat=None),
        ],
    )
    assert counts(profiling.gps_quality(adverts_df)) == [
        ("out_of_range", 2),
        ("missing", 1),
    ]


def test_missing_percentages_round_half_up_and_sort_descending(spark):
    adverts_df = make_df(
        spark, [make_advert("a", district=".")] + [make_advert("b", district=" ")] * 799
    )
    assert tuple(profiling.missing_profile(adverts_df).first()) == (
        C.DISTRICT,
        1,
        800,
        Decimal("0.13"),
    )


def test_suspicious_districts_with_and_without_prefixes(spark):
    adverts_df = make_df(
        spark,
        [
            make_advert("a", district=name)
            for name in ("1. máje", "7", " ", ".", "", None, "Praha 4")
        ],
    )
    assert counts(profiling.suspicious_districts(adverts_df)) == [
        ("",),
        (" ",),
        (".",),
        ("7",),
    ]
    assert counts(profiling.suspicious_districts(adverts_df, n=4, prefix=True))[-1] == (
        "1. máje",
    )


def test_preview_returns_unmodified_input_rows(spark):
    rows = [make_advert(f"a{n}", text=" x\n") for n in range(9)]
    preview_rows = [
        row.asDict() for row in profiling.preview(make_df(spark, rows)).collect()
    ]
    assert len(preview_rows) == 5 and all(row in rows for row in preview_rows)
    assert [
        row.id
        for row in profiling.preview(make_df(spark, rows[::-1]), 2, [C.ID]).collect()
    ] == ["a0", "a1"]


def test_jump_is_flagged_only_when_share_rises_over_25_points_month_over_month(spark):
    def make_monthly_adverts(month, missing_count, row_count=12):
        return [
            make_advert(
                "a", created=f"2024-{month:02}-01", price="" if n < missing_count else 1
            )
            for n in range(row_count)
        ]

    scrapes = (
        make_monthly_adverts(1, 1)
        + make_monthly_adverts(2, 4)
        + make_monthly_adverts(3, 8)
        + make_monthly_adverts(5, 0, row_count=9)
        + make_monthly_adverts(6, 12)
    )
    shares_df = (
        monitoring.portal_quality(make_df(spark, scrapes))
        .filter("field_name = 'price'")
        .orderBy("scrape_month")
    )
    assert [
        (row.previous_share is None, row.jumped) for row in shares_df.collect()
    ] == [
        (True, False),
        (False, False),
        (False, True),
        (True, False),
        (False, False),
    ]
