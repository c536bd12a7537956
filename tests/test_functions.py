"""Tests for column expressions, using synthetic strings that are mostly malformed on purpose."""

import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homesift import DEFAULT_RULES
from homesift.functions import descriptions, names, parsing
from homesift.functions.geo import distance_m
from homesift.functions.times import epoch_micros
from homesift.session import configured

NBSP = "\N{NO-BREAK SPACE}"


def assert_text_mapping(spark, column_fn, expected):
    """Assert that ``column_fn`` maps each input string in ``expected`` to its expected value."""
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", column_fn(F.col("text"))).collect()) == expected


def test_to_amount_rounds_half_away_from_zero(spark):
    expected = {
        "15.4": 15,
        "15.5": 16,
        "-15.5": -16,
        "0.4": 0,
        ".5": 1,
        "7.": 7,
        "+45E2": 4500,
        " \t12\r\n": 12,
    }
    assert_text_mapping(spark, parsing.to_amount, expected)
    assert_text_mapping(
        spark,
        lambda text: parsing.to_amount(text, scale=1),
        {"15.45": Decimal("15.5"), "5e-2": Decimal("0.1")},
    )


def test_to_amount_at_decimal_precision_limits(spark):
    expected = {
        "9" * 38: 10**38 - 1,
        "9" * 38 + ".5": None,
        "1e38": None,
        "1e999999999": None,
        "1e-999999999": 0,
    }
    assert_text_mapping(
        spark, parsing.to_amount, {**expected, "0e50": 0, "0" * 50 + "1": 1}
    )


@pytest.mark.parametrize("parse", [parsing.to_amount, parsing.to_double])
def test_malformed_and_non_ascii_numbers_parse_to_null(spark, parse):
    texts = [
        None,
        "",
        ".",
        " ",
        "54,5",
        "4 500",
        "NaN",
        "Infinity",
        "50d",
        "1f",
        "0x10",
        "1_0",
        "1e",
        "٣",
        "\x001",
    ]
    assert_text_mapping(spark, parse, dict.fromkeys([*texts, f"{NBSP}1"]))


@given(
    st.lists(
        st.tuples(st.integers(-(10**30), 10**30), st.integers(-600, 600)),
        min_size=50,
        max_size=100,
    )
)
def test_price_per_m2_is_exact_to_six_decimal_places(spark, pairs):
    def divide_to_millionths(price, area):
        exact = Fraction(price, area) * 10**6
        return int(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)

    df = spark.createDataFrame(
        [(str(price), str(area)) for price, area in pairs], "price string, area string"
    )
    actual = [
        ppm for (ppm,) in df.select(parsing.price_per_m2(df.price, df.area)).collect()
    ]
    assert actual == [
        Decimal(f"{divide_to_millionths(price, area)}e-6") if area else None
        for price, area in pairs
    ]


def test_price_per_m2_is_null_beyond_32_integer_digits(spark):
    assert_text_mapping(
        spark,
        lambda text: parsing.price_per_m2(text, F.lit("1")),
        {"9" * 32: 10**32 - 1, "1e32": None},
    )


def test_parses_czech_formatted_numbers(spark):
    expected = {
        f"4{NBSP}500 000 Kč": 4500000,
        "54,5 m²": 54.5,
        "26800,-": 26800,
        "73m2": 73,
    }
    assert_text_mapping(
        spark,
        parsing.from_local_style,
        {**expected, "5 KČ": None, "5,- Kč": None, "1,2,3": None, " ": None},
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Prague", "Pacific/Kiritimati"])
def test_timestamps_preserve_wall_clock_time_in_any_session_time_zone(spark, zone):
    valid_timestamps = {
        "2023-12-31T23:30:00-02:00": datetime(2023, 12, 31, 23, 30),
        "2023-03-26 02:30:00": datetime(2023, 3, 26, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-01T00:00:00.9999999Z": datetime(2024, 1, 1, 0, 0, 0, 999999),
    }
    invalid_timestamps = [
        None,
        "",
        "2023-02-30",
        "2024",
        "2024-1-1",
        "2024-01-01Z",
        "2024-01-01T10:00",
        "2024-01-01\n",
    ]
    invalid_timestamps += [
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        " 2024-01-01",
        "0000-01-01",
    ]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert_text_mapping(
            spark,
            parsing.to_time,
            {**valid_timestamps, **dict.fromkeys(invalid_timestamps)},
        )
        assert_text_mapping(
            spark,
            lambda text: epoch_micros(parsing.to_time(text)),
            {"2023-03-26T02:30:00.000001": 1679797800000001},
        )


def test_normalize_key(spark):
    expected = {
        "  Brno \t-\n Město ": "brno-město",
        "a - - b": "a--b",
        "ŽĎÁR   NAD\r\nSÁZAVOU": "žďár nad sázavou",
        "\tZnojmo": " znojmo",
        f"Brno{NBSP}– město": f"brno{NBSP}– město",
        None: None,
    }
    assert_text_mapping(spark, names.normalize_key, expected)


def test_aliases_match_full_untrimmed_text_case_insensitively(spark):
    expected = {
        "HLAVNÍ MĚSTO PRAHA": "praha",
        "ostrava": "ostrava-město",
        "Ostrava ": "ostrava",
        "\tCheb": "cheb",
    }
    assert_text_mapping(
        spark,
        lambda text: names.district_key(text, DEFAULT_RULES.district_aliases),
        expected,
    )
    assert_text_mapping(
        spark,
        lambda text: names.apply_aliases(text, {"a_%": "b"}),
        {"A_%": "b", "axy": "axy", None: None},
    )
    assert_text_mapping(
        spark, lambda text: names.apply_aliases(text, {}), {"Ostrava": "Ostrava"}
    )


def test_extracts_portal_from_url(spark):
    expected = {
        "HTTPS://A.Example/x": "a.example",
        "a://b?c=d://e/f": "b?c=d:",
        "a:///x": "",
        "a.example/x": None,
    }
    assert_text_mapping(spark, names.portal_of, expected)


@given(st.lists(st.text(f"12m2²,. {NBSP}", max_size=16), min_size=150, max_size=300))
def test_area_mentions_returns_leftmost_regex_matches(spark, texts):
    reference_pattern = re.compile(f"([0-9]+(?:[.,][0-9]+)?)[ {NBSP}]?m[²2]")
    texts = [*texts, "5m230 m2", "1.2.300 m2", "m12m2"]
    assert_text_mapping(
        spark,
        descriptions.area_mentions,
        {text: reference_pattern.findall(text) for text in texts},
    )


def test_finds_first_plausible_area_at_end_of_long_text(spark):
    def extract_area(text):
        return descriptions.first_plausible_area(
            descriptions.area_mentions(text), DEFAULT_RULES.area
        )

    expected = {
        "7" * 200_000 + " a 15,5 m²": 16,
        "sklep 15.4m2, 500,5 m2, 500.4 m²": 500,
        "9" * 50 + "m2": None,
    }
    assert_text_mapping(spark, extract_area, {**expected, None: None})


def test_extracts_layout_and_offer_type_from_description(spark):
    assert_text_mapping(
        spark,
        descriptions.layout,
        {"Byt 2+kk, 54 m²": "2+kk", "12+1 a 3+10": None, None: None},
    )
    expected = {
        "PRONÁJEM bytu": "rent",
        "Dům na prodej": "sale",
        "Prodej či pronájem": None,
        None: None,
    }
    assert_text_mapping(spark, descriptions.announced_offer, expected)


def test_great_circle_distance(spark):
    pairs = [(49.0, 16.0, 50.0, 16.0), (0.0, 0.0, 0.0, 180.0), (49.2, 16.6, 49.2, 16.6)]
    points_df = spark.createDataFrame(pairs)
    assert [
        metres for (metres,) in points_df.select(distance_m(*points_df)).collect()
    ] == [111_195, 20_015_087, 0]
