"""Test recovery and imputation of missing advert values against hand-computed results."""

from homesift.plans import recovery
from tests.builders import make_advert, write_dataset
from tests.compare import assert_same_rows


def test_listings_are_recovered_only_from_values_stated_in_advert(spark, tmp_path):
    adverts = [
        make_advert("fine"),
        make_advert("styled", price="5 000 000 Kč", area="49,5 m²"),
        make_advert("described", area="", text="Byt 2+kk, 40 m². Sklep 20 m²."),
        make_advert("garden only", area="", text="Dům 4+1. Zahrada 300 m²."),
        make_advert("garden first", area="", text="Zahrada 300 m². Byt 2+kk, 40 m²."),
        make_advert("third floor", area="", text="Byt 2+kk, 3. patro. Zahrada 300 m²."),
        make_advert("readable but tiny", area="5", text="Byt 2+kk, 50 m²."),
        make_advert("still too cheap", price="5 000 Kč"),
    ]
    recovered_df = recovery.rescued_listings(spark, write_dataset(tmp_path, adverts))
    expected = [
        ("styled", 100_000, "local_style", "local_style"),
        ("described", 125_000, "stated", "description"),
    ]
    expected.append(("garden first", 125_000, "stated", "description"))
    assert_same_rows(
        recovered_df.select("id", "ppm", "price_source", "area_source").collect(),
        expected,
    )


def test_consolidation_takes_both_coordinates_from_same_scrape(spark, tmp_path):
    adverts = [
        make_advert(
            "a", created="2024-03-01", price="", lat="49.3", lon=None, city=None
        ),
        make_advert(
            "a", created="2024-02-01", price=" ", lat="0", lon="16.7", city="."
        ),
        make_advert("a", created="2024-01-01", city=""),
    ]
    (record,) = recovery.consolidate_scrapes(
        spark, write_dataset(tmp_path, adverts)
    ).collect()
    assert record == ("a", 3, " ", "50", None, "Brno-město", "49.2", "16.6", 2)


def test_area_is_imputed_from_most_specific_level_with_enough_donors(spark, tmp_path):
    donors = [make_advert(f"b{n}", area=40 + n) for n in range(5)] + [
        make_advert("z", district="Znojmo", area=90)
    ]
    donors.append(make_advert("p", district="Praha", area=100))
    overrides_by_level = {
        "okres": {},
        "kraj": {"district": "Znojmo"},
        "country": {"district": "Praha"},
        "none": {"kind": "house"},
    }
    data_dir = write_dataset(
        tmp_path,
        donors
        + [
            make_advert(level, area="9", **overrides)
            for level, overrides in overrides_by_level.items()
        ],
    )
    imputed_df = recovery.impute_living_area(spark, data_dir).filter(
        "area_source <> 'stated'"
    )
    expected = {"okres": 42.0, "kraj": 42.5, "country": 43.0, "none": None}
    assert_same_rows(
        imputed_df.collect(), [(level, area, level) for level, area in expected.items()]
    )


def test_alias_is_suggested_within_one_edit_per_three_characters(spark, tmp_path):
    spellings = ["Znojmo", "Znoj", "Zno", "Prah😀", " ", "."]
    unmatched_df = recovery.unmatched_districts(
        spark, write_dataset(tmp_path, [make_advert(s, district=s) for s in spellings])
    )
    expected = [
        ("znoj", 1, "znojmo", 2),
        ("zno", 1, None, None),
        ("prah😀", 1, "praha", 1),
        ("", 1, None, None),
    ]
    assert_same_rows(unmatched_df.collect(), expected)
