"""Run jobs on small advert datasets and compare the output with hand-calculated rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from homesift import columns as C
from homesift.catalog import jobs
from tests.builders import make_advert, make_border, update, write_dataset
from tests.compare import assert_same_rows

SOUTH = "JIHOMORAVSKÝ KRAJ"
PRAGUE = "HLAVNÍ MĚSTO PRAHA"
BRNO = "Brno-město"
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


class WorkedExample(NamedTuple):
    tables: dict
    expected: list[tuple]
    among: str = "true"


def make_rent_or_sale_advert(advert_id, price_per_m2=100_000, area=50, **overrides):
    """Build an advert, inferring the offer type (rent or sale) from its price per m²."""
    return make_advert(
        advert_id,
        **{
            "offer": "sale" if price_per_m2 > 3_500 else "rent",
            "price": price_per_m2 * area,
            "area": area,
            **overrides,
        },
    )


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


EXAMPLES = {
    # Reverting to an earlier price starts a new version; timestamp ties resolve to the lower price.
    "listing_price_history": WorkedExample(
        {
            "listings_raw": [
                *[
                    make_advert("a", created=day(n), price=price)
                    for n, price in ((1, 100), (2, 100), (3, 120), (3, 90), (5, 100))
                ],
                make_advert("a", created=day(4), price=0),
                make_advert(".", created=day(1)),
            ]
        },
        [
            ("a", 1, 100, day(1), day(3), 2, None),
            ("a", 2, 90, day(3), day(5), 1, -10),
            ("a", 3, 100, day(5), None, 1, 10),
        ],
    ),
    # February has no scrapes, but 'a' is still active; April has no active listings and so no row.
    "active_stock": WorkedExample(
        {
            "listings_raw": [
                make_advert(advert_id, created=f"2024-{month_day}")
                for advert_id, month_day in (
                    ("a", "01-10"),
                    ("a", "03-10"),
                    ("b", "01-05"),
                    ("c", "03-01"),
                    ("c", "03-06"),
                    ("d", "05-02"),
                )
            ]
        },
        [
            ("sale", JAN, 2, 2, 1, 0),
            ("sale", FEB, 1, 0, 0, None),
            ("sale", MAR, 2, 1, 2, 32.5),
            ("sale", date(2024, 5, 1), 1, 1, 1, 0),
        ],
    ),
    # The listing with no location or year forms null-key groups, separate from the rollup totals.
    "price_rollup": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a", 10_000),
                make_rent_or_sale_advert("b", 20_000, district="Znojmo"),
                make_rent_or_sale_advert("c", 60_000, district="?", created=""),
            ]
        },
        [
            (*group_keys, "sale", count, float(mean), float(median))
            for *group_keys, count, mean, median in (
                ("country", True, None, None, None, 3, 30_000, 20_000),
                ("country", False, None, None, 2024, 2, 15_000, 15_000),
                ("country", False, None, None, None, 1, 60_000, 60_000),
                ("kraj", True, SOUTH, None, None, 2, 15_000, 15_000),
                ("kraj", False, SOUTH, None, 2024, 2, 15_000, 15_000),
                ("kraj", True, None, None, None, 1, 60_000, 60_000),
                ("kraj", False, None, None, None, 1, 60_000, 60_000),
                ("okres", True, SOUTH, BRNO, None, 1, 10_000, 10_000),
                ("okres", False, SOUTH, BRNO, 2024, 1, 10_000, 10_000),
                ("okres", True, SOUTH, "Znojmo", None, 1, 20_000, 20_000),
                ("okres", False, SOUTH, "Znojmo", 2024, 1, 20_000, 20_000),
                ("okres", True, None, None, None, 1, 60_000, 60_000),
                ("okres", False, None, None, None, 1, 60_000, 60_000),
            )
        ],
    ),
    # January 2023 stays in the rolling window through December, leaving the January 2024 window empty.
    "rolling_median_prices": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a", 10_000, created="2023-01-31"),
                make_rent_or_sale_advert("b", 20_000, created="2023-01-01"),
                make_rent_or_sale_advert("c", 70_000, created=FEB),
            ]
        },
        [
            (SOUTH, "sale", date(2023, 1, 1), 2, 2, 15_000),
            *[
                (SOUTH, "sale", date(2023, month, 1), 0, 2, 15_000)
                for month in range(2, 13)
            ],
            (SOUTH, "sale", JAN, 0, 0, None),
            (SOUTH, "sale", FEB, 1, 1, 70_000),
        ],
    ),
    # 2022 is missing, so 2023 has a price index but null year-on-year growth.
    "year_on_year_prices": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert(year, price_per_m2, created=f"{year}-05-05")
                for year, price_per_m2 in (
                    (2020, 40_000),
                    (2021, 50_000),
                    (2023, 30_000),
                )
            ]
        },
        [
            (SOUTH, "sale", "apartment", 2020, 1, 40_000, None, 100),
            (SOUTH, "sale", "apartment", 2021, 1, 50_000, 1.25, 125),
            (SOUTH, "sale", "apartment", 2023, 1, 30_000, None, 75),
        ],
    ),
    # Tied listings share a rank and leave a gap after it.
    "listing_price_ranks": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a", 30_000),
                make_rent_or_sale_advert("b", 30_000),
                make_rent_or_sale_advert("c", 10_000),
                make_rent_or_sale_advert("d", 20_000, district="?"),
                make_rent_or_sale_advert("r", 200),
            ]
        },
        [
            ("a", 30_000, 1, 1, 3),
            ("b", 30_000, 1, 1, 3),
            ("c", 10_000, 0.25, 3, 3),
            ("d", 20_000, 0.5, None, None),
            ("r", 200, 1, 1, 1),
        ],
    ),
    "rental_yield": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a", 200),
                make_rent_or_sale_advert("b", 300),
                make_rent_or_sale_advert("c"),
                make_rent_or_sale_advert("d", 150, district="Znojmo"),
                make_rent_or_sale_advert("e", district="?"),
            ]
        },
        [
            (BRNO, 2024, "apartment", 2, 1, 250, 100_000, 3),
            ("Znojmo", 2024, "apartment", 1, 0, 150, None, None),
        ],
    ),
    # The two points fall into different cells only at the finest grid resolution.
    "price_map_grid": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a", 10_000, lat=49, lon=16),
                make_rent_or_sale_advert("b", 30_000, lat=49.02, lon=16.05),
                make_rent_or_sale_advert("c", lat=40),
            ]
        },
        [
            (4, 196, 64, "sale", 2, 20_000, 20_000),
            (16, 784, 256, "sale", 2, 20_000, 20_000),
            (64, 3136, 1024, "sale", 1, 10_000, 10_000),
            (64, 3137, 1027, "sale", 1, 30_000, 30_000),
        ],
    ),
    # The latest non-null wage revision is used, with no fallback to another year.
    "wage_affordability": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a"),
                make_rent_or_sale_advert("b", created="2023-01-01"),
            ],
            "region_indicators": [
                ("Jihomoravský kraj", 2024, "wage", 50_000.0, JAN),
                (SOUTH, 2024, "wage", 40_000.0, FEB),
                (SOUTH, 2024, "wage", None, MAR),
                (SOUTH, 2023, "fertility", 1.5, APR),
            ],
        },
        [
            (SOUTH, 2024, "sale", 1, 100_000, 40_000, 2.5),
            (SOUTH, 2023, "sale", 1, 100_000, None, None),
        ],
    ),
    # Later micro-batches move Prague's only listing to another region and delete the only rental.
    "stream_live_market": WorkedExample(
        {
            "listing_updates": [
                update(1, "a", 1, district="Praha"),
                update(2, "r", 1, offer="rent", price=9_000),
                update(3, "a", 5, price=3_000_000),
                update(4, "r", 5, "delete"),
                update(5, "r", 2, offer="rent", price=9_500),
                update(6, "b", 1),
            ]
        },
        [(SOUTH, "sale", 2, 80_000)],
    ),
    "reconcile_scrape_runs": WorkedExample(
        {
            "scrape_runs": [
                (1, "p", 1),
                (2, "p", 2),
                (3, "p", 0),
                (4, "p", None),
                (5, "p", 0),
            ],
            "scrape_items": [
                (run_id, run_id, day(1), None) for run_id in (1, 1, 2, 2, 3, 6)
            ],
        },
        [
            (1, "p", 1, 1, 1, "complete"),
            (2, "p", 2, 1, 1, "short"),
            (3, "p", 0, 1, 0, "surplus"),
            (4, "p", None, 0, 0, "open"),
            (5, "p", 0, 0, 0, "complete"),
            (6, None, None, 1, 0, "unlogged"),
        ],
    ),
    "duplicate_conflicts": WorkedExample(
        {
            "listings_raw": [
                make_advert("a"),
                make_advert("a"),
                make_advert("b"),
                make_advert("b", area="50.0", city=None),
                make_advert(None),
                make_advert(None, url=1),
            ]
        },
        [
            (col_name, 2, *((1, 0.5) if col_name in (C.AREA, C.CITY) else (0, 0)))
            for col_name in C.FULL_SCRAPE_COLUMNS[1:]
        ],
    ),
    # The 2023 scrape is valid, but deduplication drops it because it is not the advert's latest record.
    "duplicate_bias": WorkedExample(
        {
            "listings_raw": [
                *[make_rent_or_sale_advert("a", 10_000)] * 3,
                make_rent_or_sale_advert("b", 30_000),
                make_rent_or_sale_advert("b", 50_000, created="2023-01-01"),
            ]
        },
        [
            (2024, "sale", 4, 2, 15_000, 20_000, 0.75),
            (2023, "sale", 1, 0, 50_000, None, None),
        ],
    ),
    "workflow_disagreement": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("both"),
                make_rent_or_sale_advert(None, lat=""),
                make_rent_or_sale_advert("dear", 400_000),
                make_rent_or_sale_advert("sold"),
                make_rent_or_sale_advert("sold", kind="land", created="2025"),
            ]
        },
        [
            (None, "staged", "sale", 100_000, True),
            ("dear", "regional", "sale", 400_000, True),
            ("sold", "staged", "sale", 100_000, False),
        ],
    ),
    # The rental at 25 per m² passes once the price range is widened by a factor of 2;
    # its 16 m² area fails only the strictest minimum area threshold.
    "threshold_sensitivity": WorkedExample(
        {
            "listings_raw": [
                make_rent_or_sale_advert("a", 25, area=16, district=None, lat=None),
                make_rent_or_sale_advert("b", 75, area=251),
            ]
        },
        [
            *[("rent", min_area, 250, 1, 0, None) for min_area in (16, 25)],
            ("rent", 16, 250, 2, 1, 25),
            ("rent", 25, 250, 2, 0, None),
            *[("rent", min_area, 500, 1, 1, 75) for min_area in (16, 25)],
            ("rent", 16, 500, 2, 2, 50),
            ("rent", 25, 500, 2, 1, 75),
        ],
        "offer_type = 'rent' AND min_area > 10 AND max_area < 1000 AND widening < 4",
    ),
    "price_on_request_share": WorkedExample(
        {
            "listings_raw": [
                *[
                    make_advert(area, price=price, area=area)
                    for price, area in (("", 60), (".", 81), (None, 900), ("0", 40))
                ],
                make_advert("elsewhere", price=" ", district=None, offer=None),
            ]
        },
        [
            (SOUTH, "sale", "apartment", 4, 3, 0.75, 70.5, 40),
            (None, None, "apartment", 1, 0, 0, None, 50),
        ],
    ),
    # The city name Lhota is ambiguous: it matches two districts.
    "district_from_city": WorkedExample(
        {
            "listings_raw": [
                make_advert("matched"),
                *[
                    make_advert(city, city=city, district="?")
                    for city in (" ZNOJMO ", "Lhota", "Praha 4", "")
                ],
            ]
        },
        [(" ZNOJMO ", 1, 30), ("Lhota", 2, None), ("Praha 4", 0, None), ("", 0, None)],
    ),
    # A point on a shared border is assigned to the district with the lower code.
    "district_coordinate_conflicts": WorkedExample(
        {
            "listings_raw": [
                make_advert(lon, lat=49.5, lon=lon) for lon in (16.5, 16, 15.5, 13)
            ],
            "district_borders": [
                make_border(code, (49, lon), (49, lon + 1), (50, lon + 1), (50, lon))
                for code, lon in ((20, 16), (30, 15))
            ],
        },
        [
            (BRNO, 20, 2, 0.5, False),
            (BRNO, 30, 1, 0.25, True),
            (BRNO, None, 1, 0.25, True),
        ],
    ),
    "region_from_nearby_listings": WorkedExample(
        {
            "listings_raw": [
                make_advert("a"),
                make_advert("b", district="Praha"),
                make_advert("tie", district="", lat=49.125),
                make_advert("alone", district="", lat=49.25),
            ]
        },
        [("tie", PRAGUE, 1, 2), ("alone", None, 0, 0)],
    ),
    "column_profile": WorkedExample(
        {
            "listings_raw": [
                make_advert(None, created=""),
                make_advert(".", created=None),
                make_advert(".", created=None),
            ]
        },
        [
            ("listings_raw", "id", 1, "string", 2, 3),
            ("listings_raw", "createdat", 2, "string", 1, 3),
            ("territory", "obec_kod", 1, "bigint", 8, 8),
            ("territory", "obec_text", 2, "string", 8, 8),
        ],
        "column_no <= 2",
    ),
    # The delete for 'b' is ignored because it has the same timestamp as its first update; the feed ends on day 10.
    "time_to_withdrawal": WorkedExample(
        {
            "listings_raw": [make_advert("old", kind="land")],
            "listing_updates": [
                *[
                    update(i, advert_id, start_day)
                    for i, (advert_id, start_day) in enumerate(
                        (("a", 0), ("b", 7.5), ("c", 0), ("d", 9), ("old", 0), ("a", 4))
                    )
                ],
                *[
                    update(10 + i, advert_id, end_day, "delete")
                    for i, (advert_id, end_day) in enumerate(
                        (("a", 2.9), ("a", 6), ("b", 7.5), ("c", 5))
                    )
                ],
                update(20, None, 10, "error"),
            ],
        },
        [
            ("sale", "apartment", 1, 4, 0, 1, 1),
            ("sale", "apartment", 2, 3, 1, 1, 2 / 3),
            ("sale", "apartment", 5, 1, 1, 0, 0),
        ],
    ),
    "release_changes": WorkedExample(
        {
            "listings_raw": [
                make_advert("same"),
                make_advert(None),
                make_advert("spoiled"),
            ],
            "listing_updates": [
                update(1, "same", 1, created="2025", lat=50),
                update(2, None, 1, created="2025", area=30, city=None),
                update(3, "spoiled", 1, created="2025", price=""),
                update(4, "new", 1),
                update(5, "same", 2, "delete"),
            ],
        },
        [
            (
                None,
                "changed",
                "data_livingarea,data_city",
                100_000,
                Decimal("166666.666667"),
            ),
            ("spoiled", "removed", None, 100_000, None),
            ("new", "added", None, None, 100_000),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures by job name, running the selected examples concurrently as one small job leaves most cores idle."""

    def run_job(job_name, data_dir):
        return (
            jobs()[job_name](
                spark.newSession(), write_dataset(data_dir, **EXAMPLES[job_name].tables)
            )
            .filter(EXAMPLES[job_name].among)
            .collect()
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job_name: pool.submit(run_job, job_name, tmp_path_factory.mktemp(job_name))
            for job_name in selected_jobs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
