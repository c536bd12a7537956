"""A synthetic edge-case dataset with many ties, boundary values, hot keys and malformed values."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    START,
    TERRITORY,
    make_advert,
    make_border,
    update,
    write_dataset,
)

_DISTRICTS = [
    "Brno-město",
    "Praha",
    "Znojmo",
    "Hodonín",
    "Frýdek-Místek",
    "České Budějovice",
]
_BLANKS = [None, "", ".", " "]
_EDGE_CASE_VALUES = {
    "created": [
        *_BLANKS,
        "2023-02-30",
        "2024-02-29",
        "2023-03-26 02:30:00",
        "2023-12-31T23:30:00-02:00",
        "2024-01-01T00:30:00+01:00",
        "2022-05-05T10:00:00.1234567Z",
        "2022-05-05T24:00:00",
        "2022-05-05T10:00",
        "2022-05-05Z",
        "2019-01-01",
        "2022",
        "včera",
    ],
    "offer": [None, "", "SALE", "auction"],
    "kind": [None, "", "land", "House", "house "],
    "price": [
        *_BLANKS,
        "0",
        "0.4",
        "0.5",
        "-50",
        "45E5",
        "\t3000000\n",
        "4 500 000 Kč",
        "9500,-",
        "NaN",
        "9" * 20,
    ],
    "area": [
        *_BLANKS,
        *"0 15.4 15.5 16 500 500.4 500.5 10 1000 54,5".split(),
        "54 m²",
        "5e1",
        "50d",
    ],
    "city": [*_BLANKS, " LHOTA ", "Praha 4", "Frýdek - Místek", "Samota"],
    "district": [
        *_BLANKS,
        "602",
        "602\n",
        "7",
        "1. máje",
        "HLAVNÍ MĚSTO PRAHA",
        "ostrava",
        "Ostrava ",
        "\tZnojmo",
        "Znojno",
        "Brno \t-\n město",
        "Brno–město",
        "České   Budějovice",
        "Ceske Budejovice",
        "České\N{NO-BREAK SPACE}Budějovice",
        "Prah😀",
        "\N{FULLWIDTH TILDE}",
        "Bezkrají",
    ],
    "lat": [
        *_BLANKS,
        "0",
        "NaN",
        "48.5",
        "51.1",
        "51.100001",
        "49,2",
        " 49.5 ",
        "4.95e1",
    ],
    "lon": [*_BLANKS, "12.0", "18.9", "21.2", "16.5", "Infinity"],
    "url": [
        None,
        "",
        "portal.example/1",
        "HTTPS://PORTAL.EXAMPLE",
        "https:///1",
        "a://b.example?x=c://d/",
    ],
    "images": [None, '["a.jpg"]'],
    "text": [
        None,
        "",
        "Sklep 2 m², byt 15,5m2.",
        "1.2.300 m2",
        "5m230 m2",
        "60  m² a 70 M2",
        'a "b" \\ c\r\nd',
    ],
}

_TERRITORY = [
    *TERRITORY,
    (9, "Líšeň", 20, "Brno - město", "Jihomoravský kraj", 49.2, 16.6),
    (10, "Hodonín", 70, "Hodonín", "JIHOMORAVSKÝ KRAJ", 48.85, 17.13),
    (11, "Samota", None, None, None, 50.5, None),
    (12, ".", 80, "Bezkrají", None, -33.9, -170.0),
]

_BORDERS = [
    make_border(
        20,
        (49, 16),
        (49, 17),
        (49.5, 17),
        (49.5, 16.75),
        (49.125, 16.5),
        (49.5, 16.25),
        (49.5, 16),
    ),
    make_border(30, (48.5, 15.5), (48.5, 16.5), (49.25, 16.5), (49.25, 15.5)),
    make_border(10, (49.5, 16), (50.5, 15), (49.5, 11), (48, 14)),
    make_border(90, (10, 10), (11, 10), (10, 11)),
]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    listings = [
        make_advert(_random_id(rng), **_random_fields(rng)) for _ in range(1100)
    ]
    listings += [make_advert("busy", **_random_fields(rng)) for _ in range(200)]
    listings += [
        make_advert(f"copy{n}", created=_random_time(rng).isoformat())
        for n in range(200)
    ]
    updates = [_random_update(rng, update_id) for update_id in range(700)]
    items = [_random_item(rng, item_id) for item_id in range(200)]
    return write_dataset(
        folder,
        _with_duplicates(rng, listings),
        listing_updates=_with_duplicates(rng, updates),
        scrape_items=_with_duplicates(rng, items),
        scrape_runs=[
            (
                run_id,
                f"portal{run_id % 2}.example",
                rng.choice([None, 0, 24, 25]),
                "succeeded" if run_id % 4 else "failed",
            )
            for run_id in range(1, 10)
        ],
        territory=_TERRITORY,
        district_borders=_BORDERS,
        region_indicators=[_random_indicator(rng) for _ in range(120)],
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    duplicated_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 60
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def _random_id(rng: Random, num_ids: int = 800) -> str | None:
    return (
        rng.choice([*_BLANKS, "A1", "a1 "])
        if rng.random() < 0.05
        else f"a{rng.randrange(num_ids)}"
    )


def _random_time(rng: Random) -> datetime:
    return datetime(2021, 11, 1) + timedelta(
        days=3 * rng.randrange(300), microseconds=rng.choice([0, 0, 1])
    )


def _random_fields(rng: Random) -> dict:
    offer = rng.choice(["rent", "sale", "sale"])
    area = rng.choice([30, 50, 50, 77, 120])
    prices_per_m2 = {
        "rent": [49, 50, 190, 200, 333, 1500],
        "sale": [5000, 47500, 50000, 52500, 77777, 300000, 300001],
    }
    base_fields = {
        "created": _random_time(rng).isoformat(),
        "offer": offer,
        "kind": rng.choice(["apartment", "apartment", "house"]),
        "price": rng.choice(prices_per_m2[offer]) * area + rng.choice([0, 0, 0, 1]),
        "area": area,
        "city": rng.choice(["Brno", "Lhota", "Praha"]),
        "district": rng.choice(_DISTRICTS),
        "lat": round(
            49 + rng.randrange(5) / 8 + rng.choice([0, 0, 0.0003, 0.03125]), 6
        ),
        "lon": round(
            16 + rng.randrange(5) / 4 + rng.choice([0, 0, 0.0006, -0.03125]), 6
        ),
        "text": f"Prodej bytu {area // 25}+kk, {area} m².",
    }
    return {
        **base_fields,
        **{
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.12
        },
    }


def _random_update(rng: Random, update_id: int) -> dict:
    advert_id = "busy" if update_id % 3 == 0 else _random_id(rng, 60)
    change_type = rng.choice(["upsert"] * 6 + ["delete", "delete", "error", "UPSERT"])
    delay = rng.choice([0, 0, 0, -0.5, 1, 1.0001, 7, 7.0001])
    return update(
        update_id,
        advert_id,
        55 + rng.randrange(60) / 2,
        change_type,
        delay,
        **_random_fields(rng),
    )


def _random_item(rng: Random, item_id: int) -> tuple:
    data = {
        "priceTotal": rng.choice([None, "", 4500000, 24800.5]),
        "gpsCoord": rng.choice(
            [None, "", "49;16", [1], 7, {"lat": 49.25, "lon": "16.60"}]
        ),
        "city": rng.choice([None, ' Br"no\\ 12, ', "Žďár 😀"]),
        rng.choice(["tags", "Type", "a.b", ""]): rng.choice(
            [True, [], {"x": 1}, -1, None]
        ),
    }
    record = {
        "data": rng.choice([data] * 9 + [{}, None, "x", [data]]),
        "id": rng.choice([*_BLANKS, "a1", 7]),
    }
    payload = json.dumps(
        record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    edge_case_payloads = [
        None,
        "",
        "null",
        "<html>",
        payload[:-1],
        payload + "}",
        payload * 2,
        f"[{payload}]",
        f" {payload}\n",
    ]
    fetched_at = START + timedelta(days=rng.randrange(0, 90, 15))
    return (
        item_id,
        rng.randrange(8),
        fetched_at,
        rng.choice(edge_case_payloads) if rng.random() < 0.3 else payload,
    )


def _random_indicator(rng: Random) -> tuple:
    region = rng.choice([*sorted({row[4] for row in _TERRITORY if row[4]}), "Česko"])
    value = rng.choice([None, 0.0, 30000.0, 30000.0, 35000.5, 41000.0])
    published_on = date(2025, 1, rng.randint(1, 3))
    return (
        region,
        rng.randint(2021, 2024),
        rng.choice(["wage", "fertility"]),
        value,
        published_on,
    )
