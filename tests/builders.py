"""Builders for small input tables. All adverts, prices and municipality codes are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from homesift import columns as C
from homesift.session import (
    BROADCAST_ROWS,
    COARSE_QUANTILE_BYTES,
    HOT_KEY_ROWS,
    TASK_EDGES,
)

TINY_LIMITS = {
    BROADCAST_ROWS.key: 2,
    HOT_KEY_ROWS.key: 40,
    TASK_EDGES.key: 10,
    COARSE_QUANTILE_BYTES.key: 0,
}

START = datetime(2025, 1, 6)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")
_TABLE_SCHEMAS = {
    "listings_raw": dict.fromkeys(C.FULL_SCRAPE_COLUMNS, _TEXT),
    "listing_updates": {
        "update_id": _LONG,
        "changed_at": _TIME,
        "received_at": _TIME,
        "change_type": _TEXT,
        **dict.fromkeys(C.SCRAPE_COLUMNS, _TEXT),
    },
    "scrape_items": {
        "item_id": _LONG,
        "run_id": _LONG,
        "fetched_at": _TIME,
        "payload": _TEXT,
    },
    "scrape_runs": {
        "run_id": _LONG,
        "portal": _TEXT,
        "item_count": _LONG,
        "run_status": _TEXT,
    },
    "territory": {
        "obec_kod": _LONG,
        "obec_text": _TEXT,
        "okres_kod": _LONG,
        "okres_text": _TEXT,
        "kraj_text": _TEXT,
        "lat": _DOUBLE,
        "lon": _DOUBLE,
    },
    "district_borders": {
        "okres_kod": _LONG,
        "ring": pa.list_(pa.struct({"lat": _DOUBLE, "lon": _DOUBLE})),
    },
    "region_indicators": {
        "kraj_text": _TEXT,
        "rok": pa.int32(),
        "ukazatel": _TEXT,
        "hodnota": _DOUBLE,
        "published_on": pa.date32(),
    },
}

_DEFAULT_ADVERT = {
    "created": "2024-06-01T10:00:00.000Z",
    "offer": "sale",
    "kind": "apartment",
    "price": "5000000",
    "area": "50",
    "city": "Brno",
    "district": "Brno-město",
    "lat": "49.2",
    "lon": "16.6",
    "url": "https://portal.example/1",
    "images": "[]",
    "text": None,
}

TERRITORY = [
    (1, "Praha", 10, "Praha", "Hlavní město Praha", 50.08, 14.43),
    (2, "Brno", 20, "Brno-město", "Jihomoravský kraj", 49.2, 16.6),
    (3, "Lhota", 20, "Brno-město", "Jihomoravský kraj", 49.25, 16.5),
    (4, "Znojmo", 30, "Znojmo", "Jihomoravský kraj", 48.86, 16.05),
    (5, "Lhota", 30, "Znojmo", "Jihomoravský kraj", 48.9, 16.2),
    (6, "Ostrava", 40, "Ostrava-město", "Moravskoslezský kraj", 49.83, 18.28),
    (7, "Frýdek-Místek", 50, "Frýdek - Místek", "Moravskoslezský kraj", 49.68, 18.35),
    (8, "České Budějovice", 60, "České Budějovice", "Jihočeský kraj", 48.97, 14.47),
]


def make_advert(advert_id: str | None, **overrides: object) -> dict:
    """Build a valid raw advert for a flat in Brno at 100,000 CZK per m², then apply ``overrides``."""
    values = {**_DEFAULT_ADVERT, **overrides}.values()
    string_values = [
        None if value is None else str(value) for value in (advert_id, *values)
    ]
    return dict(zip(C.FULL_SCRAPE_COLUMNS, string_values, strict=True))


def update(
    update_id: int,
    advert_id: str | None,
    day: float,
    change: str = "upsert",
    delay: float = 0,
    **overrides: object,
) -> dict:
    """Build an update made ``day`` days after ``START`` and received ``delay`` days later."""
    changed_at = START + timedelta(days=day)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(days=delay),
    }
    return {
        "update_id": update_id,
        **timestamps,
        "change_type": change,
        **make_advert(advert_id, **overrides),
    }


def make_border(district_code: int, *vertices: tuple[float, float]) -> dict:
    return {
        "okres_kod": district_code,
        "ring": [{"lat": lat, "lon": lon} for lat, lon in (*vertices, vertices[0])],
    }


def make_arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = _TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    table_name: str = "listings_raw",
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dataset(
    folder: Path,
    listings_raw: Iterable[Mapping] = (),
    **tables: Iterable[Mapping | tuple],
) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, but ``territory`` defaults to ``TERRITORY``."""
    folder.mkdir(parents=True, exist_ok=True)
    rows_by_table = {"listings_raw": listings_raw, "territory": TERRITORY, **tables}
    for name in _TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
