"""Schemas of the input tables.

Listing fields are deliberately strings: schema inference would hide the dirty values that the data
quality jobs measure.
"""

from collections.abc import Mapping

from homesift import columns as C

Schema = Mapping[str, str]

SCRAPES: Schema = dict.fromkeys(C.SCRAPE_COLUMNS, "string")

UPDATES: Schema = {
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "change_type": "string",
    **SCRAPES,
}

SCRAPE_ITEMS: Schema = {
    "item_id": "bigint",
    "run_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "payload": "string",
}

SCRAPE_RUNS: Schema = {"run_id": "bigint", "portal": "string", "item_count": "bigint"}

DISTRICTS: Schema = {"okres_text": "string", "kraj_text": "string"}

MUNICIPALITIES: Schema = {
    "obec_kod": "bigint",
    "obec_text": "string",
    "okres_kod": "bigint",
    **DISTRICTS,
    "lat": "double",
    "lon": "double",
}

BORDERS: Schema = {
    "okres_kod": "bigint",
    "ring": "array<struct<lat:double,lon:double>>",
}

INDICATORS: Schema = {
    "kraj_text": "string",
    "rok": "int",
    "ukazatel": "string",
    "hodnota": "double",
    "published_on": "date",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{C.quoted(name)} {dtype}" for name, dtype in schema.items())
