"""Test ingestion of CSV exports and scraper records. The malformed files and payloads are synthetic."""

import json

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homesift import DataError
from homesift import columns as C
from homesift.functions.payloads import data_field_types
from homesift.operators.items import flatten_items
from homesift.plans.loading import load_csv_export, load_scrape_items, scrape_run_intake
from homesift.sources.csv_export import write_export
from homesift.sources.tables import read_table
from homesift.sources.versioned import VersionedTable
from tests.builders import START, make_advert, make_df, write_dataset
from tests.compare import assert_same_rows
from tests.metrics import recorded_stages

CSV_HEADER = ",".join(C.FULL_SCRAPE_COLUMNS)
CSV_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r",
    "\r\n",
    "\n\n",
    "#x",
    "\\N",
    "null",
    "007",
    "\t,😀",
]


def export(tmp_path, *file_contents):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for i, text in enumerate(file_contents):
        (export_dir / f"{i}.csv").write_bytes(text.encode())
    return str(export_dir)


def items(spark, payloads):
    return make_df(
        spark,
        [(item_id, 1, START, payload) for item_id, payload in enumerate(payloads)],
        "scrape_items",
    )


@settings(max_examples=2)
@example([*CSV_EDGE_CASE_STRINGS, "x" * 50_000])
@given(
    st.lists(
        st.none() | st.text('",\\\r\n \t#\x00\N{BOM}aé', max_size=6),
        min_size=200,
        max_size=300,
    )
)
def test_csv_round_trip_preserves_strings(spark, tmp_path_factory, texts):
    rows = [dict.fromkeys(C.FULL_SCRAPE_COLUMNS, text) for text in texts] + [
        make_advert("a", city=text) for text in texts
    ]
    original_df = make_df(spark, rows)
    export_dir = str(tmp_path_factory.mktemp("csv") / "export")
    write_export(original_df.coalesce(1), export_dir, rows_per_file=100)
    assert_same_rows(
        load_csv_export(spark, export_dir, expected_rows=len(rows)).collect(),
        original_df.collect(),
    )


def test_records_with_wrong_field_count_are_quarantined_and_reload_is_idempotent(
    spark, tmp_path
):
    export_dir = export(
        tmp_path, f"{CSV_HEADER}\na{',' * 12}\nshort,row\nlong{',x' * 13}\n"
    )
    output = str(tmp_path / "out")
    for _ in range(2):
        assert [
            row.id for row in load_csv_export(spark, export_dir, output).collect()
        ] == ["a"]
    bad_records = sorted(
        row.bad_record.strip()
        for row in read_table(spark, f"{output}/bad_records").collect()
    )
    assert bad_records == [f"long{',x' * 13}", "short,row"]
    with pytest.raises(DataError, match="should hold 4 records"):
        load_csv_export(spark, export_dir, output, expected_rows=4)


def test_load_reads_each_record_once_and_keeps_null_and_duplicate_rows(spark, tmp_path):
    export_dir = export(
        tmp_path, *[f"{CSV_HEADER}\n" + f"a{',' * 12}\n{',' * 12}\n" * 250] * 2
    )
    with recorded_stages(spark) as stages:
        loaded_df = load_csv_export(
            spark, export_dir, str(tmp_path / "100% of a+b%20"), expected_rows=1_000
        )
    assert 1_000 <= sum(stage.inputRecords() for stage in stages) < 1_010
    assert_same_rows(loaded_df.collect(), [("a", *[None] * 12), [None] * 13] * 500)


def test_only_files_with_bad_records_are_reparsed(spark, tmp_path):
    valid_csv = f"{CSV_HEADER},_metadata\n" + f"{'a' * 200}{',' * 13}own\n" * 2_000
    export_dir = export(tmp_path, *[valid_csv] * 9)
    output = str(tmp_path / "out")
    (tmp_path / "export" / "+50% #2 Plzeň.csv").write_text(
        valid_csv + "short,row\n" * 2
    )
    with recorded_stages(spark) as stages:
        loaded_df = load_csv_export(spark, export_dir, output, expected_rows=20_002)
    assert (
        loaded_df.columns == [*C.FULL_SCRAPE_COLUMNS, "_metadata"]
        and loaded_df.filter("_metadata = 'own'").count() == 20_000
    )
    bad_records_df = read_table(spark, f"{output}/bad_records")
    assert bad_records_df.columns == [*loaded_df.columns, "bad_record"]
    assert [row.bad_record.strip() for row in bad_records_df.collect()] == [
        "short,row"
    ] * 2
    assert sum(stage.inputBytes() for stage in stages) < 13 * len(valid_csv)


def test_empty_export_clears_data_and_bad_records_tables(spark, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("out"))
    load_csv_export(
        spark,
        export(
            tmp_path_factory.mktemp("full"), f"{CSV_HEADER}\na{',' * 12}\nshort,row\n"
        ),
        output,
    )
    empty_export_dir = export(tmp_path_factory.mktemp("empty"), f"{CSV_HEADER}\n")
    assert load_csv_export(spark, empty_export_dir, output, expected_rows=0).isEmpty()
    assert read_table(spark, f"{output}/bad_records").isEmpty()


def test_load_fails_when_parsed_rows_are_not_written(spark, tmp_path, monkeypatch):
    def lossy_write(table, df, partition_by=(), original_write=VersionedTable._write):
        return original_write(table, df.filter("id <> 'b'"), partition_by)

    monkeypatch.setattr(VersionedTable, "_write", lossy_write)
    with pytest.raises(DataError, match="should hold 2 records, but 1 were stored"):
        load_csv_export(
            spark, export(tmp_path, f"{CSV_HEADER}\na{',' * 12}\nb{',' * 12}\n")
        )


def test_columns_are_resolved_by_name(spark, tmp_path):
    header = ",".join(
        ["floor", *(name.upper() for name in reversed(C.FULL_SCRAPE_COLUMNS))]
    )
    export_dir = export(tmp_path, f'{header}\r\n3,"two\r\nlines"{"," * 12}a\r\n')
    row = load_csv_export(spark, export_dir, line_end="\r\n").first()
    assert (row[0], row.floor, row.data_description) == ("a", "3", "two\r\nlines")


def test_load_fails_on_missing_required_column(spark, tmp_path):
    with pytest.raises(DataError, match="url"):
        load_csv_export(
            spark, export(tmp_path, CSV_HEADER.replace("url", "link") + "\n")
        )


def test_load_fails_on_inconsistent_headers(spark, tmp_path):
    row = f"\na{',' * 12}\n"
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_csv_export(
            spark,
            export(
                tmp_path, CSV_HEADER + row * 9, CSV_HEADER.replace("url", "uri") + row
            ),
        )


def test_payload_is_malformed_unless_single_valid_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "[]",
        '"x"',
        '[{"id":"a"}]',
        '{"id":"a"',
        '{"id":"a",}',
        "{'id':'a'}",
        '{"id":NaN}',
    ]
    malformed += [
        '{"id":"a"} x',
        '{"id":"a"}{}',
        '{"id":"a"},{}',
        '{"id":"a"}]',
        '{"id":"a"},"0"]',
        '{"id":01}',
        "{1:2}",
    ]
    malformed += [
        '{"id":"a\nb"}',
        '{"id":"a","data":{"city":tru}}',
        '{"id":"a","x":"\\q"}',
    ]
    for row in flatten_items(items(spark, malformed)).collect():
        assert (row.outcome, row.id) == ("malformed", None), row.payload


def test_flatten_preserves_number_literals_and_unescapes_strings(spark):
    cases = {
        number: number
        for number in ("1.50", "1E+2", "-0", "12345678.0", "0.00001", "1e999", "9" * 60)
    }
    cases |= {
        '" 5 \\"6\\", \\\\"': ' 5 "6", \\',
        '"\\ud83d\\ude00"': "😀",
        "null": None,
    }
    cases[json.dumps("\n1" * 30_000)] = "\n1" * 30_000
    payloads = [
        f'{{"id": {text} ,"x":[-1,true],"data":{{"gpsCoord":{{"lat":{text}}}}}}}'
        for text in cases
    ]
    rows = flatten_items(items(spark, payloads)).orderBy("item_id").collect()
    assert [(row.id, row.data_gpscoord_lat) for row in rows] == [
        (value, value) for value in cases.values()
    ]


def test_non_object_nested_field_does_not_affect_other_fields(spark):
    non_objects = ['"49;16"', '""', "7", "true", '[{"lat":1}]', "[[]]", "null"]
    payloads = [
        f'{{"data":{{"type":"t","gpsCoord":{value},"city":"c"}},"id":"a","ID":"b"}}'
        for value in non_objects
    ]
    for row in flatten_items(items(spark, payloads)).collect():
        assert (row.id, row.data_type, row.data_gpscoord_lat, row.data_city) == (
            "a",
            "t",
            None,
            "c",
        )


def test_data_field_types_detects_json_types(spark):
    payload = '{"data":{"a":"1","b":1e999,"c":false,"d":null,"e":{"x":[]},"f":[{}],"g":"null","h":1.50}}'
    (field_types,) = spark.range(1).select(data_field_types(F.lit(payload))).first()
    expected = [
        "string",
        "number",
        "boolean",
        "null",
        "object",
        "array",
        "string",
        "number",
    ]
    assert [json_type for _, json_type in sorted(field_types)] == expected


def test_incremental_load_appends_only_new_items(spark, tmp_path):
    first_batch = [
        (1, 1, START, '{"id":"a"}'),
        (2, 1, START, "<html>"),
        (3, 1, START, "{}"),
    ]
    output = str(tmp_path / "out")
    load_scrape_items(
        spark,
        write_dataset(tmp_path / "1", scrape_items=first_batch * 2),
        output=output,
    )
    second_data_dir = write_dataset(
        tmp_path / "2", scrape_items=[*first_batch, (4, 1, START, '{"id":"a"}')]
    )
    result_df = load_scrape_items(spark, second_data_dir, output=output).select(
        "item_id", "outcome"
    )
    assert_same_rows(
        result_df.collect(),
        [(1, "loaded"), (2, "malformed"), (3, "no_id"), (4, "loaded")],
    )
    assert_same_rows(
        read_table(spark, f"{output}/quarantine").select("payload").collect(),
        [("<html>",), ("{}",)],
    )


def test_held_run_is_ingested_once_complete(spark, tmp_path):
    def make_item(item_id, run_id, advert_id):
        data = {
            "offerType": "sale",
            "type": "house",
            "priceTotal": 3_000_000,
            "livingArea": 100,
            "district": "Znojmo",
        }
        return (
            item_id,
            run_id,
            START,
            json.dumps({"id": advert_id, "createdAt": "2025-01-01", "data": data}),
        )

    def ingest(*items):
        runs = [
            (1, "p", 3, "succeeded"),
            (2, "p", 2, "succeeded"),
            (3, "p", 1, "failed"),
        ]
        data_dir = write_dataset(
            tmp_path,
            [make_advert("a"), make_advert("old")],
            scrape_items=items,
            scrape_runs=runs,
        )
        homes = (
            scrape_run_intake(spark, data_dir, output=f"{tmp_path}/out")
            .select("id", "run_id", "item_id")
            .collect()
        )
        return sorted(homes), sorted(
            read_table(spark, f"{tmp_path}/out/held_runs")
            .select("run_id", "reason")
            .collect()
        )

    items = [
        make_item(2, 1, "a"),
        make_item(1, 1, "a"),
        make_item(3, 1, ""),
        *[make_item(4, 2, "b")] * 2,
        make_item(6, 3, "x"),
        make_item(7, 9, "y"),
    ]
    held_runs = [(3, "not_succeeded"), (9, "unlogged")]
    assert ingest(*items) == (
        [("a", 1, 1), ("old", None, None)],
        [(2, "short"), *held_runs],
    )
    assert ingest(*items, make_item(5, 2, "c")) == (
        [("a", 1, 1), ("b", 2, 4), ("c", 2, 5), ("old", None, None)],
        held_runs,
    )
    assert read_table(spark, f"{tmp_path}/out/quarantine").collect() == [
        (*make_item(3, 1, ""), "no_id")
    ]
