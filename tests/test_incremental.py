"""Test incrementally updated tables with duplicate, out-of-order and interrupted batches."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from homesift.plans.incremental import (
    CurrentListings,
    RegionalPrices,
    merge_listing_updates,
)
from homesift.sources.tables import read_table
from tests.builders import TERRITORY, make_advert, make_df, update, write_dataset
from tests.compare import assert_matches_definition, assert_same_rows

RAW_ADVERTS = [
    make_advert("kept"),
    make_advert("changed"),
    make_advert("deleted"),
    make_advert(None),
]
UPDATES = [
    update(1, "deleted", day=5, change="delete"),
    update(2, "changed", day=5, price=None),
    update(3, None, day=5),
    update(4, "deleted", day=1, delay=40),
    update(5, "unknown", day=40, change="delete"),
    update(6, "kept", day=70, change="error"),
    update(7, "new", day=70),
]


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    current = CurrentListings(spark, str(tmp_path))
    current.start(make_df(spark, RAW_ADVERTS))
    for batch in (UPDATES[3:], UPDATES[:3] * 2, UPDATES[2:]):
        current.merge(make_df(spark, batch, "listing_updates"))
    expected = [("kept", "5000000", None), ("changed", None, 2), ("new", "5000000", 7)]
    assert_same_rows(
        current.read().select("id", "data_pricetotal", "update_id").collect(), expected
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/set_aside").select("update_id").collect(),
        [(3,), (6,)],
    )


def test_interrupted_merge_leaves_table_readable_and_resumes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_dataset(tmp_path, RAW_ADVERTS, listing_updates=UPDATES)
    output = str(tmp_path / "out")
    original_merge = CurrentListings.merge
    attempted_months = []

    def fail_on_third_merge(current, batch_df, month, fingerprint):
        attempted_months.append(month[:7])
        if len(attempted_months) == 3:
            raise InterruptedError
        original_merge(current, batch_df, month, fingerprint)

    monkeypatch.setattr(CurrentListings, "merge", fail_on_third_merge)
    with pytest.raises(InterruptedError):
        merge_listing_updates(spark, data_dir, output)
    assert sorted(
        row.id for row in read_table(spark, f"{output}/current").collect()
    ) == ["changed", "kept"]
    assert_matches_definition(
        merge_listing_updates(spark, data_dir, output), merge_listing_updates, data_dir
    )
    assert attempted_months.count("2025-01") == 1


def test_late_arriving_month_is_merged_once_and_result_reads_without_shuffle(
    spark, tmp_path, capsys
):
    output = str(tmp_path / "out")
    merge_listing_updates(
        spark, write_dataset(tmp_path, RAW_ADVERTS, listing_updates=UPDATES[5:]), output
    )
    data_dir = write_dataset(tmp_path, RAW_ADVERTS, listing_updates=UPDATES)
    merged_df = merge_listing_updates(spark, data_dir, output)
    assert_matches_definition(merged_df, merge_listing_updates, data_dir)
    merged_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    head = CurrentListings(spark, output).table.head
    merge_listing_updates(spark, data_dir, output)
    assert CurrentListings(spark, output).table.head == head


def test_refresh_reads_only_id_and_year_from_unaffected_partitions(spark, tmp_path):
    prices = RegionalPrices(
        spark, str(tmp_path), make_df(spark, TERRITORY, "territory")
    )
    prices.start(
        make_df(
            spark,
            [
                make_advert("far", created="2020-05-05"),
                make_advert("near", created="2024-01-01"),
            ],
        )
    )
    (parquet_file,) = tmp_path.glob("listings/data/*/year=2020/*.parquet")
    # Add a synthetic file with the wrong price type to the partition, so any read of that column fails.
    pq.write_table(
        pa.table(
            {
                "id": ["trap"],
                "rok": pa.array([2020], pa.int32()),
                "data_pricetotal": [1.5],
            }
        ),
        parquet_file.with_name("x.parquet"),
    )
    prices.refresh(make_df(spark, [make_advert("near", price=4_000_000)]))
    assert_same_rows(
        prices.report.read().select("rok", "mean_ppm").collect(),
        [(2020, 100_000), (2024, 80_000)],
    )


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def open_prices():
        return RegionalPrices(
            spark, str(tmp_path), make_df(spark, TERRITORY, "territory")
        )

    def get_partition_dirs(year):
        prices = open_prices()
        return [
            name
            for table in (prices.listings, prices.report)
            for name in table.folders
            if name.endswith(year)
        ]

    initial = [("stays", 2020), ("moves", 2021), (None, 2021), ("withdrawn", 2022)]
    open_prices().start(
        make_df(
            spark,
            [
                make_advert(advert_id, created=f"{year}-05-05")
                for advert_id, year in initial
            ],
        )
    )
    unaffected_dirs = get_partition_dirs("2020")
    batch = [
        make_advert("moves"),
        make_advert(None),
        make_advert("withdrawn", kind="land"),
        make_advert("stays", created="2019-01-01"),
    ]

    failing_prices = open_prices()
    monkeypatch.setattr(failing_prices.report, "replace_years", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_prices.refresh(make_df(spark, batch))
    assert sorted(row.rok for row in open_prices().report.read().collect()) == [
        2020,
        2021,
        2022,
    ]

    open_prices().refresh(make_df(spark, batch))
    assert_same_rows(
        open_prices().report.read().select("rok", "n_listings").collect(),
        [(2020, 1), (2024, 2)],
    )
    assert get_partition_dirs("2020") == unaffected_dirs

    heads = open_prices().listings.head, open_prices().report.head
    open_prices().refresh(make_df(spark, batch))
    assert (open_prices().listings.head, open_prices().report.head) == heads
