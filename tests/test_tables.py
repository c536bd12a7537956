"""Tests for table storage and materialized intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from homesift.sources import scratch, versioned
from homesift.sources.keyed import KeyedTable
from homesift.sources.tables import (
    files_fingerprint,
    read_table,
    vacuum_superseded,
    save_table,
    register_temp_view,
)
from homesift.sources.versioned import VersionedTable, YearPartitionedTable
from tests.compare import assert_same_rows


def numbers(df):
    return sorted(row[0] for row in df.collect())


@pytest.mark.parametrize("by_name", [True, False])
def test_save_table_can_overwrite_its_source(spark, tmp_path, by_name):
    target = "saved_texts" if by_name else str(tmp_path / "texts")
    save_table(spark.createDataFrame([("",), (None,), ("old",)], "text string"), target)
    save_table(read_table(spark, target).filter("text IS DISTINCT FROM 'old'"), target)
    assert_same_rows(read_table(spark, target).collect(), [("",), (None,)])


def test_read_table_applies_declared_column_case_and_type(spark):
    register_temp_view(spark.sql("SELECT 1 AS other"), "delivered")
    register_temp_view(
        spark.sql("SELECT 1 AS other, 7 AS ID"), "delivered", persist=True
    )
    assert spark.catalog.isCached("delivered")
    assert read_table(spark, "delivered", {"id": "string"}).first().asDict() == {
        "other": 1,
        "id": "7",
    }
    spark.catalog.dropTempView("delivered")


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(spark.range(9).filter("assert_true(id < 8, 'disk full') IS NULL"))
    assert numbers(read_table(spark, str(tmp_path))) == [0, 1]
    assert len(table.unused_folders()) == 1 and not set(table.unused_folders()) & set(
        table.paths
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_appends_are_merged_automatically_and_can_be_rolled_back(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(50, 51), "first try")
    table.undo("first try")
    assert numbers(table.read()) == []
    for batch_id in range(4):
        table.append(spark.range(batch_id, batch_id + 1), f"batch {batch_id}")
    assert list(table.folders.values()) == [4] and numbers(table.read()) == [0, 1, 2, 3]
    unused_folders = {Path(path).name for path in table.unused_folders()}
    assert unused_folders and unused_folders.isdisjoint(
        table.version(table.head.number - 1).folders
    )
    table.undo("batch 2")
    table.undo("batch 3")
    assert numbers(read_table(spark, str(tmp_path))) == [0, 1, 2]


def test_tombstone_is_retained_through_merge_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time"])

    def make_batch(*rows):
        return spark.createDataFrame(rows, "key string, time int")

    table.load(make_batch(("a", None), (None, None)))
    table.apply(make_batch(("a", 5)), removed=F.lit(True))
    table.apply(make_batch((None, 2), (None, 1), ("b", 1)))
    assert_same_rows(read_table(spark, str(tmp_path)).collect(), [(None, 2), ("b", 1)])
    table.compact()
    table.apply(make_batch(("a", 4)))
    assert_same_rows(table.read().collect(), [(None, 2), ("b", 1)])


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=4)
    table.load(spark.range(40).withColumn("value", F.lit(0)))
    folders_before = set(table.folders)
    table.apply(spark.range(7, 8).withColumn("value", F.lit(1)))
    table.compact()
    assert len(table.folders) == 4 and len(folders_before & set(table.folders)) == 3
    assert_same_rows(
        read_table(spark, str(tmp_path)).collect(),
        [(n, int(n == 7)) for n in range(40)],
    )


def test_vacuum_deletes_folders_superseded_by_current_app_and_reports_others(
    spark, tmp_path
):
    for n_rows in (1, 2, 3):
        save_table(spark.range(n_rows), str(tmp_path / "numbers"))
    other_app_dir = tmp_path / "numbers" / "data" / "1-of-an-earlier-application"
    other_app_dir.mkdir()
    assert vacuum_superseded(spark, str(tmp_path)) == [str(other_app_dir)]
    assert other_app_dir.exists() and len(list(other_app_dir.parent.iterdir())) == 2
    assert numbers(read_table(spark, str(tmp_path / "numbers"))) == [0, 1, 2]


def test_release_materialized_deletes_only_scratch_files(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(1), "probe")
    saved_df = save_table(spark.range(1), str(tmp_path))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (scratch_df, saved_df)]
    scratch.release_materialized(scratch_df, saved_df, scratch_df)
    assert [file.exists() for file in files] == [False, True]


def test_fingerprint_does_not_open_files_or_expand_globs(spark, tmp_path):
    # The file is deliberately invalid Parquet, and its name contains glob characters.
    file = tmp_path / "a [1] {b}%20.parquet"
    fingerprints = set()
    for content in ("x", "xy"):
        file.write_text(content)
        fingerprints.add(
            files_fingerprint(spark.read.schema("id string").parquet(str(tmp_path)))
        )
    assert len(fingerprints - {None}) == 2 and files_fingerprint(spark.range(1)) is None


def test_replace_years_overwrites_only_specified_partitions(spark, tmp_path):
    table = YearPartitionedTable(spark, str(tmp_path))
    table.replace_years(
        spark.createDataFrame([(1, 2022), (2, 2023), (3, None)], "n int, rok int")
    )
    table.replace_years(
        spark.createDataFrame([(4, None)], "n int, rok int"), {2023, None}
    )
    assert_same_rows(read_table(spark, str(tmp_path)).collect(), [(1, 2022), (4, None)])
    assert table.years_changed_since(1) == {2023, None}


def test_materialize_writes_under_checkpoint_root(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1), "probe").inputFiles()
    assert file.startswith(Path(scratch.get_checkpoint_root(spark)).as_uri())


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {scratch.CHECKPOINT_DIR: "hdfs:///checkpoints"}
    assert scratch.get_checkpoint_root(cluster_session) == "hdfs:///checkpoints"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_root(cluster_session)
