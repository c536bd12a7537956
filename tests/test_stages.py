"""Tests for the tables written by the staged cleaning pipeline: contents and failure recovery."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from homesift import DataError, Range, Rules
from homesift.operators import cleaning
from homesift.plans import staged
from homesift.plans.views import DatasetViews
from homesift.sources.tables import open_table, read_table, vacuum_superseded
from tests.builders import make_advert, make_df, write_dataset
from tests.compare import assert_same_rows

ADVERTS = [
    make_advert("a"),
    make_advert("a"),
    make_advert("small", area=20),
    make_advert("unpriced", price=""),
    make_advert("x", kind="land"),
]


def ids(df):
    return sorted(row.id for row in df.collect())


def get_stage_versions(spark, output):
    return [
        open_table(spark, f"{output}/{stage}").next_number - 1
        for stage in staged.STORED_STAGES
    ]


def run_with_logical_stage_failure(spark, data_dir, output):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException, match="power cut"
    ):
        patch.setattr(
            cleaning,
            "filter_logical",
            lambda df, rules: df.filter("raise_error('power cut' || id) IS NULL"),
        )
        staged.staged_cleaning(spark, data_dir, output=output)


def test_extra_columns_pass_through_to_geo_area_and_rerun_overwrites_output(
    spark, tmp_path
):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    raw_df = (
        make_df(spark, ADVERTS)
        .withColumnRenamed("createdat", "createdAt")
        .withColumn("floor.no", F.lit(3))
    )
    raw_df.write.parquet(source)

    assert ids(staged.run_stages(spark, source, output)) == ["a", "small"]
    assert read_table(spark, f"{output}/geo_area").columns[-1] == "floor.no"
    assert len(read_table(spark, f"{output}/reduced").columns) == 7
    assert ids(spark.table(staged.RESIDENTIAL_VIEW)) == ["a", "a", "small", "unpriced"]
    assert ids(spark.table(staged.GEO_AREA_VIEW)) == ["a", "small", "unpriced"]

    staged.run_stages(spark, source, output, Rules(area=Range(25, 500)))
    assert ids(read_table(spark, f"{output}/priced")) == ["a"]


def test_deduplication_tie_break_ignores_column_order(spark, tmp_path):
    tied_df = make_df(
        spark,
        [
            make_advert("a", price=5_000_000, area=50),
            make_advert("a", price=4_000_000, area=60),
        ],
    )
    tied_df.select(tied_df.columns[::-1]).write.parquet(source := str(tmp_path / "in"))
    results = staged.run_stages(
        spark, source, str(tmp_path / "out")
    ), cleaning.clean_listings(read_table(spark, source))
    assert [result.first().data_pricetotal for result in results] == [
        "4000000",
        "4000000",
    ]


def test_other_session_reads_latest_committed_stages_by_name(spark, tmp_path):
    other_session = spark.newSession()
    data_dir = write_dataset(tmp_path, ADVERTS)
    staged.shared_stage_tables(spark, data_dir, namespace="team")
    assert ids(other_session.sql("SELECT * FROM team.priced")) == ["a", "small"]

    run_with_logical_stage_failure(
        spark, write_dataset(tmp_path / "next", [make_advert("b")]), "team"
    )
    assert ids(other_session.table("team.reduced")) == ["b"] and ids(
        other_session.table("team.logical")
    ) == ["a", "small"]

    report = staged.shared_stage_tables(
        spark, data_dir, Rules(area=Range(25, 500)), "team"
    )
    row_counts = {
        "unique_listings": 3,
        "geo_area": 2,
        "reduced": 2,
        "logical": 1,
        "priced": 1,
    }
    assert_same_rows(
        report.drop("column_names").collect(),
        [*((name, n, n) for name, n in row_counts.items()), ("offer_summary", 1, None)],
    )
    assert vacuum_superseded(spark, "team") == []
    assert other_session.table("team.offer_summary").collect() == [("sale", 100_000, 1)]


def test_market_table_keeps_name_and_schema_across_runs(spark, tmp_path):
    other_session, schemas = spark.newSession(), set()
    for adverts in (
        [make_advert("a"), make_advert("b")],
        [make_advert("undated", created="")],
        [],
    ):
        staged.publish_market_table(
            spark, write_dataset(tmp_path, adverts), output="published.market"
        )
        assert ids(other_session.table("published.market")) == [
            row["id"] for row in adverts
        ]
        schemas.add(tuple(other_session.table("published.market").dtypes))
    assert len(schemas) == 1


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "in put", ADVERTS)
    output = str(tmp_path / "out")
    run_with_logical_stage_failure(spark, data_dir, output)
    assert get_stage_versions(spark, output) == [1, 1, 1, 0, 0]
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{output}/logical")

    assert ids(staged.staged_cleaning(spark, data_dir, output=output)) == ["a", "small"]
    assert get_stage_versions(spark, output) == [1, 1, 1, 1, 1]


def test_failed_run_is_not_resumed_when_input_changes(spark, tmp_path):
    output = str(tmp_path / "out")
    run_with_logical_stage_failure(
        spark, write_dataset(tmp_path / "in", ADVERTS), output
    )
    data_dir = write_dataset(tmp_path / "in", [make_advert("new")])
    assert ids(staged.staged_cleaning(spark, data_dir, output=output)) == ["new"]


def test_missing_column_raises_data_error(spark, tmp_path):
    make_df(spark, ADVERTS).drop("data_city").createOrReplaceTempView("cityless")
    with pytest.raises(DataError, match="data_city"):
        staged.run_stages(spark, "cityless", str(tmp_path))


def test_row_loss_in_reduced_stage_raises_data_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "core_columns", lambda df: df.limit(1))
    with pytest.raises(DataError, match="3 rows into 1"):
        staged.staged_cleaning(spark, write_dataset(tmp_path, ADVERTS))


def test_unique_listings_can_overwrite_its_input(spark, tmp_path):
    output = str(tmp_path / "next" / "listings_raw")
    first_rows = staged.unique_listings(
        spark, write_dataset(tmp_path, ADVERTS), output=output
    ).collect()
    assert sorted(
        staged.unique_listings(spark, str(tmp_path / "next"), output=output).collect()
    ) == sorted(first_rows)


def test_quarantine_is_partitioned_by_reason_and_keeps_all_columns(spark, tmp_path):
    output = str(tmp_path / "out")
    staged.rejected_listings(spark, write_dataset(tmp_path, ADVERTS), output=output)
    partitions = sorted(path.name for path in Path(output).glob("data/*/reason=*"))
    assert partitions == [
        "reason=bad_price",
        "reason=duplicate",
        "reason=not_residential",
    ]
    assert "data_description" in read_table(spark, output).columns


def test_market_table_is_partitioned_and_unchanged_after_failed_validation(
    spark, tmp_path, monkeypatch
):
    data_dir = write_dataset(
        tmp_path, [make_advert("a"), make_advert("undated", created="")]
    )
    output = str(tmp_path / "out")
    staged.publish_market_table(spark, data_dir, output=output)
    assert len(list(Path(output).glob("data/*/rok=*/offer_type=sale"))) == 2

    original_market = DatasetViews.market
    monkeypatch.setattr(
        DatasetViews,
        "market",
        lambda views: original_market(views).withColumn("id", F.lit("same")),
    )
    with pytest.raises(DataError, match="'same' occurs 2 times"):
        staged.publish_market_table(spark, data_dir, output=output)
    assert ids(read_table(spark, output)) == ["a", "undated"]
