"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest

from homesift.catalog import jobs
from homesift.operators.regions import with_region
from homesift.plans.views import DatasetViews
from homesift.session import BROADCAST_ROWS, COARSE_QUANTILE_BYTES, configured
from tests.compare import assert_same_rows


def get_final_plan(df, capsys):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    capsys.readouterr()
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "regional_price_report",
        "quality_audit",
        "missing_profile",
        "rolling_median_prices",
        "rental_yield",
        "price_map_grid",
        "year_on_year_prices",
        "threshold_sensitivity",
    ],
)
def test_adverts_are_scanned_and_shuffled_once_with_long_text_columns_pruned(
    spark, sample_dir, capsys, name
):
    plan = get_final_plan(jobs()[name](spark, sample_dir), capsys)
    (scan,) = re.findall(r"FileScan parquet \[id#.*", plan)
    assert "data_description" not in scan and "data_images" not in scan
    assert re.search(
        r"Exchange hashpartitioning\(id#.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|percentile", plan)


@pytest.mark.parametrize(
    "name", ["regional_price_report", "rolling_median_prices", "price_map_grid"]
)
def test_slicing_median_buckets_adds_no_scan_and_preserves_results(
    spark, sample_dir, capsys, name
):
    with configured(spark, {COARSE_QUANTILE_BYTES.key: 0}):
        sliced_df = jobs()[name](spark, sample_dir)
    plan = get_final_plan(sliced_df, capsys)
    assert "slice#" in plan and plan.count("FileScan parquet [id#") == 1
    assert_same_rows(sliced_df.collect(), jobs()[name](spark, sample_dir).collect())


@pytest.mark.parametrize("name", ["stage_verification", "consolidate_scrapes"])
def test_aggregation_by_id_uses_single_scan_and_shuffle(
    spark, sample_dir, capsys, name
):
    plan = get_final_plan(jobs()[name](spark, sample_dir), capsys)
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1


def test_residential_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = get_final_plan(jobs()["duplicate_ids"](spark, sample_dir), capsys)
    assert "PushedFilters: [In(data_type, [apartment,house])]" in plan
    assert "ReadSchema: struct<id:string,data_type:string>" in plan


def test_price_is_parsed_once_across_rules(spark, sample_dir, capsys):
    plan = get_final_plan(jobs()["price_range_by_offer"](spark, sample_dir), capsys)
    assert len(re.findall(r"try_cast\(CASE WHEN RLIKE\(data_pricetotal", plan)) == 1


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_territory_lookup_is_broadcast_only_within_row_limit(
    spark, sample_dir, capsys, limit, broadcast
):
    views = DatasetViews(spark, sample_dir)
    with configured(
        spark, {BROADCAST_ROWS.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_final_plan(
            with_region(views.raw, views.territory).select("kraj"), capsys
        )
    assert ("BroadcastHashJoin" in plan) == broadcast
