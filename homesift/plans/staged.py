"""The staged cleaning pipeline, and jobs that write its intermediate and final tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.errors import DataError
from homesift.operators import cleaning
from homesift.operators.dedup import deduplicate, require_unique
from homesift.operators.summaries import offer_summary
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.names import ensure_namespace, publish_view
from homesift.sources.scratch import materialize, scratch_path
from homesift.sources.tables import (
    files_fingerprint,
    is_path,
    publish_table,
    read_table,
    save_table,
    register_temp_view,
)
from homesift.sources.versioned import Check, VersionedTable

RESIDENTIAL_VIEW = "listings_residential"
GEO_AREA_VIEW = "listings_geo_area"
SUMMARY_TABLE = "offer_summary"
STORED_STAGES = ("unique_listings", "geo_area", "reduced", "logical", "priced")


def run_stages(
    spark: SparkSession,
    source: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    resume: bool = True,
) -> DataFrame:
    """Clean the listings in ``source``, a table name or path, saving the result of each stage.

    Each of ``STORED_STAGES`` is committed as a table under ``output`` after a check for duplicate
    ids, and the last is returned. ``output`` is a directory, or a catalog namespace in which each
    stage is also published by name. The residential and geo_area stages are also registered as the
    temp views ``RESIDENTIAL_VIEW`` and ``GEO_AREA_VIEW``.

    Each run overwrites the tables of the previous run. If that run was interrupted and had the same
    input files and rules, its completed stages are reused instead, unless ``resume`` is False.
    """
    raw_df = read_table(spark, source, schemas.SCRAPES)
    base_path = output if is_path(output) else ensure_namespace(spark, output)
    tables = {
        stage: VersionedTable(spark, f"{base_path}/{stage}") for stage in STORED_STAGES
    }
    first_table = tables[STORED_STAGES[0]]
    last_table = tables[STORED_STAGES[-1]]

    fingerprint = files_fingerprint(raw_df)
    input_hash = hashlib.sha256(
        repr((source, fingerprint, raw_df.schema, rules)).encode()
    ).hexdigest()[:16]
    interrupted = (first_table.tag or "").startswith(
        input_hash
    ) and last_table.tag != first_table.tag
    run_tag = (
        first_table.tag
        if resume and interrupted and fingerprint is not None
        else f"{input_hash}-{first_table.next_number}"
    )

    def save_stage(
        stage: str, df: DataFrame, check: Check = require_unique
    ) -> DataFrame:
        table = tables[stage]
        saved_df = (
            table.read()
            if table.tag == run_tag
            else table.replace(df, check=check, tag=run_tag)
        )
        return saved_df if is_path(output) else publish_view(table, f"{output}.{stage}")

    residential_df = register_temp_view(
        cleaning.keep_residential(raw_df, rules), RESIDENTIAL_VIEW
    )
    unique_df = save_stage("unique_listings", deduplicate(residential_df))
    geo_area_df = register_temp_view(
        save_stage("geo_area", cleaning.filter_geo_area(unique_df, rules)),
        GEO_AREA_VIEW,
    )
    reduced_df = save_stage(
        "reduced",
        cleaning.core_columns(geo_area_df),
        _make_uniqueness_and_count_check(geo_area_df),
    )
    logical_df = save_stage("logical", cleaning.filter_logical(reduced_df, rules))
    return save_stage("priced", cleaning.filter_price_bands(logical_df, rules))


def staged_cleaning(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Clean raw listings in stored stages and return the valid homes with their price per m²."""
    source = DatasetViews(spark, data_dir).location("listings_raw")
    return run_stages(spark, source, output or scratch_path(spark, "stages"), rules)


def publish_stages(
    spark: SparkSession, source: str, namespace: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the stages of ``source`` and their summary in a catalog namespace, then validate them.

    Returns the columns, row count and distinct id count of each table, as queried through the catalog.
    """
    summary_table = VersionedTable(
        spark, f"{ensure_namespace(spark, namespace)}/{SUMMARY_TABLE}"
    )
    summary_table.replace(offer_summary(run_stages(spark, source, namespace, rules)))
    publish_view(summary_table, f"{namespace}.{SUMMARY_TABLE}")

    def profile_table(name: str) -> DataFrame:
        df = spark.table(f"{namespace}.{name}")
        id_exprs = (
            ["bigint(NULL)"] * 2
            if name == SUMMARY_TABLE
            else ["count(DISTINCT id)", "count_if(id IS NULL)"]
        )
        stats_df = df.agg(
            F.lit(name),
            F.lit(",".join(df.columns)),
            F.count("*"),
            *map(F.expr, id_exprs),
        )
        return stats_df.toDF(
            "table_name", "column_names", "total_rows", "unique_ids", "null_ids"
        )

    report_df = materialize(
        reduce(DataFrame.union, map(profile_table, (*STORED_STAGES, SUMMARY_TABLE))),
        "stage-report",
    )
    stats = {row.table_name: row for row in report_df.collect()}
    for stage in STORED_STAGES:
        if stats[stage].total_rows != stats[stage].unique_ids + min(
            stats[stage].null_ids, 1
        ):
            raise DataError(f"{namespace}.{stage} holds an id twice")
    if stats["reduced"].total_rows != stats["geo_area"].total_rows:
        raise DataError(
            f"{namespace}.reduced and {namespace}.geo_area differ in their number of rows"
        )
    return report_df.drop("null_ids")


def shared_stage_tables(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the cleaning stages and their summary to the catalog so they can be queried with plain SQL.

    Without a ``namespace``, this is a trial run in a new namespace whose data is deleted on application exit.
    """
    if namespace is None:
        namespace = f"trial_stages_{uuid4().hex}"
        ensure_namespace(spark, namespace, scratch_path(spark, "stages"))
    return publish_stages(
        spark, DatasetViews(spark, data_dir).location("listings_raw"), namespace, rules
    )


def stage_verification(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows, distinct ids and dropped rows at each cleaning stage."""
    return cleaning.stage_counts(DatasetViews(spark, data_dir).raw, rules)


def unique_listings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Save the latest scrape of each residential listing with all columns, including undeclared ones."""
    unique_df = deduplicate(
        cleaning.keep_residential(DatasetViews(spark, data_dir).raw, rules)
    )
    return save_table(
        unique_df, output or scratch_path(spark, "unique"), check=require_unique
    )


def offer_price_summary(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Save the mean price per m² and the count of cleaned listings for rent and for sale."""
    summary_df = offer_summary(DatasetViews(spark, data_dir, rules).priced())
    return save_table(summary_df, output or scratch_path(spark, "offer-summary"))


def rejected_listings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, partitioned by the first rule it fails.

    The quarantine table keeps all columns, and is published only if the valid and rejected row
    counts add up to the input row count.
    """
    raw_df = DatasetViews(spark, data_dir).raw
    valid_metrics = Observation()
    labelled_df = cleaning.label_rejections(raw_df, rules).observe(
        valid_metrics, F.expr("count_if(reason IS NULL) AS rows")
    )

    def reconcile_row_counts(rejected_df: DataFrame) -> None:
        n_valid = valid_metrics.get["rows"]
        n_rejected = rejected_df.count()
        n_raw = raw_df.count()
        if n_valid + n_rejected != n_raw:
            raise DataError(
                f"{n_valid} kept and {n_rejected} rejected rows do not add up to {n_raw}"
            )

    target = output or scratch_path(spark, "quarantine")
    quarantine_df = save_table(
        labelled_df.filter("reason IS NOT NULL"),
        target,
        ["reason"],
        reconcile_row_counts,
    )
    return quarantine_df.select(*C.SCRAPE_COLUMNS, "reason")


def publish_market_table(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Publish the cleaned homes as a typed table with district and region, partitioned by year and offer type.

    If ``output`` is a catalog name instead of a path, the current version can be queried by that name.
    """
    use_integers = rules.number_scale == 0
    market_df = (
        DatasetViews(spark, data_dir, rules)
        .market()
        .selectExpr(
            C.ID,
            "created_at",
            "rok",
            "offer_type",
            "property_type",
            "okres",
            "kraj",
            "bigint(price) AS price" if use_integers else "price",
            "int(area) AS area" if use_integers else "area",
            "ppm AS price_per_m2",
            "lat",
            "lon",
        )
    )
    target = output or scratch_path(spark, "market")
    return publish_table(market_df, target, ["rok", "offer_type"], require_unique)


def _make_uniqueness_and_count_check(
    source_df: DataFrame,
) -> Callable[[DataFrame], None]:
    def check(written_df: DataFrame) -> None:
        require_unique(written_df)
        n_source = source_df.count()
        n_written = written_df.count()
        if n_source != n_written:
            raise DataError(f"dropping columns turned {n_source} rows into {n_written}")

    return check
