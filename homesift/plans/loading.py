"""Ingest scraper output, validate its completeness and detect schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.errors import DataError
from homesift.functions.payloads import PAYLOAD_PATHS
from homesift.operators.cleaning import is_clean, keep_residential
from homesift.operators.dedup import deduplicate, latest_first_ordering, require_unique
from homesift.operators.items import (
    profile_payload_fields,
    flatten_items,
    validate_runs,
    reconcile_runs,
    split_quarantine,
)
from homesift.operators.skew import join_lookup
from homesift.operators.typed import with_measures
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.csv_export import BAD_RECORD, read_export
from homesift.sources.dataset import Dataset
from homesift.sources.scratch import materialize, release_materialized, scratch_path
from homesift.sources.tables import conform_to_schema, save_table, count_stored_rows
from homesift.sources.versioned import VersionedTable


def load_csv_export(
    spark: SparkSession,
    export_dir: str,
    output: str | None = None,
    expected_rows: int | None = None,
    line_end: str = "\n",
) -> DataFrame:
    """Load a directory of CSV files into ``output/listings_raw``, preserving dirty values as they are.

    Records with the wrong number of fields go to ``output/bad_records``. An existing table is replaced
    only if the combined count of loaded and bad records matches the export's record count, and
    ``expected_rows`` if given.
    """
    output = output or scratch_path(spark, "csv-load")
    records = read_export(spark, export_dir, line_end=line_end)
    is_malformed = F.col(BAD_RECORD).isNotNull()
    # The first pass captures only the source file name of each malformed record.
    tagged = records.withColumn(
        BAD_RECORD,
        F.when(is_malformed, F.substring_index(F.input_file_name(), "/", -1)),
    )
    metrics = Observation()
    observed = tagged.observe(
        metrics,
        F.count("*").alias("records"),
        F.collect_set(BAD_RECORD).alias("bad_files"),
    )

    def reconcile_row_counts(loaded: DataFrame) -> None:
        # Re-parse only the files in which the first pass found malformed records.
        bad_records = records.filter(
            records.metadataColumn("_metadata").file_name.isin(
                *metrics.get["bad_files"]
            )
            & is_malformed
        )
        stored_count = count_stored_rows(
            loaded, save_table(bad_records, f"{output}/bad_records")
        )
        for expected_count in (metrics.get["records"], expected_rows):
            if expected_count not in (None, stored_count):
                raise DataError(
                    f"{export_dir} should hold {expected_count} records, but {stored_count} were stored"
                )

    return save_table(
        observed.filter(~is_malformed).drop(BAD_RECORD),
        f"{output}/listings_raw",
        check=reconcile_row_counts,
    )


def load_scrape_items(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Flatten the scraper's JSON records into listing columns, and quarantine invalid records.

    Only new items are appended to ``output/loaded`` or ``output/quarantine``, so the load is
    idempotent and safe to rerun after an interruption. Returns the union of both tables.
    """
    output = output or scratch_path(spark, "items")
    items = (
        Dataset(spark, data_dir)
        .items.select(*schemas.SCRAPE_ITEMS)
        .dropDuplicates(["item_id"])
    )
    tables = [
        VersionedTable(spark, f"{output}/{name}") for name in ("loaded", "quarantine")
    ]
    for table in tables:
        if table.head:
            items = items.join(table.read(), "item_id", "left_anti")
    flattened = materialize(flatten_items(items, rules), "new-items")
    for table, df in zip(tables, split_quarantine(flattened)):
        table.append(df)
    loaded, quarantine = (
        table.read().select("item_id", "outcome", *PAYLOAD_PATHS) for table in tables
    )
    return loaded.union(quarantine)


def scrape_run_intake(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Ingest complete scraper runs from JSON into the cleaned table, with lineage to each source record.

    The result overwrites ``output/cleaned``. Failed or incomplete runs are listed under
    ``output/held_runs`` and are ingested by a later call once complete. Invalid records from
    accepted runs go to ``output/quarantine``.
    """
    data = Dataset(spark, data_dir)
    output = output or scratch_path(spark, "intake")
    runs = materialize(
        validate_runs(
            conform_to_schema(data.runs, {"run_status": "string"}, "scrape_runs"),
            data.items,
        ),
        "runs",
    )
    save_table(runs.filter("reason IS NOT NULL"), f"{output}/held_runs")
    items = data.items.select(*schemas.SCRAPE_ITEMS)
    accepted = join_lookup(
        items, runs.filter("reason IS NULL"), ["run_id"], "left_semi"
    ).dropDuplicates(["item_id"])
    flattened = materialize(flatten_items(accepted, rules), "admitted-items")
    loaded, rejected = split_quarantine(flattened)
    save_table(rejected.select(*items.columns, "outcome"), f"{output}/quarantine")

    lineage_cols = ("run_id", "item_id")
    scrapes = data.scrapes(C.DESCRIPTION).unionByName(
        loaded.select(*PAYLOAD_PATHS, *lineage_cols), allowMissingColumns=True
    )
    order = [
        *latest_first_ordering(scrapes.drop(*lineage_cols)),
        F.asc_nulls_first("item_id"),
    ]
    homes = with_measures(
        deduplicate(keep_residential(scrapes, rules), order_by=order), rules
    ).filter(is_clean(rules))
    cleaned = homes.selectExpr(*C.CORE_COLUMNS, "ppm AS price_per_m2", *lineage_cols)
    cleaned = save_table(cleaned, f"{output}/cleaned", check=require_unique)
    release_materialized(runs, flattened)
    return cleaned


def reconcile_scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each scraper run's reported item count with the items received."""
    data = Dataset(spark, data_dir)
    return reconcile_runs(data.runs, data.items)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and value types by portal and month, to detect schema drift from page changes."""
    data = Dataset(spark, data_dir)
    return profile_payload_fields(data.items, data.runs)
