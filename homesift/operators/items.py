"""Flatten scraped items and reconcile them against the scraper's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.functions.payloads import (
    PAYLOAD_PATHS,
    data_field_types,
    is_json_object,
    parse_payload,
)
from homesift.functions.times import month_start
from homesift.operators.typed import add_pushdown_barrier, filter_not_null
from homesift.rules import DEFAULT_RULES, Rules

LOADED, NO_ID, MALFORMED = OUTCOMES = ("loaded", "no_id", "malformed")


def flatten_items(items: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each item's payload into listing columns and add its load ``outcome``.

    The listing columns are null if the payload is malformed. The raw payload is retained only for
    items that are not loaded.
    """
    payload = F.col("payload")
    parsed = items.withColumn(
        "record", F.when(is_json_object(payload), parse_payload(payload))
    )
    fields = [f"record.{path} AS {name}" for name, path in PAYLOAD_PATHS.items()]
    outcome = (
        F.when(F.isnull("record"), MALFORMED)
        .when(is_missing(C.ID, rules), NO_ID)
        .otherwise(LOADED)
    )
    return (
        add_pushdown_barrier(parsed, "record")
        .selectExpr("*", *fields)
        .withColumns(
            {"outcome": outcome, "payload": F.when(outcome != LOADED, payload)}
        )
        .drop("record")
    )


def split_quarantine(flat_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split items into loaded rows (without the payload) and quarantined rows (with it)."""
    is_loaded = F.col("outcome") == LOADED
    return flat_items.filter(is_loaded).drop("payload"), flat_items.filter(~is_loaded)


def daily_load_counts(flat_items: DataFrame, runs: DataFrame) -> DataFrame:
    """Count items per portal, day and outcome, pre-aggregating by run so large runs do not skew the join."""
    run_counts = flat_items.groupBy(
        "run_id", F.col("fetched_at").cast("date").alias("fetch_day")
    ).agg(
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ]
    )
    return (
        run_counts.join(runs, "run_id", "left")
        .groupBy("portal", "fetch_day")
        .agg(*[F.sum(outcome).alias(f"n_{outcome}") for outcome in OUTCOMES])
    )


def reconcile_runs(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Compare logged and received item counts for each run in either table and assign a ``verdict``."""
    received_counts = items.groupBy("run_id").agg(
        F.count_distinct("item_id").alias("received"), F.count("*").alias("n")
    )
    verdict_sql = """
        CASE WHEN logged IS NULL THEN 'unlogged'
             WHEN item_count IS NULL THEN 'open'
             WHEN received < item_count THEN 'short'
             WHEN received > item_count THEN 'surplus'
             ELSE 'complete' END AS verdict
    """
    return (
        runs.withColumn("logged", F.lit(True))
        .join(received_counts, "run_id", "full")
        .fillna(0, ["received", "n"])
        .selectExpr(
            "run_id",
            "portal",
            "item_count AS claimed",
            "received",
            "n - received AS redelivered",
            verdict_sql,
        )
    )


def validate_runs(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Return each run in either table with a rejection ``reason``, null if it succeeded and is complete."""
    reason_sql = """
        CASE WHEN verdict <> 'unlogged' AND run_status IS DISTINCT FROM 'succeeded' THEN 'not_succeeded'
             ELSE nullif(verdict, 'complete') END AS reason
    """
    reconciled = reconcile_runs(runs, items).join(
        runs.select("run_id", "run_status"), "run_id", "left"
    )
    return reconciled.selectExpr(
        "run_id", "portal", "run_status", "claimed", "received", reason_sql
    )


def profile_payload_fields(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Count records by ``data`` field and value type, per portal and month.

    Each record is reduced to its schema (``shape``) first, so payloads are never shuffled. Schemas
    are counted per run before the join, so large runs do not skew it.
    """
    payload = F.col("payload")
    item_schemas = items.select(
        "item_id",
        "run_id",
        month_start(F.col("fetched_at")).alias("fetch_month"),
        F.when(is_json_object(payload), data_field_types(payload)).alias("shape"),
    )
    group_keys = ["portal", "fetch_month"]
    # Append a null sentinel field to every schema; its count is the total number of records.
    field_counts = (
        filter_not_null(item_schemas, "shape")
        .distinct()
        .groupBy("run_id", "fetch_month", "shape")
        .count()
        .join(runs, "run_id", "left")
        .selectExpr(*group_keys, "count", "inline(array_append(shape, NULL))")
        .groupBy(*group_keys, "field_name", "value_kind")
        .agg(F.sum("count").alias("n_items"))
    )
    total_records = F.expr("max(if(field_name IS NULL, n_items, NULL))").over(
        Window.partitionBy(*group_keys)
    )
    return field_counts.withColumn("share", F.col("n_items") / total_records).filter(
        "field_name IS NOT NULL"
    )
