"""Diff two releases of the cleaned table to show what changes for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.errors import DataError
from homesift.operators.changes import is_upsert
from homesift.operators.cleaning import clean_listings
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.dataset import Dataset
from homesift.sources.scratch import scratch_path
from homesift.sources.tables import read_table, save_table

RELEASE_SCHEMA = {
    **dict.fromkeys(C.CORE_COLUMNS, "string"),
    "price_per_m2": "decimal(38,6)",
}


def compare_releases(spark: SparkSession, old: str, new: str, output: str) -> DataFrame:
    """Save the homes that were 'added', 'removed' or 'changed' between two stored releases.

    ``old``, ``new`` and ``output`` are table names or paths. The diff replaces existing output only
    if it reconciles with the row counts of the two releases.
    """
    old_df, new_df = (
        read_table(spark, source, RELEASE_SCHEMA) for source in (old, new)
    )
    # Wrap the id in a struct to make the join null-safe.
    left, right = (
        release.select(
            F.struct(C.ID).alias("key"), F.struct(*list(RELEASE_SCHEMA)[1:]).alias(side)
        )
        for release, side in ((old_df, "old"), (new_df, "new"))
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in C.CORE_COLUMNS[1:]
    )
    diff_df = left.join(right, "key", "full").selectExpr(
        "key.id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        "old.price_per_m2 AS old_ppm",
        "new.price_per_m2 AS new_ppm",
    )

    def reconcile_row_counts(changes_df: DataFrame) -> None:
        n_added, n_removed = changes_df.selectExpr(
            "count_if(change_kind = 'added')", "count_if(change_kind = 'removed')"
        ).first()
        if (n_old := old_df.count()) + n_added - n_removed != (n_new := new_df.count()):
            raise DataError(
                f"{n_old} old, {n_added} added and {n_removed} removed homes do not make {n_new}"
            )

    return save_table(
        diff_df.filter("changed_columns IS DISTINCT FROM ''"),
        output,
        check=reconcile_row_counts,
    )


def release_changes(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """List every cleaned home that the change feed's upserts add, remove or change.

    Writes the releases before and after the upserts to ``output/old`` and ``output/new``, and the
    diff to ``output/changes``.
    """
    dataset = Dataset(spark, data_dir)
    output = output or scratch_path(spark, "releases")
    upserts_df = dataset.updates.filter(is_upsert()).select(*C.SCRAPE_COLUMNS)
    for name, scrapes_df in (
        ("old", dataset.scrapes()),
        ("new", dataset.scrapes().union(upserts_df)),
    ):
        save_table(clean_listings(scrapes_df, rules), f"{output}/{name}")
    return compare_releases(
        spark, f"{output}/old", f"{output}/new", f"{output}/changes"
    )
