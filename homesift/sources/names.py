"""Publish stored tables as catalog views so they can be queried without this library."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from homesift.columns import quoted
from homesift.sources.versioned import VersionedTable


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> str:
    """Create the namespace if it does not exist, at ``location`` if given, and return its storage location."""
    location_clause = (
        " LOCATION '{}'".format(location.replace("\\", "\\\\").replace("'", "\\'"))
        if location
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )
    return unquote(spark.catalog.getDatabase(namespace).locationUri)


def publish_view(table: VersionedTable, name: str) -> DataFrame:
    """Point a catalog view at the table's latest committed version and return the view as a DataFrame.

    This is a permanent view over that version's Parquet directory. Its data and schema switch
    atomically, and every session that shares the catalog sees the change on its next query.
    """
    spark, df = table.spark, table.read()
    (path,) = table.paths
    # An empty partitioned table has no data files.
    source_clause = (
        f"FROM parquet.{quoted(path)}"
        if (has_files := bool(df.inputFiles()))
        else "WHERE false"
    )
    select_exprs = [
        f"CAST({quoted(col) if has_files else 'NULL'} AS {dtype}) AS {quoted(col)}"
        for col, dtype in df.dtypes
    ]
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {_quote_identifier(name)} AS SELECT {', '.join(select_exprs)} {source_clause}"
    )
    return spark.table(name)


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))
