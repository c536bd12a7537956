"""Read and write tables identified by a catalog name or a path.

A location that contains '/' or ends in '.parquet' is a path. Anything else is a catalog name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.columns import quoted
from homesift.errors import DataError
from homesift.session import configured
from homesift.sources.files import Folder
from homesift.sources.keyed import KeyedTable
from homesift.sources.names import ensure_namespace, publish_view
from homesift.sources.schemas import Schema
from homesift.sources.scratch import materialize
from homesift.sources.versioned import Check, VersionedTable, is_versioned

# Spark can only push a count down to Parquet footers when using the V2 reader.
_COUNT_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def is_path(location: str) -> bool:
    return "/" in location or location.endswith(".parquet")


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned table at ``path``, as a ``KeyedTable`` if it was written with keys."""
    table = VersionedTable(spark, path)
    return (
        KeyedTable(spark, path, **table.head.layout)
        if table.head and table.head.layout
        else table
    )


def read_table(
    spark: SparkSession, source: str, required_schema: Schema | None = None
) -> DataFrame:
    """Read a catalog table, a view, plain Parquet or a versioned table."""
    if not is_path(source):
        df = spark.table(source)
    elif is_versioned(spark, source):
        df = open_table(spark, source).read()
    else:
        df = spark.read.parquet(source)
    return conform_to_schema(df, required_schema, source) if required_schema else df


def require_columns(
    columns: Sequence[str], required_columns: Sequence[str], source: str
) -> None:
    """Raise ``DataError`` if a required column is missing. The case of ``columns`` is ignored."""
    available_columns = {name.lower() for name in columns}
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise DataError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(
    df: DataFrame, required_schema: Schema, source: str = "the input"
) -> DataFrame:
    """Normalize the case and type of the required columns to match the schema; other columns pass through."""
    require_columns(df.columns, list(required_schema), source)
    actual_types = dict(df.dtypes)
    if all(actual_types.get(name) == dtype for name, dtype in required_schema.items()):
        return df
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast(dtype)
            for name, dtype in required_schema.items()
        }
    )


def save_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    check: Check | None = None,
) -> DataFrame:
    """Create or replace a table and return a DataFrame that reads from it.

    ``check`` validates the new rows first; if it raises, the existing table is left unchanged. The table
    being replaced may be an input of ``df``. Writes to a path are atomic; writes to a catalog table are
    atomic only if its format supports it.
    """
    spark = df.sparkSession
    if is_path(target):
        return VersionedTable(spark, target).replace(df, partition_by, check)
    if check or spark.catalog.tableExists(target):
        df = materialize(df, "replacement")
    if check:
        check(df)
    df.write.saveAsTable(
        target, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return spark.table(target).select(*map(quoted, df.columns))


def publish_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    check: Check | None = None,
) -> DataFrame:
    """Like ``save_table``, but catalog targets also keep serving the previous rows until the write completes."""
    if is_path(target):
        return save_table(df, target, partition_by, check)
    spark, (namespace, _, name) = df.sparkSession, target.rpartition(".")
    table = VersionedTable(
        spark,
        f"{ensure_namespace(spark, namespace or spark.catalog.currentDatabase())}/{name}",
    )
    table.replace(df, partition_by, check)
    return publish_view(table, target)


def register_temp_view(df: DataFrame, name: str, persist: bool = False) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view, replacing any view of the same name."""
    if persist:
        df = df.persist()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def count_stored_rows(*tables: DataFrame) -> int:
    """Return the total row count of tables that ``save_table`` wrote to paths, using their Parquet footers."""
    spark = tables[0].sparkSession
    folders = {
        unquote(uri.rpartition("/")[0])
        for table in tables
        for uri in table.inputFiles()
    }
    with configured(spark, _COUNT_PUSHDOWN_SETTINGS):
        return spark.read.schema(tables[0].schema).parquet(*folders).count()


def list_file_statuses(df: DataFrame) -> DataFrame | None:
    """Return the ``path``, ``length`` and ``modified`` time of a table's files without opening them.
    Return None if the table is not a direct file scan."""
    try:
        df.select("_metadata.file_path")
    except AnalysisException:
        return None
    escaped_paths = [
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    files_df = df.sparkSession.read.format("binaryFile").load(escaped_paths)
    return files_df.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def files_fingerprint(df: DataFrame) -> int | None:
    """Hash a table's file paths, sizes and modification times. Return None if it is not a direct file scan."""
    files_df = list_file_statuses(df)
    return (
        None
        if files_df is None
        else files_df.select(F.bit_xor(F.xxhash64(*files_df.columns))).first()[0]
    )


def vacuum_superseded(spark: SparkSession, output: str) -> list[str]:
    """Delete superseded data from the table at a path, or from all tables in a folder or namespace.

    Only folders written by this application are deleted. Those from earlier applications are returned for
    your own retention policy to handle. Call this only when no job is writing there and no query is still
    reading an old version.
    """
    root = output if is_path(output) else ensure_namespace(spark, output)
    paths = [root, *(f"{root}/{name}" for name in Folder(spark, root).names())]
    tables = [
        VersionedTable(spark, path)
        for path in paths
        if Folder(spark, path).has("_versions")
    ]
    return [
        remaining_path for table in tables for remaining_path in table.release_unused()
    ]
