"""Store intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from homesift.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Each application's scratch folder, keyed by (application ID, checkpoint root).
_app_scratch_folders: dict[tuple[str, str], Folder] = {}
# Storage location of each DataFrame returned by ``materialize``, tracked until it is released.
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path on shared storage. Its contents are retained until the application ends."""
    folder = _get_app_scratch_folder(spark)
    return f"{folder.path}/{folder.new_entry(prefix)}"


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, truncating its lineage."""
    folder = _get_app_scratch_folder(df.sparkSession)
    name = folder.new_entry(prefix)
    df.write.parquet(f"{folder.path}/{name}", partitionBy=partition_by)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/{name}"
    )
    _materialized_paths[materialized_df] = folder, name
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            folder, name = _materialized_paths.pop(df)
            folder.discard(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _get_app_scratch_folder(spark: SparkSession) -> Folder:
    checkpoint_root = get_checkpoint_root(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_root
    if cache_key not in _app_scratch_folders:
        _app_scratch_folders[cache_key] = Folder(
            spark, Folder(spark, checkpoint_root).temporary_subfolder("homesift")
        )
    return _app_scratch_folders[cache_key]
