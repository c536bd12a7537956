"""Input sources for the streaming jobs."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from homesift.errors import DataError
from homesift.session import configured
from homesift.sources.deliveries import FileTracker
from homesift.sources.files import Folder
from homesift.sources.schemas import Schema, to_ddl
from homesift.sources.tables import conform_to_schema, is_path, read_table
from homesift.sources.versioned import VersionedTable, is_versioned

MAX_FILES_PER_BATCH = 10_000
_BYTES_PER_STATE_PARTITION = 1 << 30


class Replay(NamedTuple):
    """A stream over a stored table, with a state partition count suited to the table's size."""

    stream: DataFrame
    state_partitions: int


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder, using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder).select(*schema)


def replay_table(
    spark: SparkSession,
    source: str,
    schema: Schema,
    staging_dir: str,
    n_batches: int = 3,
    in_place: bool = False,
) -> Replay:
    """Read a stored table as a stream of about ``n_batches`` micro-batches, or more if it is very large.

    Batches consist of whole files. By default, the ``schema`` columns of every file added or modified
    since the last call are copied and split into files under ``staging_dir``, so jobs must tolerate
    duplicate rows. ``in_place`` streams a plain Parquet folder directly, which avoids the copy but raises
    if a previously delivered file has changed. Both modes apply regardless of table size.
    """
    stored_df = read_table(spark, source)
    conform_to_schema(stored_df, schema, source)
    file_tracker = FileTracker(stored_df, f"{staging_dir}/delivered")
    staging_table = VersionedTable(spark, f"{staging_dir}/copy")
    if in_place:
        if not is_path(source) or is_versioned(spark, source):
            raise ValueError(
                f"{source} is no plain Parquet folder, and cannot be followed in place"
            )
        if file_tracker.rewritten:
            raise DataError(
                f"{file_tracker.rewritten[0]} has changed since it was delivered"
            )
        stream_path = latest_path = source
    else:
        if (pending_df := file_tracker.pending()) is not None:
            with configured(
                spark,
                {
                    "spark.sql.files.maxRecordsPerFile": math.ceil(
                        pending_df.count() / n_batches
                    )
                },
            ):
                staging_table.replace(
                    conform_to_schema(pending_df, schema).select(*schema)
                )
        stored_df, (latest_path,) = staging_table.read(), staging_table.paths
        stream_path = f"{latest_path.rpartition('/')[0]}/*"
    file_tracker.record()

    n_files, n_bytes = Folder(spark, latest_path).size()
    stored_schema = dict(stored_df.select(*schema).dtypes)
    stream_df = read_folder_stream(
        spark,
        stream_path,
        stored_schema,
        min(max(n_files // n_batches, 1), MAX_FILES_PER_BATCH),
    )
    state_partitions = max(
        n_bytes // _BYTES_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    return Replay(conform_to_schema(stream_df, schema), state_partitions)
