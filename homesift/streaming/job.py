"""Base class for streaming jobs, providing checkpointing and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from homesift.rules import DEFAULT_RULES, Rules
from homesift.session import configured
from homesift.sources.dataset import Dataset
from homesift.sources.keyed import KeyedTable
from homesift.sources.schemas import Schema
from homesift.sources.scratch import scratch_path
from homesift.sources.versioned import VersionedTable
from homesift.streaming.feeds import replay_table
from homesift.streaming.state import select_first_seen, track_seen_keys

# State grows with the number of listings, so keep it on disk in RocksDB rather than on the executor heap.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that maintains its tables and its checkpoint under ``output``.

    After an interruption, Spark retries the last micro-batch. Any writes from the earlier attempt are rolled
    back first, so ``write`` always starts from the state left by the previous batch. If ``once_by`` is set,
    rows are deduplicated on those columns before ``write``, no matter how late a duplicate arrives.
    """

    source_table: str
    source_schema: Schema
    once_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.output = output or scratch_path(spark, type(self).__name__)
        self.rules = rules
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each micro-batch of the output is passed to ``write``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch to the job's tables, tagging every commit with ``tag``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger``, it processes all available data and then stops."""
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        with configured(self.spark, settings):
            prepared_df = self.prepare(stream_df)
            return (
                (
                    track_seen_keys(prepared_df, self.once_by)
                    if self.once_by
                    else prepared_df
                )
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(self._write_once)
                .start()
            )

    def replay(
        self, data_dir: str, n_batches: int = 3, in_place: bool = False
    ) -> DataFrame:
        """Replay the stored source table, resuming from the checkpoint, then compact and return the result."""
        source = Dataset(self.spark, data_dir).location(self.source_table)
        feed = replay_table(
            self.spark,
            source,
            self.source_schema,
            f"{self.output}/feed",
            n_batches,
            in_place,
        )
        self.start(*feed).awaitTermination()
        return self.settle()

    def settle(self) -> DataFrame:
        """Compact the job's keyed tables for faster reads and return the result. The job must be stopped."""
        for table in self._tables:
            if isinstance(table, KeyedTable):
                table.compact()
        return self.result()

    def log_table(self, name: str) -> VersionedTable:
        """Register and return an unkeyed output table that batches append to or overwrite."""
        self._tables.append(
            table := VersionedTable(self.spark, f"{self.output}/{name}")
        )
        return table

    def keyed_table(
        self, name: str, keys: Sequence[str], precedence: Sequence[str] = ()
    ) -> KeyedTable:
        """Register and return an output table that supports upserts and deletes by key."""
        self._tables.append(
            table := KeyedTable(self.spark, f"{self.output}/{name}", keys, precedence)
        )
        return table

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        for table in self._tables:
            table.undo(tag)
        self.write(
            select_first_seen(batch_df, self.once_by) if self.once_by else batch_df, tag
        )
