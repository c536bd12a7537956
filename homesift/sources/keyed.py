"""A merge-on-read table with one row per key, updated by appending changes instead of rewriting data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift.session import fits_broadcast
from homesift.sources.versioned import VersionedTable

_WRITTEN_IN = "_written_in"
_REMOVED = "_removed"
_BUCKET = "key_bucket"


class KeyedTable(VersionedTable):
    """A table whose upsert and delete cost scales with the size of the change, not the size of the table.

    Changes are appended as deltas, and reads pick the latest row per key: the highest in the
    ``precedence`` columns, with ties going to the last write. Deletes are kept as tombstones, so a
    late-arriving change with lower precedence cannot restore a deleted key.

    Base rows are hash-partitioned by key into ``buckets`` directories, by default the shuffle partition count
    of the session that first wrote the table. ``compact`` merges the deltas into the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        buckets: int | None = None,
    ):
        super().__init__(spark, path)
        stored_buckets = self.head and self.head.layout.get("buckets")
        buckets = (
            stored_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.layout = {
            "keys": list(keys),
            "precedence": list(precedence),
            "buckets": buckets,
        }

    def load(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``df``, whose keys must be unique."""
        self._settle(self._stamped(df, None, None), [], tag)

    def apply(
        self,
        changes_df: DataFrame,
        removed: Column | None = None,
        tag: str | None = None,
        columns: Sequence[str] | None = None,
    ) -> None:
        """Upsert the given rows, treating those where ``removed`` is true as deletes.

        ``columns`` selects the columns to store and defaults to all of them.
        """
        self.append(self._stamped(changes_df, removed, columns), tag)

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        return (
            self._deciding_rows().filter(f"NOT {_REMOVED}").drop(_WRITTEN_IN, _REMOVED)
        )

    def compact(self) -> None:
        """Rewrite the buckets that have changes, so that subsequent reads need no shuffle."""
        delta_dirs = [name for name, appends in self.folders.items() if appends]
        if not delta_dirs:
            return
        if retained_dirs := [name for name in self.folders if _BUCKET in name]:
            changed_buckets_df = (
                self._scan(delta_dirs, self._schema()).select(self._bucket()).distinct()
            )
            changed_partitions = {
                f"{_BUCKET}={bucket}" for (bucket,) in changed_buckets_df.collect()
            }
            retained_dirs = [
                name
                for name in retained_dirs
                if name.rpartition("/")[2] not in changed_partitions
            ]
        self._settle(
            self._merge(
                self._scan(self.folders.keys() - retained_dirs, self._schema())
            ),
            retained_dirs,
            self.tag,
        )

    def _settle(self, df: DataFrame, retained_dirs: list[str], tag: str | None) -> None:
        self._commit(
            df.schema,
            dict.fromkeys(
                retained_dirs + self._write_parts(df, _BUCKET, self._bucket()), 0
            ),
            tag,
        )

    def _bucket(self) -> Column:
        """Compute the bucket id with Spark's shuffle hash, so rows just shuffled by key produce one file per bucket."""
        return F.pmod(F.hash(*self.layout["keys"]), F.lit(self.layout["buckets"]))

    def _deciding_rows(self) -> DataFrame:
        """Return the latest row per key, including tombstones.

        If the deltas are small enough to broadcast, unchanged base rows are not shuffled.
        """
        delta_dirs = [name for name, appends in self.folders.items() if appends]
        base_dirs = [name for name in self.folders if name not in delta_dirs]
        if not delta_dirs:
            return super().read()
        changes_df = self._scan(delta_dirs, self._schema())
        if not base_dirs or not fits_broadcast(changes_df):
            return self._merge(super().read())
        base_df = self._scan(base_dirs, self._schema())
        join_key = F.struct(*self.layout["keys"])
        changed_keys_df = F.broadcast(changes_df.select(join_key.alias("_changed")))
        matched_df, unmatched_df = (
            base_df.join(changed_keys_df, join_key == F.col("_changed"), how)
            for how in ("semi", "anti")
        )
        return self._merge(matched_df.union(changes_df)).union(unmatched_df)

    def _stamped(
        self, df: DataFrame, removed: Column | None, columns: Sequence[str] | None
    ) -> DataFrame:
        is_tombstone = F.lit(False) if removed is None else removed.eqNullSafe(True)
        version_col = F.lit(self.next_number).alias(_WRITTEN_IN)
        return df.select(*(columns or ["*"]), version_col, is_tombstone.alias(_REMOVED))

    def _merge(self, df: DataFrame) -> DataFrame:
        sort_order = [
            F.desc_nulls_last(name)
            for name in (*self.layout["precedence"], _WRITTEN_IN)
        ]
        rank = F.row_number().over(
            Window.partitionBy(*self.layout["keys"]).orderBy(*sort_order)
        )
        return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
