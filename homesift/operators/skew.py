"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.session import BROADCAST_ROWS, HOT_KEY_ROWS, fits_broadcast
from homesift.sources.scratch import materialize

SALT = "_salt"
MAX_SALT_BUCKETS = 1 << 20

_SAMPLED_ROWS_PER_SALT_BUCKET = 200
_MAX_LANES = 1_024


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, and the number of salt buckets for each.

    ``table`` holds each hot key's hash as ``_hot`` and its salt bucket count as ``_pieces``. It only
    affects how rows are partitioned, never the results.
    """

    keys: Sequence[str]
    table: DataFrame | None
    total_pieces: int
    is_small: bool = True

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate the hot keys of a table from a sample of its rows."""
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        fraction = min(threshold, _SAMPLED_ROWS_PER_SALT_BUCKET) / threshold
        return cls.from_counts(
            df.sample(fraction, seed=0).groupBy(*keys).count(),
            keys,
            F.col("count") / fraction,
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], row_count: Column
    ) -> HotKeys:
        """Select the hot keys from a table with one row per key, given each key's ``row_count``."""
        spark = counts.sparkSession
        n_buckets = F.least(
            F.ceil(row_count / HOT_KEY_ROWS.of(spark)), F.lit(MAX_SALT_BUCKETS)
        )
        hot = counts.select(
            F.xxhash64(*keys).alias("_hot"), n_buckets.alias("_pieces")
        ).filter("_pieces > 1")
        collected = hot.take(BROADCAST_ROWS.of(spark) + 1)
        if not collected:
            return cls(keys, None, 0)
        if fits_broadcast(hot, len(collected)):
            hashes, salt_counts = zip(*dict(collected).items())
            return cls(
                keys,
                spark.createDataFrame(
                    pa.table({"_hot": hashes, "_pieces": salt_counts})
                ),
                sum(salt_counts),
            )
        table = materialize(
            hot.groupBy("_hot").agg(F.max("_pieces").alias("_pieces")), "hot-keys"
        )
        return cls(keys, table, table.agg(F.sum("_pieces")).first()[0], is_small=False)

    def __bool__(self) -> bool:
        return self.table is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        annotated = self._with_pieces(df)
        return annotated.filter("_pieces = 1").drop("_pieces"), annotated.filter(
            "_pieces > 1"
        ).drop("_pieces")

    def salted(self, df: DataFrame) -> DataFrame:
        """Add each row's salt bucket as the ``SALT`` column.

        The salt hashes the partition id with the row's id, or with all comparable columns if the id
        is absent or part of the key. This spreads both a key that arrives in a single partition and
        identical rows across partitions, and is deterministic across task retries.
        """
        hashable_cols = [name for name, dtype in df.dtypes if C.is_comparable(dtype)]
        salt_cols = (
            [C.ID] if C.ID in df.columns and C.ID not in self.keys else hashable_cols
        )
        row_hash = F.xxhash64(F.spark_partition_id(), *map(C.quoted, salt_cols))
        hashed = self._with_pieces(df.withColumn(SALT, row_hash))
        return hashed.withColumn(SALT, F.pmod(SALT, "_pieces")).drop("_pieces")

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every ``SALT`` value of its key."""
        return (
            self._with_pieces(df)
            .withColumn(SALT, F.expr("explode(sequence(0L, _pieces - 1))"))
            .drop("_pieces")
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_hot", F.xxhash64(*self.keys))
        if self.is_small:
            joined = keyed.join(F.broadcast(self.table), "_hot", "left")
        else:
            # Replicate the hot-key table so that this join is not itself skewed.
            n_replicas = min(_MAX_LANES, HOT_KEY_ROWS.of(df.sparkSession) // 10 + 1)
            replicated = self.table.withColumn(
                "_lane", F.expr(f"explode(sequence(0, {n_replicas - 1}))")
            ).hint("merge")
            salted_df = keyed.withColumn("_lane", F.spark_partition_id() % n_replicas)
            joined = salted_df.join(replicated, ["_hot", "_lane"], "left").drop("_lane")
        return joined.withColumn("_pieces", F.coalesce("_pieces", F.lit(1))).drop(
            "_hot"
        )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``left`` to spread them across tasks.

    Unless ``hot`` is given, detecting those keys takes an extra scan of ``left``.
    """
    hot = HotKeys.find(left, on) if hot is None else hot
    if not hot:
        return left.join(right, list(on), how)
    return hot.salted(left).join(hot.copied(right), [*on, SALT], how).drop(SALT)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    at_most: DataFrame | int | None = None,
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small enough and a salted join otherwise.

    Streaming input falls back to a plain join instead of a salted one.

    ``at_most`` is an upper bound on the lookup's row count, given as a number or as a DataFrame with
    at least as many rows. It avoids computing the lookup just to count it.
    """
    if fits_broadcast(lookup, at_most):
        return df.join(F.broadcast(lookup), list(on), how)
    if df.isStreaming:
        return df.join(lookup, list(on), how)
    return join_salted(df, lookup, on, how)
