"""SparkSession defaults, and the size thresholds at which operators switch execution strategy."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class SessionLimit(NamedTuple):
    """A size threshold set through the session config. It affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_ROWS = SessionLimit("spark.homesift.broadcastRows", 500_000)
HOT_KEY_ROWS = SessionLimit("spark.homesift.hotKeyRows", 100_000)
TASK_EDGES = SessionLimit("spark.homesift.taskEdges", 200_000)
COARSE_QUANTILE_BYTES = SessionLimit("spark.homesift.coarseQuantileBytes", 1 << 30)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their stages. These settings let jobs and streaming micro-batches reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def fits_broadcast(df: DataFrame, upper_bound: DataFrame | int | None = None) -> bool:
    """Return whether a DataFrame is small enough to broadcast, assuming narrow rows.

    Counts ``df`` unless ``upper_bound`` caps its row count, as a number or a DataFrame that is cheaper to count.
    """
    bound = df if upper_bound is None else upper_bound
    return (bound if isinstance(bound, int) else bound.count()) <= BROADCAST_ROWS.of(
        df.sparkSession
    )


def source_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables from plan statistics, without running a job.

    A source of unknown size is reported as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def build_session(
    app_name: str = "homesift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Jobs also run in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
