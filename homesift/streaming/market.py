"""Incremental aggregations over the change feed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from homesift import columns as C
from homesift.functions.checks import has_point, is_missing
from homesift.functions.times import epoch_micros
from homesift.operators.changes import (
    is_applicable,
    is_late,
    is_upsert,
    filter_plausible_upserts,
)
from homesift.operators.cleaning import is_plausibly_priced
from homesift.operators.regions import with_region
from homesift.operators.shipping import runs_in_tasks
from homesift.operators.typed import with_measures
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.dataset import Dataset
from homesift.sources.scratch import cached
from homesift.sources.versioned import VersionedTable
from homesift.streaming.job import StreamJob

_GROUP_KEYS = ("kraj", "offer_type")

# Each task ranks a batch's updates in this many hash buckets of listings, holding one in memory at a time.
_BUCKETS_PER_TASK = 64


class FeedQuality(StreamJob):
    """Count late arrivals and missing values per change date in ``output/daily``."""

    source_table = "listing_updates"
    source_schema = schemas.UPDATES
    once_by = ("update_id",)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.daily = self.log_table("daily")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        upsert = is_upsert()
        metric_conditions = {
            "n_late": is_late(after_days=1),
            "n_upserts": upsert,
            "missing_price": upsert & is_missing(C.PRICE, self.rules),
            "missing_area": upsert & is_missing(C.AREA, self.rules),
            "missing_district": upsert & is_missing(C.DISTRICT, self.rules),
            "no_point": upsert & ~has_point(self.rules),
        }
        indicator_columns = [
            condition.eqNullSafe(True).cast("long").alias(name)
            for name, condition in metric_conditions.items()
        ]
        return stream_df.select(
            "update_id",
            F.expr("date(changed_at) AS change_day"),
            F.expr("1L AS n_updates"),
            *indicator_columns,
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        _add_to_totals(self.daily, batch_df.drop("update_id"), ["change_day"], tag)

    def result(self) -> DataFrame:
        return self.daily.read()


class RegionPrices(StreamJob):
    """Aggregate asking prices per region into ``output/periods``, over four-week sliding windows that start
    every Monday. Upserts that arrive more than ``late_days`` late are routed to ``output/late``.

    Lateness is computed from each update's own event and arrival times. A watermark would derive it from
    the other rows seen so far, making the result depend on their order.
    """

    source_table = "listing_updates"
    source_schema = schemas.UPDATES
    once_by = ("update_id",)

    def __init__(
        self,
        spark: SparkSession,
        territory: DataFrame,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
        late_days: int = 7,
    ):
        super().__init__(spark, output, rules)
        self.territory = territory
        self.late_days = late_days
        self.periods = self.log_table("periods")
        self.late = self.log_table("late")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = with_region(
            filter_plausible_upserts(stream_df, self.rules), self.territory, self.rules
        )
        late_row = F.when(is_late(self.late_days), F.struct(*self.source_schema)).alias(
            "late_row"
        )
        return upserts_df.select(
            "update_id", "changed_at", *_GROUP_KEYS, "ppm", late_row
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        # Windows align to the epoch (Thursday, 1 January 1970), so offset by four days to start on Mondays.
        window = F.window("changed_at", "28 days", "7 days", "4 days")
        with cached(batch_df) as updates_df:
            self.late.append(
                updates_df.filter("late_row IS NOT NULL").select("late_row.*"), tag
            )
            on_time_df = updates_df.filter("late_row IS NULL").withColumn(
                "period_start", window.start.cast("date")
            )
            keys = ["period_start", *_GROUP_KEYS]
            _add_to_totals(
                self.periods,
                on_time_df.selectExpr(*keys, "1L AS n", "ppm AS total"),
                keys,
                tag,
            )

    def result(self) -> DataFrame:
        return _read_means(self.periods, "n_updates")


class LiveMarket(StreamJob):
    """Maintain the count and mean price of active listings per region in ``output/summary``.

    Streaming aggregations do not support retractions, but an updated or deleted listing must be removed from
    its group. Each batch therefore contributes one update per listing, and the state keeps each listing's
    top two updates. If the current batch's update ranks first, the second is the one it supersedes, whose
    contribution is subtracted from the totals.
    """

    source_table = "listing_updates"
    source_schema = schemas.UPDATES

    def __init__(
        self,
        spark: SparkSession,
        territory: DataFrame,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.territory = territory
        self.summary = self.log_table("summary")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        enriched_df = with_region(
            with_measures(stream_df.filter(is_applicable()), self.rules),
            self.territory,
            self.rules,
        )
        is_active = is_upsert() & is_plausibly_priced(self.rules)
        updates_df = enriched_df.select(
            C.ID,
            epoch_micros(F.col("changed_at")).alias("micros"),
            "update_id",
            F.when(is_active, F.struct(*_GROUP_KEYS, "ppm")).alias("share"),
        )
        # In a streaming query this is the micro-batch timestamp, which stays the same if the batch is retried.
        batch_timestamp = F.current_timestamp()
        entry = F.struct("micros", "update_id", "share", batch_timestamp.alias("batch"))
        entries_df = _deduplicate_per_batch(updates_df).select(
            C.ID, entry.alias("entry")
        )
        # Unlike collect_list, this keeps the state bounded as a listing's history grows.
        top_two = InternalFunction.collect_top_k(F.col("entry"), num=2, reverse=False)
        ranked_df = entries_df.groupBy(C.ID).agg(top_two.alias("top"))
        latest = F.get("top", 0)
        previous = F.get("top", 1)
        return ranked_df.filter(latest.batch == batch_timestamp).select(
            previous.share.alias("old"), latest.share.alias("new")
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        signed_df = batch_df.selectExpr("stack(2, old, -1L, new, 1L) AS (share, n)")
        deltas_df = signed_df.filter("share IS NOT NULL").select("share.*", "n")
        _add_to_totals(
            self.summary,
            deltas_df.selectExpr(*_GROUP_KEYS, "n", "if(n > 0, ppm, -ppm) AS total"),
            _GROUP_KEYS,
            tag,
        )

    def result(self) -> DataFrame:
        return _read_means(self.summary, "n_live")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Monitor daily counts of missing values and late arrivals in the change feed."""
    return FeedQuality(spark, output, rules).replay(data_dir, in_place=in_place)


def stream_region_prices(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Aggregate regional asking prices over four-week sliding windows, storing very late updates separately."""
    return RegionPrices(
        spark, Dataset(spark, data_dir).territory, output, rules
    ).replay(data_dir, in_place=in_place)


def stream_live_market(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Maintain regional counts and mean prices of active listings as they are updated and deleted."""
    return LiveMarket(spark, Dataset(spark, data_dir).territory, output, rules).replay(
        data_dir, in_place=in_place
    )


def _deduplicate_per_batch(updates: DataFrame) -> DataFrame:
    """Keep one update per listing per batch. Streams disallow window functions, and aggregations span batches."""
    n_buckets = _BUCKETS_PER_TASK * int(
        updates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates_df = updates.mapInArrow(_deduplicate_per_chunk, updates.schema)
    return candidates_df.groupBy(
        F.pmod(F.xxhash64(C.ID), F.lit(n_buckets))
    ).applyInArrow(_select_latest_updates, updates.schema)


@runs_in_tasks
def _deduplicate_per_chunk(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce the volume from frequently updated listings."""
    for chunk in chunks:
        yield from _select_latest_updates(pa.table(chunk)).to_batches()


@runs_in_tasks
def _select_latest_updates(updates: pa.Table) -> pa.Table:
    """Return the latest update for each listing, breaking ties by the highest ``update_id``."""
    sorted_updates = updates.sort_by(
        [("micros", "descending"), ("update_id", "descending")]
    )
    return sorted_updates.take(
        pc.index_in(sorted_updates["id"].unique(), sorted_updates["id"])
    )


def _add_to_totals(
    table: VersionedTable, deltas_df: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Add the non-key columns to a small table of totals. The first is a count; groups that reach 0 are dropped.

    Sums are integer or decimal, so adding and later subtracting a value causes no rounding error.
    """
    if table.folders:
        deltas_df = deltas_df.unionByName(table.read())
    value_columns = [name for name in deltas_df.columns if name not in keys]
    totals_df = deltas_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in value_columns]
    )
    table.replace(totals_df.filter(F.col(value_columns[0]) != 0), tag=tag)


def _read_means(table: VersionedTable, count_alias: str) -> DataFrame:
    return table.read().selectExpr(
        "* EXCEPT (n, total)", f"n AS {count_alias}", "double(total) / n AS mean_ppm"
    )
