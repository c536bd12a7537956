"""Tables that are updated incrementally from a change feed instead of being rebuilt."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.times import month_start
from homesift.operators.changes import (
    DELETE,
    PRECEDENCE_COLUMNS,
    is_applicable,
    is_upsert,
)
from homesift.operators.dedup import deduplicate, latest_first_ordering
from homesift.operators.quantiles import ppm_summary
from homesift.operators.regional import REPORT_KEYS, select_report_homes
from homesift.operators.skew import join_lookup
from homesift.operators.typed import with_time
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.dataset import Dataset
from homesift.sources.deliveries import FileTracker
from homesift.sources.keyed import KeyedTable
from homesift.sources.scratch import materialize, release_materialized, scratch_path
from homesift.sources.tables import conform_to_schema
from homesift.sources.versioned import YearPartitionedTable


class CurrentListings:
    """The current version of every listing, stored under ``output/current``.

    For each id, the upsert or delete with the greatest ``changed_at``, then ``update_id``, takes
    precedence, so updates can be replayed, reordered or batched differently. Updates with no listing
    id or an unknown change type are quarantined under ``output/set_aside``.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = KeyedTable(spark, f"{output}/current", [C.ID], PRECEDENCE_COLUMNS)
        self.set_aside = KeyedTable(spark, f"{output}/set_aside", ["update_id"])

    def start(self, raw: DataFrame) -> None:
        """Initialize the table with the latest scrape of each listing. Any update supersedes these rows."""
        latest = deduplicate(
            raw.select(*C.SCRAPE_COLUMNS).filter(F.col(C.ID).isNotNull())
        )
        self.table.load(
            latest.withColumns(
                {
                    name: F.lit(None).cast(schemas.UPDATES[name])
                    for name in PRECEDENCE_COLUMNS
                }
            )
        )

    @property
    def merged(self) -> dict[str, str]:
        """Mapping of each named batch to its fingerprint when it was last merged."""
        return json.loads(self.table.tag or "{}")

    def merge(
        self, batch: DataFrame, batch_name: str | None = None, fingerprint: str = ""
    ) -> None:
        """Merge one batch of updates. The cost depends only on the batch size."""
        tag = json.dumps(
            {**self.merged, batch_name: fingerprint} if batch_name else self.merged
        )
        self.set_aside.apply(batch.filter(~is_applicable()))
        changes = batch.filter(is_applicable())
        self.table.apply(
            changes,
            F.col("change_type") == DELETE,
            tag,
            columns=[*C.SCRAPE_COLUMNS, *PRECEDENCE_COLUMNS],
        )

    def compact(self) -> None:
        """Compact merged batches into the affected id buckets so that reads avoid a shuffle."""
        self.table.compact()
        self.set_aside.compact()

    def read(self) -> DataFrame:
        return self.table.read().select(*C.SCRAPE_COLUMNS, "update_id")


def merge_listing_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of current listings by merging the change feed into the bulk load in monthly batches.

    A run on an existing ``output`` merges every month that is new or has changed since it was last
    merged, regardless of its age.
    """
    data = Dataset(spark, data_dir)
    current = CurrentListings(spark, output or scratch_path(spark, "current-listings"))
    if current.table.head is None:
        current.start(data.raw)

    feed = data.updates.select(
        *schemas.UPDATES,
        month_start(F.col("received_at")).cast("string").alias("delivery"),
    )
    checksum = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*schemas.UPDATES).cast("decimal(28,0)"))
    )
    fingerprints = dict(feed.groupBy("delivery").agg(checksum).collect())
    if pending := dict(sorted(fingerprints.items() - current.merged.items())):
        # Partition the feed by month once, so that each merge reads only its own partition.
        batches = materialize(
            feed.filter(F.col("delivery").isin(*pending)),
            "deliveries",
            partition_by="delivery",
        )
        for month, fingerprint in pending.items():
            current.merge(
                batches.filter(F.col("delivery") == month).drop("delivery"),
                month,
                fingerprint,
            )
        release_materialized(batches)
    current.compact()
    return current.read()


class RegionalPrices:
    """Regional prices under ``output/report`` and the latest scrape of every listing under
    ``output/listings``, both partitioned by year.

    Listings excluded from the report are stored too, because their latest scrape must still take
    precedence over older, late-arriving ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        territory: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        self.listings = YearPartitionedTable(spark, f"{output}/listings")
        self.report = YearPartitionedTable(spark, f"{output}/report")
        self.territory = territory
        self.rules = rules

    def start(self, raw: DataFrame) -> None:
        self.listings.replace_years(_latest_with_year(raw))
        self._update_report()

    def refresh(self, scrapes: DataFrame) -> None:
        """Upsert new scrapes, rewriting only the affected year partitions."""
        incoming = materialize(
            _with_null_safe_key(_latest_with_year(scrapes)), "new-scrapes"
        )
        changes = materialize(self._displacing(incoming), "displacing-scrapes")
        years = {
            year
            for (year,) in changes.select(F.explode("touched.rok")).distinct().collect()
        }
        if years:
            existing = self.listings.read_years(years)
            unchanged = join_lookup(
                _with_null_safe_key(existing),
                changes.select("key"),
                ["key"],
                "left_anti",
            )
            self.listings.replace_years(
                unchanged.select(existing.columns).union(
                    changes.select(existing.columns)
                ),
                years,
            )
        release_materialized(incoming, changes)
        self._update_report()

    def _displacing(self, incoming: DataFrame) -> DataFrame:
        """Return scrapes that are new or supersede a stored row, with the affected years in ``touched``."""

        def filter_to_incoming_ids(df: DataFrame) -> DataFrame:
            return join_lookup(
                _with_null_safe_key(df), incoming.select("key"), ["key"], "left_semi"
            )

        # Scan only id and year to find the partitions with matching ids, then read just those in full.
        years = (
            filter_to_incoming_ids(self.listings.read().select(C.ID, "rok"))
            .select("rok")
            .distinct()
        )
        existing = filter_to_incoming_ids(
            self.listings.read_years({year for (year,) in years.collect()})
        )
        candidates = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumn("is_new", F.lit(True))
        )
        # Break ties in favour of the stored row, so replaying a scrape is a no-op.
        window = Window.partitionBy("key").orderBy(
            *latest_first_ordering(incoming.select(*C.SCRAPE_COLUMNS)), "is_new"
        )
        window_columns = {
            "place": F.row_number().over(window),
            "touched": F.collect_list(F.struct("rok")).over(window.rowsBetween(0, 1)),
        }
        return candidates.withColumns(window_columns).filter("is_new AND place = 1")

    def _update_report(self) -> None:
        """Recompute the years whose listings changed since the version the report was built from.

        The years come from the table versions rather than the caller, so this also completes an interrupted refresh.
        """
        version = str(self.listings.head.number)
        if self.report.tag == version:
            return
        years = (
            self.listings.years_changed_since(int(self.report.tag))
            if self.report.head
            else None
        )
        latest = (
            self.listings.read() if years is None else self.listings.read_years(years)
        )
        prices = ppm_summary(
            select_report_homes(latest, self.territory, self.rules), REPORT_KEYS
        )
        self.report.replace_years(prices, years, version)


def refresh_regional_prices(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Refresh stored regional prices from the change feed's upserts, recomputing only the affected years.

    The first run on an ``output`` builds the report from the bulk load and then refreshes it. Later
    runs read only new or modified feed files.
    """
    data = Dataset(spark, data_dir)
    output = output or scratch_path(spark, "regional-prices")
    prices = RegionalPrices(spark, output, data.territory, rules)
    if prices.listings.head is None:
        prices.start(data.raw)
    file_tracker = FileTracker(data.read("listing_updates"), f"{output}/delivered")
    if (pending := file_tracker.pending()) is not None:
        prices.refresh(
            conform_to_schema(pending, schemas.UPDATES, "listing_updates").filter(
                is_upsert()
            )
        )
        file_tracker.record()
    return prices.report.read()


def _with_null_safe_key(scrapes: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping the id in a struct, so that null ids match each other."""
    return scrapes.withColumn("key", F.struct(C.ID))


def _latest_with_year(scrapes: DataFrame) -> DataFrame:
    return with_time(deduplicate(scrapes.select(*C.SCRAPE_COLUMNS))).drop("created_at")
