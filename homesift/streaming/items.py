"""Streaming ingestion of scraper records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.operators.items import daily_load_counts, flatten_items, split_quarantine
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.dataset import Dataset
from homesift.sources.scratch import cached
from homesift.streaming.job import StreamJob


class ItemLoader(StreamJob):
    """Load each item exactly once. Valid items are flattened into ``output/loaded``; rejected items go to
    ``output/quarantine`` with their payload and the rejection reason in ``outcome``."""

    source_table = "scrape_items"
    source_schema = schemas.SCRAPE_ITEMS
    once_by = ("item_id",)

    def __init__(
        self,
        spark: SparkSession,
        runs_df: DataFrame,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.runs = runs_df
        self.loaded = self.log_table("loaded")
        self.quarantine = self.log_table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write(self, batch_df: DataFrame, tag: str) -> None:
        with cached(flatten_items(batch_df, self.rules)) as flattened_df:
            valid_df, rejected_df = split_quarantine(flattened_df)
            self.loaded.append(valid_df, tag)
            self.quarantine.append(rejected_df, tag)

    def result(self) -> DataFrame:
        """Return counts of loaded and quarantined items per portal and day."""
        written_df = self.loaded.read().unionByName(
            self.quarantine.read().drop("payload")
        )
        return daily_load_counts(written_df, self.runs)


def stream_load_items(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Ingest a stream of scraper records exactly once and count them per portal and day."""
    return ItemLoader(spark, Dataset(spark, data_dir).runs, output, rules).replay(
        data_dir, in_place=in_place
    )
