"""Streaming jobs that consume raw scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.operators.cleaning import is_clean, keep_residential
from homesift.operators.dedup import scrape_ranking_struct
from homesift.operators.history import (
    extract_sightings,
    merge_intervals_into_spells,
    aggregate_sighting_intervals,
)
from homesift.operators.typed import with_measures
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.tables import save_table
from homesift.streaming.job import StreamJob


class CleanListings(StreamJob):
    """Maintain the cleaned residential listings in ``output/cleaned``.

    The state store holds the latest residential scrape per ID, whether or not it passes validation. A newer
    invalid scrape therefore deletes the listing, and an older scrape that arrives late has no effect.
    """

    source_table = "listings_raw"
    source_schema = schemas.SCRAPES

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.cleaned = self.keyed_table("cleaned", [C.ID])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_df = (
            keep_residential(stream_df, self.rules)
            .groupBy(C.ID)
            .agg(F.min(scrape_ranking_struct()).alias("latest"))
        )
        return latest_df.select(
            C.ID, *[f"latest.{name}" for name in C.SCRAPE_COLUMNS[1:]]
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        priced_df = with_measures(batch_df, self.rules).withColumn(
            "price_per_m2", F.col("ppm")
        )
        is_invalid = ~is_clean(self.rules).eqNullSafe(True)
        self.cleaned.apply(
            priced_df,
            is_invalid,
            tag,
            columns=[*C.CORE_COLUMNS, C.CREATED, "price_per_m2"],
        )

    def result(self) -> DataFrame:
        return self.cleaned.read()


class ListingSpells(StreamJob):
    """Sessionize each listing's sightings into spells on the market, split at gaps longer than ``gap_days``.

    Spark's session windows require a watermark, which would drop late sightings. Instead, each batch aggregates
    its new sightings into contiguous intervals in ``output/stretches``. The result merges those intervals, so a
    late sighting can extend a spell or merge two, and ``settle`` saves it to ``output/spells``.
    """

    source_table = "listings_raw"
    source_schema = {name: schemas.SCRAPES[name] for name in (C.ID, C.CREATED)}
    once_by = (C.ID, "seen_at")

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
        gap_days: int = 30,
    ):
        super().__init__(spark, output, rules)
        self.gap_days = gap_days
        self.stretches = self.log_table("stretches")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract_sightings(stream_df, self.rules).select(*self.once_by)

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self.stretches.append(
            aggregate_sighting_intervals(batch_df, self.gap_days), tag
        )

    def result(self) -> DataFrame:
        return merge_intervals_into_spells(self.stretches.read(), self.gap_days)

    def settle(self) -> DataFrame:
        return save_table(super().settle(), f"{self.output}/spells")


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Incrementally update the cleaned listings table from the stream of raw scrapes."""
    return CleanListings(spark, output, rules).replay(data_dir, in_place=in_place)


def stream_listing_spells(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Track each listing's spells on the market from the stream of raw scrapes."""
    return ListingSpells(spark, output, rules).replay(data_dir, in_place=in_place)
