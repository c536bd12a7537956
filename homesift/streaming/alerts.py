"""Detect price drops and relistings, which depend on update order, with support for late-arriving updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.operators.changes import (
    PRECEDENCE_COLUMNS,
    is_applicable,
    is_upsert,
    filter_plausible_upserts,
    match_relistings_across_slots,
    match_relistings_within_slots,
)
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources import schemas
from homesift.sources.tables import save_table
from homesift.streaming.job import StreamJob
from homesift.streaming.state import (
    get_events_with_previous,
    track_event_order,
    with_time_slot,
)

_SERIES_KEYS = (C.ID, "offer_type")


class PriceDrops(StreamJob):
    """Write alerts to ``output/alerts`` for plausible upserts priced at least ``percent`` percent below
    the previous one for the same listing and offer type."""

    source_table = "listing_updates"
    source_schema = schemas.UPDATES

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
        percent: int = 5,
    ):
        super().__init__(spark, output, rules)
        self.percent = percent
        self.alerts = self.keyed_table("alerts", ["update_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = filter_plausible_upserts(
            stream_df.filter(~is_missing(C.ID, self.rules)), self.rules
        )
        price_expr = (
            "bigint(price) AS price" if self.rules.number_scale == 0 else "price"
        )
        return track_event_order(
            upserts_df.selectExpr(*_SERIES_KEYS, *PRECEDENCE_COLUMNS, price_expr),
            _SERIES_KEYS,
            [*PRECEDENCE_COLUMNS, "price"],
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        # A new update may trigger an alert. If it arrives out of order, it may also retract its successor's alert.
        changes_df = get_events_with_previous(batch_df, _SERIES_KEYS).selectExpr(
            "update_id",
            C.ID,
            "changed_at",
            "previous.price AS old_price",
            "price AS new_price",
        )
        self.alerts.apply(
            changes_df,
            F.col("new_price") * 100 > F.col("old_price") * (100 - self.percent),
            tag,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class Relistings(StreamJob):
    """Match each deletion with the listing's first relisting within ``within_days``, if any.

    State is keyed by listing and short time slot. Each batch matches deletions within the slots it affects
    and writes them to ``output/slots``. A deletion with no relisting in its own slot is matched at read time
    with the first upsert of a later slot, and ``settle`` saves that result to ``output/matches``.
    """

    source_table = "listing_updates"
    source_schema = {
        name: schemas.UPDATES[name]
        for name in ("update_id", "changed_at", "change_type", C.ID)
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
        within_days: int = 14,
    ):
        super().__init__(spark, output, rules)
        self.within_days = within_days
        self.slots = self.keyed_table("slots", [C.ID, "slot"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updates_df = with_time_slot(
            stream_df.filter(is_applicable() & ~is_missing(C.ID, self.rules)),
            "changed_at",
        )
        return updates_df.groupBy(C.ID, "slot").agg(
            F.collect_set(F.when(is_upsert(), F.struct(*PRECEDENCE_COLUMNS))).alias(
                "upserts"
            ),
            F.collect_set(F.when(~is_upsert(), F.struct(*PRECEDENCE_COLUMNS))).alias(
                "deletions"
            ),
        )

    def write(self, batch_df: DataFrame, tag: str) -> None:
        self.slots.apply(match_relistings_within_slots(batch_df), tag=tag)

    def result(self) -> DataFrame:
        return match_relistings_across_slots(self.slots.read(), self.within_days)

    def settle(self) -> DataFrame:
        return save_table(super().settle(), f"{self.output}/matches")


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Emit an alert when a listing's asking price drops by five percent or more."""
    return PriceDrops(spark, output, rules).replay(data_dir, in_place=in_place)


def stream_relistings(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Match deleted listings with relistings within two weeks, to distinguish real removals from refreshes."""
    return Relistings(spark, output, rules).replay(data_dir, in_place=in_place)
