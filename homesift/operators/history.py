"""Derive price history, time on market and inventory from repeated scrapes of each listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.functions.parsing import to_amount, to_time
from homesift.functions.times import days, month_start
from homesift.operators.skew import HotKeys
from homesift.operators.timelines import (
    BLOCK,
    Timeline,
    apply_over_timelines,
    nearest,
    total,
)
from homesift.operators.trends import fill_missing_months
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, Rules

_INTERVAL_AGGREGATES = (
    ("min", "first_seen"),
    ("max", "last_seen"),
    ("sum", "n_sightings"),
)


def extract_sightings(scrapes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the scrapes that have an id and a valid timestamp, parsed into ``seen_at``."""
    with_id = scrapes.filter(~is_missing(C.ID, rules))
    return filter_not_null(
        with_id.withColumn("seen_at", to_time(F.col(C.CREATED))), "seen_at"
    )


def price_history(scrapes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per consecutive run of a listing's asking price.

    Scrapes with the same timestamp count as one observation at their lowest positive price. A version ends
    when the next begins, and the latest version has a null ``valid_to``.
    """
    with_price = extract_sightings(scrapes, rules).withColumn(
        "price", to_amount(F.col(C.PRICE), rules.number_scale)
    )
    observations = (
        filter_not_null(with_price, "price")
        .filter("price > 0")
        .groupBy(C.ID, "seen_at")
        .agg(F.min("price").alias("price"))
    )
    hot_keys = HotKeys.find(scrapes, [C.ID])
    return apply_over_timelines(
        observations, [C.ID], ["seen_at"], _build_price_versions, hot_keys
    )


def _build_price_versions(observations: DataFrame, timeline: Timeline) -> DataFrame:
    with_previous = timeline.before(observations, "previous", nearest(F.col("price")))
    change_flag = F.expr("int(price IS DISTINCT FROM previous)")
    with_change_count = timeline.before(
        with_previous, "earlier_versions", total(change_flag)
    )
    version_no = (F.coalesce("earlier_versions", F.lit(0)) + change_flag).cast("int")
    versions = with_change_count.groupBy(
        C.ID, version_no.alias("version_no"), "price"
    ).agg(
        F.min(BLOCK).alias(BLOCK),
        F.min("seen_at").alias("seen_at"),
        F.count("*").alias("n_observations"),
        F.expr("max(nullif(price - previous, 0)) AS price_change"),
    )
    return timeline.after(versions, "valid_to", nearest(F.col("seen_at"))).selectExpr(
        C.ID,
        "version_no",
        "price",
        "seen_at AS valid_from",
        "valid_to",
        "n_observations",
        "price_change",
    )


def aggregate_sighting_intervals(sightings: DataFrame, gap_days: int) -> DataFrame:
    """Aggregate distinct sightings by id and ``gap_days``-day time slot. No gap within a slot can end a spell."""
    slot = F.expr(f"floor(unix_date(date(seen_at)) / {gap_days:d}) AS slot")
    return sightings.groupBy(C.ID, slot).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("n_sightings"),
    )


def merge_intervals_into_spells(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Sessionize each id's intervals into spells: runs of sightings with no gap longer than ``gap_days``.

    Intervals in the same slot are merged first, leaving one row per id and slot regardless of scrape frequency.
    """
    aggregates = [
        F.expr(f"{agg_fn}({name}) AS {name}") for agg_fn, name in _INTERVAL_AGGREGATES
    ]
    slot_window = Window.partitionBy(C.ID).orderBy("slot")
    follows_gap = F.col("first_seen") - F.lag("last_seen").over(slot_window) > days(
        gap_days
    )
    slots = (
        intervals.groupBy(C.ID, "slot")
        .agg(*aggregates)
        .withColumn("follows_gap", follows_gap)
    )
    with_spell_id = slots.withColumn(
        "spell", F.count_if("follows_gap").over(slot_window)
    )
    return with_spell_id.groupBy(C.ID, "spell").agg(*aggregates).drop("spell")


def monthly_inventory(homes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count active, new and removed listings per offer type and month, with median days on market for removals.

    A listing is active from the month of its first scrape to the month of its last. It emits events only
    for those two months; the months in between are derived from a running total of the monthly counts.
    """
    seen_date = F.col("seen_at").cast("date")
    listings = (
        extract_sightings(homes.filter(F.col(C.OFFER).isin(rules.offer_types)), rules)
        .groupBy(C.ID, F.col(C.OFFER).alias("offer_type"))
        .agg(F.min(seen_date).alias("first_day"), F.max(seen_date).alias("last_day"))
    )
    start_event = F.struct(
        month_start(F.col("first_day")).alias("stock_month"),
        F.lit(None).cast("int").alias("days"),
    )
    end_event = F.struct(
        month_start(F.col("last_day")).alias("stock_month"),
        F.datediff("last_day", "first_day").alias("days"),
    )
    # Durations are whole days, so each month's frequency table stays small however many listings end in it.
    flows = (
        listings.select("offer_type", F.inline(F.array(start_event, end_event)))
        .groupBy("offer_type", "stock_month", "days")
        .agg(F.count("*").alias("n"))
        .repartition("offer_type")
        .groupBy("offer_type", "stock_month")
        .agg(
            F.expr("sum(if(days IS NULL, n, 0)) AS n_new"),
            F.expr("sum(if(days IS NULL, 0, n)) AS n_gone"),
            F.expr("percentile(days, 0.5, n) AS median_days"),
        )
    )
    months = fill_missing_months(
        flows,
        ["offer_type"],
        "stock_month",
        {"n_new": 0, "n_gone": 0, "median_days": None},
    )
    running_total = F.expr("sum(n_new - n_gone)").over(
        Window.partitionBy("offer_type").orderBy("stock_month")
    )
    n_active = (running_total + F.col("n_gone")).alias("n_active")
    return months.select(
        "offer_type", "stock_month", n_active, "n_new", "n_gone", "median_days"
    ).filter("n_active > 0")
