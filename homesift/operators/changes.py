"""Change feed operators for listing upserts and deletions, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.times import days
from homesift.operators.cleaning import is_plausibly_priced
from homesift.operators.typed import with_measures
from homesift.rules import DEFAULT_RULES, Rules

UPSERT = "upsert"
DELETE = "delete"

# Among a listing's updates, the one that sorts last by these columns takes precedence.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")

_CHANGE_KINDS = ("upserts", "deletions")


def is_upsert() -> Column:
    return F.col("change_type") == UPSERT


def is_applicable() -> Column:
    """Whether the update has a listing id and is an upsert or a deletion; never null."""
    return (
        F.col(C.ID).isNotNull() & F.col("change_type").isin(UPSERT, DELETE)
    ).eqNullSafe(True)


def is_late(after_days: int) -> Column:
    """Whether the update was received more than ``after_days`` days after the change."""
    return F.col("received_at") - F.col("changed_at") > days(after_days)


def filter_plausible_upserts(
    updates_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the typed upserts of residential listings with a plausible area and price per m²."""
    return with_measures(updates_df.filter(is_upsert()), rules).filter(
        is_plausibly_priced(rules)
    )


def match_relistings_within_slots(slots_df: DataFrame) -> DataFrame:
    """Reduce the ``upserts`` and ``deletions`` of each id and ``slot`` to its ``first_upsert`` and ``matches``,
    which pairs each deletion with the first strictly later upsert in the slot, or null.
    """
    # Upserts sort chronologically before deletions on ties, so every upsert after a deletion is strictly later.
    tagged_exprs = [
        f"transform({name}, event -> struct(event, {name == 'deletions'} AS is_deletion))"
        for name in _CHANGE_KINDS
    ]
    events_df = slots_df.selectExpr(
        C.ID, "slot", f"inline(concat({', '.join(tagged_exprs)}))"
    )
    latest_first_window = Window.partitionBy(C.ID, "slot").orderBy(
        F.desc("event.changed_at"), F.desc("is_deletion")
    )
    earliest_upsert = F.min(F.expr("if(is_deletion, NULL, event)"))
    matched_df = events_df.withColumn(
        "comeback",
        earliest_upsert.over(
            latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return matched_df.groupBy(C.ID, "slot").agg(
        earliest_upsert.alias("first_upsert"),
        F.expr(
            "collect_list(if(is_deletion, struct(event, comeback), NULL)) AS matches"
        ),
    )


def match_relistings_across_slots(slots_df: DataFrame, within_days: int) -> DataFrame:
    """Match each deletion from ``match_relistings_within_slots`` to the first strictly later upsert of its id,
    if within ``within_days``. The input has one row per id and slot, even for hot keys.
    """
    later_slots_window = (
        Window.partitionBy(C.ID)
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deletions_df = slots_df.withColumn(
        "next", F.min("first_upsert").over(later_slots_window)
    ).select(C.ID, "next", F.inline("matches"))
    next_upsert = F.coalesce("comeback", "next")
    relisting = F.when(
        next_upsert.changed_at - F.col("event.changed_at") <= days(within_days),
        next_upsert,
    )
    return deletions_df.select(
        F.col("event.update_id").alias("delete_update_id"),
        C.ID,
        F.col("event.changed_at").alias("deleted_at"),
        relisting.update_id.alias("return_update_id"),
        relisting.changed_at.alias("returned_at"),
    )
