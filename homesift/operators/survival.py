"""Survival analysis of time on market, treating listings that are still active as right-censored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing, is_residential
from homesift.functions.times import MICROS_PER_DAY, epoch_micros
from homesift.operators.changes import DELETE, is_upsert
from homesift.operators.dedup import deduplicate
from homesift.operators.skew import join_salted
from homesift.rules import DEFAULT_RULES, Rules


def compute_lifetimes(
    updates: DataFrame, existing_scrapes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the offer and property type, whole days on market (``n_days``) and ``withdrawn`` flag of
    each home that first appears in the change feed.

    Ids in ``existing_scrapes`` predate the feed and are excluded. A lifetime runs from the first upsert
    to the first strictly later deletion, or is censored at the feed's last change if there is none.
    """
    changes = updates.withColumn("micros", epoch_micros(F.col("changed_at")))
    censor_time = F.lit(changes.agg(F.max("micros")).first()[0]).cast("long")
    upserts = changes.filter(is_upsert() & ~is_missing(C.ID, rules))
    start_events = (
        deduplicate(upserts, order_by=["micros", "update_id"])
        .filter(is_residential(rules) & F.col(C.OFFER).isin(rules.offer_types))
        .join(existing_scrapes.select(C.ID).distinct(), C.ID, "left_anti")
        .selectExpr(
            C.ID,
            f"{C.OFFER} AS offer_type",
            f"{C.TYPE} AS property_type",
            "micros AS start",
        )
    )
    deletions = changes.filter(F.col("change_type") == DELETE).select(C.ID, "micros")
    end_events = join_salted(deletions, start_events, [C.ID]).filter("micros > start")
    events = start_events.unionByName(end_events, allowMissingColumns=True)
    lifetimes = events.groupBy(start_events.columns).agg(F.min("micros").alias("end"))
    return lifetimes.withColumn(
        "length", F.coalesce("end", censor_time) - F.col("start")
    ).selectExpr(
        *start_events.columns[:-1],
        f"int(length div {MICROS_PER_DAY}) AS n_days",
        "end IS NOT NULL AS withdrawn",
    )


def survival_curve(lifetimes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's Kaplan-Meier estimate, ``still_listed_share``, at every observed ``n_days``.

    Lifetimes are aggregated by day first, so a window partition holds at most one row per day of the feed.
    """
    daily_counts = lifetimes.groupBy(*group_cols, "n_days").agg(
        F.expr("count_if(withdrawn) AS n_withdrawn"),
        F.expr("count_if(NOT withdrawn) AS n_open"),
    )
    group_window = Window.partitionBy(*group_cols)
    at_risk = F.expr("sum(n_withdrawn + n_open)").over(
        group_window.orderBy(F.desc("n_days"))
    )
    survival_prob = F.product(F.expr("1 - n_withdrawn / n_at_risk")).over(
        group_window.orderBy("n_days")
    )
    risk_table = daily_counts.select(
        *group_cols, "n_days", at_risk.alias("n_at_risk"), "n_withdrawn", "n_open"
    )
    return risk_table.withColumn("still_listed_share", survival_prob)
