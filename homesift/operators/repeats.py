"""Analyse what deduplication discards and how the choice of retained row affects the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import has_point, is_missing, is_residential
from homesift.operators.cleaning import is_clean, is_plausibly_priced
from homesift.operators.dedup import (
    deduplicate,
    top_n_per_key,
    latest_first_ordering,
    scrape_ranking_struct,
)
from homesift.operators.regional import is_reported
from homesift.operators.typed import with_measures, with_types
from homesift.rules import DEFAULT_RULES, Rules


def count_column_conflicts(scrapes: DataFrame) -> DataFrame:
    """For each column, count the duplicated ids with more than one distinct value, including null.

    Values are compared by their 64-bit hashes to avoid shuffling descriptions. A hash collision
    hides a conflict with probability 1 in 2**64.
    """
    value_cols = [name for name in scrapes.columns if name != C.ID]
    conflict_flags = [
        F.expr(f"min(xxhash64({C.quoted(name)})) <> max(xxhash64({C.quoted(name)}))")
        for name in value_cols
    ]
    duplicates = (
        scrapes.filter(F.col(C.ID).isNotNull())
        .groupBy(C.ID)
        .agg(F.count("*").alias("n"), F.array(*conflict_flags).alias("differs"))
        .filter("n > 1")
    )
    conflict_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count_if(differs[{i}]) AS conflicting_ids"),
        )
        for i, name in enumerate(value_cols)
    ]
    return (
        duplicates.agg(
            F.count("*").alias("repeated_ids"),
            F.array(*conflict_counts).alias("conflicts"),
        )
        .select("repeated_ids", F.inline("conflicts"))
        .selectExpr(
            "column_name",
            "repeated_ids",
            "conflicting_ids",
            "try_divide(conflicting_ids, repeated_ids) AS conflict_share",
        )
    )


def measure_duplicate_bias(homes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare the yearly count and mean price per m² of plausible scrapes before and after deduplication."""

    def select_plausible_prices(scrapes: DataFrame, output_col: str) -> DataFrame:
        filtered = with_types(scrapes, rules).filter(is_plausibly_priced(rules))
        return filtered.selectExpr("rok", "offer_type", f"double(ppm) AS {output_col}")

    combined = select_plausible_prices(homes, "scraped").unionByName(
        select_plausible_prices(deduplicate(homes), "surviving"),
        allowMissingColumns=True,
    )
    return combined.groupBy("rok", "offer_type").agg(
        F.expr("count(scraped) AS n_scrapes"),
        F.expr("count(surviving) AS n_listings"),
        F.expr("avg(scraped) AS mean_all"),
        F.expr("avg(surviving) AS mean_unique"),
        F.expr("try_divide(avg(scraped), avg(surviving)) AS bias_ratio"),
    )


def consolidate(scrapes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge each listing's scrapes into one record, taking each field from the latest scrape that has it.

    Both coordinates come from the same scrape. ``n_filled`` counts the fields that are missing from
    the listing's latest scrape and were filled from an earlier one.
    """
    with_id = scrapes.select(*C.SCRAPE_COLUMNS).filter(~is_missing(C.ID, rules))
    presence_checks = {
        name: ~is_missing(name, rules) for name in (C.PRICE, C.AREA, C.CITY, C.DISTRICT)
    }
    presence_checks[C.LAT] = has_point(rules)
    latest_per_field = (
        with_id.withColumn("scrape", scrape_ranking_struct())
        .groupBy(C.ID)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("scrape").alias("latest"),
            *[
                F.min(F.when(present, F.col("scrape"))).alias(f"for_{name}")
                for name, present in presence_checks.items()
            ],
        )
    )
    source_fields = {**{name: name for name in presence_checks}, C.LON: C.LAT}
    n_filled_expr = " + ".join(
        f"int((for_{name} <> latest) IS TRUE)" for name in presence_checks
    )
    value_exprs = [
        f"for_{field}.{name} AS {name}" for name, field in source_fields.items()
    ]
    return latest_per_field.selectExpr(
        C.ID, "n_rows", *value_exprs, f"{n_filled_expr} AS n_filled"
    )


def compare_rule_sets(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the listings kept by either the staged or the regional rules, but not both.

    ``same_row`` is false when the listing's latest scrape is not residential, meaning the two rule
    sets evaluated different scrapes. The regional rules always reject such a listing, so only the
    latest residential scrape needs to be checked.
    """
    scrapes = raw.select(*C.SCRAPE_COLUMNS)
    ordering = latest_first_ordering(scrapes)
    candidates = top_n_per_key(
        scrapes.withColumn("is_home", is_residential(rules).eqNullSafe(True)),
        [C.ID, "is_home"],
        ordering,
    )
    is_latest = F.row_number().over(Window.partitionBy(C.ID).orderBy(*ordering)) == 1
    homes = with_measures(
        candidates.withColumn("same_row", is_latest).filter("is_home"), rules
    )
    pass_flags = {
        "staged": is_clean(rules).eqNullSafe(True),
        "regional": (F.col("same_row") & is_reported(rules)).eqNullSafe(True),
    }
    return (
        homes.withColumns(pass_flags)
        .filter("staged <> regional")
        .selectExpr(
            C.ID,
            "if(staged, 'staged', 'regional') AS kept_by",
            "offer_type",
            "ppm",
            "same_row",
        )
    )
