"""Cleaning stages that filter raw scrapes down to plausible residential listings.

Scrapes are deduplicated before their values are validated, so a listing whose latest residential
scrape fails is dropped even if an older one would pass. Filters leave scraped strings unchanged
and pass unknown columns through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions import checks
from homesift.functions.parsing import price_per_m2, to_amount
from homesift.operators.dedup import deduplicate, flag_latest, scrape_ranking_struct
from homesift.operators.typed import add_pushdown_barrier
from homesift.rules import DEFAULT_RULES, Rules

# The rejection reasons of each stage after deduplication.
REASONS_BY_STAGE = {
    "geo_area": ("no_location", "bad_area"),
    "reduced": (),
    "logical": ("bad_price", "numeric_district"),
    "priced": ("other_offer_type", "out_of_band"),
}


def keep_residential(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep apartments and houses."""
    return df.filter(checks.is_residential(rules))


def filter_geo_area(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep listings with a plausible area and some location information."""
    return df.filter(
        checks.has_location(rules) & _parse_amount(C.AREA, rules).between(*rules.area)
    )


def core_columns(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Select the seven columns that price analysis needs, and any ``extra`` ones."""
    return df.select(*C.CORE_COLUMNS, *extra)


def filter_logical(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep listings with a positive price, a plausible area and a non-numeric district."""
    return df.filter(
        _passes_sanity_checks(
            _parse_amount(C.PRICE, rules), _parse_amount(C.AREA, rules), rules
        )
    )


def with_price_per_m2(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``price_per_m2``."""
    ppm = price_per_m2(F.col(C.PRICE), F.col(C.AREA), rules.number_scale)
    return add_pushdown_barrier(df.withColumn("price_per_m2", ppm), "price_per_m2")


def filter_price_bands(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``price_per_m2`` and keep listings with a plausible area that are within their offer type's price band."""
    valid_area_df = df.filter(_parse_amount(C.AREA, rules).between(*rules.area))
    return with_price_per_m2(valid_area_df, rules).filter(
        checks.in_price_band(F.col("price_per_m2"), rules)
    )


def clean_listings(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply all cleaning stages as one lazy plan with a single shuffle."""
    return (
        raw_df.select(*C.SCRAPE_COLUMNS)
        .transform(keep_residential, rules)
        .transform(deduplicate)
        .transform(filter_geo_area, rules)
        .transform(core_columns)
        .transform(filter_logical, rules)
        .transform(filter_price_bands, rules)
    )


def passes_logical_stage(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a typed residential listing passes all stages up to and including ``logical``."""
    return checks.has_location(rules) & _passes_sanity_checks(
        F.col("price"), F.col("area"), rules
    )


def is_clean(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a typed residential listing passes all stages."""
    return passes_logical_stage(rules) & checks.in_price_band(F.col("ppm"), rules)


def is_plausibly_priced(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a typed listing is residential with a plausible area and price per m², regardless of location."""
    has_valid_area = F.col("area").between(*rules.area)
    return (
        checks.is_residential(rules)
        & has_valid_area
        & checks.in_price_band(F.col("ppm"), rules)
    )


def first_failed_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the rejection reason for a deduplicated residential listing, or null if it passes every rule."""
    ppm = price_per_m2(F.col(C.PRICE), F.col(C.AREA), rules.number_scale)
    pass_conditions = {
        "no_location": checks.has_location(rules),
        "bad_area": _parse_amount(C.AREA, rules).between(*rules.area),
        "bad_price": _parse_amount(C.PRICE, rules) > 0,
        "numeric_district": ~checks.has_numeric_district(),
        "other_offer_type": F.col(C.OFFER).isin(rules.offer_types),
        "out_of_band": checks.in_price_band(ppm, rules),
    }
    return F.coalesce(
        *[
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in pass_conditions.items()
        ]
    )


def label_rejections(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label every raw row with its rejection ``reason``, or null if it passes all stages."""
    is_residential = checks.is_residential(rules)
    non_residential_df = raw_df.filter(~is_residential | F.isnull(C.TYPE)).withColumn(
        "reason", F.lit("not_residential")
    )
    reason = F.when(F.col("_latest"), first_failed_rule(rules)).otherwise("duplicate")
    residential_df = flag_latest(raw_df.filter(is_residential), "_latest").withColumn(
        "reason", reason
    )
    return residential_df.drop("_latest").unionByName(non_residential_df)


def stage_counts(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows, distinct non-null ids and dropped rows of each stage, without running the stages separately.

    Each id contributes its row counts to the stages before deduplication, and one row to every
    later stage that its latest residential scrape passes.
    """
    stages = ["raw", "residential", "unique", *REASONS_BY_STAGE]
    has_id = F.col(C.ID).isNotNull()
    is_residential = checks.is_residential(rules)
    per_id_df = raw_df.groupBy(C.ID).agg(
        F.count("*").alias("raw"),
        F.count_if(is_residential).alias("residential"),
        F.min(F.when(is_residential, scrape_ranking_struct())).alias("latest"),
    )
    pass_flags, cumulative_reasons = [], []
    for stage, reasons in {"unique": (), **REASONS_BY_STAGE}.items():
        cumulative_reasons += reasons
        pass_flags.append(
            F.when(
                (F.col("residential") == 0) | F.col("reason").isin(cumulative_reasons),
                0,
            )
            .otherwise(1)
            .alias(stage)
        )
    labelled_df = per_id_df.select(C.ID, *stages[:2], "latest.*").withColumn(
        "reason", first_failed_rule(rules)
    )

    totals_df = labelled_df.select(C.ID, *stages[:2], *pass_flags).agg(
        F.array(*[F.coalesce(F.sum(stage), F.lit(0)) for stage in stages]).alias(
            "rows"
        ),
        F.array(*[F.count_if(has_id & (F.col(stage) > 0)) for stage in stages]).alias(
            "ids"
        ),
    )
    stage_index = F.col("place")
    row_counts = F.col("rows")
    return totals_df.select(
        "*", F.posexplode(F.lit(stages)).alias("place", "stage")
    ).select(
        (stage_index + 1).alias("stage_no"),
        "stage",
        row_counts[stage_index].alias("total_rows"),
        F.col("ids")[stage_index].alias("unique_ids"),
        (
            row_counts[F.greatest(stage_index - 1, F.lit(0))] - row_counts[stage_index]
        ).alias("rows_lost"),
    )


def _parse_amount(name: str, rules: Rules) -> Column:
    return to_amount(F.col(name), rules.number_scale)


def _passes_sanity_checks(price: Column, area: Column, rules: Rules) -> Column:
    return (price > 0) & area.between(*rules.area) & ~checks.has_numeric_district()
