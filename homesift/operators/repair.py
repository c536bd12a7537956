"""Repair malformed numbers and missing living areas for listings that cleaning would otherwise drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.functions.descriptions import (
    area_mentions,
    first_plausible_area,
    extract_property_area,
)
from homesift.functions.parsing import from_local_style, is_number, to_amount
from homesift.operators.cleaning import is_clean
from homesift.operators.dedup import deduplicate
from homesift.operators.skew import join_lookup
from homesift.operators.typed import add_pushdown_barrier
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.scratch import materialize

NUMERIC_COLUMNS = (C.PRICE, C.AREA, C.LAT, C.LON)


def repair_numbers(
    df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each non-missing, non-numeric value in ``cols``, parsed in the local number format if possible."""
    raw_text = F.col("raw_text")
    unpivoted = df.unpivot(C.ID, list(cols), "column_name", "raw_text")
    non_numeric = unpivoted.filter(
        ~is_missing("raw_text", rules) & ~is_number(raw_text)
    )
    return non_numeric.withColumn("repaired", from_local_style(raw_text))


def extract_description_areas(
    scrapes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract area mentions from the description of each listing whose latest scrape has no parseable area.

    Scrapes with an area are still needed to supersede older ones during deduplication, but their
    long text columns are not, so those are set to null before the shuffle.
    """
    lacks_area = (
        to_amount(F.col(C.AREA), rules.number_scale).isNull().alias("lacks_area")
    )
    masked_text_cols = {
        name: F.expr(f"if(lacks_area, {name}, NULL)")
        for name in (C.URL, C.IMAGES, C.DESCRIPTION)
    }
    pruned = scrapes.select(*C.FULL_SCRAPE_COLUMNS, lacks_area).withColumns(
        masked_text_cols
    )
    mentions = F.col("mentions")
    return (
        deduplicate(pruned)
        .filter("lacks_area")
        .select(C.ID, area_mentions(F.col(C.DESCRIPTION)).alias("mentions"))
        .select(
            C.ID,
            F.size(mentions).alias("n_mentions"),
            first_plausible_area(mentions, rules.area).alias("recovered_area"),
        )
    )


def recover_rejected_homes(homes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the typed homes that fail cleaning on an unparseable price or area, but pass once those
    are parsed in the local number format or the area is extracted from the description.

    Only the listing's own data is used, and a parseable value is never overwritten.
    ``price_source`` and ``area_source`` are 'stated', 'local_style' or 'description'.
    """
    description_area = extract_property_area(F.col(C.DESCRIPTION), rules.area)
    fallbacks = {
        "price": {"local_style": from_local_style(F.col(C.PRICE))},
        "area": {
            "local_style": from_local_style(F.col(C.AREA)),
            "description": description_area,
        },
    }
    repairs = {}
    for name, col_fallbacks in fallbacks.items():
        dtype = homes.schema[name].dataType
        options = {
            "stated": F.col(name),
            **{
                source: value.try_cast(dtype) for source, value in col_fallbacks.items()
            },
        }
        repairs[name] = F.coalesce(*options.values())
        repairs[f"{name}_source"] = F.coalesce(
            *[F.when(F.isnotnull(options[source]), source) for source in options]
        )
    repaired = homes.filter("price IS NULL OR area IS NULL").withColumns(repairs)
    return (
        add_pushdown_barrier(
            repaired.withColumn("ppm", F.try_divide("price", "area")),
            "price",
            "area",
            "ppm",
        )
        .filter(is_clean(rules))
        .select(
            C.ID,
            "offer_type",
            "property_type",
            "price",
            "area",
            "ppm",
            "price_source",
            "area_source",
        )
    )


def impute_area(
    homes_with_region: DataFrame, rules: Rules = DEFAULT_RULES, min_samples: int = 5
) -> DataFrame:
    """Impute missing or implausible areas with the local median for the same property type.

    The district median is used if it has at least ``min_samples`` plausible areas, falling back to
    the region and then the country. ``area_source`` names the level used, or is 'stated' or 'none'.
    """
    stated_area = F.when(
        F.col("area").between(*rules.area), F.col("area").cast("double")
    )
    group_key = F.struct("property_type", "kraj", "okres")
    homes = materialize(
        homes_with_region.select(
            C.ID, group_key.alias("place"), stated_area.alias("stated")
        ),
        "areas",
    )

    # There are only a few hundred distinct plausible areas, so the table of counts per group is small.
    area_counts = (
        homes.groupBy("place", "stated")
        .count()
        .select("*", "place.*")
        .repartition("property_type")
    )
    fill_value = F.coalesce(
        F.when(F.isnotnull("okres"), _median_area("okres", ["okres"], min_samples)),
        F.when(F.isnotnull("kraj"), _median_area("kraj", ["kraj"], min_samples)),
        _median_area("country", [], 1),
    )
    fill_lookup = materialize(
        area_counts.select("place", fill_value.alias("fill")).distinct(), "area-fills"
    )
    return join_lookup(homes, fill_lookup, ["place"]).selectExpr(
        C.ID,
        "coalesce(stated, fill.area) AS filled_area",
        "if(stated IS NULL, coalesce(fill.source, 'none'), 'stated') AS area_source",
    )


def _median_area(level: str, partition_cols: Sequence[str], min_samples: int) -> Column:
    """Compute the median area per property type at one geographic level from a table of area counts.

    Returns a struct of ``area`` and ``source``, or null if fewer than ``min_samples`` homes state an area.
    """
    window = Window.partitionBy("property_type", *partition_cols)
    n_samples = F.expr("sum(if(stated IS NULL, 0, count))").over(window)
    median = F.expr("percentile(stated, 0.5, count)").over(window)
    return F.when(
        n_samples >= min_samples,
        F.struct(median.alias("area"), F.lit(level).alias("source")),
    )
