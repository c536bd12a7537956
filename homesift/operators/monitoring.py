"""Data quality metrics for listings and sensitivity analysis of the cleaning thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import has_point, in_price_band, is_missing
from homesift.functions.names import portal_of
from homesift.functions.parsing import to_amount, to_time
from homesift.functions.times import month_start
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, Range, Rules


def portal_quality(
    scrapes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    jump_threshold: Fraction = Fraction(1, 4),
    min_rows: int = 10,
) -> DataFrame:
    """Compute the share of invalid prices, areas, districts and coordinates per portal and month.

    ``jumped`` is true if a share rose by more than ``jump_threshold`` since the previous calendar month
    and both months have at least ``min_rows`` rows. This usually means the portal changed its pages.
    """
    invalid_conditions = {
        "price": to_amount(F.col(C.PRICE), rules.number_scale).isNull(),
        "area": to_amount(F.col(C.AREA), rules.number_scale).isNull(),
        "district": is_missing(C.DISTRICT, rules),
        "point": ~has_point(rules),
    }
    with_month = filter_not_null(
        scrapes.withColumn("scrape_month", month_start(to_time(F.col(C.CREATED)))),
        "scrape_month",
    )
    counts = (
        with_month.groupBy(portal_of(F.col(C.URL)).alias("portal"), "scrape_month")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.count_if(is_invalid).alias(name)
                for name, is_invalid in invalid_conditions.items()
            ],
        )
        .unpivot(
            ["portal", "scrape_month", "n_rows"],
            list(invalid_conditions),
            "field_name",
            "n_bad",
        )
    )
    previous_counts = F.lag(F.struct("scrape_month", "n_rows", "n_bad")).over(
        Window.partitionBy("portal", "field_name").orderBy("scrape_month")
    )
    # Compare shares by integer cross-multiplication to avoid rounding errors at the threshold.
    delta_numerator = "n_bad * cast(last.n_rows AS decimal(19)) - last.n_bad * cast(n_rows AS decimal(19))"
    delta_denominator = "n_rows * cast(last.n_rows AS decimal(19))"
    exceeds_threshold = f"({delta_numerator}) * {jump_threshold.denominator} > {delta_denominator} * {jump_threshold.numerator}"
    return (
        counts.withColumn("last", previous_counts)
        .withColumn(
            "last",
            F.expr("if(add_months(last.scrape_month, 1) = scrape_month, last, NULL)"),
        )
        .selectExpr(
            "portal",
            "scrape_month",
            "field_name",
            "n_rows",
            "n_bad",
            "n_bad / n_rows AS bad_share",
            "last.n_bad / last.n_rows AS previous_share",
            f"(least(n_rows, last.n_rows) >= {min_rows:d} AND {exceeds_threshold}) IS TRUE AS jumped",
        )
    )


def on_request_share(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the share of unpriced listings and compare median areas, by region, offer and property type."""
    keys = ["kraj", "offer_type", "property_type"]
    area = F.when(F.col("area").between(*rules.area), F.col("area").cast("double"))
    # Valid areas have only a few hundred distinct values, so each group's histogram stays small.
    area_counts = listings.groupBy(
        *keys, is_missing(C.PRICE, rules).alias("on_request"), area.alias("m2")
    ).count()
    return area_counts.groupBy(*keys).agg(
        F.expr("sum(count) AS n_listings"),
        F.expr("sum(if(on_request, count, 0)) AS n_on_request"),
        F.expr("sum(if(on_request, count, 0)) / sum(count) AS on_request_share"),
        F.expr(
            "percentile(if(on_request, m2, NULL), 0.5, count) AS median_area_on_request"
        ),
        F.expr("percentile(if(on_request, NULL, m2), 0.5, count) AS median_area_other"),
    )


def threshold_scenarios(
    listings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_areas: Sequence[int] = (10, 16, 25),
    max_areas: Sequence[int] = (250, 500, 1000),
    widening_factors: Sequence[int] = (1, 2, 4),
) -> DataFrame:
    """Compute the count and mean price per square metre of the listings kept by each threshold combination.

    A widening factor divides a price band's lower bound and multiplies its upper bound. Listings are
    pre-aggregated once by the strictest thresholds they pass; each scenario then sums the groups whose
    thresholds are at least as strict as its own.
    """
    area, ppm = F.col("area"), F.col("ppm")

    def in_widened_band(factor: int) -> Column:
        bands = {
            offer: Range(low / factor, high * factor)
            for offer, (low, high) in rules.price_bands.items()
        }
        return in_price_band(ppm, replace(rules, price_bands=bands))

    partial_sums = listings.groupBy(
        F.col("offer_type").alias("offer"),
        F.coalesce(
            *[F.when(area >= low, low) for low in sorted(min_areas, reverse=True)]
        ).alias("tightest_min"),
        F.coalesce(*[F.when(area <= high, high) for high in sorted(max_areas)]).alias(
            "tightest_max"
        ),
        F.coalesce(
            *[
                F.when(in_widened_band(factor), factor)
                for factor in sorted(widening_factors)
            ]
        ).alias("needed"),
    ).agg(F.count("*").alias("n"), F.sum(ppm.cast("double")).alias("total"))

    param_grid = {
        "offer_type": rules.offer_types,
        "min_area": min_areas,
        "max_area": max_areas,
        "widening": widening_factors,
    }
    scenarios = listings.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in param_grid.items():
        scenarios = scenarios.withColumn(name, F.explode(F.lit(list(values))))
    join_condition = "offer = offer_type AND tightest_min >= min_area AND tightest_max <= max_area AND needed <= widening"
    return (
        scenarios.join(partial_sums, F.expr(join_condition), "left")
        .groupBy(*param_grid)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_kept"),
            F.expr("sum(total) / sum(n) AS mean_ppm"),
        )
    )
