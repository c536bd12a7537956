"""Price aggregations of cleaned listings by geography and time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.times import month_start
from homesift.operators.quantiles import ppm_summary
from homesift.operators.typed import filter_not_null
from homesift.rules import RENT, SALE

# Grouping columns for each geographic level.
_GEO_LEVELS = {"country": (), "kraj": ("kraj",), "okres": ("kraj", "okres")}


def fill_missing_months(
    df: DataFrame, keys: Sequence[str], month_col: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Fill the gaps in each monthly series with rows that take their values from ``defaults``."""
    next_month = F.lead(month_col).over(Window.partitionBy(*keys).orderBy(month_col))
    month_range = f"sequence({month_col}, coalesce(add_months(_following, -1), {month_col}), INTERVAL 1 MONTH)"
    exploded = df.withColumn("_following", next_month).selectExpr(
        "*", f"explode({month_range}) AS _month"
    )
    is_original = F.col("_month") == F.col(month_col)
    values = [
        F.when(is_original, F.col(name)).otherwise(default).alias(name)
        for name, default in defaults.items()
    ]
    return exploded.select(*keys, F.col("_month").alias(month_col), *values)


def geographic_rollup(market: DataFrame) -> DataFrame:
    """Compute count, mean and median per offer type by country, region and district, yearly and overall.

    Listings with a null location or year form their own groups, distinct from the rollup totals.
    """
    grouping_sets = [
        F.struct(
            F.lit(level).alias("geo_level"),
            F.lit(not year_cols).alias("all_years"),
            *[
                F.expr(f"if({name in (*geo_cols, *year_cols)}, {name}, NULL) AS {name}")
                for name in ("kraj", "okres", "rok")
            ],
            "offer_type",
        )
        for level, geo_cols in _GEO_LEVELS.items()
        for year_cols in (("rok",), ())
    ]
    return ppm_summary(market, ["kraj", "okres", "rok", "offer_type"], grouping_sets)


def year_on_year(market: DataFrame) -> DataFrame:
    """Compute each region's yearly median, its growth over the previous calendar year, and a price
    index with the first year of the series as base 100."""
    series_keys = ["kraj", "offer_type", "property_type"]
    year_window = Window.partitionBy(*series_keys).orderBy("rok")
    median = F.col("median_ppm")
    return ppm_summary(filter_not_null(market, "rok"), [*series_keys, "rok"]).select(
        *series_keys,
        "rok",
        "n_listings",
        median,
        F.try_divide(
            median, F.first(median).over(year_window.rangeBetween(-1, -1))
        ).alias("growth_factor"),
        (F.try_divide(median, F.first(median).over(year_window)) * 100).alias(
            "price_index"
        ),
    )


def rolling_median(market: DataFrame, months: int = 12) -> DataFrame:
    """Compute the exact median over the trailing ``months`` for each region, offer type and month.

    Each series has a row for every month from its first listing to its last.
    """
    series_keys = ["kraj", "offer_type"]
    with_month = filter_not_null(market, "created_at").withColumn(
        "month", month_start(F.col("created_at"))
    )
    periods = [(False, 0)] + [(True, lag) for lag in range(months)]
    grouping_sets = [
        F.expr(
            f"struct(kraj, offer_type, add_months(month, {lag}) AS end_month, {is_rolling} AS rolls)"
        )
        for is_rolling, lag in periods
    ]
    monthly_stats = (
        ppm_summary(with_month, [*series_keys, "month"], grouping_sets)
        .repartition(*series_keys)
        .groupBy(*series_keys, "end_month")
        .agg(
            F.expr("sum(if(rolls, 0, n_listings)) AS n_month"),
            F.expr("sum(if(rolls, n_listings, 0)) AS n_trailing"),
            F.expr("max(if(rolls, median_ppm, NULL)) AS median_ppm"),
        )
        .withColumn(
            "last_month",
            F.expr("max(if(n_month > 0, end_month, NULL))").over(
                Window.partitionBy(*series_keys)
            ),
        )
        .filter("end_month <= last_month")
    )
    return fill_missing_months(
        monthly_stats,
        series_keys,
        "end_month",
        {"n_month": 0, "n_trailing": 0, "median_ppm": None},
    )


def gross_yield(market: DataFrame) -> DataFrame:
    """Compute annual median rent as a percentage of median sale price by district, year and property type."""
    keys = ["okres", "rok", "property_type"]
    offer_types = (RENT, SALE)
    medians = ppm_summary(
        filter_not_null(market, "okres", "rok"), [*keys, "offer_type"]
    )
    pivoted = medians.groupBy(*keys).agg(
        *[
            F.expr(f"sum(if(offer_type = '{offer}', n_listings, 0)) AS n_{offer}")
            for offer in offer_types
        ],
        *[
            F.expr(f"max(if(offer_type = '{offer}', median_ppm, NULL)) AS {offer}_ppm")
            for offer in offer_types
        ],
    )
    return pivoted.withColumn(
        "gross_yield_pct", F.expr("try_divide(12 * 100 * rent_ppm, sale_ppm)")
    )
