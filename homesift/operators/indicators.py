"""Compare regional prices with official statistics such as wages and fertility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.operators.typed import filter_not_null

WAGE = "wage"


def get_latest_indicators(indicators: DataFrame) -> DataFrame:
    """Return the latest published non-null ``figure`` for each region, year and indicator (``ukazatel``)."""
    return (
        indicators.filter("hodnota IS NOT NULL")
        .groupBy(F.upper("kraj_text").alias("kraj"), "rok", "ukazatel")
        .agg(F.expr("max(struct(published_on, hodnota)).hodnota AS figure"))
    )


def affordability(market: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the ratio of mean price per square metre to monthly wage for each region, year and offer type."""
    wages = get_latest_indicators(indicators).filter(F.col("ukazatel") == WAGE)
    return (
        _regional_means(market)
        .join(wages, ["kraj", "rok"], "left")
        .selectExpr(
            "kraj",
            "rok",
            "offer_type",
            "n_listings",
            "mean_ppm",
            "figure AS wage",
            "if(figure > 0, mean_ppm / figure, NULL) AS wages_per_m2",
        )
    )


def indicator_correlation(
    market: DataFrame, indicators: DataFrame, min_regions: int = 3
) -> DataFrame:
    """Compute the Pearson correlation across regions between mean price and each indicator, per year and offer type.

    The correlation is null if there are fewer than ``min_regions`` regions or either variable is constant.
    """
    is_defined_sql = f"count(*) >= {min_regions:d} AND min(mean_ppm) < max(mean_ppm) AND min(figure) < max(figure)"
    pearson_sql = "try_divide(covar_pop(mean_ppm, figure), stddev_pop(mean_ppm) * stddev_pop(figure))"
    return (
        _regional_means(market)
        .join(get_latest_indicators(indicators), ["kraj", "rok"])
        .groupBy("rok", "offer_type", "ukazatel")
        .agg(
            F.count("*").alias("n_regions"),
            F.expr(f"if({is_defined_sql}, {pearson_sql}, NULL) AS correlation"),
        )
    )


def _regional_means(market: DataFrame) -> DataFrame:
    # Average as decimals so that equal prices give exactly equal means, which summing doubles does not guarantee.
    return (
        filter_not_null(market, "kraj", "rok")
        .groupBy("kraj", "rok", "offer_type")
        .agg(
            F.count("*").alias("n_listings"),
            F.avg("ppm").cast("double").alias("mean_ppm"),
        )
    )
