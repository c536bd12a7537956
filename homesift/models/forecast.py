"""Regional price forecasts based on recent trends."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.times import month_start
from homesift.operators.typed import filter_not_null
from homesift.sources.scratch import materialize

# Fallback variance of log prices within a region and month, for data too sparse to estimate it.
_TYPICAL_LISTING_VARIANCE = 0.1
# Prior strength, in months, of the residual variance expected from a series' sample size.
_PRIOR_MONTHS = 3
# Cap on the exponential decay, so that a long-inactive series keeps a weight above zero.
_MAX_HALF_LIVES = 40
# Shorter runs of populated months are treated as misdated listings when choosing the forecast origin.
_MIN_CONSECUTIVE_MONTHS = 3


def forecast_prices(
    market_df: DataFrame,
    horizon: int = 12,
    half_life: float = 9,
    growth_drift: float = 0.003,
    confidence_levels: tuple[int, ...] = (80, 95),
    as_of: date | str | None = None,
) -> DataFrame:
    """Forecast the geometric mean price per m² of each region and offer type for ``horizon`` months.

    A linear trend is fitted to each series' monthly mean log prices. Months are weighted by listing
    count, and the weight halves for every ``half_life`` months of age. A region's slope is shrunk
    towards the national slope, more strongly the sparser its data.

    ``low_80`` and ``high_80`` bound the 80% prediction interval, and likewise for other
    ``confidence_levels``. The interval accounts for residual variance, for estimation error in the
    trend, and for future monthly growth deviating by ``growth_drift``.

    All forecasts start after the month of ``as_of``, and later listings are excluded. Without ``as_of``
    they start after the last run of consecutive populated months, regardless of volume, so that neither
    a few misdated listings nor a bulk load shifts the origin.
    """
    trends_df = _fit_trend_lines(_weighted_monthly_means(market_df, half_life, as_of))
    log_forecast = F.expr("mean_y + slope * (months_ahead - mean_x)")
    leverage_sql = "1 / months + pow(months_ahead - mean_x, 2) * weight / (months * (weight * xx + pull))"
    std_error = F.expr(
        f"sqrt(scatter * (1 + {leverage_sql}) + pow({growth_drift}D * months_ahead, 2))"
    )
    interval_bounds = [
        F.exp(
            log_forecast + std_error * (sign * NormalDist().inv_cdf(0.5 + level / 200))
        ).alias(f"{bound}_{level}")
        for level in confidence_levels
        for bound, sign in (("low", -1), ("high", 1))
    ]
    return trends_df.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "kraj",
        "offer_type",
        F.add_months("origin", "months_ahead").alias("forecast_month"),
        "months_ahead",
        F.exp(log_forecast).alias("forecast_ppm"),
        *interval_bounds,
        F.expr("100 * expm1(12 * slope) AS yearly_growth_pct"),
        "n_listings",
    )


def _weighted_monthly_means(
    market_df: DataFrame, half_life: float, as_of: date | str | None
) -> DataFrame:
    """Return the month offset ``x`` from ``origin``, mean log price ``y`` and weight ``w`` per series and month.

    The first aggregation leaves one row per series and month, regardless of the number of listings.
    """
    offer_window = Window.partitionBy("offer_type")
    sum_of_squares, degrees_of_freedom = (
        F.sum(F.expr(expr)).over(offer_window) for expr in ("n * spread", "n - 1")
    )
    monthly_df = materialize(
        filter_not_null(market_df, "kraj", "created_at")
        .groupBy("offer_type", "kraj", month_start(F.col("created_at")).alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.avg(F.log("ppm")).alias("y"),
            F.var_pop(F.log("ppm")).alias("spread"),
        ),
        "regional-months",
    )
    origin = month_start(
        F.lit(as_of or _last_consecutive_month(monthly_df)).cast("date")
    )
    return (
        (monthly_df.filter(F.col("month") <= origin) if as_of else monthly_df)
        .withColumn("origin", origin)
        .withColumn(
            "listing_variance", F.try_divide(sum_of_squares, degrees_of_freedom)
        )
        .withColumn("x", F.months_between("month", "origin"))
        .withColumn(
            "w",
            F.expr(f"n * pow(0.5D, least(abs(x) / {half_life}D, {_MAX_HALF_LIVES}))"),
        )
    )


def _last_consecutive_month(monthly_df: DataFrame) -> date | None:
    """Return the latest month ending a run of ``_MIN_CONSECUTIVE_MONTHS`` populated months, else the latest month."""
    months_by_index = {
        12 * month.year + month.month: month
        for (month,) in monthly_df.select("month").distinct().collect()
    }
    run_ends = [
        months_by_index[index]
        for index in months_by_index
        if all(index - lag in months_by_index for lag in range(_MIN_CONSECUTIVE_MONTHS))
    ]
    return max(run_ends or months_by_index.values(), default=None)


def _fit_trend_lines(monthly_df: DataFrame) -> DataFrame:
    """Fit a weighted trend line per series, returning its ``slope`` through ``mean_x`` and ``mean_y``,
    the residual variance ``scatter`` and the effective sample size ``months``."""

    def weighted_mean(expr: str) -> str:
        return f"(sum(w * {expr}) / sum(w))"

    moments_df = monthly_df.groupBy(
        "offer_type", "kraj", "origin", "listing_variance"
    ).agg(
        F.expr("sum(n) AS n_listings"),
        F.expr("sum(w) AS weight"),
        F.expr("pow(sum(w), 2) / sum(w * w) AS months"),
        *[F.expr(f"{weighted_mean(name)} AS mean_{name}") for name in ("n", "x", "y")],
        *[
            F.expr(
                f"{weighted_mean(f'{a} * {b}')} - {weighted_mean(a)} * {weighted_mean(b)} AS {a}{b}"
            )
            for a, b in ("xx", "xy", "yy")
        ],
    )
    # Adding 1 regularises the slope, so that a single month of data yields no trend.
    offer_window = Window.partitionBy("offer_type")
    national_prior = {
        "national_slope": F.expr("sum(weight * xy)").over(offer_window)
        / (F.expr("sum(weight * xx)").over(offer_window) + 1),
        "pull": F.expr("avg(weight * xx)").over(offer_window) + 1,
    }
    observed_rss_sql = "months * greatest(yy - 2 * slope * xy + slope * slope * xx, 0)"
    prior_rss_sql = f"{_PRIOR_MONTHS} * coalesce(listing_variance, {_TYPICAL_LISTING_VARIANCE}D) / mean_n"
    return (
        moments_df.withColumns(national_prior)
        .withColumn(
            "slope",
            F.expr("(weight * xy + pull * national_slope) / (weight * xx + pull)"),
        )
        .withColumn(
            "scatter",
            F.expr(
                f"({observed_rss_sql} + {prior_rss_sql}) / (greatest(months - 2, 0) + {_PRIOR_MONTHS})"
            ),
        )
    )
