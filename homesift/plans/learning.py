"""Machine learning jobs. Trained models and their holdout metrics are saved under ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.models.anomalies import score_adverts
from homesift.models.forecast import forecast_prices
from homesift.models.segments import segment_market
from homesift.models.supervised import (
    AreaModel,
    OfferTypeModel,
    PriceModel,
    RegionModel,
)
from homesift.models.training import HELD_OUT, TRAIN, UNLABELLED
from homesift.operators.typed import filter_not_null
from homesift.plans.views import DatasetViews
from homesift.rules import DEFAULT_RULES, RENT, SALE, Rules
from homesift.sources.scratch import scratch_path
from homesift.sources.tables import save_table


def price_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Train a model of price per square metre, to value listings and detect mispriced ones."""
    market = DatasetViews(spark, data_dir, rules).market(C.DESCRIPTION)
    predictions = PriceModel(spark, output, rules).learn(
        market, F.col("ppm"), [TRAIN, HELD_OUT]
    )
    return predictions.toDF(C.ID, "row_kind", "actual_ppm", "predicted_ppm")


def living_area_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Train a model on property type, price and description to impute missing living areas."""
    area = F.col("area")
    homes = (
        DatasetViews(spark, data_dir, rules)
        .homes(C.DESCRIPTION)
        .filter(area.isNull() | area.between(*rules.area))
    )
    predictions = AreaModel(spark, output, rules).learn(
        homes, F.round(area).cast("int"), [HELD_OUT, UNLABELLED]
    )
    return predictions.toDF(C.ID, "row_kind", "actual_area", "predicted_area")


def offer_type_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Train a rent/sale classifier to impute missing offer types."""
    is_labelled = F.col(C.OFFER).isin(RENT, SALE)
    homes = (
        DatasetViews(spark, data_dir, rules)
        .homes(C.DESCRIPTION)
        .filter(is_labelled | is_missing(C.OFFER, rules))
    )
    label = F.when(is_labelled, F.col(C.OFFER))
    return (
        OfferTypeModel(spark, output, rules)
        .learn(homes, label, [HELD_OUT, UNLABELLED])
        .select(
            C.ID,
            "row_kind",
            F.col("actual").alias("actual_offer"),
            F.when(F.col("predicted") >= 0.5, RENT)
            .when(F.col("predicted") < 0.5, SALE)
            .alias("predicted_offer"),
            F.col("predicted").alias("rent_probability"),
        )
    )


def region_model(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Train a classifier on the coordinates of listings with a known region, to impute missing regions."""
    geolocated = filter_not_null(
        DatasetViews(spark, data_dir, rules).placed(), "lat", "lon"
    )
    predictions = RegionModel(spark, output, rules).learn(
        geolocated, F.col("kraj"), [HELD_OUT, UNLABELLED]
    )
    return predictions.toDF(C.ID, "row_kind", "actual_kraj", "predicted_kraj")


def market_segments(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
    k: int = 6,
) -> DataFrame:
    """Cluster rental and sale listings by area and price level, and save the segment profiles."""
    assignments, profiles = segment_market(
        DatasetViews(spark, data_dir, rules).cleaned(), rules, k
    )
    save_table(profiles, output or scratch_path(spark, "segment-profiles"))
    return assignments


def regional_price_forecast(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    horizon: int = 12,
    as_of: str | None = None,
) -> DataFrame:
    """Forecast monthly price per square metre by region and offer type, with 80% and 95% prediction intervals."""
    return forecast_prices(
        DatasetViews(spark, data_dir, rules).market(), horizon, as_of=as_of
    )


def suspicious_listing_scores(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute anomaly scores for cleaned homes from inconsistencies in price, area, location and description."""
    data = DatasetViews(spark, data_dir, rules)
    return score_adverts(data.market(C.DESCRIPTION), data.municipalities)
