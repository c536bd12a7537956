"""Supervised models that predict a listing's price, living area, offer type and region."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.descriptions import (
    area_mentions,
    first_plausible_area,
    layout,
    extract_property_area,
)
from homesift.functions.geo import grid_cell
from homesift.models.training import (
    Learner,
    LinearLearner,
    hash_bucket,
    mean_log_error,
    traits,
)
from homesift.operators.nearest import with_nearest
from homesift.rules import RENT, Range
from homesift.sources.scratch import materialize


class PriceModel(LinearLearner):
    """Hedonic regression of log price per m² on location, time, type, area and description keywords.

    The normal equations are accumulated in a single pass over the data.
    """

    def features(self) -> dict[str, Column]:
        return {
            "traits": traits(
                kind=["offer_type", "property_type"],
                period=["offer_type", "rok", F.quarter("created_at")],
                region=["offer_type", "kraj"],
                district=["okres"],
                district_town=[F.col(C.CITY) == F.substring_index("okres", "-", 1)],
            ),
            "log_area": F.log("area"),
        }

    def estimator(self) -> Estimator:
        return LinearRegression(regParam=0.005)

    def lessons(self, train_df: DataFrame) -> DataFrame:
        return train_df.withColumn("label", F.log("actual"))

    def answer(self) -> Column:
        lower_bounds, upper_bounds = zip(*self.rules.price_bands.values())
        return _clip(F.exp("prediction"), Range(min(lower_bounds), max(upper_bounds)))

    def quality(self) -> list[Column]:
        return [mean_log_error()]


class AreaModel(LinearLearner):
    """Regression of log living area on the area and layout in the description, type, price and location.

    An area mentioned in the description is by far the strongest predictor, so the other effects are
    fitted separately for listings with and without one.
    """

    district_buckets = 256

    def features(self) -> dict[str, Column]:
        description = F.col(C.DESCRIPTION)
        property_area = extract_property_area(description, self.rules.area)
        mentioned_area = F.coalesce(
            property_area,
            first_plausible_area(area_mentions(description), self.rules.area),
        )
        mention_type = (
            F.when(property_area.isNotNull(), "own")
            .when(mentioned_area.isNull(), "none")
            .otherwise("other")
        )
        offer_type = F.when(
            F.col("offer_type").isin(self.rules.offer_types), F.col("offer_type")
        )
        log_mentioned_area = F.coalesce(F.log(mentioned_area), F.lit(0.0))
        lacks_property_area = mention_type != "own"
        return {
            "traits": traits(
                layout=[mention_type, "property_type", layout(description)],
                price=[lacks_property_area, offer_type, _log_bucket("price", 4)],
                year=[lacks_property_area, "rok"],
                district=[
                    F.when(
                        lacks_property_area,
                        hash_bucket(F.lower(F.trim(C.DISTRICT)), self.district_buckets),
                    )
                ],
            ),
            "log_own_area": F.when(lacks_property_area, 0.0).otherwise(
                log_mentioned_area
            ),
            "log_other_area": F.when(lacks_property_area, log_mentioned_area).otherwise(
                0.0
            ),
        }

    def estimator(self) -> Estimator:
        return LinearRegression(regParam=0.0002)

    def lessons(self, train_df: DataFrame) -> DataFrame:
        return train_df.withColumn("label", F.log("actual"))

    def answer(self) -> Column:
        return _clip(F.exp("prediction"), self.rules.area)

    def quality(self) -> list[Column]:
        return [mean_log_error()]


class OfferTypeModel(LinearLearner):
    """Predicts the probability that a listing is a rental from its price, area, property type and description."""

    def features(self) -> dict[str, Column]:
        return {
            "traits": traits(
                kind=["property_type"],
                price=[_log_bucket("price", 1)],
                ppm=[_log_bucket("ppm", 1)],
            ),
        }

    def estimator(self) -> Estimator:
        return LogisticRegression(
            family="binomial", weightCol="count", regParam=0.005, maxIter=25, tol=1e-4
        )

    def lessons(self, train_df: DataFrame) -> DataFrame:
        # There are few distinct feature combinations, so pre-aggregate and let the solver iterate over their counts.
        is_rent = (F.col("actual") == RENT).cast("double")
        return materialize(
            train_df.groupBy("traits", is_rent.alias("label")).count(), "offer-counts"
        )

    def answer(self) -> Column:
        return vector_to_array(F.col("probability"))[1]

    def quality(self) -> list[Column]:
        is_correct = (F.col("predicted") >= 0.5) == (F.col("actual") == RENT)
        return [F.avg(is_correct.cast("double")).alias("accuracy")]


class RegionModel(Learner):
    """Nearest-centroid classifier that predicts a listing's region from its coordinates.

    Each centroid (``landmark``) is the mean position of a region's listings in one grid cell. A region
    gets one only if it has more than half as many listings as the cell's most frequent region, which
    filters out mislocated listings while allowing a border to cross a cell. The model has a few rows
    per cell, regardless of the size of the training set.
    """

    prediction_type = "string"
    cells_per_degree = 12

    def features(self) -> dict[str, Column]:
        return {"lat": F.col("lat"), "lon": F.col("lon")}

    def fit(self, train_df: DataFrame, model_path: str) -> None:
        cell_cols = grid_cell(self.cells_per_degree)
        (
            train_df.withColumns(cell_cols)
            .groupBy(*cell_cols, F.col("actual").alias("kraj"))
            .agg(
                F.count("*").alias("n"),
                F.avg("lat").alias("lat"),
                F.avg("lon").alias("lon"),
            )
            .withColumn("strongest", F.max("n").over(Window.partitionBy(*cell_cols)))
            .filter("2 * n > strongest")
            .select("kraj", "lat", "lon")
            .write.parquet(model_path)
        )

    def apply(self, examples_df: DataFrame, model_path: str) -> DataFrame:
        nearest_df = with_nearest(
            examples_df, self.spark.read.parquet(model_path), "landmark", self.rules.box
        )
        return nearest_df.select(
            *examples_df.columns, F.col("landmark.kraj").alias("predicted")
        )

    def quality(self) -> list[Column]:
        return [F.expr("avg(double(predicted = actual)) AS accuracy")]


def _log_bucket(col_name: str, buckets_per_log_unit: int) -> Column:
    return F.floor(F.log(col_name) * buckets_per_log_unit)


def _clip(value: Column, bounds: Range) -> Column:
    return F.least(
        F.greatest(value, F.lit(float(bounds.low))), F.lit(float(bounds.high))
    )
