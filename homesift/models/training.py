"""Shared workflow for supervised models: holdout split, training, persistence, prediction and evaluation.

A model's ``output`` directory stores every trained model under ``models/``, and the single-row table
``quality`` with the holdout metrics and the ``model_path`` of the last completed run.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.descriptions import FEATURE_STEMS, OFFER_WORDS, extract_topics
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.scratch import materialize, scratch_path
from homesift.sources.tables import read_table, save_table

logger = logging.getLogger(__name__)

TRAIN = "train"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"

# Hold out listings from every fifth day of the month, so the split is stable under reordering and resampling.
_HOLDOUT_MODULUS = 5

_NO_LIMIT = 2**31 - 1

# The non-feature columns of an example.
_METADATA_COLUMNS = (C.ID, "row_kind", "actual")


class Learner(ABC):
    """Base class for supervised models trained on typed listings."""

    prediction_type = "double"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.output = output or scratch_path(spark, type(self).__name__)
        self.rules = rules

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return the feature columns, keyed by name."""

    @abstractmethod
    def fit(self, train_df: DataFrame, model_path: str) -> None:
        """Train the model to predict ``actual`` from the features, and save it to ``model_path``."""

    @abstractmethod
    def apply(self, examples_df: DataFrame, model_path: str) -> DataFrame:
        """Load the saved model and add its prediction as ``predicted``."""

    @abstractmethod
    def quality(self) -> list[Column]:
        """Return the evaluation metrics as aggregates over ``actual`` and ``predicted``."""

    def learn(
        self, listings_df: DataFrame, label: Column, splits_to_predict: Sequence[str]
    ) -> DataFrame:
        """Train on the labelled listings outside the holdout set, and predict with the reloaded model.

        Returns ``id``, ``row_kind``, ``actual`` and ``predicted`` for the rows in ``splits_to_predict``.
        Predictions are null if the training set is empty.
        """
        is_holdout = F.dayofmonth("created_at") % _HOLDOUT_MODULUS == 0
        split = (
            F.when(label.isNull(), UNLABELLED)
            .when(is_holdout, HELD_OUT)
            .otherwise(TRAIN)
        )
        examples_df = materialize(
            self._examples(listings_df, split.alias("row_kind"), label.alias("actual")),
            "examples",
        )
        train_df = examples_df.filter(F.col("row_kind") == TRAIN)
        inference_df = examples_df.filter(
            F.col("row_kind").isin(list(splits_to_predict))
        )
        if train_df.isEmpty():
            model_path = None
            predictions_df = inference_df.withColumn(
                "predicted", F.lit(None).cast(self.prediction_type)
            )
        else:
            model_path = f"{self.output}/models/{uuid4().hex}"
            self.fit(train_df, model_path)
            predictions_df = self.apply(inference_df, model_path)
        self._report(predictions_df.filter(F.col("row_kind") == HELD_OUT), model_path)
        return predictions_df.select(*_METADATA_COLUMNS, "predicted")

    def predict(self, listings_df: DataFrame) -> DataFrame:
        """Return ``id`` and ``predicted`` for new listings, using the most recently trained model."""
        model_path = self.report().first().model_path
        if model_path is None:
            raise FileNotFoundError(f"{self.output} holds no trained model")
        return self.apply(self._examples(listings_df), model_path).select(
            C.ID, "predicted"
        )

    def report(self) -> DataFrame:
        """Return the holdout metrics of the most recently trained model."""
        return read_table(self.spark, f"{self.output}/quality")

    def _examples(self, listings_df: DataFrame, *extra_cols: Column) -> DataFrame:
        return listings_df.select(
            C.ID,
            *extra_cols,
            *[column.alias(name) for name, column in self.features().items()],
        )

    def _report(self, holdout_df: DataFrame, model_path: str | None) -> None:
        metrics_df = holdout_df.agg(F.count("*").alias("n_held_out"), *self.quality())
        saved_df = save_table(
            metrics_df.withColumn("model_path", F.lit(model_path).cast("string")),
            f"{self.output}/quality",
        )
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", type(self).__name__, saved_df.first().asDict())


class LinearLearner(Learner):
    """A linear model over the categorical features in ``traits`` and any additional numeric features.

    Every observed category gets a coefficient. Categorical features must therefore have bounded cardinality,
    so that training memory does not grow with the data; pass free text through ``hash_bucket`` first.
    """

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the Spark ML estimator to fit."""

    @abstractmethod
    def lessons(self, train_df: DataFrame) -> DataFrame:
        """Return the estimator's training data: the features and a ``label`` derived from ``actual``."""

    @abstractmethod
    def answer(self) -> Column:
        """Return the expression that derives ``predicted`` from the estimator's output."""

    def fit(self, train_df: DataFrame, model_path: str) -> None:
        numeric_cols = [
            name
            for name in train_df.columns
            if name not in (*_METADATA_COLUMNS, "traits")
        ]
        stages = [
            CountVectorizer(
                inputCol="traits",
                outputCol="trait_flags",
                vocabSize=_NO_LIMIT,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["trait_flags", *numeric_cols], outputCol="features"
            ),
            self.estimator(),
        ]
        model = Pipeline(stages=stages).fit(self.lessons(train_df))
        warn_if_not_converged(stages[-1], model.stages[-1].summary.totalIterations)
        model.save(model_path)

    def apply(self, examples_df: DataFrame, model_path: str) -> DataFrame:
        return (
            PipelineModel.load(model_path)
            .transform(examples_df)
            .select(*examples_df.columns, self.answer().alias("predicted"))
        )


def warn_if_not_converged(estimator: Estimator, iterations: int) -> None:
    """Log a warning if the solver reached its iteration limit and so may not have converged."""
    if iterations >= estimator.getMaxIter():
        logger.warning(
            "%s reached its limit of %d iterations",
            type(estimator).__name__,
            iterations,
        )


def traits(**feature_crosses: Sequence[Column | str]) -> Column:
    """Build a listing's array of categorical tokens: one per argument, combining its name and column values,
    and one for each offer type and property feature that the description mentions."""
    column_tokens = F.array(
        *[
            F.concat_ws("|", F.lit(name), *cols)
            for name, cols in feature_crosses.items()
        ]
    )
    description_topics = extract_topics(
        F.col(C.DESCRIPTION), {**OFFER_WORDS, **FEATURE_STEMS}
    )
    return F.concat(column_tokens, F.split(description_topics, " "))


def hash_bucket(text: Column, num_buckets: int) -> Column:
    """Hash ``text`` into one of ``num_buckets`` buckets, preserving nulls."""
    return F.when(text.isNotNull(), F.pmod(F.xxhash64(text), F.lit(num_buckets)))


def mean_log_error() -> Column:
    """Return the mean absolute log ratio of ``predicted`` to ``actual``, which approximates the relative error."""
    return F.avg(F.abs(F.log(F.col("predicted") / F.col("actual")))).alias(
        "mean_log_error"
    )
