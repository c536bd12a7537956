"""Text quality classification with supervised subword embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesift.llm.subwords import (
    MAX_EXAMPLES,
    SubwordModel,
    SubwordFeaturizer,
    classify,
    fit_subword_model,
)
from homesift.llm.words import AS_WRITTEN

# All caps, stray symbols and repeated words signal low quality, so keep case, punctuation and word bigrams.
QUALITY_SUBWORDS = SubwordFeaturizer(
    AS_WRITTEN, fold_case=False, orders=range(3, 5), word_pairs=True
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> SubwordModel:
    """Train a binary classifier (positive label 1) on at most ``max_examples`` texts; see ``fit_subword_model``."""
    return fit_subword_model(
        docs, labels, label_col, QUALITY_SUBWORDS, id_col, text_col, max_examples
    )


def score_quality(
    docs: DataFrame,
    model: SubwordModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's id, high-quality probability ``score``, and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts map to the zero vector, so their score depends only on the bias terms.
    Rows are scored independently and without truncation, so null or duplicate ids, duplicate rows and
    extra columns do not affect the scores. Empty input returns an empty DataFrame.
    """
    return classify(docs, model, threshold, id_col, text_col)
