"""Detect toxic text with a subword embedding classifier that generalises to unseen spellings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from homesift.llm.subwords import (
    MAX_EXAMPLES,
    SubwordModel,
    SubwordFeaturizer,
    classify,
    fit_subword_model,
)
from homesift.llm.words import alphabet, ascii_except

# Characters commonly substituted for letters to evade blocklists.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

# Case and punctuation carry little toxicity signal and would only stop a word's n-grams from matching.
TOXICITY_SUBWORDS = SubwordFeaturizer(
    alphabet(ascii_except(string.ascii_letters), replacements=_LEETSPEAK_MAP),
    fold_case=True,
    orders=range(3, 7),
    word_pairs=False,
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> SubwordModel:
    """Train a toxicity classifier (1 = toxic) on a sample of at most ``max_examples``; see ``fit_subword_model``."""
    return fit_subword_model(
        docs, labels, label_col, TOXICITY_SUBWORDS, id_col, text_col, max_examples
    )


def score_toxicity(
    docs: DataFrame,
    model: SubwordModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Return each row's id, toxicity probability ``score``, and ``predicted`` (1 if ``score >= threshold``, else 0).

    A text that is null or has no words maps to the zero vector, so its score depends only on the biases.
    Rows are scored independently and without truncation, so null or duplicate ids, duplicate rows and extra
    columns do not affect the scores. Empty input returns an empty DataFrame.
    """
    return classify(docs, model, threshold, id_col, text_col)
