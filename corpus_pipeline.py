"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
materialized as Parquet, so losing an executor only recomputes the current stage. The filtering stages
return the retained rows unchanged, with all columns. See the operator that each stage calls for how
null, empty, very long, tied or duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesift.llm.decontamination import drop_contaminated
from homesift.llm.exact_dedup import drop_exact_duplicates
from homesift.llm.jobs import (
    build_sequence_layout,
    train_language_id_model,
    read_documents,
)
from homesift.llm.language import filter_by_language_score
from homesift.llm.simhash import drop_near_duplicates
from homesift.sources.dataset import Dataset
from homesift.sources.scratch import materialize, release_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language labelled in ``docs.lang``."""
    return filter_by_language_score(docs, train_language_id_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the row with the lowest id, nulls last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each connected component of SimHash fingerprints. Keep the row with the lowest id, nulls last."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, in any order. Null and empty texts are kept."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).read("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text is one end-of-document token."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequence layout."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(docs)
        docs = result
    return docs
