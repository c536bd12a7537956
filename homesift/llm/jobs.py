"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Jobs that train a model hold out one fold
of the documents and flag it in the output, so that generalisation can be evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.chat import format_conversations
from homesift.llm.columns import in_fold
from homesift.llm.decontamination import find_contamination
from homesift.llm.exact_dedup import find_exact_duplicates
from homesift.llm.language import LanguageModel, fit_language_model, identify_languages
from homesift.llm.lm_scoring import fit_scorer, score_texts
from homesift.llm.packing import SEQUENCE_TOKENS, pack_best_fit
from homesift.llm.quality import fit_quality_model, score_quality
from homesift.llm.simhash import find_near_duplicates
from homesift.llm.substring_dedup import remove_duplicate_substrings
from homesift.llm.tokens import Encoder, tokenize_into_pieces
from homesift.llm.toxicity import fit_toxicity_model, score_toxicity
from homesift.sources.dataset import Dataset

TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning to use all cores if they are stored in a few small files."""
    docs = Dataset(spark, folder).read("documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, after whitespace normalisation."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def train_language_id_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents, holding out one of five folds."""
    return fit_language_model(docs.filter(~in_fold(5, 0)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        identify_languages(docs, train_language_id_model(docs)), 5, 0
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be well-formed prose rather than low-quality text."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        score_quality(
            docs, fit_quality_model(docs, _read_training_labels(spark, data_dir))
        ),
        3,
        1,
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        score_toxicity(
            docs, fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
        ),
        3,
        1,
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on four of five folds of the corpus."""
    docs = read_documents(spark, data_dir)
    return _with_held_out_flag(
        score_texts(docs, fit_scorer(docs.filter(~in_fold(5, 1)))), 5, 1
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs,
        Encoder.in_folder(TOKENIZER_FILE, tokenizer_dir, by_word=True),
        SEQUENCE_TOKENS,
    )
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to training sequences, using best-fit packing to reduce padding."""
    return build_sequence_layout(read_documents(spark, data_dir), tokenizer_dir)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching spans."""
    return find_contamination(
        read_documents(spark, data_dir), Dataset(spark, data_dir).read("benchmark")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines and passages that occur earlier in the corpus."""
    return remove_duplicate_substrings(read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_documents(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant turns."""
    return format_conversations(Dataset(spark, data_dir).read("conversations"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("labels").filter(~in_fold(3, 1))


def _with_held_out_flag(
    scores: DataFrame, num_folds: int, held_out_fold: int
) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold(num_folds, held_out_fold).alias("held_out"),
        *scores.columns[1:],
    )
