from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from homesift.llm import jobs
from homesift.llm.quality import QUALITY_SUBWORDS, fit_quality_model, score_quality
from homesift.llm.subwords import SGDConfig, SubwordFeaturizer, fit_subword_model
from homesift.llm.toxicity import TOXICITY_SUBWORDS, fit_toxicity_model, score_toxicity
from homesift.llm.words import AS_WRITTEN
from homesift.sources.dataset import Dataset
from tests.llm.texts import EDGE_CASE_ROWS, documents, ids, generate_text

CLASSIFIERS = {
    "quality": (fit_quality_model, score_quality),
    "toxic": (fit_toxicity_model, score_toxicity),
}


@pytest.mark.parametrize(
    ("job", "label", "threshold", "recalls"),
    [
        (jobs.document_quality, "quality", 0.5, (0.85, 0.97)),
        (jobs.document_toxicity, "toxic", 0.7, (0.98, 0.7)),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, sample_dir, job, label, threshold, recalls
):
    scored_pdf = (
        job(spark, sample_dir)
        .join(Dataset(spark, sample_dir).read("labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= threshold)).all()
    )
    for class_id, min_recall in enumerate(recalls):
        assert (
            scored_pdf[scored_pdf.held_out & (scored_pdf[label] == class_id)].predicted
            == class_id
        ).mean() >= min_recall


def test_bag_contains_words_and_their_subword_ngrams():
    texts = ["ab  cé\nab", "", "x", " ".join(["long"] * 30_000)]
    bags = SubwordFeaturizer(AS_WRITTEN, False, range(3, 5), False, bits=24).bags(
        pa.array(texts)
    )
    for text, bag in zip(texts, bags):
        padded_words = [f" {word} ".encode() for word in text.split()]
        ngrams = [
            word[i : i + n]
            for word in padded_words
            for n in (3, 4)
            for i in range(len(word) - n + 1)
        ]
        counts = sorted(Counter([*text.split(), *ngrams]).values())
        assert np.allclose(np.sort(bag.shares), np.array(counts) / max(sum(counts), 1))


def test_repeated_words_map_to_one_shared_feature():
    first, second = QUALITY_SUBWORDS.bags(pa.array(["ta " * 50, "komi " * 50]))
    assert (
        first.buckets[first.shares.argmax()] == second.buckets[second.shares.argmax()]
        and first.shares.max() > 0.9
    )


def test_unseen_misspellings_of_an_insult_are_toxic(spark):
    # 'grobnitz' is a placeholder for an insult.
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {'grobnitz' * (n % 4 == 0)} {generate_text(n + 500, 20)}",
        )
        for n in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    spellings = ["", "grobnitzz", "GR0BN1TZ!", "ggrobnitz", "grobnits"]
    test_df = documents(
        spark,
        [(n, f"{generate_text(900, 25)} {word}") for n, word in enumerate(spellings)],
    )
    assert ids(score_toxicity(test_df, model).where("predicted = 1")) == [1, 2, 3, 4]


def test_training_shards_long_texts_to_fit_task_memory(spark):
    class MemoryLimitedSGDConfig(SGDConfig):
        def run(self, bags, labels, buckets):
            if sum(len(bag.buckets) for bag in bags) > self.shard_features:
                raise MemoryError
            return super().run(bags, labels, buckets)

    # 'grobnitz' is a placeholder for an insult.
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(n, 200)} {'grobnitz ' * 8 * (n % 2)}")
            for n in range(320)
        ],
    )
    labels_df = spark.range(300).selectExpr("id AS doc_id", "id % 2 AS toxic")
    sgd_config = MemoryLimitedSGDConfig(steps=1_000, shard_features=250_000)
    model = fit_subword_model(
        docs_df, labels_df, "toxic", TOXICITY_SUBWORDS, descent=sgd_config
    )
    assert ids(
        score_toxicity(docs_df, model).where("doc_id >= 300 AND predicted = 1")
    ) == list(range(301, 320, 2))
    bags = TOXICITY_SUBWORDS.bags(
        docs_df.where("doc_id < 300").toArrow()["text"].combine_chunks()
    )
    assert sum(len(bag.buckets) for bag in bags) > sgd_config.shard_features


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_edge_case_row_scores_match_mean_embedding_reference(spark, label):
    (fit, score), docs_df = CLASSIFIERS[label], documents(spark, EDGE_CASE_ROWS)
    label_rows = [
        (1, 0),
        (2, 1),
        (4, None),
        (5, 0),
        (5, 0),
        (7, 1),
        (7, 2),
        (None, 1),
        (99, 0),
    ]
    model = fit(docs_df, spark.createDataFrame(label_rows, f"doc_id long, {label} int"))
    scored = score(docs_df, model).collect()
    expected = []
    for buckets, weights in model.subwords.bags(
        pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    ):
        exp_logits = np.exp(
            weights @ model.embeddings[buckets] @ model.output + model.bias
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert np.allclose(sorted(row.score for row in scored), sorted(expected), atol=1e-4)
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_empty_training_set_gives_uniform_probabilities(spark, label):
    (fit, score), empty_df = CLASSIFIERS[label], documents(spark, [])
    model = fit(empty_df, spark.createDataFrame([], f"doc_id long, {label} int"))
    assert score(empty_df, model).isEmpty()
    assert score(documents(spark, [(1, "ta ko")]), model).first().score == 0.5
