import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homesift.llm import jobs
from homesift.llm.examples import sample_balanced_examples
from homesift.llm.language import (
    CharNgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    presence_kernel,
    normalized_matmul,
)
from tests.llm.texts import EDGE_CASE_ROWS, SYLLABLES, documents, ids, generate_text

TRAINING_SAMPLES = [
    (generate_text(seed, 5 + 9 * seed, language), language)
    for language in SYLLABLES
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_samples = [
        (None, "xa"),
        ("", "xd"),
        ("123", "xe"),
        ("ta ko", None),
        TRAINING_SAMPLES[0],
    ]
    return fit_language_model(
        spark.createDataFrame(
            TRAINING_SAMPLES + ignored_samples, "text string, lang string"
        ),
        ridge=1e-3,
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        jobs.read_documents(spark, sample_dir), "doc_id"
    )
    accuracy, min_score, max_score = (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "min(score)", "max(score)")
        .first()
    )
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1


def test_kernel_counts_shared_ngrams_of_all_orders():
    def extract_ngrams(text):
        padded = f"  {text} "
        return {
            padded[end - order : end]
            for end in range(3, len(padded) + 1)
            for order in (1, 2, 3)
        }

    presence = CharNgramHasher(max_order=3, bits=22).presence(
        pa.array(["Banana, BAND!", "ánd a—ban", "xyz"])
    )
    ngram_sets = [extract_ngrams(text) for text in ("banana band", "ánd a ban", "xyz")]
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(presence_kernel(presence, presence), expected)


def test_fit_equals_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    model,
):
    train_features = model.spectrum.presence(
        pa.array([text for text, _ in TRAINING_SAMPLES])
    )
    test_features = model.spectrum.presence(
        pa.array([generate_text(50, 30, language) for language in SYLLABLES])
    )
    targets = np.array(
        [
            [label == language for language in model.languages]
            for _, label in TRAINING_SAMPLES
        ],
        float,
    )
    dual_coef = np.linalg.solve(
        presence_kernel(train_features, train_features)
        + 1e-3 * len(train_features) * np.eye(len(train_features)),
        targets,
    )
    assert model.languages == tuple(SYLLABLES)
    assert np.allclose(
        normalized_matmul(test_features, model.bucket_weights()),
        presence_kernel(test_features, train_features) @ dual_coef,
        atol=1e-4,
    )


def test_long_text_is_not_truncated():
    presence = CharNgramHasher().presence(
        pa.array(["ta " * 100_000, "ta " * 100_000 + "zw", "ta ta zw"])
    )
    assert (presence[1] == presence[2]).all() and (presence[1] != presence[0]).any()


def test_rejects_unknown_script_but_keeps_short_text(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "αβγ δεζ ηθικ λμνξο"),
            (2, "漢字かな 文字"),
            (3, "Komiru."),
            (4, "мидора"),
        ],
    )
    assert ids(filter_by_language_score(docs_df, model)) == [3, 4]


def test_sampling_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    examples_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 'copy', string(id)) AS text",
        "if(id = 7, 'rare', 'usual') AS label",
    )
    first, second = (
        sorted(sample_balanced_examples(examples_df.repartition(n), 40).rows.collect())
        for n in (2, 5)
    )
    assert first == second and len({row.text for row in first}) == len(first) == 21


def test_sampling_fills_quota_for_label_with_mostly_duplicates(spark):
    examples_df = spark.range(5_000).selectExpr(
        "string(least(id, 30)) AS text", "'xa' AS label"
    )
    assert sample_balanced_examples(examples_df, 20).rows.count() == 20


def test_edge_case_rows(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    predictions_df = identify_languages(docs_df, model)
    assert ids(predictions_df.filter("lang_pred = 'und' AND score = 0")) == [
        1,
        2,
        3,
        4,
        None,
    ]
    assert ids(
        predictions_df.filter(
            "lang_pred = 'xa' AND score > 0.8 AND doc_id IS DISTINCT FROM 5"
        )
    ) == [6, 7, 7, 7, None, None]
    filtered_df = filter_by_language_score(
        docs_df.filter("doc_id IS DISTINCT FROM 5"), model
    )
    assert (
        ids(filtered_df) == [6, 7, 7, 7, None, None]
        and filtered_df.dtypes == docs_df.dtypes
    )


def test_empty_training_set_predicts_undetermined_language(spark, model):
    empty_df = documents(spark, []).withColumn("lang", F.lit("xa"))
    assert identify_languages(empty_df, model).isEmpty()
    assert identify_languages(
        documents(spark, [(1, "ta")]), fit_language_model(empty_df)
    ).collect() == [(1, "und", 0)]
