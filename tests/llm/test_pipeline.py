import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    ids,
    generate_text,
)

BENCHMARK_ITEM = generate_text(4_000, 30)


def write_corpus(spark, folder, rows):
    lang_col = F.when(F.col("doc_id") != 12, "xa").alias("lang")
    documents(spark, rows).select("*", lang_col).write.parquet(
        str(folder / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_drops_only_expected_edge_case_rows(spark, tmp_path):
    extra_rows = [
        (10, generate_text(10, 99)),
        (11, generate_text(10, 99).replace(" ", "\n")),
        (12, generate_text(12, 5)),
    ]
    extra_rows += [
        (13, f"{VERY_LONG_TEXT} ta"),
        (14, f"{generate_text(14, 200)} {BENCHMARK_ITEM} {generate_text(15, 200)}"),
    ]
    folder = write_corpus(spark, tmp_path, EDGE_CASE_ROWS + extra_rows)
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids_by_stage = [
        [5, 6, 7, 7, 7, 10, 11, 12, 13, 14, None, None],
        [5, 6, 7, 7, 10, 12, 13, 14, None],
        [5, 6, 7, 7, 10, 12, 14, None],
        [5, 6, 7, 7, 10, 12, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert ids(docs_df) == expected_ids and docs_df.dtypes == input_df.dtypes
    assert docs_df.exceptAll(input_df).isEmpty()
    assert (
        ids(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).filter("piece = 0"))
        == expected_ids_by_stage[-1]
    )


def test_run_applies_all_stages(spark, tmp_path):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (3, generate_text(1, 50).upper()),
        (4, BENCHMARK_ITEM),
        (5, "?"),
        (6, generate_text(6, 50)),
    ]
    layout_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert (
        ids(layout_df) == [1, 6]
        and layout_df.select("sequence_id").distinct().count() == 1
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
