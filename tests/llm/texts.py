"""Small test corpora. All words, insults and chat turns in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "xa": "ta ko mi ru sen pa lo ni vu dre".split(),
    "xb": "schü ber ung lich ä keit zw ach ver ß".split(),
    "xc": "до ми ра сту кве ло же ня ще бу".split(),
}

# Column names that operators also use internally, included to expose name collisions.
COLLIDING_COLUMN_NAMES = "row key id own digest rank guess keep_id kept group_size fingerprint winner best spans _rank a.b".split()


def generate_text(seed: int, num_words: int, language: str = "xa") -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long substrings."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


# Exceeds every batch and block size used by the operators.
VERY_LONG_TEXT = generate_text(999, 400_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "1234 ?!"),
    (5, "Ünï cödé 😀 İ\x00ß"),
    (6, VERY_LONG_TEXT),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (7, generate_text(8, 60)),
    (None, generate_text(7, 60)),
    (None, generate_text(9, 60)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])
    )


def ids(df: DataFrame) -> list[int | None]:
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda value: (value is None, value),
    )
