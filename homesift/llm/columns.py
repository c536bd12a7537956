"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift.columns import quoted


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that also distinguishes different texts with the same id."""
    return F.struct(
        quoted_col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("version"),
    )


def in_fold(num_folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return F.coalesce(
        F.crc32(quoted_col(id_col).cast("string")) % num_folds == fold, F.lit(False)
    )


def select_with_struct_fields(
    df: DataFrame, struct_col: Column, /, **extra_cols: Column
) -> DataFrame:
    """Select ``extra_cols`` followed by the fields of ``struct_col``, which is evaluated only once."""
    extra_struct = F.struct(
        *[column.alias(name) for name, column in extra_cols.items()]
    )
    return df.select(extra_struct.alias("kept"), struct_col.alias("result")).select(
        "kept.*", "result.*"
    )


def nest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def unnest_row(df: DataFrame) -> DataFrame:
    return df.select("row.*")
