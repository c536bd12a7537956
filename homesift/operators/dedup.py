"""Deduplicate scrapes to one row per listing, and report duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.errors import DataError
from homesift.operators.skew import SALT, HotKeys


def latest_first_ordering(df: DataFrame, keys: Sequence[str] = (C.ID,)) -> list[Column]:
    """Return the sort order that ranks a listing's latest scrape first.

    Rows sort by the ``createdat`` string descending, then by each other non-key column ascending, nulls last.
    Known columns are compared in declared order and the rest by name. Only identical rows tie, so the
    result does not depend on row or column order."""
    sort_cols = [F.desc_nulls_last(C.CREATED)] if C.CREATED in df.columns else []
    positions = {name: position for position, name in enumerate(C.FULL_SCRAPE_COLUMNS)}
    for name, dtype in sorted(
        df.dtypes,
        key=lambda field: (positions.get(field[0].lower(), len(positions)), field),
    ):
        if name not in (*keys, C.CREATED):
            column = F.col(C.quoted(name))
            sort_cols.append(
                (
                    column if C.is_comparable(dtype) else F.to_json(column)
                ).asc_nulls_last()
            )
    return sort_cols


def scrape_ranking_struct() -> Column:
    """Pack a scrape, without its id, into a struct whose minimum is the row that ``deduplicate`` keeps.

    This lets an aggregation select the latest scrape. Structs sort ascending with nulls first, so the order of
    ``createdat`` is reversed by complementing its hex digits, and each other field is preceded by an is-null flag.
    """
    inverted_created_sql = (
        f"translate(hex({C.CREATED}), '0123456789ABCDEF', 'FEDCBA9876543210')"
    )
    tiebreakers = [
        f"{name} IS NULL AS no_{name}, {name}" for name in C.SCRAPE_COLUMNS[2:]
    ]
    return F.expr(
        f"struct(coalesce({inverted_created_sql} || 'G', 'H') AS age, {', '.join(tiebreakers)}, {C.CREATED})"
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows for each key. Null is treated as a regular key value.

    Spark also applies the limit before the shuffle, so each map task emits at most ``n`` rows per key,
    even for skewed keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n:d}").drop("_rank")


def deduplicate(
    df: DataFrame, key: str = C.ID, order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, or the latest by default."""
    return top_n_per_key(
        df, [key], order_by or latest_first_ordering(df, [key]) or [key]
    )


def flag_latest(df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking the row per id that ``deduplicate`` would keep.

    All rows are retained, so none can be dropped before the shuffle. Hot ids are therefore salted and ranked
    in two stages: first within each salt bucket, then across the top rows of the buckets.
    """
    sort_cols = latest_first_ordering(df)

    def is_latest(*extra_keys: str | Column) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(C.ID, *extra_keys).orderBy(*sort_cols)
            )
            == 1
        )

    hot_keys = HotKeys.find(df, [C.ID])
    if not hot_keys:
        return df.withColumn(flag_col, is_latest())
    regular_rows, hot_rows = hot_keys.split(df)
    flagged_hot_rows = (
        hot_keys.salted(hot_rows)
        .withColumn(flag_col, is_latest(SALT))
        .withColumn(
            flag_col, F.col(flag_col) & is_latest(F.when(~F.col(flag_col), F.col(SALT)))
        )
        .drop(SALT)
    )
    return regular_rows.withColumn(flag_col, is_latest()).unionByName(flagged_hot_rows)


def find_duplicate_keys(df: DataFrame, key: str = C.ID) -> DataFrame:
    """Return each key that occurs more than once, with its row count as ``count_duplicate``."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("count_duplicate"))
        .filter("count_duplicate > 1")
    )


def key_uniqueness(df: DataFrame, key: str = C.ID) -> DataFrame:
    """Return a single row with ``total_rows`` and ``unique_ids``, the exact count of distinct non-null keys."""
    return df.agg(
        F.count("*").alias("total_rows"), F.count_distinct(key).alias("unique_ids")
    )


def require_unique(df: DataFrame, key: str = C.ID) -> None:
    """Raise ``DataError`` if any key occurs more than once."""
    duplicate = find_duplicate_keys(df, key).first()
    if duplicate:
        raise DataError(
            f"{key} {duplicate[key]!r} occurs {duplicate.count_duplicate} times"
        )
