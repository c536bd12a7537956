"""Parse the string columns of raw listings into typed columns for analysis.

A typed listing has ``offer_type``, ``property_type``, ``price``, ``area``, ``ppm`` (price per square
metre), ``created_at``, ``rok`` (its year) and, if inside the country's bounding box, ``lat`` and ``lon``.
Columns that a job does not use are pruned and never computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import in_bounding_box
from homesift.functions.parsing import to_amount, to_double, to_time
from homesift.rules import DEFAULT_RULES, Rules


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Stop downstream filters from recomputing ``columns``, which move to the end of the schema.

    Predicate pushdown inlines a projected expression everywhere the filter references it, which can
    parse the same string up to eight times. Spark does not push these filters below a generator.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given derived columns."""
    return add_pushdown_barrier(df, *columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )


def with_measures(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``offer_type``, ``property_type``, ``price``, ``area`` and ``ppm``."""
    parsed = df.withColumns(
        {
            "offer_type": F.col(C.OFFER),
            "property_type": F.col(C.TYPE),
            "price": to_amount(F.col(C.PRICE), rules.number_scale),
            "area": to_amount(F.col(C.AREA), rules.number_scale),
        }
    )
    return add_pushdown_barrier(
        parsed.withColumn("ppm", F.try_divide("price", "area")), "price", "area", "ppm"
    )


def with_time(df: DataFrame) -> DataFrame:
    """Add ``created_at`` and ``rok``."""
    return df.withColumn("created_at", to_time(F.col(C.CREATED))).withColumn(
        "rok", F.year("created_at")
    )


def with_point(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``lat`` and ``lon``, both null unless the point is inside the country's bounding box."""
    parsed = df.withColumns(
        {"lat": to_double(F.col(C.LAT)), "lon": to_double(F.col(C.LON))}
    )
    lat, lon = F.col("lat"), F.col("lon")
    in_bounds = in_bounding_box(lat, lon, rules.box)
    return parsed.withColumns(
        {"lat": F.when(in_bounds, lat), "lon": F.when(in_bounds, lon)}
    )


def with_types(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add every typed column whose source columns are present."""
    if C.AREA in df.columns:
        df = with_measures(df, rules)
    if C.LON in df.columns:
        df = with_point(df, rules)
    return with_time(df)
