"""Data profiling and quality checks for listings before cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import has_point, is_missing
from homesift.functions.parsing import to_amount
from homesift.rules import DEFAULT_RULES, Rules

AUDITED_COLUMNS = (C.PRICE, C.AREA, C.DISTRICT, C.LAT, C.LON)

# Maps category names to conditions. Each listing is assigned the first category that matches.
Categories = Mapping[str, Column]


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type and non-null count, along with the total row count."""
    total_rows = F.count("*").alias("total_rows")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype).alias("column_type"),
            F.count(F.col(C.quoted(name))).alias("non_null"),
            total_rows,
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def distinct_values(df: DataFrame, col: str = C.TYPE) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(col).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with the column ``total_rows``."""
    return df.agg(F.count("*").alias("total_rows"))


def suspicious_districts(
    df: DataFrame, n: int = 20, prefix: bool = False, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first ``n`` distinct districts that are blank, a sentinel value or a single digit.

    If ``prefix`` is true, also include districts that start with a digit.
    """
    district = F.col(C.DISTRICT)
    matches_digit = district.rlike(r"\A[0-9]" if prefix else r"\A[0-9]\z")
    suspicious = df.filter(matches_digit | district.isin(*rules.sentinels, " "))
    return distinct_values(suspicious, C.DISTRICT).orderBy(district).limit(n)


def missing_profile(
    df: DataFrame, cols: Sequence[str] = AUDITED_COLUMNS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count missing values per column in a single pass, sorted by descending count."""
    missing_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.sum(is_missing(name, rules).cast("long")).alias("nulls"),
        )
        for name in cols
    ]
    return (
        df.agg(F.array(*missing_counts).alias("columns"), F.count("*").alias("total"))
        .select(F.inline("columns"), "total")
        .withColumn("null_pct", _percent("nulls"))
        .orderBy(F.desc("nulls"), "column_name")
    )


def area_quality(
    df: DataFrame, rules: Rules = DEFAULT_RULES, flag_unparseable: bool = False
) -> DataFrame:
    """Count areas that are missing, suspiciously small, suspiciously large or ok.

    An area equal to the lower bound is flagged as suspicious even though cleaning keeps it.
    Non-numeric text counts as ok unless ``flag_unparseable`` is true.
    """
    return _count_by_category(df, _area_categories(rules, flag_unparseable))


def price_quality(
    df: DataFrame, rules: Rules = DEFAULT_RULES, flag_unparseable: bool = False
) -> DataFrame:
    """Count prices that are missing, non-positive or ok; non-numeric text is ok unless ``flag_unparseable``."""
    return _count_by_category(df, _price_categories(rules, flag_unparseable))


def district_quality(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count districts that are missing or ok."""
    return _count_by_category(df, _district_categories(rules))


def gps_quality(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count coordinates that are null, inside the country's bounding box, or otherwise invalid."""
    return _count_by_category(df, _gps_categories(rules))


def audit(
    df: DataFrame, rules: Rules = DEFAULT_RULES, flag_unparseable: bool = False
) -> DataFrame:
    """Run the missing-value profile and all four quality checks in one pass, largest counts first per check."""
    checks = {
        "area": _area_categories(rules, flag_unparseable),
        "price": _price_categories(rules, flag_unparseable),
        "district": _district_categories(rules),
        "gps": _gps_categories(rules),
    }
    categorized = df.select(
        *[is_missing(name, rules).alias(name) for name in AUDITED_COLUMNS],
        *[_categorize(categories).alias(check) for check, categories in checks.items()],
    )
    conditions = [("missing", name, name) for name in AUDITED_COLUMNS] + [
        (check, name, f"{check} = '{name}'")
        for check in checks
        for name in checks[check]
    ]
    findings = [
        F.expr(
            f"struct('{check}' AS check_name, '{category}' AS category, count_if({condition}) AS n)"
        )
        for check, category, condition in conditions
    ]
    return (
        categorized.agg(
            F.array(*findings).alias("findings"), F.count("*").alias("total")
        )
        .select(F.inline("findings"), "total")
        .filter("n > 0 OR check_name = 'missing'")
        .withColumn("pct", _percent("n"))
        .orderBy("check_name", F.desc("n"), "category")
    )


def _area_categories(rules: Rules, flag_unparseable: bool) -> Categories:
    area = to_amount(F.col(C.AREA), rules.number_scale)
    return {
        "missing": is_missing(C.AREA, rules),
        **({"unparseable": area.isNull()} if flag_unparseable else {}),
        "suspiciously_small": area <= rules.area.low,
        "suspiciously_large": area > rules.area.high,
        "ok": F.lit(True),
    }


def _price_categories(rules: Rules, flag_unparseable: bool) -> Categories:
    price = to_amount(F.col(C.PRICE), rules.number_scale)
    return {
        "missing": is_missing(C.PRICE, rules),
        **({"unparseable": price.isNull()} if flag_unparseable else {}),
        "invalid_zero_or_neg": price <= 0,
        "ok": F.lit(True),
    }


def _district_categories(rules: Rules) -> Categories:
    return {"missing": is_missing(C.DISTRICT, rules), "ok": F.lit(True)}


def _gps_categories(rules: Rules) -> Categories:
    return {
        "missing": F.isnull(C.LAT) | F.isnull(C.LON),
        "valid_cz_range": has_point(rules),
        "out_of_range": F.lit(True),
    }


def _categorize(categories: Categories) -> Column:
    return F.coalesce(
        *[F.when(condition, name) for name, condition in categories.items()]
    )


def _count_by_category(df: DataFrame, categories: Categories) -> DataFrame:
    counts = df.groupBy(_categorize(categories).alias("category")).agg(
        F.count("*").alias("n")
    )
    return counts.orderBy(F.desc("n"), "category")


def _percent(count_col: str) -> Column:
    return F.try_divide(
        F.col(count_col).cast("decimal(20,0)") * 100, F.col("total")
    ).cast("decimal(5,2)")
