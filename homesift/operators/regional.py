"""The regional rules, which turn raw scrapes into price statistics by year and region.

They intentionally differ from the staged rules: deduplication runs across all property types,
coordinates within the country are required, and any parseable price is accepted. The report is
read by a Czech audience, so its columns have Czech names: ``rok`` year, ``kraj`` region, ``okres``
district, ``typ_nabidky`` offer type, ``typ_nemovitosti`` property type, ``cena_celkem`` total price,
``plocha`` area, ``cena_za_m`` price per m², ``prumer`` mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import has_point
from homesift.functions.names import apply_aliases, normalize_key
from homesift.functions.parsing import to_amount, to_time
from homesift.operators.dedup import deduplicate
from homesift.operators.quantiles import exact_quantiles
from homesift.operators.regions import attach_region, build_region_lookup, with_region
from homesift.operators.typed import add_pushdown_barrier, with_types
from homesift.rules import DEFAULT_RULES, Rules

REPORT_KEYS = ("rok", "kraj", "offer_type", "property_type")


def validate_timestamps(df: DataFrame) -> DataFrame:
    """Return all rows unchanged, failing the job if a non-null ``createdat`` cannot be parsed."""
    created_at = F.col(C.CREATED)
    is_valid = created_at.isNull() | to_time(created_at).isNotNull()
    message = F.format_string("createdat is no time: '%s'", created_at)
    return df.filter(F.assert_true(is_valid, message).isNull())


def to_typed_listings(
    df: DataFrame, rules: Rules = DEFAULT_RULES, strict: bool = True
) -> DataFrame:
    """Map listings to the report's schema, parsing year, price and area and adding the district key.

    An unparseable ``createdat`` fails the job if ``strict`` is set, and yields a null year otherwise.
    """
    typed = (validate_timestamps(df) if strict else df).select(
        F.col(C.ID).alias("id_inzerat"),
        F.col(C.CREATED).alias("datum"),
        F.year(to_time(F.col(C.CREATED))).alias("rok"),
        F.col(C.OFFER).alias("typ_nabidky"),
        F.col(C.TYPE).alias("typ_nemovitosti"),
        to_amount(F.col(C.PRICE), rules.number_scale).alias("cena_celkem"),
        to_amount(F.col(C.AREA), rules.number_scale).alias("plocha"),
        apply_aliases(F.col(C.DISTRICT), rules.district_aliases).alias("okres"),
        C.LAT,
        C.LON,
    )
    join_key = normalize_key(F.col("okres")).alias("okres_norm")
    return typed.select(*typed.columns[:-2], join_key, C.LAT, C.LON)


def filter_regional(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter the output of ``to_typed_listings`` by the regional rules and add ``cena_za_m``."""
    is_included = is_reported(
        rules, "typ_nabidky", "typ_nemovitosti", "cena_celkem", "plocha"
    )
    price_per_m2 = F.try_divide("cena_celkem", "plocha").alias("cena_za_m")
    filtered = add_pushdown_barrier(df, "cena_celkem", "plocha").filter(is_included)
    return filtered.select(*map(C.quoted, df.columns), price_per_m2)


def is_reported(
    rules: Rules = DEFAULT_RULES,
    offer_type_col: str = "offer_type",
    property_type_col: str = "property_type",
    price_col: str = "price",
    area_col: str = "area",
) -> Column:
    """Check that a typed listing is a home for sale or rent with a plausible area, a price and coordinates."""
    return (
        F.col(property_type_col).isin(*rules.residential_types)
        & F.col(offer_type_col).isin(rules.offer_types)
        & F.col(area_col).between(*rules.area)
        & F.col(price_col).isNotNull()
        & has_point(rules)
    )


def select_report_listings(
    raw: DataFrame,
    territory: DataFrame,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return the listings included in the report, one row per spelling of their district in the register."""
    scrapes = raw.select(*C.SCRAPE_COLUMNS)
    latest = deduplicate(validate_timestamps(scrapes) if strict else scrapes)
    filtered = filter_regional(to_typed_listings(latest, rules, strict=False), rules)
    return attach_region(filtered, build_region_lookup(territory), at_most=territory)


def select_report_homes(
    latest_scrapes: DataFrame, territory: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest scrapes that pass the regional rules, typed and with at most one region each."""
    return with_region(
        with_types(latest_scrapes, rules).filter(is_reported(rules)), territory, rules
    )


def regional_price_stats(df: DataFrame, exact: bool = True) -> DataFrame:
    """Compute mean and median ``cena_za_m``, grouped and sorted by year, region, offer and property type.

    Regions are grouped by their spelling in the register and upper-cased afterwards, so a label can
    repeat. If ``exact`` is false, the median is approximate, with a rank error of at most 1/10,000.
    """
    keys = ["rok", "kraj_text", "typ_nabidky", "typ_nemovitosti"]
    price_per_m2 = F.col("cena_za_m").cast("double")
    if exact:
        stats = exact_quantiles(df, keys, price_per_m2, {"median": 0.5})
    else:
        stats = df.groupBy(*keys).agg(
            F.avg(price_per_m2).alias("mean"),
            F.percentile_approx(price_per_m2, 0.5).alias("median"),
        )
    report = stats.selectExpr(
        "rok",
        "upper(kraj_text) AS kraj",
        "typ_nabidky",
        "typ_nemovitosti",
        "mean AS prumer_cena_za_m_kraj",
        "median AS median_cena_za_m_kraj",
    )
    return report.orderBy(
        F.asc_nulls_last("rok"),
        F.asc_nulls_first("kraj"),
        "typ_nabidky",
        "typ_nemovitosti",
    )


def regional_report(
    raw: DataFrame,
    territory: DataFrame,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    exact: bool = True,
) -> DataFrame:
    """Aggregate raw scrapes to mean and median price per m² by year, region, offer and property type."""
    return regional_price_stats(
        select_report_listings(raw, territory, rules, strict), exact
    )
