"""Infer the district or region of listings whose district name has no match in the official register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.checks import is_missing
from homesift.functions.geo import count_cells_in_box, grid_cell
from homesift.functions.names import district_key, normalize_key
from homesift.operators.nearest import with_nearest
from homesift.operators.polygons import with_enclosing_district
from homesift.operators.skew import join_lookup
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, Rules
from homesift.sources.scratch import materialize


def suggest_aliases(
    listings: DataFrame,
    territory: DataFrame,
    rules: Rules = DEFAULT_RULES,
    chars_per_edit: int = 3,
) -> DataFrame:
    """Return each unmatched district key with its listing count and the closest official key by edit distance.

    One edit is allowed per ``chars_per_edit`` characters of the official key. This bounds the lengths
    it can match, so key length is used as the join key.
    """
    official_keys = (
        territory.select(normalize_key(F.col("okres_text")).alias("suggestion"))
        .dropna()
        .distinct()
    )
    max_edits = F.expr(f"int(length(suggestion) div {chars_per_edit:d})")
    candidates = official_keys.withColumn("allowed", max_edits).selectExpr(
        "*",
        "explode(sequence(length(suggestion) - allowed, length(suggestion) + allowed)) AS letters",
    )
    key_counts = (
        listings.filter(~is_missing(C.DISTRICT, rules))
        .groupBy(
            district_key(F.col(C.DISTRICT), rules.district_aliases).alias(
                "district_key"
            )
        )
        .agg(F.count("*").alias("n_listings"))
    )
    return (
        join_lookup(
            key_counts.withColumn("letters", F.length("district_key")),
            candidates,
            ["letters"],
        )
        .withColumn("n_edits", F.levenshtein("district_key", "suggestion"))
        .groupBy("district_key", "n_listings")
        .agg(
            F.expr(
                "min(if(n_edits <= allowed, struct(n_edits, suggestion), NULL)) AS best"
            )
        )
        .filter("best.n_edits IS DISTINCT FROM 0")
        .select("district_key", "n_listings", "best.suggestion", "best.n_edits")
    )


def infer_district_from_city(
    listings: DataFrame, municipalities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each home with a null ``okres``, count the districts with a municipality matching its city name,
    and return the district code if the match is unique."""
    districts_by_town = municipalities.groupBy(
        normalize_key(F.col("obec_text")).alias("town")
    ).agg(F.collect_set("okres_kod").alias("codes"))
    town_key = F.when(~is_missing(C.CITY, rules), normalize_key(F.col(C.CITY)))
    unmatched = listings.filter("okres IS NULL").select(C.ID, town_key.alias("town"))
    return join_lookup(
        unmatched, districts_by_town, ["town"], at_most=municipalities
    ).selectExpr(
        C.ID,
        "coalesce(array_size(codes), 0) AS n_candidates",
        "if(array_size(codes) = 1, codes[0], NULL) AS okres_kod",
    )


def infer_district_from_point(
    listings: DataFrame,
    borders: DataFrame,
    municipalities: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each home with coordinates but a null ``okres``, return the district whose polygon contains it
    and that district's region."""
    regions = municipalities.groupBy("okres_kod").agg(
        F.min(F.upper("kraj_text")).alias("found_kraj")
    )
    points = filter_not_null(
        listings.filter("okres IS NULL").select(C.ID, "lat", "lon"), "lat", "lon"
    )
    located = with_enclosing_district(points, borders, "okres_kod", rules.box)
    return join_lookup(located, regions, ["okres_kod"], at_most=municipalities).select(
        C.ID, "okres_kod", "found_kraj"
    )


def district_confusion_matrix(
    listings: DataFrame,
    borders: DataFrame,
    municipalities: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cross-tabulate each home's stated district against the district polygon that contains its coordinates.

    A pair is a ``conflict`` unless the register maps the stated district to that polygon's code.
    """
    pair_keys = ["okres", "located_kod"]
    points = filter_not_null(
        listings.select("okres", "lat", "lon"), "okres", "lat", "lon"
    )
    counts = (
        with_enclosing_district(points, borders, "located_kod", rules.box)
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("n_listings"))
        .withColumn(
            "share",
            F.col("n_listings") / F.sum("n_listings").over(Window.partitionBy("okres")),
        )
    )
    official_pairs = municipalities.selectExpr(
        "okres_text AS okres", "okres_kod AS located_kod", "true AS official"
    )
    return join_lookup(
        counts, official_pairs.distinct(), pair_keys, at_most=municipalities
    ).selectExpr(*pair_keys, "n_listings", "share", "official IS NULL AS conflict")


def match_nearest_municipality(
    homes: DataFrame, municipalities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each home with coordinates, return the nearest municipality centre and whether its name matches the city."""
    centres = municipalities.select(
        "obec_kod", normalize_key(F.col("obec_text")).alias("town"), "lat", "lon"
    )
    points = filter_not_null(homes.select(C.ID, C.CITY, "lat", "lon"), "lat", "lon")
    city_matches = (normalize_key(F.col(C.CITY)) == F.col("nearest.town")).eqNullSafe(
        True
    )
    return with_nearest(points, centres, "nearest", rules.box).select(
        C.ID,
        "nearest.obec_kod",
        "nearest.distance_m",
        city_matches.alias("city_agrees"),
    )


def infer_region_by_majority_vote(
    listings: DataFrame, rules: Rules = DEFAULT_RULES, cells_per_degree: int = 8
) -> DataFrame:
    """For each home with coordinates but a null ``kraj``, return the most common region in its grid cell."""
    cell_cols = grid_cell(cells_per_degree)
    homes = materialize(
        filter_not_null(listings, "lat", "lon")
        .withColumns(cell_cols)
        .select(C.ID, "kraj", *cell_cols),
        "voters",
    )
    majority_regions = (
        homes.groupBy(*cell_cols, "kraj")
        .agg(F.count("kraj").alias("votes"))
        .groupBy(*cell_cols)
        .agg(
            F.expr("min(struct(-votes, kraj)).kraj AS inferred_kraj"),
            F.expr("max(votes) AS n_votes"),
            F.expr("sum(votes) AS n_voters"),
        )
    )
    max_cells = count_cells_in_box(rules.box, cells_per_degree)
    return join_lookup(
        homes.filter("kraj IS NULL"),
        majority_regions,
        list(cell_cols),
        at_most=max_cells,
    ).select(C.ID, "inferred_kraj", "n_votes", "n_voters")
