"""Neighbour search for dense clusters, where so many distances round to 0 m that only ids decide the ranking.

Each site needs the lowest ids within half a metre. Every surrounding cell exposes only its own lowest ids, and
the site keeps the lowest of those in range. A cell is subdivided only while it straddles the half-metre boundary
and may still contain a lower id, so a site visits few cells regardless of density.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.geo import haversine_m, distance_m
from homesift.operators.dedup import top_n_per_key
from homesift.operators.skew import join_lookup, join_salted
from homesift.sources.scratch import materialize, release_materialized

# Number of subdivisions of a cell along each axis.
_SPLIT_FACTOR = 4
# At this depth the cell size reaches the limit of double precision, so cells expose all their members.
_MAX_DEPTH = 18


def find_colocated_candidates(
    sites: DataFrame,
    candidates: DataFrame,
    site_keys: Sequence[str],
    reach: int,
    limit: int,
) -> DataFrame:
    """Return the ``id`` and ``ppm`` of each site's ``limit`` lowest-id candidates at 0 m in the same market.

    Both inputs need ``market``, ``lat``, ``lon`` and the position columns ``north`` and ``east``, scaled so
    that ``reach`` units exceed half a metre.
    """
    offsets_sql = f"explode(sequence(-{reach}, {reach}))"
    with_offsets = sites.selectExpr("*", f"{offsets_sql} AS dy").selectExpr(
        "*", f"{offsets_sql} AS dx"
    )
    frontier = with_offsets.selectExpr(
        *site_keys,
        "string(NULL) AS cutoff",
        f"{_cell_key_expr(0, 'dy', 'dx')} AS parent",
    )
    members = candidates
    previous_best = None
    states = []
    for depth in range(_MAX_DEPTH + 1):
        indexed = members.withColumns(
            {
                "parent": F.expr(_cell_key_expr(max(depth - 1, 0))),
                "cell": F.expr(_cell_key_expr(depth)),
            }
        )
        frontier_members = materialize(
            join_lookup(
                indexed, frontier.select("parent").distinct(), ["parent"], "left_semi"
            ),
            "crowd",
        )
        release_materialized(members)
        members = frontier_members
        matches = _join_sites_to_cells(
            frontier, _summarize_cells(members, None if depth == _MAX_DEPTH else limit)
        ).select(*site_keys, "near", "hiding")
        state = materialize(
            _merge_top_candidates(
                matches.union(previous_best) if previous_best else matches,
                site_keys,
                limit,
            ),
            "crowded-sites",
        )
        states.append(state)
        unfinished = state.filter("size(open) > 0")
        if unfinished.isEmpty():
            break
        frontier = unfinished.selectExpr(
            *site_keys, "cutoff", "explode(open) AS parent"
        )
        previous_best = unfinished.selectExpr(*site_keys, "near", "NULL")
    neighbours = (
        reduce(DataFrame.union, states)
        .filter("size(open) = 0")
        .select(*site_keys, F.inline("near"))
    )
    neighbours = materialize(neighbours, "crowd-neighbours")
    release_materialized(members, *states)
    return neighbours


def _cell_key_expr(depth: int, dy: str = "0", dx: str = "0") -> str:
    return f"struct(market, floor(north * {_SPLIT_FACTOR**depth}) + {dy} AS y, floor(east * {_SPLIT_FACTOR**depth}) + {dx} AS x)"


def _summarize_cells(members: DataFrame, limit: int | None) -> DataFrame:
    """Return each cell's bounding box and its ``limit`` lowest-id members as ``shown``.

    ``hides`` is the last id in ``shown`` if the list was truncated, and null otherwise.
    """
    top_members = top_n_per_key(members, ["cell"], [C.ID], limit) if limit else members
    member_lists = top_members.groupBy("cell").agg(
        F.expr("sort_array(collect_list(struct(id, ppm, lat, lon))) AS shown")
    )
    bound_aggs = [
        F.expr(f"{agg_fn}({axis}) AS {agg_fn}_{axis}")
        for agg_fn in ("min", "max")
        for axis in ("lat", "lon")
    ]
    cells = (
        members.groupBy("parent", "cell")
        .agg(F.count("*").alias("n"), *bound_aggs)
        .join(member_lists, "cell")
    )
    return cells.withColumn(
        "hides", F.expr("if(n > size(shown), element_at(shown, -1).id, NULL)")
    )


def _join_sites_to_cells(frontier: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each site to the cells that could improve its result.

    ``near`` holds the cell's listed members at 0 m. For a truncated cell, ``hiding`` holds its last listed id and key.
    """
    gaps = [
        F.expr(f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
        for axis in ("lat", "lon")
    ]
    is_in_range = (
        haversine_m(*gaps, F.col("lat"), F.expr("greatest(abs(min_lat), abs(max_lat))"))
        <= 0.5 + 1e-12
    )
    colocated = F.filter(
        "shown",
        lambda member: distance_m(F.col("lat"), F.col("lon"), member.lat, member.lon)
        == 0,
    )
    matches = join_salted(frontier, cells, ["parent"]).filter(
        is_in_range & F.expr("cutoff IS NULL OR shown[0].id < cutoff")
    )
    without_coords = F.transform(
        colocated, lambda member: member.dropFields("lat", "lon")
    )
    return matches.withColumns(
        {
            "near": without_coords,
            "hiding": F.expr("if(hides IS NULL, NULL, struct(hides, cell))"),
        }
    )


def _merge_top_candidates(
    matches: DataFrame, site_keys: Sequence[str], limit: int
) -> DataFrame:
    """Merge each site's matches into its best candidates so far, ``near``.

    A better candidate must have an id below ``cutoff``. ``open`` lists the cells that may still contain one.
    """
    top_candidates_sql = (
        f"slice(sort_array(array_distinct(flatten(collect_list(near)))), 1, {limit})"
    )
    merged = matches.groupBy(*site_keys).agg(
        F.expr(f"{top_candidates_sql} AS near"),
        F.collect_list("hiding").alias("hiding"),
    )
    with_cutoff = merged.withColumn("cutoff", F.expr(f"get(near, {limit - 1}).id"))
    open_cells_sql = "filter(hiding, own -> cutoff IS NULL OR own.hides < cutoff).cell"
    return with_cutoff.selectExpr(
        *site_keys, "near", "cutoff", f"{open_cells_sql} AS open"
    )
