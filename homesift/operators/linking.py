"""Cluster duplicate listings (the same home under different ids) without an all-pairs comparison.

Location, time and log price are bucketed into grid cells small enough that all listings in a cell
match each other. Two neighbouring cells are linked if they contain at least one matching pair.
Comparing a small sample from each cell decides this, unless a cell is larger than the sample.
Unresolved cells are repeatedly bisected along every axis, and pairs of subcells whose bounding
boxes are too far apart are pruned, until a match is found or no candidates remain. The result is
exact: there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.geo import (
    METRES_PER_DEGREE,
    haversine_m,
    distance_m,
    metres_per_lon_degree,
)
from homesift.functions.times import MICROS_PER_DAY, epoch_micros
from homesift.operators.components import connected_components
from homesift.operators.dedup import top_n_per_key
from homesift.operators.skew import join_lookup, join_salted
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, Box, Rules
from homesift.sources.scratch import materialize, release_materialized

_MATCH_COLUMNS = ("lat", "lon", "micros", "price")
# Maximum number of members sampled from a cell or subcell for comparison with its neighbours.
_MAX_SAMPLED_MEMBERS = 8
# At this depth subcells reach the limit of double precision, so all their members are compared.
_MAX_BISECTIONS = 40
# Block size in cells along each axis. Blocks are the join key for finding neighbouring cells.
_BLOCK_SHAPE = {"t": 4, "y": 8, "x": 8, "p": 8}


@dataclass(frozen=True)
class MatchThresholds:
    """Maximum differences for two listings with the same offer type, property type and area to match."""

    metres: int = 50
    days: int = 30
    price_percent: int = 5

    def __post_init__(self) -> None:
        if min(self.metres, self.days, self.price_percent) < 1:
            raise ValueError(f"every limit of {self} must be at least 1")

    def links(self, a: Column, b: Column) -> Column:
        """Return whether two listings, given as structs of the match columns, are within all thresholds."""
        return (
            (F.abs(a.micros - b.micros) <= self.days * MICROS_PER_DAY)
            & (
                F.greatest(a.price, b.price) * 100
                <= F.least(a.price, b.price) * (100 + self.price_percent)
            )
            & (distance_m(a.lat, a.lon, b.lat, b.lon) <= self.metres)
        )

    def may_link(self, a: Column, b: Column) -> Column:
        """Return false only if two bounding boxes (``low`` to ``high``) cannot contain a matching pair."""
        max_low = {
            name: F.greatest(a.low[name], b.low[name]) for name in _MATCH_COLUMNS
        }
        min_high = {
            name: F.least(a.high[name], b.high[name]) for name in _MATCH_COLUMNS
        }
        gap = {
            name: F.greatest(max_low[name] - min_high[name], F.lit(0))
            for name in ("lat", "lon", "micros")
        }
        max_abs_lats = [
            F.greatest(F.abs(box.low.lat), F.abs(box.high.lat)) for box in (a, b)
        ]
        return (
            (gap["micros"] <= self.days * MICROS_PER_DAY)
            & (max_low["price"] * 100 <= min_high["price"] * (100 + self.price_percent))
            & (
                haversine_m(gap["lat"], gap["lon"], *max_abs_lats)
                <= self.metres + 0.500001
            )
        )


@dataclass(frozen=True)
class _Grid:
    """A grid sized so that any two listings in the same cell match."""

    likeness: MatchThresholds
    box: Box

    def cell(self, depth: int = 0) -> Column:
        """Return the cell key after ``depth`` bisections: time ``t``, location ``y`` and ``x``, price ``p``."""
        side_m = self._side_m() / 2**depth
        period = self.likeness.days * MICROS_PER_DAY
        log_step = 0.999 * math.log1p(self.likeness.price_percent / 100) / 2**depth
        return F.expr(f"""struct(
                (micros - pmod(micros, {period})) div {period} * {2**depth}
                    + floor(pmod(micros, {period}) / {period} * {2**depth}) AS t,
                floor(lat * {METRES_PER_DEGREE / side_m}D) AS y,
                floor(lon * {metres_per_lon_degree(self.box)[1] / side_m}D) AS x,
                floor(ln(price) / {log_step}D) AS p,
                kind
            )""")

    def reach(self) -> dict[str, int]:
        """Return the maximum offset, in cells, between two matching listings along each axis."""
        min_lon_m, max_lon_m = metres_per_lon_degree(self.box)
        radius_cells = (self.likeness.metres + 0.51) / self._side_m()
        return {
            "t": 1,
            "y": math.ceil(radius_cells),
            "x": math.ceil(radius_cells * max_lon_m / min_lon_m),
            "p": 2,
        }

    def _side_m(self) -> float:
        """Return the cell side in metres, chosen so that the diagonal still rounds to the distance threshold."""
        return (self.likeness.metres + 0.49) / math.sqrt(2)


def cluster_duplicate_listings(
    cleaned: DataFrame,
    rules: Rules = DEFAULT_RULES,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return the cluster id and size for each listing that has an id, a timestamp and coordinates.
    A cluster is a connected component of the match graph, identified by its minimum listing id.
    """
    grid = _Grid(thresholds, rules.box)
    eligible = filter_not_null(
        cleaned.filter(F.col(C.ID).isNotNull()), "created_at", "lat", "lon"
    ).select(
        C.ID,
        F.xxhash64("offer_type", "property_type", "area").alias("kind"),
        "lat",
        "lon",
        epoch_micros(F.col("created_at")).alias("micros"),
        (F.col("price") * 10**rules.number_scale).cast("long").alias("price"),
    )
    listings = materialize(eligible, "linkable-adverts").withColumn("cell", grid.cell())

    # Each cell is a graph node, identified by its minimum listing id.
    cell_sizes = listings.groupBy("cell").agg(F.count("*").alias("n"))
    samples = (
        top_n_per_key(listings, ["cell"], [C.ID], _MAX_SAMPLED_MEMBERS)
        .groupBy("cell")
        .agg(F.min(C.ID).alias("node"), _collect_members())
    )
    cells = materialize(samples.join(cell_sizes, "cell"), "advert-cells")

    labelled = cells.select("cell", "node", "n").join(
        _find_cell_components(cells, listings, grid), "node", "left"
    )
    clustered_cells = labelled.filter("n > 1 OR component IS NOT NULL").withColumn(
        "component", F.coalesce("component", "node")
    )
    clustered_cells = materialize(clustered_cells, "clustered-cells")
    clusters = clustered_cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("n").alias("cluster_size")
    )
    return join_salted(
        listings,
        join_salted(clustered_cells, clusters, ["component"]),
        ["cell"],
        "left",
    ).selectExpr(
        C.ID,
        "coalesce(cluster_id, id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _find_cell_components(
    cells: DataFrame, listings: DataFrame, grid: _Grid
) -> DataFrame:
    """Return the ``component`` of each ``node`` whose cell is linked to another cell."""
    classified = _classify_pairs(_find_neighbour_pairs(cells, grid), grid.likeness)
    labels = connected_components(classified.filter("linked"))
    unresolved = classified.filter("NOT linked")
    if unresolved.isEmpty():
        return labels

    # In dense areas most unresolved pairs are already in the same component and need no bisection.
    labels = materialize(labels, "certain-components")
    for endpoint in ("a", "b"):
        unresolved = unresolved.join(
            labels.toDF(endpoint, f"component_{endpoint}"), endpoint, "left"
        )
    disconnected = materialize(
        unresolved.filter("(component_a = component_b) IS NOT TRUE"), "undecided-pairs"
    )
    new_links = list(_settle(disconnected, listings, grid))
    return (
        connected_components(reduce(DataFrame.union, new_links, labels.toDF("a", "b")))
        if new_links
        else labels
    )


def _collect_members() -> Column:
    return F.collect_list(F.struct(*_MATCH_COLUMNS)).alias("members")


def _find_neighbour_pairs(cells: DataFrame, grid: _Grid) -> DataFrame:
    """Return each pair of cells within matching range once, as the structs ``left`` and ``right``."""
    block_keys = [
        f"floor(cell.{axis} / {size}) AS {axis}" for axis, size in _BLOCK_SHAPE.items()
    ]
    right_cells = cells.selectExpr("struct(*) AS right", "cell.kind", *block_keys)
    left_cells = cells.selectExpr("struct(*) AS left", "cell.kind")
    range_conditions = []
    for axis, max_offset in grid.reach().items():
        left_coord, size = f"left.cell.{axis}", _BLOCK_SHAPE[axis]
        # Cells sort by time first, so the left cell needs no lookback on the time axis.
        lookback = 0 if axis == "t" else max_offset
        block_range = f"sequence(floor(({left_coord} - {lookback}) / {size}), floor(({left_coord} + {max_offset}) / {size}))"
        left_cells = left_cells.withColumn(axis, F.expr(f"explode({block_range})"))
        range_conditions.append(
            f"abs({left_coord} - right.cell.{axis}) <= {max_offset}"
        )
    # Force a sort-merge join: Spark estimates an exploded table at its source's size and might broadcast it.
    return (
        left_cells.join(right_cells.hint("merge"), ["kind", *_BLOCK_SHAPE])
        .filter(" AND ".join([*range_conditions, "left.cell < right.cell"]))
        .selectExpr("left.node AS a", "right.node AS b", "left", "right")
    )


def _classify_pairs(pairs: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Flag cell pairs whose samples match as ``linked``; keep the others only if they have unsampled members."""
    is_linked = F.exists(
        "left.members",
        lambda a: F.exists("right.members", lambda b: thresholds.links(a, b)),
    )
    classified = pairs.withColumn("linked", is_linked).filter(
        f"linked OR greatest(left.n, right.n) > {_MAX_SAMPLED_MEMBERS}"
    )
    projected = classified.selectExpr(
        "a", "b", "left.cell AS in_left", "right.cell AS in_right", "linked"
    )
    return materialize(projected, "cell-pairs")


def _settle(
    unresolved: DataFrame, listings: DataFrame, grid: _Grid
) -> Iterator[DataFrame]:
    """Repeatedly bisect the cells of unresolved pairs, yielding the links found at each depth."""
    members = listings.select("kind", *_MATCH_COLUMNS).distinct()
    for depth in range(1, _MAX_BISECTIONS + 1):
        previous_dfs = members, unresolved
        if unresolved.isEmpty():
            break
        parent_cells = unresolved.selectExpr(
            "explode(array(in_left, in_right)) AS parent"
        ).distinct()
        parent_members = join_lookup(
            members.withColumn("parent", grid.cell(depth - 1)),
            parent_cells,
            ["parent"],
            "left_semi",
        )
        members = materialize(
            parent_members.withColumn("cell", grid.cell(depth)), "crowded-members"
        )

        samples = (
            members
            if depth == _MAX_BISECTIONS
            else top_n_per_key(
                members, ["cell"], [F.xxhash64(*_MATCH_COLUMNS)], _MAX_SAMPLED_MEMBERS
            )
        )
        bounding_boxes = members.groupBy("parent", "cell").agg(
            F.count("*").alias("n"),
            F.struct(*[F.min(name).alias(name) for name in _MATCH_COLUMNS]).alias(
                "low"
            ),
            F.struct(*[F.max(name).alias(name) for name in _MATCH_COLUMNS]).alias(
                "high"
            ),
        )
        subcells = bounding_boxes.join(
            samples.groupBy("cell").agg(_collect_members()), "cell"
        )
        pairs = unresolved
        for side in ("left", "right"):
            pairs = pairs.join(
                subcells.selectExpr(f"parent AS in_{side}", f"struct(*) AS {side}"),
                f"in_{side}",
            )

        classified = _classify_pairs(
            pairs.filter(grid.likeness.may_link(F.col("left"), F.col("right"))),
            grid.likeness,
        )
        links = materialize(
            classified.filter("linked").select("a", "b").distinct(), "hidden-links"
        )
        yield links
        unresolved = materialize(
            join_lookup(classified, links, ["a", "b"], "left_anti"), "undecided-pairs"
        )
        release_materialized(classified, *previous_dfs)
    release_materialized(members, unresolved)
