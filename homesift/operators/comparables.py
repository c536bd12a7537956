"""Estimate each home's price from its nearest comparables with an exact k-nearest-neighbour self-join.

A join at the full search radius would pair every home in a city with every other. Instead:

1. Homes at the same point (a site) share one neighbour list, and only a site's lowest ids can be selected.
2. Adjacent homes on a Z-order curve give each site a search radius guaranteed to contain enough neighbours.
3. Each site probes the grid level whose cell size is close to its radius. Dense areas therefore use
   fine cells and sparse areas coarse ones, and a site is compared with a few dozen homes on average.
4. The curve is range-partitioned (the ``stretch`` column). Each task receives one partition's sites and
   one copy of each home in their range, so neither cells nor pairs are shuffled.
5. Sites in dense sub-metre clusters, where rounded distances all tie, are handled by ``crowds``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homesift import columns as C
from homesift.functions.geo import METRES_PER_DEGREE, distance_m, metres_per_lon_degree
from homesift.operators.crowds import find_colocated_candidates
from homesift.operators.dedup import top_n_per_key
from homesift.operators.skew import HotKeys, join_lookup, join_salted
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, Box, Rules
from homesift.sources.scratch import materialize

_SITE_KEYS = ["market", "lat", "lon"]
_CELL_KEYS = ["y", "x", "level", "market", "stretch"]
_REGION_KEYS = ["market", "y", "x"]
_SPOT_KEYS = ["market", "spot_y", "spot_x"]
_VALUATION_COLUMNS = [
    C.ID,
    "n_comparables",
    "nearest_id",
    "farthest_m",
    "estimated_price",
]

# Target number of homes per range partition. Bounds the per-task sort regardless of input size.
_HOMES_PER_STRETCH = 16_000

# Cells at level n are 4**n metres wide. A site probes the first level whose cell size exceeds its radius.
_CELL_SIZE_SQL = "shiftleft(1L, 2 * level)"
_LEVEL_SQL = "if(radius = 0, 0, length(conv(radius, 10, 4)))"

# A partition's search area on each level is summarized as one bounding box per square region of this size.
_REGION_SIZE_M = 4**7

# How far a distance can exceed a whole number of metres and still round down to it.
_ROUNDING_TOLERANCE_M = 0.501

# A spot is a grid cell small enough that all distances inside it round to 0 m.
_SPOT_SIZE_M = 0.35
# A spot with this many candidates is considered dense and is excluded from the self-join.
_DENSE_SPOT_THRESHOLD = 16


@dataclass(frozen=True)
class _LocalProjection:
    """Planar projection to metres north and east of the box's corner.

    The difference between two points along either axis never exceeds their true distance.
    """

    box: Box

    def north(self) -> Column:
        return (F.col("lat") - self.box.lat.low) * METRES_PER_DEGREE

    def east(self) -> Column:
        return (F.col("lon") - self.box.lon.low) * self._metres_east_per_degree()

    def at_most(self, other: str) -> str:
        """Return SQL for a cheap upper bound on the distance in metres to the point in the struct ``other``."""
        north = f"(lat - {other}.lat) * {METRES_PER_DEGREE}D"
        east = f"(lon - {other}.lon) * {metres_per_lon_degree(self.box)[1]}D"
        return f"sqrt({north} * {north} + {east} * {east}) + 1e-6"

    def spot_side(self) -> float:
        """Return a projected length that is at most ``_SPOT_SIZE_M`` on the ground anywhere in the box."""
        return (
            _SPOT_SIZE_M
            * self._metres_east_per_degree()
            / metres_per_lon_degree(self.box)[1]
        )

    def spot(self) -> dict[str, Column]:
        spot_size = self.spot_side()
        return {
            "spot_y": F.floor(self.north() / spot_size),
            "spot_x": F.floor(self.east() / spot_size),
        }

    def _metres_east_per_degree(self) -> float:
        # The great-circle distance between two points is slightly shorter than the distance along their parallel.
        return 0.999 * metres_per_lon_degree(self.box)[0]


def value_by_comparables(
    cleaned: DataFrame, rules: Rules = DEFAULT_RULES, k: int = 5, radius_m: int = 10_000
) -> DataFrame:
    """Estimate the price of each home that has an id, a year and coordinates.

    The estimate is the home's area times the median price per square metre of its ``k`` nearest neighbours
    within ``radius_m`` that have the same year, offer type and property type. Distances are compared
    in whole metres, and ties are broken by lowest id.
    """
    projection = _LocalProjection(rules.box)
    valid_listings = filter_not_null(
        cleaned.filter(F.col(C.ID).isNotNull()), "rok", "lat", "lon"
    )
    homes = materialize(
        valid_listings.selectExpr(
            C.ID,
            "xxhash64(rok, offer_type, property_type) AS market",
            "lat",
            "lon",
            "double(ppm) AS ppm",
            "double(area) AS area",
        ),
        "valued-homes",
    )
    # A site needs k + 1 neighbours because each home is excluded from its own comparables.
    eligible = top_n_per_key(homes, _SITE_KEYS, [C.ID], k + 1)
    num_partitions = max(
        math.ceil(homes.count() / _HOMES_PER_STRETCH),
        homes.sparkSession.sparkContext.defaultParallelism,
    )
    z_ordered = materialize(
        _with_search_radius(eligible, projection, k, radius_m, num_partitions),
        "comparable-candidates",
    )

    sites, candidates = z_ordered.filter("radius IS NOT NULL"), z_ordered.select(
        *_SITE_KEYS, C.ID, "ppm", "is_crowded"
    )
    has_dense_spots = not candidates.filter("is_crowded").isEmpty()
    if has_dense_spots:
        sites, dense_pairs = _split_dense_sites(sites, candidates, projection, k)
    in_range = _filter_candidates_in_range(
        candidates, sites, projection, max(radius_m, _REGION_SIZE_M)
    )
    group_keys = [C.ID, "stretch", *_SITE_KEYS, "area", "is_shared"]
    neighbour_dfs = [
        _select_k_nearest(pairs, group_keys, k)
        for pairs in _join_within_radius(sites, in_range, projection, num_partitions)
    ]

    # Valuations of single-home sites are final here. Only shared sites are joined back to their homes.
    shared_site_col = F.when(F.col("is_shared"), F.struct(*_SITE_KEYS, "near")).alias(
        "shared"
    )
    valuations = materialize(
        _with_valuation(reduce(DataFrame.union, neighbour_dfs), k).select(
            *_VALUATION_COLUMNS, shared_site_col
        ),
        "valued-sites",
    )
    shared_sites = valuations.filter("shared IS NOT NULL").select("shared.*")
    if has_dense_spots:
        shared_sites = shared_sites.unionByName(
            _select_k_nearest(dense_pairs, _SITE_KEYS, k)
        )
    shared_valuations = _with_valuation(join_salted(homes, shared_sites, _SITE_KEYS), k)
    return (
        valuations.filter("shared IS NULL")
        .select(*_VALUATION_COLUMNS)
        .union(shared_valuations.select(*_VALUATION_COLUMNS))
    )


def _with_search_radius(
    candidates: DataFrame,
    projection: _LocalProjection,
    k: int,
    radius_m: int,
    num_partitions: int,
) -> DataFrame:
    """Add the partition id ``stretch`` and ``is_crowded``, which is true for at least one candidate per dense spot.

    The first candidate of each site also gets a search ``radius`` that contains ``k`` other candidates, capped
    at ``radius_m``, and is flagged ``is_shared`` if the site has more than one candidate.
    """
    site_window = Window.partitionBy(*_SITE_KEYS).orderBy(C.ID)
    site_flags = {
        "is_first": F.row_number().over(site_window) == 1,
        "is_shared": F.lead(C.ID).over(site_window).isNotNull(),
    }
    # Interleave the bits: parsing a number's binary digits as base 4 inserts a zero bit between them.
    z_value = F.expr(
        "bigint(conv(bin(spot_y), 4, 10)) * 2 + bigint(conv(bin(spot_x), 4, 10))"
    )
    z_ordered = (
        candidates.withColumns({**site_flags, **projection.spot()})
        .withColumn("z", z_value)
        .repartitionByRange(num_partitions, "market", "z", C.ID)
        .withColumn("stretch", F.spark_partition_id())
    )
    z_window = Window.partitionBy("stretch", "market").orderBy("z", C.ID)
    is_dense = F.lead("z", max(_DENSE_SPOT_THRESHOLD, k)).over(z_window) == F.col("z")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    neighbour_cols = {
        f"around_{offset + k}": F.lead("point", offset).over(z_window)
        for offset in offsets
    }
    bounds_sql = ", ".join(
        f"least(floor({projection.at_most(other)} + 0.5), {radius_m:d})"
        for other in neighbour_cols
    )
    radius_sql = (
        f"if(is_first, sort_array(array({bounds_sql}))[{k - 1}], NULL) AS radius"
    )
    return (
        z_ordered.withColumn("point", F.struct("lat", "lon"))
        .withColumns({**neighbour_cols, "is_crowded": is_dense})
        .selectExpr(
            *candidates.columns, radius_sql, "stretch", "is_shared", "is_crowded"
        )
    )


def _search_bounding_boxes(
    sites: DataFrame, projection: _LocalProjection, region_m: int
) -> DataFrame:
    """Return the search area's bounding boxes for each partition and region: per level (``boxes``) and overall (``box``)."""
    north = projection.north()
    east = projection.east()
    padded_radius = F.col("radius") + _ROUNDING_TOLERANCE_M
    site_boxes = _explode_covered_cells(sites, projection, F.lit(region_m)).withColumns(
        {
            "south": north - padded_radius,
            "north": north + padded_radius,
            "west": east - padded_radius,
            "east": east + padded_radius,
        }
    )
    agg_by_edge = {"south": F.min, "north": F.max, "west": F.min, "east": F.max}
    edge_aggs = [agg_fn(edge).alias(edge) for edge, agg_fn in agg_by_edge.items()]
    return (
        site_boxes.groupBy("stretch", *_REGION_KEYS, F.expr(_LEVEL_SQL).alias("level"))
        .agg(*edge_aggs)
        .groupBy("stretch", *_REGION_KEYS)
        .agg(
            F.struct(*edge_aggs).alias("box"),
            F.collect_list(F.struct("level", *agg_by_edge)).alias("boxes"),
        )
    )


def _filter_candidates_in_range(
    candidates: DataFrame, sites: DataFrame, projection: _LocalProjection, region_m: int
) -> DataFrame:
    """Return each candidate once per partition whose search area may contain it, with the matching grid ``levels``."""

    def contains_point(box: Column) -> Column:
        return F.col("north").between(box.south, box.north) & F.col("east").between(
            box.west, box.east
        )

    search_boxes = materialize(
        _search_bounding_boxes(sites, projection, region_m), "searched-boxes"
    )
    projected = candidates.withColumns(
        {"north": projection.north(), "east": projection.east()}
    )
    with_region = projected.withColumns(
        {
            "y": F.floor(F.col("north") / region_m),
            "x": F.floor(F.col("east") / region_m),
        }
    )
    return (
        join_lookup(
            with_region,
            search_boxes,
            _REGION_KEYS,
            "inner",
            at_most=search_boxes.select(F.explode("boxes")),
        )
        .filter(contains_point(F.col("box")))
        .select(
            "stretch",
            F.filter("boxes", contains_point).level.alias("levels"),
            *_SITE_KEYS,
            C.ID,
            "ppm",
        )
    )


def _join_within_radius(
    sites: DataFrame,
    candidates: DataFrame,
    projection: _LocalProjection,
    num_partitions: int,
) -> Iterator[DataFrame]:
    """Join each site to the candidates within its radius, yielding one or two DataFrames with disjoint sites."""
    if hot_keys := HotKeys.find(candidates, ["stretch"]):
        # A partition next to a dense area can have too many candidates for one task, so distribute it by cell.
        (sites, hot_sites), (candidates, hot_candidates) = hot_keys.split(
            sites
        ), hot_keys.split(candidates)
        yield _within_radius(
            join_salted(
                _index_candidates(hot_candidates, projection),
                _build_probe_cells(hot_sites, projection),
                _CELL_KEYS,
            )
        )
    # After repartitionById, joins and aggregations whose keys include the partition id need no further shuffle.
    sites, candidates = (
        df.repartitionById(num_partitions, "stretch") for df in (sites, candidates)
    )
    yield _within_radius(
        _index_candidates(candidates, projection).join(
            _build_probe_cells(sites, projection), _CELL_KEYS
        )
    )


def _explode_covered_cells(
    sites: DataFrame, projection: _LocalProjection, cell_size: Column
) -> DataFrame:
    """Explode each site into one row per grid cell (``y``, ``x``) of ``cell_size`` covered by its radius."""
    padded_radius = F.col("radius") + _ROUNDING_TOLERANCE_M
    for axis, metres in (("y", projection.north()), ("x", projection.east())):
        cells = F.sequence(
            F.floor((metres - padded_radius) / cell_size),
            F.floor((metres + padded_radius) / cell_size),
        )
        sites = sites.withColumn(axis, F.explode(cells))
    return sites


def _build_probe_cells(sites: DataFrame, projection: _LocalProjection) -> DataFrame:
    """Return one row per site and cell covered by its radius, on the site's own grid level."""
    probes = _explode_covered_cells(
        sites.withColumn("level", F.expr(_LEVEL_SQL)),
        projection,
        F.expr(_CELL_SIZE_SQL),
    )
    # Spark estimates an exploded table at the size of its source, so force a sort-merge join to avoid a broadcast.
    return probes.hint("merge")


def _index_candidates(candidates: DataFrame, projection: _LocalProjection) -> DataFrame:
    """Assign each candidate to its grid cell on each of its ``levels``."""
    cell_size = F.expr(_CELL_SIZE_SQL)
    cell_cols = {
        "y": F.floor(projection.north() / cell_size),
        "x": F.floor(projection.east() / cell_size),
    }
    # A plain explode makes Spark evaluate the levels twice more in an inferred filter. Null levels never join.
    indexed = candidates.withColumn("level", F.explode_outer("levels")).withColumns(
        cell_cols
    )
    return indexed.selectExpr(
        *_CELL_KEYS,
        *[f"{name} AS other_{name}" for name in ("lat", "lon", C.ID, "ppm")],
    )


def _within_radius(pairs: DataFrame) -> DataFrame:
    distance = distance_m(
        F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")
    )
    is_near = F.expr(f"abs(lat - other_lat) * {METRES_PER_DEGREE} <= radius + 1") & (
        distance <= F.col("radius")
    )
    return pairs.filter(is_near).withColumn("metres", distance)


def _select_k_nearest(pairs: DataFrame, site_keys: Sequence[str], k: int) -> DataFrame:
    """Collect each site's ``k`` + 1 nearest candidates into the sorted array ``near``."""
    return (
        top_n_per_key(pairs, site_keys, ["metres", "other_id"], k + 1)
        .groupBy(*site_keys)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(metres, other_id AS id, other_ppm AS ppm))) AS near"
            )
        )
    )


def _with_valuation(homes: DataFrame, k: int) -> DataFrame:
    """Add each home's valuation, based on the first ``k`` entries of ``near`` other than the home itself."""
    return (
        homes.withColumn(
            "others", F.expr(f"slice(filter(near, other -> other.id <> id), 1, {k:d})")
        )
        .withColumns({"n": F.size("others"), "prices": F.sort_array("others.ppm")})
        .selectExpr(
            "*",
            "n AS n_comparables",
            "get(others, 0).id AS nearest_id",
            "get(others, n - 1).metres AS farthest_m",
            "(get(prices, int((n - 1) div 2)) + get(prices, int(n div 2))) / 2 * area AS estimated_price",
        )
    )


def _split_dense_sites(
    sites: DataFrame, candidates: DataFrame, projection: _LocalProjection, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sites outside dense spots, and the final neighbour pairs for the sites inside them."""
    dense_spots = (
        candidates.filter("is_crowded")
        .withColumns(projection.spot())
        .select(*_SPOT_KEYS)
        .distinct()
    )
    dense_spots, sites_with_spot, spot_size = (
        materialize(dense_spots, "crowded-spots"),
        sites.withColumns(projection.spot()),
        projection.spot_side(),
    )
    sparse_sites, dense_sites = (
        join_lookup(sites_with_spot, dense_spots, _SPOT_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    position_cols = {
        "north": projection.north() / spot_size,
        "east": projection.east() / spot_size,
    }
    pairs = find_colocated_candidates(
        dense_sites.withColumns(position_cols),
        candidates.withColumns(position_cols),
        _SITE_KEYS,
        math.ceil(_ROUNDING_TOLERANCE_M / spot_size),
        k + 1,
    )
    return sparse_sites, pairs.selectExpr(
        *_SITE_KEYS, "0L AS metres", "id AS other_id", "ppm AS other_ppm"
    )
