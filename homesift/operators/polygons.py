"""Point-in-polygon lookup against district boundaries, without shuffling the points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.functions.geo import grid_cell
from homesift.operators.skew import join_lookup
from homesift.rules import Box
from homesift.sources.scratch import materialize

# Positive if the point lies west of edge `e`, where `e.a` is the southern vertex.
_CROSS_PRODUCT_SQL = (
    "((e.b.lon - e.a.lon) * (lat - e.a.lat) - (e.b.lat - e.a.lat) * (lon - e.a.lon))"
)
# A point is on an edge if it is within floating-point tolerance of it (about 1e-13 degrees).
_ON_EDGE_SQL = (
    "e.a.lat <= lat AND lat <= e.b.lat"
    " AND least(e.a.lon, e.b.lon) <= lon AND lon <= greatest(e.a.lon, e.b.lon)"
    f" AND abs({_CROSS_PRODUCT_SQL}) <= 1e-13 * (e.b.lat - e.a.lat + abs(e.b.lon - e.a.lon))"
)
_RAY_CROSSES_EDGE_SQL = f"e.a.lat <= lat AND lat < e.b.lat AND {_CROSS_PRODUCT_SQL} > 0"
_CONTAINS_POINT_SQL = (
    f"size(filter(outline.edges, e -> {_RAY_CROSSES_EDGE_SQL})) % 2 = 1"
    f" OR exists(outline.edges, e -> {_ON_EDGE_SQL})"
)


def with_enclosing_district(
    points: DataFrame,
    boundaries: DataFrame,
    output_col: str,
    box: Box,
    cells_per_degree: int = 16,
) -> DataFrame:
    """Add the ``okres_kod`` of the polygon containing each row's ``lat`` and ``lon``, or null if none does.

    Polygons are planar and include their boundary; if several contain the point, the lowest code is
    used. Ray casting eastwards only crosses edges at the point's latitude, so each grid cell stores
    just the edges in its grid row, for the polygons that span the cell.
    """
    index = materialize(
        _index_polygons_by_cell(boundaries, box, cells_per_degree), "outline-index"
    )
    cell_columns = grid_cell(cells_per_degree)
    edges = index.selectExpr("explode(flatten(outlines.edges))")
    joined = join_lookup(
        points.withColumns(cell_columns), index, list(cell_columns), at_most=edges
    )
    district_code = F.expr(
        f"array_min(filter(outlines, outline -> {_CONTAINS_POINT_SQL}).okres_kod)"
    )
    return joined.withColumn(output_col, district_code).drop("outlines", *cell_columns)


def _index_polygons_by_cell(
    boundaries: DataFrame, box: Box, cells_per_degree: int
) -> DataFrame:
    def explode_cells(low: str, high: str, axis: str) -> str:
        first, last = (
            math.floor(bound * cells_per_degree) for bound in getattr(box, axis)
        )
        start = f"int(greatest(floor({low} * {cells_per_degree}), {first}))"
        stop = f"int(least(floor({high} * {cells_per_degree}), {last}))"
        return f"explode(if({start} <= {stop}, sequence({start}, {stop}), NULL))"

    edges_sql = "zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)), (p, q) -> array(p, q))"
    return (
        boundaries.selectExpr("okres_kod", f"explode({edges_sql}) AS ends")
        .selectExpr("okres_kod", "array_min(ends) AS a", "array_max(ends) AS b")
        .selectExpr("*", f"{explode_cells('a.lat', 'b.lat', 'lat')} AS cell_y")
        .repartition("cell_y")
        .groupBy("cell_y", "okres_kod")
        .agg(
            F.expr("collect_list(struct(a, b)) AS edges"),
            F.expr("min(least(a.lon, b.lon)) AS west"),
            F.expr("max(greatest(a.lon, b.lon)) AS east"),
        )
        .selectExpr("*", f"{explode_cells('west', 'east', 'lon')} AS cell_x")
        .groupBy("cell_y", "cell_x")
        .agg(F.expr("collect_list(struct(okres_kod, edges)) AS outlines"))
    )
