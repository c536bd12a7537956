"""Exact nearest-neighbour lookup from points to a set of centres, without shuffling the points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homesift.functions.geo import (
    METRES_PER_DEGREE,
    distance_m,
    grid_cell,
    metres_per_lon_degree,
)
from homesift.operators.skew import join_lookup
from homesift.operators.typed import add_pushdown_barrier
from homesift.rules import Box, Range
from homesift.sources.scratch import materialize

# Grid resolutions, in cells per degree, used to prune the candidates from coarse to fine.
_GRID_RESOLUTIONS = (1, 2, 4, 8, 16)


def with_nearest(
    points: DataFrame, centres: DataFrame, output_col: str, box: Box
) -> DataFrame:
    """Add a struct column with ``distance_m`` and the non-coordinate columns of each row's nearest centre.

    Both DataFrames need ``lat`` and ``lon``. Points must lie within ``box``; centres can be anywhere.
    Distances are compared in whole metres, with ties broken by the centre's other columns in
    ascending order. The struct is null if there are no centres.
    """
    attribute_cols = [
        column for column in centres.columns if column not in ("lat", "lon")
    ]
    cell_columns = grid_cell(_GRID_RESOLUTIONS[-1])
    candidates = _candidates_by_cell(centres.dropna(subset=["lat", "lon"]), box)
    centre_list = F.collect_list(F.struct(*centres.columns)).alias("_centres")
    index = materialize(
        candidates.groupBy("square", *cell_columns).agg(centre_list).drop("square"),
        "centre-index",
    )
    index_entries = index.select(F.explode("_centres"))
    joined = join_lookup(
        points.withColumns(cell_columns),
        index,
        list(cell_columns),
        at_most=index_entries,
    )
    distances = F.transform(
        "_centres",
        lambda centre: F.struct(
            distance_m(F.col("lat"), F.col("lon"), centre["lat"], centre["lon"]).alias(
                "distance_m"
            ),
            *[centre[column].alias(column) for column in attribute_cols],
        ),
    )
    return add_pushdown_barrier(
        joined.withColumn(output_col, F.array_min(distances)).drop(
            "_centres", *cell_columns
        ),
        output_col,
    )


def _candidates_by_cell(centres: DataFrame, box: Box) -> DataFrame:
    """For each cell of the finest grid, return every centre that could be nearest to a point in it.

    If a centre's distance to the cell midpoint exceeds the minimum by more than the cell diagonal,
    it cannot be nearest anywhere in the cell and is pruned before the cell is subdivided.
    """
    root_cells = [
        f"struct({y} AS cell_y, {x} AS cell_x)"
        for y in range(math.floor(box.lat.low), math.floor(box.lat.high) + 1)
        for x in range(math.floor(box.lon.low), math.floor(box.lon.high) + 1)
    ]
    candidates = (
        centres.selectExpr("*", f"explode(array({', '.join(root_cells)})) AS square")
        .repartition(len(root_cells), "square")
        .select("*", "square.*")
    )
    padded_box = box._replace(lat=Range(box.lat.low - 1, box.lat.high + 1))
    root_diagonal_m = math.hypot(
        METRES_PER_DEGREE, metres_per_lon_degree(padded_box)[1]
    )
    cell_window = Window.partitionBy("square", "cell_y", "cell_x")

    for parent_resolution, resolution in zip(
        (1, *_GRID_RESOLUTIONS), _GRID_RESOLUTIONS
    ):
        split_factor = resolution // parent_resolution
        for axis, bounds in (("cell_y", box.lat), ("cell_x", box.lon)):
            first, last = (math.floor(bound * resolution) for bound in bounds)
            child_range = f"sequence(greatest({axis} * {split_factor}, {first}), least(({axis} + 1) * {split_factor} - 1, {last}))"
            candidates = candidates.withColumn(axis, F.expr(f"explode({child_range})"))
        midpoint = [
            F.expr(f"({axis} + 0.5D) / {resolution}") for axis in ("cell_y", "cell_x")
        ]
        candidates = (
            candidates.withColumn(
                "_metres", distance_m(*midpoint, F.col("lat"), F.col("lon"))
            ).withColumn("_least", F.min("_metres").over(cell_window))
            # The 3 m tolerance covers distance rounding on both sides of the comparison.
            .filter(
                F.col("_metres") <= F.col("_least") + (root_diagonal_m / resolution + 3)
            )
        )
    return candidates
