"""Spatial smoothing of gridded prices, estimating sparse and empty cells from their neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.functions.geo import grid_cell
from homesift.operators.shipping import runs_in_tasks
from homesift.operators.typed import filter_not_null
from homesift.sources.scratch import materialize, release_materialized

_TILE_SIZE = 48
_HALO_SIZE = 24
# Every cell is at most one step from a listing, so two Jacobi iterations reduce the error by at
# least 5%. The error of any value is therefore bounded by 40 times the maximum residual.
_ERROR_PER_RESIDUAL = 40
_TILE_SCHEMA = "cell_y int, cell_x int, n_listings bigint, log_sum double, level double, imbalance double"


def smooth_prices(
    listings: DataFrame, cells_per_degree: int = 16, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``smoothed_ppm`` for every grid cell with a listing and its four adjacent cells.

    A cell's log price is the equally weighted mean of its listings' log prices and its adjacent
    cells' values. This linear system is solved iteratively in overlapping tiles, one task each,
    until the relative error is guaranteed to be below ``tolerance``.
    """
    observed = (
        filter_not_null(listings, "lat", "lon")
        .withColumns(grid_cell(cells_per_degree))
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("n"), F.sum(F.log("ppm")).alias("logs"))
    )
    stencil = "array((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))"
    cells = (
        observed.selectExpr("*", f"inline({stencil}) AS (dy, dx)")
        .selectExpr(
            "cell_y + dy AS cell_y",
            "cell_x + dx AS cell_x",
            "int(dy = 0 AND dx = 0) AS own",
            "n",
            "logs",
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            F.expr("sum(own * n) AS n_listings"),
            F.expr("sum(own * logs) AS log_sum"),
            F.expr("sum(logs) / sum(n) AS level"),
        )
    )
    while True:
        previous_cells = cells
        for axis in ("y", "x"):
            tiles = f"sequence(floor((cell_{axis} - {_HALO_SIZE}) / {_TILE_SIZE}), floor((cell_{axis} + {_HALO_SIZE}) / {_TILE_SIZE}))"
            cells = cells.withColumn(f"tile_{axis}", F.expr(f"explode({tiles})"))
        cells = materialize(
            cells.groupBy("tile_y", "tile_x").applyInPandas(_solve_tile, _TILE_SCHEMA),
            "price-map",
        )
        release_materialized(previous_cells)
        if cells.where(F.col("imbalance") * _ERROR_PER_RESIDUAL > tolerance).isEmpty():
            return cells.selectExpr(
                "cell_y", "cell_x", "n_listings", "exp(level) AS smoothed_ppm"
            )


@runs_in_tasks
def _solve_tile(tile: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Solve a tile and its halo by Jacobi iteration, holding the boundary cells fixed.

    Returns the non-halo cells with their updated ``level`` and, as ``imbalance``, the residual of
    their previous level.
    """
    padded_size = _TILE_SIZE + 2 * _HALO_SIZE
    y = cells.cell_y.to_numpy() - (tile[0] * _TILE_SIZE - _HALO_SIZE)
    x = cells.cell_x.to_numpy() - (tile[1] * _TILE_SIZE - _HALO_SIZE)
    edge_distance = np.minimum.reduce([y, x, padded_size - 1 - y, padded_size - 1 - x])
    grid = np.zeros((padded_size + 2, padded_size + 2))

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        grid[y + 1, x + 1] = values
        return grid[y, x + 1] + grid[y + 2, x + 1] + grid[y + 1, x] + grid[y + 1, x + 2]

    log_sum = cells.log_sum.to_numpy()
    weight = cells.n_listings.to_numpy() + sum_neighbours(np.ones(len(cells)))

    def jacobi_step(level: np.ndarray) -> np.ndarray:
        return np.divide(
            log_sum + sum_neighbours(level),
            weight,
            out=level.copy(),
            where=edge_distance > 0,
        )

    previous = cells.level.to_numpy()
    level = jacobi_step(previous)
    residual = np.abs(level - previous)
    while np.abs(level - previous).max() > 1e-12:
        previous, level = level, jacobi_step(level)
    solved = cells.assign(level=level, imbalance=residual).drop(
        columns=["tile_y", "tile_x"]
    )
    return solved[edge_distance >= _HALO_SIZE]
