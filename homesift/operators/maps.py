"""Aggregate listing counts and prices on a coordinate grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.functions.geo import count_cells_in_box, grid_cell
from homesift.operators.components import connected_components
from homesift.operators.quantiles import exact_quantiles, ppm_summary
from homesift.operators.skew import join_lookup
from homesift.operators.typed import filter_not_null
from homesift.rules import DEFAULT_RULES, SALE, Rules
from homesift.sources.scratch import materialize

# Cell ids are row-major: row * stride + column.
_GRID_ROW_STRIDE = 2**32


def aggregate_zoom_levels(
    listings: DataFrame, cells_per_degree: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Compute the count, mean and median price per square metre by grid resolution, cell and offer type."""
    max_resolution = max(cells_per_degree)
    if any(max_resolution % resolution for resolution in cells_per_degree):
        raise ValueError("every grid must divide the finest one")
    cell_columns = grid_cell(max_resolution)
    groups = [
        F.struct(
            F.lit(resolution).alias("cells_per_degree"),
            *[
                F.expr(f"int(floor({axis} / {max_resolution // resolution})) AS {axis}")
                for axis in cell_columns
            ],
            "offer_type",
        )
        for resolution in cells_per_degree
    ]
    return ppm_summary(
        filter_not_null(listings, "lat", "lon").withColumns(cell_columns),
        [*cell_columns, "offer_type"],
        groups,
    )


def find_hotspots(
    listings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cells_per_degree: int = 32,
    density_factor: int = 2,
) -> DataFrame:
    """Find clusters of adjacent cells, each with at least ``density_factor`` times the mean non-empty cell count.

    Each hotspot is identified by its minimum cell and returned with its cell count, listing count
    and median sale price per square metre.
    """
    geocoded = filter_not_null(listings, "lat", "lon").withColumns(
        grid_cell(cells_per_degree)
    )
    homes = materialize(
        geocoded.selectExpr(
            "cell_y",
            "cell_x",
            f"if(offer_type = '{SALE}', double(ppm), NULL) AS sale_ppm",
        ),
        "homes-by-cell",
    )
    counts = homes.groupBy("cell_y", "cell_x").count()
    cells = materialize(
        counts.selectExpr("*", f"cell_y * {_GRID_ROW_STRIDE} + cell_x AS node"),
        "cell-counts",
    )
    n_cells, n_homes = cells.selectExpr("count(*)", "coalesce(sum(count), 0)").first()
    dense_cells = cells.filter(F.col("count") * n_cells >= density_factor * n_homes)

    # Offset 0 adds a self-loop, so an isolated dense cell still forms a hotspot.
    offsets = F.lit(
        [0, 1, _GRID_ROW_STRIDE - 1, _GRID_ROW_STRIDE, _GRID_ROW_STRIDE + 1]
    )
    neighbours = dense_cells.select(
        "node", F.explode(offsets).alias("step")
    ).selectExpr("node AS a", "node + step AS b")
    edges = neighbours.join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    hotspot_cells = materialize(
        dense_cells.join(connected_components(edges), "node"), "hotspot-cells"
    )

    hotspots = hotspot_cells.groupBy("component").agg(
        F.expr("min(struct(cell_y, cell_x)) AS corner"), F.count("*").alias("n_cells")
    )
    max_cells = count_cells_in_box(rules.box, cells_per_degree)
    hotspot_homes = join_lookup(
        homes, hotspot_cells, ["cell_y", "cell_x"], "inner", at_most=max_cells
    )
    prices = exact_quantiles(
        hotspot_homes, ["component"], F.col("sale_ppm"), {"median_sale_ppm": 0.5}
    )
    return hotspots.join(prices, "component").selectExpr(
        "corner.*", "n_cells", "n AS n_listings", "median_sale_ppm"
    )
