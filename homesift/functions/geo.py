"""Great-circle distances and latitude/longitude grid cells."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from homesift.rules import Box

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
_HALF_RADIANS_PER_DEGREE = math.pi / 360


def haversine_m(
    delta_lat: Column, delta_lon: Column, lat_a: Column, lat_b: Column
) -> Column:
    """Compute the unrounded haversine distance in metres from coordinate deltas and both latitudes, in degrees."""
    sin_dlat = F.sin(delta_lat * _HALF_RADIANS_PER_DEGREE)
    sin_dlon = F.sin(delta_lon * _HALF_RADIANS_PER_DEGREE)
    haversine = (
        sin_dlat * sin_dlat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_dlon * sin_dlon
    )
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_M)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two non-null points, rounded to whole metres."""
    return F.floor(haversine_m(lat_b - lat_a, lon_b - lon_a, lat_a, lat_b) + 0.5)


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` grid index expressions for the ``lat`` and ``lon`` columns."""
    return {
        "cell_y": F.floor(F.col("lat") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("lon") * cells_per_degree).cast("int"),
    }


def count_cells_in_box(box: Box, cells_per_degree: int) -> int:
    """Count the grid cells that intersect the bounding box, an upper bound on a per-cell table's row count."""
    return math.prod(
        math.floor(bounds.high * cells_per_degree)
        - math.floor(bounds.low * cells_per_degree)
        + 1
        for bounds in box
    )


def metres_per_lon_degree(box: Box) -> tuple[float, float]:
    """Return the minimum and maximum length of one degree of longitude within the bounding box."""
    max_abs_lat = max(abs(box.lat.low), abs(box.lat.high))
    min_abs_lat = max(box.lat.low, -box.lat.high, 0)
    return (
        METRES_PER_DEGREE * math.cos(math.radians(max_abs_lat)),
        METRES_PER_DEGREE * math.cos(math.radians(min_abs_lat)),
    )
