"""Geospatial helpers based on Earth-centered Cartesian coordinates and a 3D grid.

Cubic cells need no special handling at the poles or the antimeridian. Points and cells are structs
with the fields in ``AXES``.
"""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Ratio of a cell's diagonal to its side: sqrt(3), rounded up to allow for floating-point error.
CELL_DIAGONAL_FACTOR = 1.75


def to_cartesian(lat_col: str, lon_col: str) -> Column:
    """Convert latitude and longitude in degrees to Earth-centered coordinates in kilometers."""
    # Normalize longitude at the poles and the antimeridian so equivalent coordinates match exactly.
    is_pole = F.abs(lat_col) == 90
    lon = F.when(is_pole | (F.col(lon_col) == -180), 180.0).otherwise(F.col(lon_col))
    lat, lon = F.radians(lat_col), F.radians(lon)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(
        *(
            (EARTH_RADIUS_KM * coord).alias(axis)
            for axis, coord in zip(AXES, unit_vector)
        )
    )


def euclidean_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return F.sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in AXES))


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points in kilometers."""
    half_angle = F.asin(
        F.least(euclidean_distance(a, b) / (2 * EARTH_RADIUS_KM), F.lit(1.0))
    )
    return 2 * EARTH_RADIUS_KM * half_angle


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length in kilometers."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell with side length ``cell_size`` that contains the point."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def neighboring_cells(point: Column, radius: Column | float) -> Column:
    """Return the eight cells of side ``2 * radius`` that cover the search radius around a point."""
    min_cell = [F.floor((point[axis] - radius) / (2 * radius)) for axis in AXES]
    return F.array(
        *(
            F.struct(
                *(
                    (index + offset).alias(axis)
                    for axis, index, offset in zip(AXES, min_cell, offsets)
                )
            )
            for offsets in product((0, 1), repeat=len(AXES))
        )
    )


def min_cell_distance(a: Column, b: Column, cell_size: float) -> Column:
    """Return the minimum distance between any point in cell ``a`` and any point in cell ``b``."""
    gaps = [
        F.greatest(F.abs(a[axis] - b[axis]) - 1, F.lit(0)) * cell_size for axis in AXES
    ]
    return F.sqrt(sum(gap * gap for gap in gaps))
