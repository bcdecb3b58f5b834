"""Exact geospatial nearest-neighbor search that avoids all-pairs comparison in dense areas.

Co-located sites are each other's neighbors and are deduplicated to one location. Successively finer
grids bound each location's nearest-neighbor distance, which sets its search radius. Locations with
the same radius are about that far apart, so each is a candidate for only a few searches per level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.geo import (
    CELL_DIAGONAL_FACTOR,
    grid_cell,
    neighboring_cells,
    great_circle_km,
    euclidean_distance,
)
from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

# Each level halves the search radius: starting from 10 km, the finest is under a centimeter.
_FINEST_LEVEL = 20


def _search_radius(max_km: float) -> Column:
    return max_km / F.pow(F.lit(2.0), "level")


def _assign_search_levels(locations: DataFrame, max_km: float) -> DataFrame:
    """Assign each point the finest ``level`` whose radius must contain another point, or else 0."""
    sentinel_level = _FINEST_LEVEL + 1
    isolated_points = (
        locations.select(
            "point",
            F.explode(F.sequence(F.lit(1), F.lit(_FINEST_LEVEL))).alias("level"),
        )
        .groupBy(
            "level",
            grid_cell(F.col("point"), _search_radius(max_km) / CELL_DIAGONAL_FACTOR),
        )
        .agg(F.count("*").alias("spots"), F.first("point").alias("point"))
        .filter(F.col("spots") == 1)
        .select("point", "level")
    )
    return (
        isolated_points.unionByName(
            locations.select("point", F.lit(sentinel_level).alias("level"))
        )
        .groupBy("point")
        .agg((F.min("level") - 1).alias("level"))
    )


def _find_neighbor_candidates(locations: DataFrame, max_km: float) -> DataFrame:
    """Return a few candidates, including the nearest, for each site that is not co-located."""
    query_points = materialize(
        locations.filter(F.col("site_count") == 1).join(
            _assign_search_levels(locations, max_km), "point"
        )
    )
    search_cells = query_points.select(
        F.col("first").alias("site"),
        F.col("point").alias("origin"),
        "level",
        F.explode(neighboring_cells(F.col("point"), _search_radius(max_km))).alias(
            "cell"
        ),
    )
    levels = F.lit(query_points.agg(F.collect_set("level")).first()[0]).cast(
        "array<int>"
    )
    targets = locations.select(
        F.col("first").alias("neighbor"), "point", F.explode(levels).alias("level")
    ).withColumn("cell", grid_cell(F.col("point"), 2 * _search_radius(max_km)))
    distance = great_circle_km(F.col("origin"), F.col("point"))
    return (
        join_lookup(targets, search_cells, ["level", "cell"], "inner")
        .filter(
            euclidean_distance(F.col("origin"), F.col("point"))
            <= _search_radius(max_km)
        )
        .filter(F.col("site") != F.col("neighbor"))
        .select("site", "neighbor", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= max_km)
    )


def find_nearest_neighbors(sites: DataFrame, max_km: float) -> DataFrame:
    """Return each ``site`` with its nearest ``neighbor`` within ``max_km`` and the ``distance_km``.

    ``sites`` must have a unique ``site`` of any orderable type and a Cartesian ``point``. Ties go
    to the smallest site. Both result columns are null if no neighbor is in range.
    """
    sites = materialize(sites)
    locations = materialize(
        sites.groupBy("point").agg(
            F.min("site").alias("first"), F.count("*").alias("site_count")
        )
    )
    shared_locations = locations.filter(F.col("site_count") > 1).select(
        "point", "first"
    )
    symmetric_pairs = F.array(
        F.struct(F.col("site"), F.col("first").alias("neighbor")),
        F.struct(F.col("first").alias("site"), F.col("site").alias("neighbor")),
    )
    colocated_pairs = (
        join_lookup(sites, shared_locations, "point", "inner")
        .filter(F.col("site") != F.col("first"))
        .select(F.inline(symmetric_pairs), F.lit(0.0).alias("distance_km"))
    )
    candidates = colocated_pairs.unionByName(
        _find_neighbor_candidates(locations, max_km)
    )
    # Round distances to a micrometer so that floating-point error does not break ties.
    sort_key = F.struct(F.rint(F.col("distance_km") * 1e9), "neighbor", "distance_km")
    return (
        candidates.select("site", sort_key.alias("best"))
        .unionByName(sites.select("site"), allowMissingColumns=True)
        .groupBy("site")
        .agg(F.min("best").alias("best"))
        .select("site", "best.neighbor", "best.distance_km")
    )
