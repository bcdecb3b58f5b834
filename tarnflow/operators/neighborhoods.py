"""Single-linkage clustering of sites by distance, without enumerating all linked site pairs.

Grid cells are small enough that all sites in a cell are linked, so only cells need connecting. A few
representative points per cell resolve nearly every pair of nearby cells. Unresolved pairs are
checked exactly by subdividing both cells until a link is found or no subcells are within range.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.geo import (
    AXES,
    CELL_DIAGONAL_FACTOR,
    min_cell_distance,
    grid_cell,
    neighboring_cells,
    chord_km,
    euclidean_distance,
)
from tarnflow.operators.components import connected_components
from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

REPRESENTATIVES_PER_CELL = 16

# A power of two, so that subcells nest exactly despite floating-point rounding.
_SPLIT_FACTOR = 4
_STEPS_PER_KM = 1e9


def _sample_cell_representatives(
    points: DataFrame, cell_size: float, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` representative points (``witnesses``) per non-empty ``cell``."""
    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("point"))
    )
    return (
        points.withColumn("cell", grid_cell(F.col("point"), cell_size))
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .groupBy("cell")
        .agg(F.collect_list("point").alias("witnesses"))
    )


def _pair_nearby_cells(cells: DataFrame) -> DataFrame:
    """Pair cells up to two grid steps apart as ``a`` and ``b``, where ``a < b``."""
    left = cells.toDF("cell_a", "witnesses_a")
    right = cells.toDF("cell_b", "witnesses_b")
    return (
        left.withColumn("block", F.explode(neighboring_cells(F.col("cell_a"), 2)))
        .join(right.withColumn("block", grid_cell(F.col("cell_b"), 4)), "block")
        .filter(F.col("cell_a") < F.col("cell_b"))
        .withColumns({"a": F.col("cell_a"), "b": F.col("cell_b")})
    )


def _subdivide_cell_pairs(pairs: DataFrame, subcells: DataFrame) -> DataFrame:
    """Replace both cells of each pair with their non-empty subcells."""
    for suffix in "ab":
        subcells_by_parent = subcells.select(
            grid_cell(F.col("cell"), _SPLIT_FACTOR).alias("whole"),
            F.col("cell").alias(f"cell_{suffix}"),
            F.col("witnesses").alias(f"witnesses_{suffix}"),
        )
        pairs = (
            pairs.withColumnRenamed(f"cell_{suffix}", "whole")
            .join(subcells_by_parent, "whole")
            .drop("whole")
        )
    return pairs


def _find_linked_cells(
    points: DataFrame, max_distance: float, cell_size: float, sample_size: int
) -> DataFrame:
    """Return cell pairs ``a`` and ``b`` linked by two points at most ``max_distance`` apart."""
    is_linked = F.exists(
        "witnesses_a",
        lambda a: F.exists(
            "witnesses_b", lambda b: euclidean_distance(a, b) <= max_distance
        ),
    )
    may_be_truncated = (
        F.greatest(F.size("witnesses_a"), F.size("witnesses_b")) == sample_size
    )
    pairs = _pair_nearby_cells(
        _sample_cell_representatives(points, cell_size, sample_size)
    )
    edge_dfs = []
    while True:
        checked_pairs = materialize(
            pairs.filter(
                min_cell_distance(F.col("cell_a"), F.col("cell_b"), cell_size)
                <= max_distance
            ).select(
                "a",
                "b",
                "cell_a",
                "cell_b",
                is_linked.alias("linked"),
                may_be_truncated.alias("unsure"),
            )
        )
        edge_dfs.append(checked_pairs.filter("linked").select("a", "b").distinct())
        unresolved_pairs = checked_pairs.filter("unsure").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        unresolved_cells = unresolved_pairs.select(
            F.explode(F.array("cell_a", "cell_b")).alias("cell")
        )
        gridded_points = points.withColumn("cell", grid_cell(F.col("point"), cell_size))
        points = materialize(
            join_lookup(
                gridded_points, unresolved_cells.distinct(), "cell", "left_semi"
            ).select("point")
        )
        cell_size /= _SPLIT_FACTOR
        pairs = _subdivide_cell_pairs(
            unresolved_pairs,
            _sample_cell_representatives(points, cell_size, sample_size),
        )


def assign_neighborhoods(
    sites: DataFrame, link_km: float, sample_size: int = REPRESENTATIVES_PER_CELL
) -> DataFrame:
    """Label each site that has a ``point`` with its neighborhood's minimum ``site_id`` and size.

    Sites at most ``link_km`` apart are linked. The per-cell ``sample_size`` only affects performance.
    """
    if link_km <= 0 or sample_size < 2:
        raise ValueError(
            "links need a positive length, and cells at least two witnesses"
        )
    max_distance = chord_km(link_km)
    cell_size = max_distance / CELL_DIAGONAL_FACTOR
    # Snap to a micrometer so distinct points fall into separate cells after a few subdivisions.
    snapped_coords = [
        (F.rint(F.col("point")[axis] * _STEPS_PER_KM) / _STEPS_PER_KM).alias(axis)
        for axis in AXES
    ]
    gridded_sites = materialize(
        sites.select("site_id", F.struct(*snapped_coords).alias("point")).withColumn(
            "cell", grid_cell(F.col("point"), cell_size)
        )
    )
    edges = _find_linked_cells(
        gridded_sites.select("point").distinct(), max_distance, cell_size, sample_size
    )
    cells = materialize(
        gridded_sites.groupBy("cell")
        .agg(F.min("site_id").alias("least_id"), F.count("*").alias("sites"))
        .join(connected_components(edges).toDF("cell", "label"), "cell", "left")
        .withColumn("label", F.coalesce("label", "cell"))
    )
    neighborhoods = cells.groupBy("label").agg(
        F.min("least_id").alias("neighborhood_id"), F.sum("sites").alias("site_count")
    )
    cell_neighborhoods = join_lookup(
        cells.select("cell", "label"), neighborhoods, "label"
    ).drop("label")
    return join_lookup(gridded_sites, cell_neighborhoods, "cell").select(
        "site_id", "neighborhood_id", "site_count"
    )
