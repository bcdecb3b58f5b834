"""Aggregate sample chemistry by site location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.geo import to_cartesian
from tarnflow.functions.measures import is_finite
from tarnflow.operators.metrics import TOTALS, mean_columns, total_aggregates
from tarnflow.operators.nearest import find_nearest_neighbors


def site_positions(sites: DataFrame) -> DataFrame:
    """Deduplicate sites to their smallest valid (lat, lon) pair and add its Cartesian ``point``."""
    has_valid_coords = F.col("latdd").between(-90, 90) & F.col("londd").between(
        -180, 180
    )
    return (
        sites.filter(F.col("site_id").isNotNull() & has_valid_coords)
        .groupBy("site_id")
        .agg(F.min(F.struct("latdd", "londd")).alias("position"))
        .select("site_id", "position.*")
        .withColumn("point", to_cartesian("latdd", "londd"))
    )


def grid_map(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate samples into one-degree grid cells, without double counting duplicate sites."""
    cell_cols = [
        F.floor(f"{axis}dd").cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]
    return (
        samples.groupBy("site_id")
        .agg(*total_aggregates())
        .join(site_positions(sites), "site_id")
        .groupBy(*cell_cols)
        .agg(
            F.count("*").alias("site_count"),
            *(F.sum(name).alias(name) for name in TOTALS),
        )
        .select("lat_cell", "lon_cell", "site_count", "sample_count", *mean_columns())
    )


def nearest_site_contrast(
    samples: DataFrame, sites: DataFrame, max_km: float = 10.0
) -> DataFrame:
    """Compare each site's mean pH with that of its nearest neighbor that has pH data."""
    site_means = (
        samples.filter(is_finite("ph_lab"))
        .groupBy("site_id")
        .agg(F.avg("ph_lab").alias("avg_ph"))
        .join(site_positions(sites), "site_id")
        .select(F.struct("site_id", "avg_ph").alias("site"), "point")
    )
    return find_nearest_neighbors(site_means, max_km).select(
        "site.*",
        F.col("neighbor.site_id").alias("neighbor_id"),
        "distance_km",
        F.col("neighbor.avg_ph").alias("neighbor_avg_ph"),
    )
