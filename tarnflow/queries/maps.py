"""Spatial queries on sites: grid aggregation, nearest neighbors and neighborhood clustering."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators import maps
from tarnflow.operators.neighborhoods import assign_neighborhoods
from tarnflow.queries.shared_sql import (
    DISTANCE_SQL,
    FINITE_SAMPLES_SQL,
    MEANS_SQL,
    SITE_POSITIONS_SQL,
)
from tarnflow.sources.tables import read_table


def site_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sample chemistry on a one-degree latitude/longitude grid.

    Cells are keyed by their southwest corner. Sites without valid coordinates are excluded, and
    duplicate catalog entries do not cause samples to be double-counted.
    """
    return maps.grid_map(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


SITE_GRID_MAP_SQL = f"""
SELECT floor(latdd)::INTEGER AS lat_cell, floor(londd)::INTEGER AS lon_cell,
    count(DISTINCT site_id) AS site_count, count(*) AS sample_count, {MEANS_SQL}
FROM ({FINITE_SAMPLES_SQL}) JOIN ({SITE_POSITIONS_SQL}) USING (site_id) GROUP BY ALL
"""


def nearest_site_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's mean pH with that of its nearest sampled neighbor within 10 km.

    Neighbors get the same rainfall, so a large difference points to local geology or a data error.
    """
    return maps.nearest_site_contrast(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


NEAREST_SITE_CONTRAST_SQL = f"""
WITH sites AS (
    SELECT site_id, latdd, londd, avg(ph_lab) AS avg_ph
    FROM raw_samples JOIN ({SITE_POSITIONS_SQL}) USING (site_id) WHERE isfinite(ph_lab) GROUP BY ALL
), nearest AS (
    SELECT a.site_id, b.site_id AS neighbor_id, {DISTANCE_SQL} AS distance_km,
        b.avg_ph AS neighbor_avg_ph
    FROM sites a JOIN sites b ON b.latdd BETWEEN a.latdd - 0.1 AND a.latdd + 0.1
    WHERE a.site_id <> b.site_id AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY a.site_id ORDER BY round(distance_km, 9), b.site_id) = 1
)
SELECT site_id, avg_ph, neighbor_id, distance_km, neighbor_avg_ph
FROM sites LEFT JOIN nearest USING (site_id)
"""


def site_neighborhoods(
    spark: SparkSession, data_dir: str, link_km: float = 2.0
) -> DataFrame:
    """Cluster sites into connected components, linking those within ``link_km`` of each other.

    Nearby sites share weather and bedrock, so they should not be treated as statistically
    independent. Each component is identified by its minimum site ID.
    """
    return assign_neighborhoods(
        maps.site_positions(read_table(spark, data_dir, "site_info")), link_km
    )


SITE_NEIGHBORHOODS_SQL = f"""
WITH RECURSIVE sites AS ({SITE_POSITIONS_SQL}), links AS MATERIALIZED (
    SELECT a.site_id AS here, b.site_id AS there
    FROM sites a JOIN sites b ON b.latdd BETWEEN a.latdd - 0.02 AND a.latdd + 0.02
    WHERE {DISTANCE_SQL} <= 2
), reached AS (
    SELECT site_id, site_id AS member FROM sites
    UNION SELECT site_id, there FROM reached JOIN links ON member = here
)
SELECT site_id, min(member) AS neighborhood_id, count(*) AS site_count FROM reached GROUP BY site_id
"""
