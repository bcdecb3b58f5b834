"""Sample distributions by site elevation. Samples are counted once per matching catalog row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import is_finite
from tarnflow.operators.histograms import BIN_COUNT, compute_histograms
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.sampling import sample_per_group
from tarnflow.sources.scratch import materialize


def _count_site_elevations(sites: DataFrame) -> DataFrame:
    valid_sites = sites.filter(is_finite("site_elev"))
    return valid_sites.groupBy("site_id", "site_elev").agg(
        F.count("*").alias("listings")
    )


def _count_elevation_ph_points(
    samples: DataFrame, sites: DataFrame, *group_cols: str
) -> DataFrame:
    ph_samples = samples.filter(is_finite("ph_lab")).select(
        sorted({"site_id", "ph_lab", *group_cols})
    )
    return (
        join_lookup(ph_samples, _count_site_elevations(sites), "site_id", "inner")
        .groupBy(*group_cols, "site_elev", "ph_lab")
        .agg(F.sum("listings").alias("point_count"))
    )


def elevation_histogram(
    samples: DataFrame, sites: DataFrame, bins: int = BIN_COUNT
) -> DataFrame:
    """Count the samples per site elevation bin."""
    site_counts = (
        samples.groupBy("site_id")
        .count()
        .join(_count_site_elevations(sites), "site_id")
    )
    weight = (F.col("count") * F.col("listings")).alias("weight")
    weighted_elevations = materialize(site_counts.select("site_elev", weight))
    histogram = compute_histograms(weighted_elevations, ["site_elev"], bins, "weight")
    return histogram.drop("series").withColumnRenamed("total", "sample_count")


def elevation_ph_points(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each distinct (elevation, pH) point with its sample count."""
    return _count_elevation_ph_points(samples, sites)


def sample_elevation_ph_points(
    samples: DataFrame, sites: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` (elevation, pH) points per waterbody type, for a scatter plot."""
    points = _count_elevation_ph_points(samples, sites, "waterbody_type", "site_id")
    return sample_per_group(points, "waterbody_type", "point_count", size, seed)
