"""Model queries over the archive: regression, classification, clustering, PCA and forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tarnflow.models import (
    multivariate,
    ph_regression,
    site_clusters,
    sulfate_forecast,
    waterbody_classifier,
    year_levels,
)
from tarnflow.sources.tables import read_table

TRAIN_BEFORE = datetime(2018, 1, 1)


def predict_ph(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict pH from the other three measures for samples after the training period.

    A large residual flags a suspect sample, and the prediction can be used to impute a missing
    pH value.
    """
    return ph_regression.predict_ph(
        read_table(spark, data_dir, "raw_samples"), train_before
    )


def classify_waterbody(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the waterbody type of unlabeled samples and samples after the training period.

    The prediction is based on chemistry and can impute a missing type or flag a suspect label.
    """
    samples = read_table(spark, data_dir, "raw_samples")
    return waterbody_classifier.classify_waterbody(samples, train_before)


def cluster_sites_by_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into five clusters by their mean chemistry.

    Sites in a cluster can be reported together regardless of location. Sites are weighted equally.
    """
    return site_clusters.cluster_sites(read_table(spark, data_dir, "raw_samples"))


def chemistry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the four measures.

    Shows how many independent factors underlie the measures, and which measures are correlated.
    """
    return multivariate.principal_components(read_table(spark, data_dir, "raw_samples"))


def chemistry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that are multivariate outliers for their waterbody type.

    Catches anomalies that univariate checks miss, such as a neutral pH with a negative ANC.
    """
    return multivariate.detect_anomalies(read_table(spark, data_dir, "raw_samples"))


def site_adjusted_annual_ph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's annual pH, adjusted for which sites were sampled in each year.

    Adding acidic sites to the network lowers the unadjusted mean even if no site's pH has changed.
    """
    return year_levels.adjusted_annual_ph(read_table(spark, data_dir, "raw_samples"))


def forecast_site_sulfate(
    spark: SparkSession, data_dir: str, first_year: int = 2020
) -> DataFrame:
    """Return a five-year forecast of each site's annual sulfate alongside the observed values.

    Training uses only the years before ``first_year``, so later observations are a holdout set.
    """
    return sulfate_forecast.forecast_sulfate(
        read_table(spark, data_dir, "raw_samples"), first_year
    )
