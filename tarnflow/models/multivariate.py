"""Principal component analysis and multivariate anomaly detection on the four measures."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import all_finite
from tarnflow.models.covariance import Moments, moment_aggregates
from tarnflow.operators.joins import join_lookup
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.scratch import materialize
from tarnflow.sources.tables import create_small_df

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.467

_MIN_ROWS = 30
_MIN_DETERMINANT = 1e-9
_COMPONENT_SCHEMA = (
    "component_no int, measure_name string, loading double, eigenvalue double, "
    "variance_share double, row_count bigint"
)


def principal_components(samples: DataFrame) -> DataFrame:
    """Return the PCA loadings of the correlation matrix, by descending eigenvalue.

    Only samples with all four measures are used. Each component's largest-magnitude loading is
    positive. The result is empty if any measure is constant.
    """
    complete_samples = samples.filter(all_finite())
    moments = Moments.from_row(
        complete_samples.agg(*moment_aggregates(MEASURE_COLUMNS)).first()
    )
    stddevs = np.sqrt(np.diag(moments.covariance))
    rows = []
    if stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.covariance / np.outer(stddevs, stddevs)
        )
        for component_no, (value, vector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            # Treat loadings that differ only by rounding error as tied, and use the first measure.
            sign = np.sign(vector[np.abs(vector).round(12).argmax()])
            rows += [
                (
                    component_no,
                    measure,
                    sign * loading,
                    value,
                    value / len(MEASURE_COLUMNS),
                    moments.count,
                )
                for measure, loading in zip(MEASURE_COLUMNS, vector)
            ]
    return create_small_df(samples.sparkSession, rows, _COMPONENT_SCHEMA)


def _with_cholesky_factors(models: DataFrame) -> DataFrame:
    """Add the Cholesky factor of each row's ``covariance``, as ``factor_<row>_<column>``."""
    for row in range(len(MEASURE_COLUMNS)):
        for column in range(row + 1):
            residual = F.col("covariance")[row][column] - sum(
                F.col(f"factor_{row}_{k}") * F.col(f"factor_{column}_{k}")
                for k in range(column)
            )
            if row == column:
                entry = F.sqrt(F.greatest(residual, F.lit(0.0)))
            else:
                entry = F.try_divide(residual, f"factor_{column}_{column}")
            models = models.withColumn(f"factor_{row}_{column}", entry)
    return models


def _fit_type_models(samples: DataFrame) -> DataFrame:
    """Fit a model per waterbody type, skipping those with too few rows or near-singular covariance."""
    moments = samples.groupBy("waterbody_type").agg(*moment_aggregates(MEASURE_COLUMNS))
    determinant = F.lit(1.0)
    for k in range(len(MEASURE_COLUMNS)):
        determinant *= F.try_divide(
            F.col(f"factor_{k}_{k}") ** 2, F.col("covariance")[k][k]
        )
    models = materialize(
        _with_cholesky_factors(moments.filter(F.col("count") >= _MIN_ROWS))
    )
    # Precompute the terms shared by all samples of a type.
    terms = {"to_sample_covariance": 1 - 1 / F.col("count")}
    for k in range(len(MEASURE_COLUMNS)):
        terms[f"mean_{k}"] = F.col("means")[k]
        terms[f"scale_{k}"] = F.try_divide(F.lit(1.0), f"factor_{k}_{k}")
    valid_models = models.filter(determinant >= _MIN_DETERMINANT)
    return valid_models.withColumns(terms).drop("count", "means", "covariance")


def detect_anomalies(
    samples: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the samples that are multivariate outliers for their waterbody type.

    ``anomaly_score`` is the squared Mahalanobis distance from the type's mean, under its sample
    covariance. The models stay in a DataFrame, so the number of types is not limited.
    """
    output_cols = ("site_id", "date_smp", "waterbody_type", *MEASURE_COLUMNS)
    complete_samples = samples.filter(
        F.col("waterbody_type").isNotNull() & all_finite()
    ).select(*output_cols)
    joined = join_lookup(
        complete_samples, _fit_type_models(complete_samples), "waterbody_type", "inner"
    )
    whitened = []
    for row, measure in enumerate(MEASURE_COLUMNS):
        explained = sum(
            F.col(f"factor_{row}_{k}") * component
            for k, component in enumerate(whitened)
        )
        residual = F.col(measure) - F.col(f"mean_{row}") - explained
        whitened.append(residual * F.col(f"scale_{row}"))
    score = sum(component**2 for component in whitened) * F.col("to_sample_covariance")
    return joined.select(*output_cols, score.alias("anomaly_score")).filter(
        F.col("anomaly_score") > threshold
    )
