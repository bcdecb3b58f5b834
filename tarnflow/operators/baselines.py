"""Compute per-site baselines for each measure, and detect outliers by z-score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import (
    build_measure_structs,
    nullify_non_finite_measures,
)
from tarnflow.functions.moments import varies
from tarnflow.operators.joins import join_lookup
from tarnflow.schemas import MEASURE_COLUMNS


def compute_site_baselines(samples: DataFrame, min_values: int = 10) -> DataFrame:
    """Return ``<measure>_mean`` and ``<measure>_std`` per site.

    The standard deviation is null if a measure is constant or has fewer than ``min_values`` values,
    since new values cannot be scored against such a history.
    """
    aggregates = []
    for measure in MEASURE_COLUMNS:
        has_baseline = (F.count(measure) >= min_values) & varies(measure)
        aggregates += [
            F.avg(measure).alias(f"{measure}_mean"),
            F.when(has_baseline, F.stddev_samp(measure)).alias(f"{measure}_std"),
        ]
    samples_with_site = samples.filter(F.col("site_id").isNotNull())
    return (
        nullify_non_finite_measures(samples_with_site)
        .groupBy("site_id")
        .agg(*aggregates)
    )


def find_baseline_outliers(
    records: DataFrame,
    baselines: DataFrame,
    *passthrough_cols: str,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the values more than ``threshold`` standard deviations from their site's mean.

    ``baselines`` is the output of ``compute_site_baselines``.
    """

    def z_score(measure: str) -> Column:
        return F.try_divide(F.col(measure) - F.col(f"{measure}_mean"), f"{measure}_std")

    scores = build_measure_structs(
        measure_value=F.col, baseline_mean=lambda m: F.col(f"{m}_mean"), z_score=z_score
    )
    measurements = nullify_non_finite_measures(records).select(
        *passthrough_cols, "site_id", *MEASURE_COLUMNS
    )
    return (
        join_lookup(measurements, baselines, "site_id", "inner")
        .select(*passthrough_cols, "site_id", F.inline(scores))
        .filter(F.abs("z_score") > threshold)
    )
