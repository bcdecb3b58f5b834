"""Site baselines by iterative sigma clipping, which removes outliers until convergence.

A series is a site's values for one measure. Non-skewed sites are collected into arrays in a single
shuffle and clipped within a task. Skewed sites are first pre-aggregated to distinct value counts,
as instrument precision keeps cardinality low. A series that still has too many distinct values is
never collected: each iteration runs as a distributed aggregation.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import (
    unpivot_measures,
    build_measure_structs,
    nullify_non_finite_measures,
)
from tarnflow.functions.moments import sample_stddev, weighted_squared_deviations
from tarnflow.operators.joins import join_lookup
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.scratch import materialize

SKEW_THRESHOLD_ROWS = 100_000

_SERIES_KEYS = ("site_id", "measure_name")
_RESULT_SCHEMA = "value_count bigint, kept_count bigint, rounds_used int, mean_value double, std_value double"
_CLIP_SIGMA = 3.0
_TOLERANCE = 1e-9


def _split_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys with at most ``max_rows`` rows, and the skewed rows or ``None``."""
    skewed_keys = materialize(
        df.groupBy(*key_cols).count().filter(F.col("count") > max_rows).drop("count")
    )
    if skewed_keys.isEmpty():
        return df, None
    non_skewed = join_lookup(df, skewed_keys, key_cols, "left_anti")
    return non_skewed, join_lookup(df, skewed_keys, key_cols, "left_semi")


def _clip_collected(series: DataFrame, max_iterations: int) -> DataFrame:
    """Sigma-clip arrays of ``values``, weighted by ``copies``, with a vectorized Arrow UDF."""

    @F.arrow_udf(_RESULT_SCHEMA)
    def sigma_clip(value_lists: pa.Array, weight_lists: pa.Array) -> pa.Array:
        series_ids = value_lists.value_parent_indices().to_numpy()
        values, weights = (
            value_lists.flatten().to_numpy(),
            weight_lists.flatten().to_numpy(),
        )
        value_count = np.bincount(series_ids, weights).astype(np.int64)
        iterations_used = np.zeros(len(value_lists), np.int32)
        for iteration in range(1, max_iterations + 2):
            inlier_count = np.bincount(series_ids, weights).astype(np.int64)
            mean = np.bincount(series_ids, weights * values) / inlier_count
            deviations = np.abs(values - mean[series_ids])
            stddev = np.sqrt(
                np.bincount(series_ids, weights * deviations**2)
                / np.maximum(inlier_count - 1, 1)
            )
            is_outlier = deviations > (_CLIP_SIGMA * stddev + _TOLERANCE)[series_ids]
            if iteration > max_iterations or not is_outlier.any():
                break
            iterations_used[series_ids[is_outlier]] = iteration
            series_ids, values, weights = (
                arr[~is_outlier] for arr in (series_ids, values, weights)
            )
        result = {
            "value_count": value_count,
            "kept_count": inlier_count,
            "rounds_used": iterations_used,
            "mean_value": mean,
            "std_value": pa.array(stddev, mask=inlier_count < 2),
        }
        return pa.record_batch(result).to_struct_array()

    clipped = series.select(
        *_SERIES_KEYS, sigma_clip("values", "copies").alias("result")
    )
    return clipped.select(*_SERIES_KEYS, "result.*")


def _is_within_clip_bounds(value_col: str) -> Column:
    max_deviation = _CLIP_SIGMA * F.coalesce("std_value", F.lit(0.0)) + _TOLERANCE
    return F.abs(F.col(value_col) - F.col("mean_value")) <= max_deviation


def _clip_distributed(counts: DataFrame, max_iterations: int) -> DataFrame:
    """Sigma-clip series stored as one row per ``measure_value``, weighted by ``copies``."""
    value = F.col("measure_value")
    weight = F.col("copies")
    stddev = sample_stddev(weighted_squared_deviations(value, weight), F.sum(weight))
    mean = F.when(F.count("*") > 1, F.sum(weight * value) / F.sum(weight)).otherwise(
        F.min(value)
    )
    history = []
    for iteration in range(max_iterations + 1):
        counts = materialize(counts)
        summaries = counts.groupBy(*_SERIES_KEYS).agg(
            F.sum(weight).alias("kept_count"),
            F.lit(iteration).alias("rounds_used"),
            mean.alias("mean_value"),
            stddev.alias("std_value"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        history.append(materialize(summaries))
        unconverged = history[-1].filter(
            ~(_is_within_clip_bounds("least") & _is_within_clip_bounds("greatest"))
        )
        if unconverged.isEmpty():
            break
        with_stats = join_lookup(counts, unconverged, _SERIES_KEYS, "inner")
        counts = with_stats.filter(_is_within_clip_bounds("measure_value")).select(
            counts.columns
        )
    result_cols = ("kept_count", "rounds_used", "mean_value", "std_value")
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.max("kept_count").alias("value_count"),
            *(F.max_by(name, "rounds_used").alias(name) for name in result_cols),
        )
    )


def compute_clipped_baselines(
    samples: DataFrame,
    max_iterations: int = 10,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation per site and measure.

    Each iteration permanently drops values more than three standard deviations from the current
    mean. ``rounds_used`` counts the iterations that dropped a value. ``crowded_rows`` is the skew
    threshold: longer series are never collected into an array. It does not affect the result.
    """
    values = nullify_non_finite_measures(samples.dropna(subset="site_id")).select(
        "site_id", *MEASURE_COLUMNS
    )
    non_skewed, skewed = _split_skewed_keys(values, ["site_id"], crowded_rows)
    series = (
        non_skewed.groupBy("site_id")
        .agg(build_measure_structs(values=F.collect_list).alias("measures"))
        .select("site_id", F.inline("measures"))
        .filter(F.size("values") > 0)
        .withColumn("copies", F.array_repeat(F.lit(1), F.size("values")))
    )
    if skewed is None:
        return _clip_collected(series, max_iterations)

    counts = materialize(
        unpivot_measures(skewed, "site_id")
        .groupBy(*_SERIES_KEYS, "measure_value")
        .agg(F.count("*").alias("copies"))
    )
    low_cardinality, high_cardinality = _split_skewed_keys(
        counts, _SERIES_KEYS, crowded_rows
    )
    weighted_series = (
        low_cardinality.groupBy(*_SERIES_KEYS)
        .agg(F.collect_list(F.struct("measure_value", "copies")).alias("entries"))
        .select(
            *_SERIES_KEYS,
            F.col("entries.measure_value").alias("values"),
            "entries.copies",
        )
    )
    clipped = _clip_collected(series.unionByName(weighted_series), max_iterations)
    if high_cardinality is None:
        return clipped
    return clipped.unionByName(_clip_distributed(high_cardinality, max_iterations))
