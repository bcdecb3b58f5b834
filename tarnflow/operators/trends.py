"""Long-term trends for each measure, computed from annual site means.

Each site's series has one entry per calendar year, so it stays small regardless of row count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import build_measure_structs
from tarnflow.operators.comparisons import get_site_ecoregions
from tarnflow.operators.ordering import exact_quantiles
from tarnflow.operators.site_series import annual_site_means
from tarnflow.sources.scratch import materialize

# Annual means within this tolerance are ties, since summation order can cause rounding differences.
_TIE_TOLERANCE = 1e-9

# Critical z-score for a two-sided test at the 5% significance level.
_CRITICAL_Z_SCORE = 1.96

_MAX_SLOPES_PER_BATCH = 1_000_000


def _theil_sen(years_col: str, means_col: str) -> Column:
    """Estimate trends from arrays of ascending years and their means, batched by series length."""

    @F.arrow_udf("slope_per_year double, kendall_s bigint")
    def estimate(year_lists: pa.Array, mean_lists: pa.Array) -> pa.Array:
        x = year_lists.flatten().to_numpy()
        y = mean_lists.flatten().to_numpy()
        lengths = year_lists.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        slopes = np.zeros(len(lengths))
        kendall_s = np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            pairs = np.triu_indices(length, 1)
            series_idx = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                series_idx, len(series_idx) * len(pairs[0]) // _MAX_SLOPES_PER_BATCH + 1
            ):
                earlier_idx, later_idx = (
                    offsets[batch, None] + positions for positions in pairs
                )
                deltas = y[later_idx] - y[earlier_idx]
                deltas[np.abs(deltas) <= _TIE_TOLERANCE] = 0.0
                slopes[batch] = np.median(
                    deltas / (x[later_idx] - x[earlier_idx]), axis=1
                )
                kendall_s[batch] = np.sign(deltas).sum(axis=1)
        return pa.record_batch(
            {"slope_per_year": slopes, "kendall_s": kendall_s}
        ).to_struct_array()

    return estimate(years_col, means_col)


def site_trends(samples: DataFrame, min_years: int = 5) -> DataFrame:
    """Estimate the trend for each site and measure with at least ``min_years`` years of data.

    ``slope_per_year`` is the Theil-Sen estimate (the median pairwise slope), which is robust to
    outlier years. ``kendall_s`` is the number of positive slopes minus the number of negative ones.
    """
    if min_years < 2:
        raise ValueError(f"a trend needs at least two years, not {min_years}")

    def collect_sorted_points(measure: str) -> Column:
        point = F.struct(
            F.col("sample_year").alias("year"), F.col(measure).alias("mean")
        )
        return F.sort_array(F.collect_list(F.when(F.isnotnull(measure), point)))

    return (
        annual_site_means(samples)
        .groupBy("site_id")
        .agg(build_measure_structs(points=collect_sorted_points).alias("measures"))
        .select("site_id", F.inline("measures"))
        .filter(F.size("points") >= min_years)
        .withColumn("trend", _theil_sen("points.year", "points.mean"))
        .select(
            "site_id",
            "measure_name",
            F.size("points").cast("bigint").alias("year_count"),
            F.array_min("points.year").alias("first_year"),
            F.array_max("points.year").alias("last_year"),
            "trend.*",
        )
    )


def regional_trends(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate ``site_trends`` by ecoregion and measure, excluding sites without an ecoregion.

    Returns the median slope and the counts of sites with significant decreasing and increasing
    trends (Mann-Kendall test). The variance is not corrected for ties, so the test is conservative.
    """
    group_keys = ["ecoregion_iii", "measure_name"]
    n_years = F.col("year_count")
    kendall_s = F.col("kendall_s")
    critical_s = 1 + _CRITICAL_Z_SCORE * F.sqrt(
        n_years * (n_years - 1) * (2 * n_years + 5) / 18
    )
    slope_counts = materialize(
        site_trends(samples)
        .join(get_site_ecoregions(sites), "site_id")
        .groupBy(*group_keys, "slope_per_year")
        .agg(
            F.count("*").alias("sites"),
            F.count_if(kendall_s < -critical_s).alias("falling"),
            F.count_if(kendall_s > critical_s).alias("rising"),
        )
    )
    medians = exact_quantiles(
        slope_counts, group_keys, "slope_per_year", "sites", {"median_slope": 0.5}
    )
    significant_counts = slope_counts.groupBy(group_keys).agg(
        F.sum("falling").alias("falling_sites"), F.sum("rising").alias("rising_sites")
    )
    return medians.withColumnRenamed("value_count", "site_count").join(
        significant_counts, group_keys
    )
