"""Estimate network-wide annual pH, adjusted for changes in which sites were sampled.

The two-way fixed effects model is ``site-year mean pH = year level + site effect``. Spark
eliminates the site effects, for any number of sites. This leaves one equation per calendar year,
with a term for each year that shares a site with it. The system is solved by conjugate gradients.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.site_series import annual_site_means
from tarnflow.sources.scratch import materialize
from tarnflow.sources.tables import create_small_df

_RESULT_SCHEMA = (
    "sample_year int, site_count bigint, plain_ph double, adjusted_ph double"
)

# Convergence tolerance for each year's per-site residual, relative to the magnitude of pH.
_RESIDUAL_TOLERANCE = 1e-14


class _OverlapMatrix(NamedTuple):
    """A sparse matrix, in COO format, of the weighted site overlap between each pair of years."""

    row: np.ndarray
    column: np.ndarray
    share: np.ndarray


def _build_overlap_matrix(sites: DataFrame, years: np.ndarray) -> _OverlapMatrix:
    entries = (
        sites.groupBy(F.sort_array("cells.sample_year").alias("years"))
        .count()
        .withColumn("share", F.col("count") / F.size("years"))
        .withColumn("year", F.explode("years"))
        .select("share", "year", F.explode("years").alias("other"))
        .groupBy("year", "other")
        .sum("share")
        .toArrow()
    )
    year, other_year, share = (column.to_numpy() for column in entries.columns)
    return _OverlapMatrix(
        np.searchsorted(years, year), np.searchsorted(years, other_year), share
    )


def _label_connected_years(overlap: _OverlapMatrix, num_years: int) -> np.ndarray:
    """Label the connected components of years linked by shared sites, using the lowest year index."""
    labels = np.arange(num_years)
    while (labels[overlap.row] != labels[overlap.column]).any():
        np.minimum.at(labels, overlap.row, labels[overlap.column])
    return labels


def _solve_year_levels(
    overlap: _OverlapMatrix,
    counts: np.ndarray,
    raw_means: np.ndarray,
    deviations: np.ndarray,
):
    components = _label_connected_years(overlap, len(counts))

    def component_mean(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(components, counts * values)[components]
            / np.bincount(components, counts)[components]
        )

    def matvec(levels: np.ndarray) -> np.ndarray:
        return counts * levels - np.bincount(
            overlap.row, overlap.share * levels[overlap.column]
        )

    # Every update has zero weighted mean within each component, which preserves the initial means.
    levels = component_mean(raw_means)
    direction = residual = deviations / counts - component_mean(deviations / counts)
    while np.abs(residual).max() > _RESIDUAL_TOLERANCE * max(
        np.abs(raw_means).max(), 1
    ):
        squared_norm = counts @ residual**2
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        levels, residual = levels + step * direction, residual - step * product / counts
        residual -= component_mean(residual)
        direction = residual + counts @ residual**2 / squared_norm * direction
    return levels


def adjusted_annual_ph(samples: DataFrame) -> DataFrame:
    """Return each year's unadjusted mean pH across sites and its least-squares adjusted level.

    Within each connected component of years, the site effects sum to zero over the site-years, so
    the adjusted and unadjusted values have the same weighted mean.
    """
    sites = materialize(
        annual_site_means(samples)
        .filter(F.col("ph_lab").isNotNull())
        .groupBy("site_id")
        .agg(
            F.collect_list(F.struct("sample_year", "ph_lab")).alias("cells"),
            F.avg("ph_lab").alias("site_mean"),
        )
    )
    year_stats = sorted(
        sites.select("site_mean", F.inline("cells"))
        .groupBy("sample_year")
        .agg(F.count("*"), F.avg("ph_lab"), F.sum(F.col("ph_lab") - F.col("site_mean")))
        .collect()
    )
    levels = []
    if year_stats:
        years, *stat_arrays = map(np.array, zip(*year_stats))
        levels = _solve_year_levels(_build_overlap_matrix(sites, years), *stat_arrays)
    rows = [(*row[:3], level) for row, level in zip(year_stats, levels)]
    return create_small_df(samples.sparkSession, rows, _RESULT_SCHEMA)
