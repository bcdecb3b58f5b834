"""Daily, weekly and all-time rollups computed solely from stored hourly summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tarnflow.functions.times import day_start, week_start
from tarnflow.operators.metrics import (
    HOUR_KEY,
    hourly_summaries,
    merge_aggregates,
    metric_columns,
)

PERIOD_KEY = ("grain", "period_start", "waterbody_type")

_PERIOD_STARTS = {
    "day": day_start,
    "week": week_start,
    "all": lambda _: F.lit(None).cast("timestamp"),
}

# A sketch retains the 2^12 smallest site hashes: exact up to that count, about 1.6% error above it.
_SKETCH_LG_NOM_ENTRIES = 12


def _group_by_period(hourly_df: DataFrame, grains: Sequence[str]) -> GroupedData:
    period_starts = F.array(
        *(_PERIOD_STARTS[grain]("window_start") for grain in grains)
    )
    periods = F.explode(F.map_from_arrays(F.lit(list(grains)), period_starts))
    return hourly_df.select("*", periods.alias("grain", "period_start")).groupBy(
        *PERIOD_KEY
    )


def roll_up_metrics(
    hourly_df: DataFrame, grains: Sequence[str] = ("day", "week")
) -> DataFrame:
    """Roll up ``hourly_summaries`` into period metrics equivalent to aggregating raw records."""
    merged_df = _group_by_period(hourly_df, grains).agg(
        *merge_aggregates(), F.count("*").alias("active_hours")
    )
    return merged_df.select(*PERIOD_KEY, *metric_columns(), "active_hours")


def hourly_site_sketches(records_df: DataFrame) -> DataFrame:
    """Build a size-bounded sketch of the distinct sites per ingestion hour and waterbody type.

    Unlike HyperLogLog, a theta sketch gives an estimate that depends only on the set of sites,
    not on row order. IDs are hashed first because the sketch ignores empty strings.
    """
    site_hash = F.when(F.col("site_id").isNotNull(), F.xxhash64("site_id"))
    sketch = F.theta_sketch_agg(site_hash, _SKETCH_LG_NOM_ENTRIES).alias("site_sketch")
    return hourly_summaries(records_df, sketch).select(
        *HOUR_KEY, "sample_count", "site_sketch"
    )


def roll_up_sites(
    sketches_df: DataFrame, grains: Sequence[str] = ("day", "week", "all")
) -> DataFrame:
    """Estimate the distinct site count per period from ``hourly_site_sketches``."""
    site_count = F.theta_sketch_estimate(
        F.theta_union_agg("site_sketch", _SKETCH_LG_NOM_ENTRIES)
    )
    return _group_by_period(sketches_df, grains).agg(
        F.sum("sample_count").alias("sample_count"),
        site_count.alias("approx_unique_sites"),
    )
