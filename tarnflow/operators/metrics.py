"""Chemistry and volume metrics per waterbody type, shared by the batch and streaming jobs.

Records are first aggregated into summaries of counts, sums and squared deviations. Summaries merge
losslessly, so longer periods roll up from stored hourly summaries without rescanning the records.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.functions.moments import (
    pooled_squared_deviations,
    sample_stddev,
    squared_deviations,
    weighted_squared_deviations,
)
from tarnflow.functions.times import (
    HOUR_MICROS,
    hour_start,
    to_micros,
    format_interval,
    add_micros,
)
from tarnflow.operators.enrichment import WEIGHT
from tarnflow.schemas import AVG_COLUMN_NAMES, MEASURE_COLUMNS

HOUR_KEY = ("window_start", "waterbody_type")
STATISTICS = ("avg_ph", "std_ph", "avg_sulfate", "avg_calcium", "avg_anc")

# The additive columns of a summary.
TOTALS = (
    "sample_count",
    *(f"{m}_{part}" for m in MEASURE_COLUMNS for part in ("count", "sum")),
)

# Relative standard deviation of the streaming site count: a 20% error is about six sigma.
_SITE_COUNT_RSD = 0.035

# A new stream's watermark starts at the Unix epoch, so pre-1970 timestamps would always be late.
# Event time is therefore offset by exactly 2000 years, and progress reports show 4025 for 2025.
_EVENT_TIME_OFFSET_MICROS = to_micros(date(4000, 1, 1) - date(2000, 1, 1))


def total_aggregates(weight: Column | None = None) -> list[Column]:
    """Return the aggregate expressions for ``TOTALS``, ignoring non-finite values."""
    weight = F.lit(1) if weight is None else weight
    aggregates = [F.sum(weight).alias("sample_count")]
    for measure in MEASURE_COLUMNS:
        value = finite(measure)
        aggregates += [
            F.sum(F.when(value.isNotNull(), weight).otherwise(0)).alias(
                f"{measure}_count"
            ),
            F.sum(weight * value).alias(f"{measure}_sum"),
        ]
    return aggregates


def summary_aggregates(records: DataFrame) -> list[Column]:
    """Return the aggregate expressions for a summary, weighted by ``weight`` if present."""
    ph = finite("ph_lab")
    if WEIGHT not in records.columns:
        return [*total_aggregates(), squared_deviations(ph).alias("ph_deviations")]
    deviations = weighted_squared_deviations(ph, F.col(WEIGHT))
    return [*total_aggregates(F.col(WEIGHT)), deviations.alias("ph_deviations")]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge summaries into one."""
    deviations = pooled_squared_deviations(
        "ph_lab_count", "ph_lab_sum", "ph_deviations"
    )
    return [
        *(F.sum(name).alias(name) for name in TOTALS),
        deviations.alias("ph_deviations"),
    ]


def mean_columns() -> list[Column]:
    """Return the four means, computed from ``TOTALS``."""
    return [
        F.try_divide(f"{measure}_sum", f"{measure}_count").alias(name)
        for measure, name in AVG_COLUMN_NAMES.items()
    ]


def metric_columns() -> list[Column]:
    """Return ``STATISTICS`` and ``sample_count``, computed from a summary."""
    avg_ph, *other_means = mean_columns()
    std_ph = sample_stddev(F.col("ph_deviations"), F.col("ph_lab_count")).alias(
        "std_ph"
    )
    return [avg_ph, std_ph, *other_means, F.col("sample_count")]


def _window_columns(hours: int = 1) -> list[Column]:
    window_end = add_micros("window_start", hours * HOUR_MICROS).alias("window_end")
    return [F.col("window_start"), window_end, F.col("waterbody_type")]


def _group_by_hour(records: DataFrame) -> GroupedData:
    hour = hour_start("ingestion_timestamp").alias("window_start")
    return records.dropna(subset="ingestion_timestamp").groupBy(hour, "waterbody_type")


def _with_unique_sites(metrics: DataFrame, grouped: GroupedData) -> DataFrame:
    """Add each group's exact distinct site count, computed in a separate aggregation.

    In a single aggregation, Spark would shuffle a whole summary for every site of every group.
    """
    site_counts = grouped.agg(F.count_distinct("site_id").alias("unique_sites"))
    keys = site_counts.columns[:-1]
    combined = metrics.unionByName(site_counts, allowMissingColumns=True)
    return combined.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in combined.columns[len(keys) :])
    )


def hourly_summaries(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize records per UTC ingestion hour and waterbody type, dropping null timestamps."""
    return _group_by_hour(records).agg(*summary_aggregates(records), *extra_aggs)


def hourly_chemistry(records: DataFrame) -> DataFrame:
    """Return the hourly metrics without the site count, scanning the records only once."""
    return hourly_summaries(records).select(*_window_columns(), *metric_columns())


def hourly_metrics(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the metrics per ingestion hour and waterbody type, and any extra aggregates."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    grouped = _group_by_hour(records)
    summaries = grouped.agg(*summary_aggregates(records), *aliased_aggs)
    metrics = _with_unique_sites(
        summaries.select(*HOUR_KEY, *metric_columns(), *extra_aggs), grouped
    )
    return metrics.select(
        *_window_columns(), *STATISTICS, "sample_count", "unique_sites", *extra_aggs
    )


def streaming_hourly_metrics(
    records: DataFrame, watermark_delay: timedelta | None = None
) -> DataFrame:
    """Return the hourly metrics as a streaming aggregation.

    The site count is approximate, so each window's state has a fixed size. With ``watermark_delay``,
    a window closes once an event timestamp that far past its end has been seen.
    """
    events = records.withColumn(
        "event_time", add_micros("ingestion_timestamp", _EVENT_TIME_OFFSET_MICROS)
    )
    if watermark_delay is not None:
        events = events.withWatermark("event_time", format_interval(watermark_delay))
    site_count = F.approx_count_distinct("site_id", _SITE_COUNT_RSD).alias(
        "approx_unique_sites"
    )
    return (
        events.groupBy(F.window("event_time", "1 hour"), "waterbody_type")
        .agg(*summary_aggregates(records), site_count)
        .withColumn(
            "window_start", add_micros("window.start", -_EVENT_TIME_OFFSET_MICROS)
        )
        .select(*_window_columns(), *metric_columns(), "approx_unique_sites")
    )


def waterbody_metrics(records: DataFrame) -> DataFrame:
    """Return the metrics per waterbody type over all records, including those with no timestamp."""
    grouped = records.groupBy("waterbody_type")
    summaries = grouped.agg(*summary_aggregates(records))
    return _with_unique_sites(
        summaries.select("waterbody_type", *metric_columns()), grouped
    )


def sliding_metrics(summaries: DataFrame, hours: int) -> DataFrame:
    """Roll up hourly summaries into sliding windows of length ``hours`` with a one-hour slide."""
    hours_back = F.explode(F.sequence(F.lit(0), F.lit(hours - 1)))
    return (
        summaries.withColumn("hours_back", hours_back)
        .withColumn(
            "window_start",
            add_micros("window_start", -F.col("hours_back") * HOUR_MICROS),
        )
        .groupBy(*HOUR_KEY)
        .agg(*merge_aggregates())
        .select(*_window_columns(hours), *metric_columns())
    )
