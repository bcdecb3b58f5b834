"""Reconciliation of hourly metrics between two versions, or between batch and streaming results."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.times import HOUR_MICROS, to_micros, timestamp_lit, add_micros
from tarnflow.operators.metrics import (
    HOUR_KEY,
    STATISTICS,
    hourly_summaries,
    metric_columns,
)
from tarnflow.sources.scratch import materialize
from tarnflow.sources.versions import Coverage

LIVE = "live"

_TOLERANCE = 1e-9


def _join_metrics(how: str, **metrics_by_alias: DataFrame) -> DataFrame:
    """Join two sets of metrics on hour and type, nesting each in a struct named by its keyword."""
    left_df, right_df = (
        df.select(F.struct(*HOUR_KEY).alias("hour"), F.struct("*").alias(alias))
        for alias, df in metrics_by_alias.items()
    )
    # A struct join key is null-safe, so null waterbody types match.
    return left_df.join(right_df, "hour", how).select("hour.*", *metrics_by_alias)


def _metric_differs(name: str) -> Column:
    old = F.col(f"old.{name}")
    new = F.col(f"new.{name}")
    return F.coalesce(F.abs(old - new) > _TOLERANCE, old.isNull() != new.isNull())


def compare_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions, labeling each hour and type as added, removed, changed or same."""
    has_changed = reduce(
        or_, map(_metric_differs, (*STATISTICS, "sample_count", "unique_sites"))
    )
    status = (
        F.when(F.col("new").isNull(), "removed")
        .when(F.col("old").isNull(), "added")
        .when(has_changed, "changed")
        .otherwise("same")
    )
    return _join_metrics("full", old=old_df, new=new_df).select(
        *HOUR_KEY,
        status.alias("status"),
        F.col("old.sample_count").alias("old_count"),
        F.col("new.sample_count").alias("new_count"),
        F.col("old.avg_ph").alias("old_avg_ph"),
        F.col("new.avg_ph").alias("new_avg_ph"),
    )


def build_serving_view(
    versions_df: DataFrame, coverage: Sequence[Coverage], live_df: DataFrame
) -> DataFrame:
    """Serve each hour from the latest version that fully covers it, falling back to the live view.

    ``versions_df`` holds the rows of all versions with their ``version_id``; ``coverage`` lists the
    versions newest first. An hour is omitted if its selected source has no rows for it. A sparse
    version covers only the hours it has rows for.
    """
    start = F.col("window_start")
    end = F.col("window_end")
    age = F.col("age")
    live_age = F.lit(len(coverage))
    covering_age = F.coalesce(
        *(
            F.when(
                (start >= timestamp_lit(version.start))
                & (end <= timestamp_lit(version.end)),
                index,
            )
            for index, version in enumerate(coverage)
            if not version.sparse
        ),
        live_age,
    )
    version_ids = F.lit([version.version_id for version in coverage]).cast(
        "array<string>"
    )
    version_age = F.array_position(version_ids, F.col("version_id")) - 1
    output_cols = (
        "window_start",
        "window_end",
        "waterbody_type",
        *STATISTICS,
        "sample_count",
    )
    df = versions_df.select("version_id", *output_cols, version_age).toDF(
        "source_name", *output_cols, "age"
    )
    df = df.union(live_df.select(F.lit(LIVE), *output_cols, live_age))

    sparse_ages = [index for index, version in enumerate(coverage) if version.sparse]
    df = df.filter(
        (age == covering_age) | (age.isin(sparse_ages) & (age < covering_age))
    )
    if sparse_ages:
        min_age = F.min(age).over(Window.partitionBy(start))
        df = df.withColumn("is_newest", age == min_age).filter("is_newest")
    return df.select("source_name", *output_cols)


def detect_inconsistent_hours(
    stream_metrics: DataFrame, records: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    """Find closed hourly windows whose streaming counts differ from those in the archive.

    These are the windows for which the stream dropped late records. The record weights and
    ``watermark_delay`` must match those used by the stream.
    """
    max_ingestion_micros = F.max(F.unix_micros("ingestion_timestamp")).alias("latest")
    metrics_df = hourly_summaries(records, max_ingestion_micros).select(
        *HOUR_KEY, *metric_columns(), "latest"
    )
    summaries_df = materialize(
        metrics_df.select(*HOUR_KEY, "sample_count", "avg_ph", "latest")
    )
    global_max_micros = F.lit(summaries_df.agg(F.max("latest")).first()[0]).cast(
        "bigint"
    )
    close_after_micros = HOUR_MICROS + to_micros(watermark_delay)
    closed_df = summaries_df.filter(
        add_micros("window_start", close_after_micros)
        <= F.timestamp_micros(global_max_micros)
    )
    joined_df = _join_metrics("left", batch=closed_df, stream=stream_metrics)
    return joined_df.select(
        *HOUR_KEY,
        F.coalesce("stream.sample_count", F.lit(0)).alias("stream_count"),
        F.col("batch.sample_count").alias("batch_count"),
        F.col("stream.avg_ph").alias("stream_avg_ph"),
        F.col("batch.avg_ph").alias("batch_avg_ph"),
    ).filter(F.col("stream_count") != F.col("batch_count"))
