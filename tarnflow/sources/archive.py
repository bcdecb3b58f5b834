"""Read and write the raw archive, which stores every record as received in Parquet.

The archive is either unpartitioned (sheet conversion output) or partitioned by ingestion day
(streaming output). The partitioned layout allows partition pruning on time range reads.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched, chain, pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tarnflow.functions.times import (
    HOUR_MICROS,
    as_utc,
    hour_start,
    timestamp_lit,
    utc_date,
)
from tarnflow.operators.joins import join_lookup
from tarnflow.schemas import RECORD_SCHEMA
from tarnflow.sources.scratch import materialize
from tarnflow.sources.storage import exists, create_file_stream_reader, write_by_period
from tarnflow.sources.tables import create_small_df

PARTITION_COLUMN = "ingestion_day"

_RANGE_PREDICATE = (
    "ingestion_timestamp BETWEEN timestamp_micros({:d}) AND timestamp_micros({:d})"
)

# Push down at most this many gaps between requested hours, widest first, to skip row groups.
_MAX_PUSHDOWN_GAPS = 15


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(RECORD_SCHEMA)
        .option("ignoreCorruptFiles", "false")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all records using ``RECORD_SCHEMA``, regardless of which writer produced the files.

    Columns are matched by name, ignoring case. Extra columns are dropped and missing ones are null.
    """
    return _scan(spark, path).select(RECORD_SCHEMA.names)


def filter_by_ingestion_time(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the records ingested between ``start`` and ``end``, inclusive."""
    return records.filter(
        F.col("ingestion_timestamp").between(timestamp_lit(start), timestamp_lit(end))
    )


def read_range(
    spark: SparkSession, path: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the records ingested between ``start`` and ``end``, pruning other day partitions."""
    records = _scan(spark, path)
    if PARTITION_COLUMN in records.columns:
        records = records.filter(
            F.col(PARTITION_COLUMN).between(as_utc(start).date(), as_utc(end).date())
        )
    return filter_by_ingestion_time(records, start, end).select(RECORD_SCHEMA.names)


def with_ingestion_day(records: DataFrame) -> DataFrame:
    """Add the ``ingestion_day`` partition column."""
    return records.withColumn(PARTITION_COLUMN, utc_date("ingestion_timestamp"))


@dataclass(frozen=True)
class IngestionWindows:
    """A set of hourly ingestion windows.

    ``hours`` holds each ``window_start``. ``days`` maps each day to the inclusive bounds of its
    windows in epoch microseconds. A null hour and a None day represent records with no timestamp.
    """

    hours: DataFrame
    days: Mapping[date | None, tuple[int, int]]

    def time_filter(self) -> str:
        """Build a SQL pushdown predicate that covers all windows with a few time ranges."""
        ranges = sorted(bounds for day, bounds in self.days.items() if day is not None)
        gaps = [
            (prev_range[1], next_range[0])
            for prev_range, next_range in pairwise(ranges)
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_PUSHDOWN_GAPS]
        )
        endpoints = (
            [ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]]
            if ranges
            else []
        )
        null_predicate = "ingestion_timestamp IS NULL" if None in self.days else "false"
        return " OR ".join(
            [
                *(_RANGE_PREDICATE.format(*bounds) for bounds in batched(endpoints, 2)),
                null_predicate,
            ]
        )


def get_affected_windows(records: DataFrame) -> IngestionWindows:
    """Return the hourly ingestion windows that contain the given records."""
    window_start = hour_start("ingestion_timestamp").alias("window_start")
    hours_df = materialize(records.select(window_start).distinct())
    start_micros = F.unix_micros("window_start")
    end_micros = F.max(start_micros) + HOUR_MICROS - 1
    day_bounds_df = hours_df.groupBy(utc_date("window_start")).agg(
        F.min(start_micros), end_micros
    )
    return IngestionWindows(
        hours_df, {day: (start, end) for day, start, end in day_bounds_df.collect()}
    )


def filter_by_windows(records: DataFrame, windows: IngestionWindows) -> DataFrame:
    """Return only the records in ``windows``, using Parquet statistics to skip most other rows."""
    # Wrap the join key in a struct to make the join null-safe.
    hour_key = F.struct(hour_start("ingestion_timestamp").alias("window_start"))
    candidates_df = records.filter(windows.time_filter()).withColumn("hour", hour_key)
    window_keys_df = windows.hours.select(F.struct("window_start").alias("hour"))
    return join_lookup(candidates_df, window_keys_df, "hour", "left_semi").select(
        records.columns
    )


def read_spans(spark: SparkSession, path: str, windows: IngestionWindows) -> DataFrame:
    """Read the records in ``windows`` (see ``get_affected_windows``) with partition pruning."""
    records = _scan(spark, path)
    if PARTITION_COLUMN in records.columns:
        day_filter = F.col(PARTITION_COLUMN).isin(
            [day for day in windows.days if day is not None]
        )
        records = records.filter(
            day_filter | (F.col(PARTITION_COLUMN).isNull() & (None in windows.days))
        )
    return filter_by_windows(records.select(RECORD_SCHEMA.names), windows)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records partitioned by ingestion day, overwriting existing data."""
    write_by_period(with_ingestion_day(records), path, PARTITION_COLUMN)


def append_to_archive(records: DataFrame, path: str) -> None:
    """Append records to their ingestion day partitions."""
    write_by_period(with_ingestion_day(records), path, PARTITION_COLUMN, "append")


def stream_archive(
    spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Stream committed records from an archive that a streaming query is writing."""
    partitioned_schema = StructType(
        [*schema, StructField(PARTITION_COLUMN, DateType())]
    )
    return (
        create_file_stream_reader(spark, partitioned_schema)
        .parquet(path)
        .select(schema.names)
    )


@dataclass(frozen=True)
class ArchiveStatus:
    """The state of an archive: ``missing``, ``failed``, ``empty`` or ``ready``."""

    status: str
    row_count: int = 0
    error: Exception | None = None

    @property
    def has_data(self) -> bool:
        return self.status == "ready"


def probe_archive(spark: SparkSession, path: str) -> ArchiveStatus:
    """Check whether an archive is usable. Read errors are reported as ``failed``, never ``empty``.

    Counting rows reads every file's footer without scanning the data, so it also detects a single
    corrupt file among many valid ones.
    """
    try:
        if not exists(spark, path):
            return ArchiveStatus("missing")
        row_count = read_archive(spark, path).count()
    except (PySparkException, Py4JJavaError) as error:
        return ArchiveStatus("failed", error=error)
    return ArchiveStatus("ready" if row_count else "empty", row_count)


def probe_locations(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Probe the named archive locations and return one status row for each."""
    results = {name: probe_archive(spark, path) for name, path in paths.items()}
    rows = [(name, result.status, result.has_data) for name, result in results.items()]
    return create_small_df(
        spark, rows, "location_name string, status string, has_data boolean"
    )
