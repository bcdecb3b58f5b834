"""Queries that reprocess the raw archive into metric versions, and compare and serve them."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.decoding import decode_records
from tarnflow.operators.metrics import hourly_chemistry, hourly_metrics
from tarnflow.operators.reconciliation import compare_metrics, build_serving_view
from tarnflow.plans.publish import sheet_to_version
from tarnflow.plans.reprocess import STAGES, Reprocessor
from tarnflow.queries.shared_sql import (
    PAYLOAD_RECORDS_SQL,
    FINITE_SAMPLES_SQL,
    TYPED_SHEET_SQL,
    hourly_metrics_sql,
    join_methods_sql,
)
from tarnflow.sources.archive import filter_by_ingestion_time
from tarnflow.sources.scratch import create_scratch_dir, temporary_folder
from tarnflow.sources.storage import store, write_concurrently
from tarnflow.sources.tables import read_table, create_small_df, spread, get_table_path
from tarnflow.sources.versions import VersionStore

TimeRange = tuple[datetime, datetime]

RUN_TIME = datetime(2025, 4, 1)
REPROCESSED_WEEK = (datetime(2025, 3, 8), datetime(2025, 3, 15))


def _create_version_store(spark: SparkSession) -> VersionStore:
    return VersionStore(spark, create_scratch_dir(spark, "metric-versions"))


def _create_reprocessor(spark: SparkSession, data_dir: str) -> Reprocessor:
    methods_df = read_table(spark, data_dir, "lab_methods")
    return Reprocessor(
        get_table_path(data_dir, "raw_samples"),
        _create_version_store(spark),
        methods_df,
    )


def _samples_between_sql(start: str, end: str) -> str:
    return (
        f"{FINITE_SAMPLES_SQL} WHERE ingestion_timestamp BETWEEN '{start}' AND '{end}'"
    )


def reprocess_time_range(
    spark: SparkSession,
    data_dir: str,
    time_range: TimeRange = REPROCESSED_WEEK,
    version_id: str = "v1",
) -> DataFrame:
    """Reprocess an archive time range into a method-weighted version and return the stored metrics.

    Use this to correct hours that the streaming job computed incorrectly. The range is inclusive
    at both ends, and a rerun overwrites only its own version.
    """
    reprocessor = _create_reprocessor(spark, data_dir)
    reprocessor.reprocess(*time_range, version_id)
    return reprocessor.versions.read_all().drop("version_id")


_WEEK_SAMPLES_SQL = _samples_between_sql("2025-03-08", "2025-03-15")
REPROCESS_TIME_RANGE_SQL = hourly_metrics_sql(join_methods_sql(_WEEK_SAMPLES_SQL))


def reprocess_stage_counts(
    spark: SparkSession, data_dir: str, time_range: TimeRange = REPROCESSED_WEEK
) -> DataFrame:
    """Reprocess a time range and return row counts per stage: read, in range, enriched and written.

    Useful for auditing a version's totals: its sample counts sum to the ``enriched`` count.
    """
    report = _create_reprocessor(spark, data_dir).reprocess(*time_range)
    counts = report.stage_counts if report else dict.fromkeys(STAGES, 0)
    return create_small_df(spark, counts.items(), "stage string, row_count bigint")


REPROCESS_STAGE_COUNTS_SQL = f"""
SELECT 'read' AS stage, count(*) AS row_count FROM raw_samples
UNION ALL SELECT 'in_range', count(*) FROM ({_WEEK_SAMPLES_SQL})
UNION ALL SELECT 'enriched', count(*) FROM ({join_methods_sql(_WEEK_SAMPLES_SQL)})
UNION ALL SELECT 'written', count(*) FROM ({REPROCESS_TIME_RANGE_SQL})
"""


def reprocess_daily_version(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reprocess the last 2000 days into a daily version and return the stored metrics.

    Each scheduled run produces a complete set of metrics, including all late records so far.
    """
    reprocessor = _create_reprocessor(spark, data_dir)
    reprocessor.reprocess_daily(run_time)
    return reprocessor.versions.read_all()


_LAST_2000_DAYS_SQL = f"""
{FINITE_SAMPLES_SQL} WHERE ingestion_timestamp
    BETWEEN TIMESTAMP '2025-04-01' - INTERVAL 2000 DAY AND TIMESTAMP '2025-04-01'
"""
REPROCESS_DAILY_VERSION_SQL = f"""
SELECT 'daily_20250401' AS version_id, *
FROM ({hourly_metrics_sql(join_methods_sql(_LAST_2000_DAYS_SQL))})
"""


def sheet_to_versioned_metrics(
    spark: SparkSession, data_dir: str, start: datetime = RUN_TIME
) -> DataFrame:
    """Publish the sample sheet, consume it into an archive and reprocess it into a version.

    Runs all jobs end to end and fails if any row is lost or duplicated.
    """
    versions = _create_version_store(spark)
    sheet_df = read_table(spark, data_dir, "sample_sheet")
    methods_df = read_table(spark, data_dir, "lab_methods")
    with temporary_folder(spark, "sheet-chain") as work_dir:
        sheet_to_version(sheet_df, methods_df, work_dir, versions, start, "sheet")
    return versions.read_all().drop("version_id")


_INGESTED_SHEET_SQL = f"""
SELECT *, TIMESTAMP '2025-04-01'
    + to_seconds((row_number() OVER (ORDER BY row_no) - 1) // 10 * 10) AS ingestion_timestamp
FROM ({TYPED_SHEET_SQL})
"""
SHEET_TO_VERSIONED_METRICS_SQL = hourly_metrics_sql(
    join_methods_sql(_INGESTED_SHEET_SQL)
)


def write_version(
    versions: VersionStore, records: DataFrame, version_id: str, time_range: TimeRange
) -> None:
    """Compute hourly metrics for the records in a time range and write them as a version."""
    versions.write(
        hourly_metrics(filter_by_ingestion_time(records, *time_range)),
        version_id,
        *time_range,
    )


def compare_metric_versions(
    spark: SparkSession,
    data_dir: str,
    old_range: TimeRange = (datetime(2025, 3, 8), datetime(2025, 3, 18)),
    new_range: TimeRange = (datetime(2025, 3, 11), datetime(2025, 3, 22)),
) -> DataFrame:
    """Compare an old metric version with a new one built from deduplicated records.

    Intended for reviewing a version before serving it. Rounding differences are ignored.
    """
    records = read_table(spark, data_dir, "raw_samples")
    versions = _create_version_store(spark)
    write_old = partial(write_version, versions, records, "old", old_range)
    write_new = partial(write_version, versions, records.distinct(), "new", new_range)
    write_concurrently(spark, [write_old, write_new])
    return compare_metrics(versions.read("old"), versions.read("new"))


_DISTINCT_NEW_RANGE_SQL = f"""
WITH raw_samples AS (SELECT DISTINCT * FROM main.raw_samples)
{_samples_between_sql("2025-03-11", "2025-03-22")}
"""
_ANY_METRIC_DIFFERS_SQL = " OR ".join(
    f"abs(o.{name} - n.{name}) > 1e-9 OR (o.{name} IS NULL) <> (n.{name} IS NULL)"
    for name in (
        "sample_count",
        "avg_ph",
        "std_ph",
        "avg_sulfate",
        "avg_calcium",
        "avg_anc",
    )
)
COMPARE_METRIC_VERSIONS_SQL = f"""
SELECT coalesce(o.window_start, n.window_start) AS window_start,
    coalesce(o.waterbody_type, n.waterbody_type) AS waterbody_type,
    CASE WHEN n.window_start IS NULL THEN 'removed' WHEN o.window_start IS NULL THEN 'added'
        WHEN {_ANY_METRIC_DIFFERS_SQL} THEN 'changed' ELSE 'same' END AS status,
    o.sample_count AS old_count, n.sample_count AS new_count,
    o.avg_ph AS old_avg_ph, n.avg_ph AS new_avg_ph
FROM ({hourly_metrics_sql(_samples_between_sql("2025-03-08", "2025-03-18"))}) o
FULL JOIN ({hourly_metrics_sql(_DISTINCT_NEW_RANGE_SQL)}) n
    ON o.window_start = n.window_start AND o.waterbody_type IS NOT DISTINCT FROM n.waterbody_type
"""


def serve_merged_metrics(
    spark: SparkSession,
    data_dir: str,
    older_range: TimeRange = (datetime(2025, 3, 1), datetime(2025, 3, 22)),
    newer_range: TimeRange = (datetime(2025, 3, 15), datetime(2025, 3, 29)),
) -> DataFrame:
    """Merge two overlapping versions and the topic's live metrics into one hourly serving view.

    Each hour comes from exactly one source: the latest version that fully covers it, or the live
    metrics if none does. Consumers therefore don't need to know which ranges were reprocessed.
    """
    records = read_table(spark, data_dir, "raw_samples")
    versions = _create_version_store(spark)

    def write_versions() -> None:
        write_version(versions, records, "v1", older_range)
        write_version(versions, records, "v2", newer_range)

    def write_live_metrics() -> DataFrame:
        decoded_df = decode_records(
            spread(read_table(spark, data_dir, "sample_messages"))
        )
        return store(
            hourly_chemistry(decoded_df), create_scratch_dir(spark, "live-metrics")
        )

    _, live_df = write_concurrently(spark, [write_versions, write_live_metrics])
    return build_serving_view(versions.read_all(), versions.coverage(), live_df)


SERVE_MERGED_METRICS_SQL = f"""
SELECT * EXCLUDE (unique_sites) FROM (
    SELECT CASE WHEN window_start >= '2025-03-15' THEN 'v2' ELSE 'v1' END AS source_name, *
    FROM ({hourly_metrics_sql(FINITE_SAMPLES_SQL)})
    WHERE window_start >= '2025-03-01' AND window_end <= '2025-03-29'
    UNION ALL
    SELECT 'live', * FROM ({hourly_metrics_sql(PAYLOAD_RECORDS_SQL)})
    WHERE window_start < '2025-03-01' OR window_end > '2025-03-29'
)
"""
