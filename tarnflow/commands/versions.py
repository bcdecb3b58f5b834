"""Commands that recompute hourly metrics from the archive and work with the stored versions."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from tarnflow.commands.declaring import (
    ARCHIVE_ARG,
    LATENESS_ARG,
    OUTPUT_ARG,
    RUN_TIME_ARG,
    SHOW_ROWS_ARG,
    define_argument,
    command,
    timestamp_argument,
)
from tarnflow.commands.reports import write_or_show
from tarnflow.functions.times import utc_now
from tarnflow.operators.metrics import HOUR_KEY
from tarnflow.operators.reconciliation import compare_metrics, build_serving_view
from tarnflow.plans.refresh import IncrementalMetrics, WorkingArchive
from tarnflow.plans.reprocess import Reprocessor
from tarnflow.plans.withdrawal import CorrectableArchive
from tarnflow.sources.archive import read_archive
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import validate_disjoint_paths
from tarnflow.sources.tables import read_static
from tarnflow.sources.versions import VersionStore

_METRICS_ROOT_ARG = define_argument(
    "metrics_root", "the folder that holds the versions"
)
_CLOSED_HOURS_ARG = define_argument(
    "closed_hours", "the folder of the consumer's closed hours"
)
_VERSION_ID_ARG = define_argument(
    "--version-id", "the version to write, by default named after the run time"
)
_WEIGHT_ARGS = (
    define_argument(
        "--methods", "count a record once per row of its program in this method history"
    ),
    define_argument(
        "--sites", "count a record once per listing of its site in this catalog"
    ),
)


def _build_reprocessor(spark: SparkSession, args: Namespace) -> Reprocessor:
    weight_tables = (
        read_static(spark, path) if path else None
        for path in (args.methods, args.sites)
    )
    return Reprocessor(
        args.archive, VersionStore(spark, args.metrics_root), *weight_tables
    )


@command(
    ARCHIVE_ARG,
    _METRICS_ROOT_ARG,
    timestamp_argument("--start", "the first ingestion time", required=True),
    timestamp_argument("--end", "the last ingestion time", required=True),
    _VERSION_ID_ARG,
    *_WEIGHT_ARGS,
)
def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Recompute hourly metrics for a time range and write them as a version."""
    _build_reprocessor(spark, args).reprocess(args.start, args.end, args.version_id)


@command(ARCHIVE_ARG, _METRICS_ROOT_ARG, RUN_TIME_ARG, *_WEIGHT_ARGS)
def reprocess_daily(spark: SparkSession, args: Namespace) -> None:
    """Recompute metrics for the last 2000 days and write them as the daily version."""
    _build_reprocessor(spark, args).reprocess_daily(args.run_time or utc_now())


@command(
    ARCHIVE_ARG,
    _CLOSED_HOURS_ARG,
    _METRICS_ROOT_ARG,
    timestamp_argument("--since", "the first hour to check, by default all"),
    LATENESS_ARG,
    _VERSION_ID_ARG,
    *_WEIGHT_ARGS,
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute hourly windows that missed late data. Pass the same weights as the consumer."""
    stream_metrics = spark.read.parquet(args.closed_hours)
    lateness = timedelta(minutes=args.lateness_minutes)
    _build_reprocessor(spark, args).repair(
        stream_metrics, lateness, args.version_id, args.since
    )


@command(
    ARCHIVE_ARG,
    define_argument(
        "additions", "the folder that keeps the loads; the archive itself is only read"
    ),
    define_argument(
        "table", "the folder of the hourly metrics, computed in full the first time"
    ),
    define_argument("records", "Parquet files with the new records"),
    define_argument("load_id", "a name for this load, under which it can be repeated"),
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Load new records and overwrite the affected hours in the hourly metrics table."""
    archive = WorkingArchive(spark, args.archive, args.additions)
    metrics = IncrementalMetrics(archive, SnapshotTable(spark, args.table))
    if not metrics.table.exists():
        metrics.initialize()
    metrics.add(read_archive(spark, args.records), args.load_id)


@command(
    ARCHIVE_ARG,
    define_argument(
        "root",
        "the folder for a working copy, made the first time, and for its metrics",
    ),
    define_argument(
        "batches", "Parquet files with the batch_id of each batch to withdraw"
    ),
)
def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Delete batches from a working copy of an archive and correct the affected hourly metrics."""
    validate_disjoint_paths(spark, args.archive, args.root)
    working_copy = CorrectableArchive(spark, args.root)
    working_copy.initialize(read_archive(spark, args.archive))
    working_copy.withdraw(read_static(spark, args.batches))


@command(_METRICS_ROOT_ARG, OUTPUT_ARG, SHOW_ROWS_ARG)
def versions(spark: SparkSession, args: Namespace) -> None:
    """List the stored metric versions."""
    write_or_show(
        VersionStore(spark, args.metrics_root).inventory().orderBy("version_name"), args
    )


@command(
    _METRICS_ROOT_ARG,
    define_argument("old", "a version id"),
    define_argument("new", "another"),
    OUTPUT_ARG,
    SHOW_ROWS_ARG,
)
def compare_versions(spark: SparkSession, args: Namespace) -> None:
    """Diff two metric versions, marking each hour as added, removed, changed or unchanged."""
    store = VersionStore(spark, args.metrics_root)
    write_or_show(
        compare_metrics(store.read(args.old), store.read(args.new)).orderBy(*HOUR_KEY),
        args,
    )


@command(_CLOSED_HOURS_ARG, _METRICS_ROOT_ARG, OUTPUT_ARG, SHOW_ROWS_ARG)
def merged_metrics(spark: SparkSession, args: Namespace) -> None:
    """Serve each hour from the latest version covering it, falling back to streaming metrics."""
    store = VersionStore(spark, args.metrics_root)
    stream_metrics = spark.read.parquet(args.closed_hours)
    write_or_show(
        build_serving_view(store.read_all(), store.coverage(), stream_metrics).orderBy(
            *HOUR_KEY
        ),
        args,
    )
