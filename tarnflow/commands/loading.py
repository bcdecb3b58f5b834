"""Commands for ingesting workbooks and curating the archive."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnflow.commands.declaring import (
    ARCHIVE_ARG,
    HISTORY_ARG,
    RUN_TIME_ARG,
    SHEET_ARG,
    SHEET_FORMAT_ARG,
    SITES_ARG,
    TARGET_ARG,
    TOPIC_ARG,
    define_argument,
    command,
    timestamp_argument,
)
from tarnflow.functions.times import utc_now
from tarnflow.operators.decoding import decode_records
from tarnflow.operators.encoding import BATCH_INTERVAL, BATCH_SIZE
from tarnflow.plans import curation, ingest
from tarnflow.plans import publish as publishing
from tarnflow.plans.release import release_dataset
from tarnflow.schemas import MESSAGE_SCHEMA
from tarnflow.sources.archive import read_archive
from tarnflow.sources.scratch import materialize
from tarnflow.sources.sheets import read_sample_sheet
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import validate_disjoint_paths
from tarnflow.sources.tables import read_static
from tarnflow.sources.topics import open_topic

_BATCH_SIZE_ARG = define_argument(
    "--batch-size", "records per message", type=int, default=BATCH_SIZE
)
_SAMPLE_TABLE_ARG = define_argument(
    "table", "the folder of the table of current samples"
)
_QUARANTINE_ARG = define_argument(
    "set_aside", "the folder for rows without a site or a date"
)


@command(SHEET_ARG, TARGET_ARG, RUN_TIME_ARG, SHEET_FORMAT_ARG)
def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert the sample sheet into a typed, timestamped raw archive."""
    run_time = args.run_time or utc_now()
    ingest.convert_sample_sheet(spark, args.sheet, args.target, run_time, args.format)


@command(
    define_argument("site_sheet", "the exported site sheet"),
    define_argument("site_target", "the folder for the site catalog"),
    define_argument("method_sheet", "the exported method sheet"),
    define_argument("method_target", "the folder for the method history"),
    define_argument(
        "--text-columns",
        "columns that stay text even if they look like numbers",
        nargs="*",
        default=["site_id", "program_id"],
    ),
    SHEET_FORMAT_ARG,
)
def load_static(spark: SparkSession, args: Namespace) -> None:
    """Load the site and method sheets into typed tables."""
    validate_disjoint_paths(
        spark, args.site_sheet, args.site_target, args.method_sheet, args.method_target
    )
    targets = {args.site_sheet: args.site_target, args.method_sheet: args.method_target}
    ingest.load_static_tables(spark, targets, args.format, args.text_columns)


def _read_sheet_for_publishing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the sample sheet, materializing text formats since batching scans it multiple times."""
    sheet_df = read_sample_sheet(spark, args.sheet, args.format)
    return sheet_df if args.format == "parquet" else materialize(sheet_df)


@command(
    SHEET_ARG,
    TOPIC_ARG,
    _BATCH_SIZE_ARG,
    timestamp_argument("--start", "the first message's stamp, by default now"),
    define_argument(
        "--interval-seconds",
        "between stamps: 10 after a --start, or else 0",
        type=float,
    ),
    SHEET_FORMAT_ARG,
)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Bulk-publish the sample sheet to a topic as numbered JSON messages."""
    interval = BATCH_INTERVAL if args.start else timedelta(0)
    if args.interval_seconds is not None:
        interval = timedelta(seconds=args.interval_seconds)
    sheet_df = _read_sheet_for_publishing(spark, args)
    topic = open_topic(args.topic)
    publishing.publish_sheet(
        sheet_df, topic, args.start or utc_now(), args.batch_size, interval
    )


@command(
    SHEET_ARG,
    TOPIC_ARG,
    _BATCH_SIZE_ARG,
    define_argument(
        "--pause-seconds", "the wait between two messages", type=float, default=10
    ),
    SHEET_FORMAT_ARG,
)
def publish_live(spark: SparkSession, args: Namespace) -> None:
    """Publish the sample sheet to a topic at a throttled rate, timestamping messages on send."""
    sheet_df = _read_sheet_for_publishing(spark, args)
    delay = timedelta(seconds=args.pause_seconds)
    publishing.publish_live(sheet_df, open_topic(args.topic), args.batch_size, delay)


@command(
    ARCHIVE_ARG,
    define_argument("valid", "the folder for the valid records"),
    define_argument("quarantine", "the folder for the others"),
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Split an archive into valid and quarantined records."""
    validate_disjoint_paths(spark, args.archive, args.valid, args.quarantine)
    curation.validate(read_archive(spark, args.archive), args.valid, args.quarantine)


@command(ARCHIVE_ARG, _SAMPLE_TABLE_ARG, _QUARANTINE_ARG)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest record for each sample as the current samples table."""
    validate_disjoint_paths(spark, args.archive, args.table, args.set_aside)
    table = SnapshotTable(spark, args.table)
    curation.deduplicate(read_archive(spark, args.archive), table, args.set_aside)


@command(SHEET_ARG, _SAMPLE_TABLE_ARG, _QUARANTINE_ARG, SHEET_FORMAT_ARG)
def merge_sheet(spark: SparkSession, args: Namespace) -> None:
    """Upsert an edition of the sample sheet into the current samples table."""
    validate_disjoint_paths(spark, args.sheet, args.table, args.set_aside)
    sheet_df = read_sample_sheet(spark, args.sheet, args.format)
    curation.upsert_sheet_edition(
        sheet_df, SnapshotTable(spark, args.table), args.set_aside
    )


@command(define_argument("records", "Parquet files with records"), HISTORY_ARG)
def update_history(spark: SparkSession, args: Namespace) -> None:
    """Add records to the sample revision history."""
    validate_disjoint_paths(spark, args.records, args.history)
    curation.update_history(
        read_archive(spark, args.records), SnapshotTable(spark, args.history)
    )


@command(
    ARCHIVE_ARG,
    SITES_ARG,
    define_argument("releases", "the folder that holds the releases"),
    define_argument("release_id", "the release to write"),
    define_argument(
        "--messages", "stored topic messages whose records are not archived yet"
    ),
)
def release(spark: SparkSession, args: Namespace) -> None:
    """Write a data release: deduplicated valid samples with coordinates, rejects and a manifest."""
    records = read_archive(spark, args.archive)
    if args.messages:
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages)
        records = records.union(materialize(decode_records(messages)))
    release_dataset(
        records, read_static(spark, args.sites), args.releases, args.release_id
    )


@command(ARCHIVE_ARG, TARGET_ARG)
def load_measurements(spark: SparkSession, args: Namespace) -> None:
    """Load an archive into the time-series table of measurements."""
    validate_disjoint_paths(spark, args.archive, args.target)
    curation.load_measurements(read_archive(spark, args.archive), args.target)


@command(ARCHIVE_ARG, TARGET_ARG)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive into a small number of files per ingestion day."""
    curation.compact_archive(spark, args.archive, args.target)
