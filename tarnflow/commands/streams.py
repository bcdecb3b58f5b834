"""Commands that stream from a topic or an archive, continuously or until caught up."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tarnflow.commands.declaring import (
    ARCHIVE_ARG,
    LATENESS_ARG,
    SITES_ARG,
    TARGET_ARG,
    TOPIC_ARG,
    define_argument,
    command,
)
from tarnflow.sources.archive import read_archive, stream_archive
from tarnflow.sources.tables import read_static
from tarnflow.sources.topics import open_topic
from tarnflow.streaming import feeds, views
from tarnflow.streaming.consumer import SampleConsumer
from tarnflow.streaming.outputs import StreamSink, catch_up, serve

_TRIGGER_ARGS = (
    define_argument("--once", "stop after what has arrived", action="store_true"),
    define_argument(
        "--interval-seconds",
        "how often a service looks for input",
        type=float,
        default=10,
    ),
)

_ARCHIVE_OUTPUTS = {
    "sliding-metrics": views.sliding_metrics_output,
    "feed-sessions": views.feed_sessions_output,
    "latest-by-site": views.latest_by_site_output,
    "unique-records": feeds.unique_records_output,
}


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.topic).subscribe(spark, args.target)


def _run_stream(spark: SparkSession, args: Namespace, output: StreamSink) -> None:
    if args.once:
        catch_up(spark, output)
    else:
        serve(spark, output, interval=timedelta(seconds=args.interval_seconds))


@command(
    TOPIC_ARG,
    SITES_ARG,
    define_argument("methods", "the stored method history"),
    define_argument(
        "root", "the folder for the archive, the closed hours and the live view"
    ),
    define_argument("--console", "also print the live view", action="store_true"),
    define_argument(
        "--max-lead-minutes", "hold records stamped longer after arrival", type=float
    ),
    LATENESS_ARG,
    *_TRIGGER_ARGS,
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's records, write finalized hourly windows and maintain a live view."""
    sites = read_static(spark, args.sites)
    methods = read_static(spark, args.methods)
    max_lead_minutes = args.max_lead_minutes
    consumer = SampleConsumer(
        open_topic(args.topic).subscribe(spark, args.root),
        args.root,
        sites,
        methods,
        timedelta(minutes=args.lateness_minutes),
        console=args.console,
        max_lead=(
            None if max_lead_minutes is None else timedelta(minutes=max_lead_minutes)
        ),
    )
    if args.once:
        consumer.catch_up()
    else:
        consumer.serve(timedelta(seconds=args.interval_seconds))


@command(TOPIC_ARG, TARGET_ARG, *_TRIGGER_ARGS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine messages that decode to no records, with their raw payload and the reason."""
    messages = _read_message_stream(spark, args)
    _run_stream(spark, args, feeds.quarantine_output(messages, args.target))


@command(TOPIC_ARG, SITES_ARG, TARGET_ARG, *_TRIGGER_ARGS)
def enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich a topic's records from the site catalog and write the result."""
    messages = _read_message_stream(spark, args)
    sites = read_static(spark, args.sites)
    _run_stream(
        spark, args, feeds.build_site_enrichment_sink(messages, sites, args.target)
    )


@command(TOPIC_ARG, ARCHIVE_ARG, TARGET_ARG, *_TRIGGER_ARGS)
def alert(spark: SparkSession, args: Namespace) -> None:
    """Write alerts for a topic's values that are outliers against their site's archived history."""
    messages = _read_message_stream(spark, args)
    history = read_archive(spark, args.archive)
    _run_stream(spark, args, feeds.build_alerts_sink(messages, history, args.target))


@command(
    define_argument("table", "what to keep", choices=_ARCHIVE_OUTPUTS),
    ARCHIVE_ARG,
    TARGET_ARG,
    *_TRIGGER_ARGS,
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from an archive that the consumer is writing."""
    records = stream_archive(spark, args.archive)
    _run_stream(spark, args, _ARCHIVE_OUTPUTS[args.table](records, args.target))
