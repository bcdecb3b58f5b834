"""Jobs that publish the sample sheet to a topic and process it into a metrics version."""

import logging
import time
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarnflow.functions.times import timestamp_lit, utc_now
from tarnflow.operators.cells import parse_samples
from tarnflow.operators.encoding import (
    BATCH_INTERVAL,
    BATCH_SIZE,
    to_messages,
    split_into_batches,
    encode_batches,
    serialize_batches,
)
from tarnflow.plans.accounting import check_counts, get_observed_counts
from tarnflow.plans.reprocess import Reprocessor, ReprocessReport
from tarnflow.sources.archive import read_archive
from tarnflow.sources.scratch import temporary_folder
from tarnflow.sources.storage import write_by_period
from tarnflow.sources.topics import FileTopic, Topic
from tarnflow.sources.versions import VersionStore
from tarnflow.streaming.consumer import archive_output
from tarnflow.streaming.outputs import catch_up

log = logging.getLogger(__name__)

# Batches per staging partition, so that sending a batch scans only one partition.
_BATCHES_PER_CHUNK = 100_000


@dataclass(frozen=True)
class PublishReport:
    """Counts of published records and batches."""

    record_count: int
    batch_count: int


@dataclass(frozen=True)
class FeedReport(PublishReport):
    """Publish counts, plus timestamps taken before the first message and after the last."""

    started: datetime
    ended: datetime


def publish_sheet(
    sheet: DataFrame,
    topic: Topic,
    start: datetime,
    batch_size: int = BATCH_SIZE,
    interval: timedelta = BATCH_INTERVAL,
) -> PublishReport:
    """Parse the sheet and publish all its rows at once as numbered JSON messages.

    Messages are timestamped ``interval`` apart from ``start``. Future timestamps make a running
    consumer close its hourly windows early, so use ``publish_live`` in that case.
    """
    batches = encode_batches(parse_samples(sheet), start, batch_size, interval)
    observation = Observation()
    messages = to_messages(batches, topic.next_offset(sheet.sparkSession)).observe(
        observation,
        F.sum("record_count").alias("records"),
        F.count("*").alias("batches"),
    )
    topic.send(messages)
    report = PublishReport(*get_observed_counts(observation, "records", "batches"))
    log.info(
        "sent %d records in %d batches to %s",
        report.record_count,
        report.batch_count,
        topic,
    )
    return report


def _wait_until(target_time: datetime) -> datetime:
    """Sleep until ``target_time`` and return the current UTC time."""
    while (now := utc_now()) < target_time:
        time.sleep((target_time - now).total_seconds())
    return now


def publish_live(
    sheet: DataFrame,
    topic: Topic,
    batch_size: int = BATCH_SIZE,
    pause: timedelta = BATCH_INTERVAL,
) -> FeedReport:
    """Publish the sheet's rows once, pausing between batches and timestamping each at send time.

    With a zero pause, executors send all batches in parallel with the same timestamp.
    """
    spark = sheet.sparkSession
    with temporary_folder(spark, "outbox") as staging_dir:
        batched = split_into_batches(parse_samples(sheet), batch_size)
        chunked = batched.withColumn(
            "shelf", F.expr(f"batch_id div {_BATCHES_PER_CHUNK}")
        )
        write_by_period(chunked, staging_dir, "shelf")
        staged = spark.read.schema(chunked.schema).parquet(staging_dir)
        counts = staged.agg(F.sum("record_count"), F.count("*")).fillna(0).first()
        individual_batches = (
            staged.filter(
                f"shelf = {batch_id // _BATCHES_PER_CHUNK} AND batch_id = {batch_id}"
            )
            for batch_id in range(1, counts[1] + 1)
        )
        first_offset = topic.next_offset(spark)
        started_at = next_send_at = utc_now()
        for batch_df in individual_batches if pause else [staged]:
            sent_at = _wait_until(next_send_at)
            serialized = serialize_batches(
                batch_df.drop("shelf"), timestamp_lit(sent_at)
            )
            topic.send(to_messages(serialized, first_offset))
            next_send_at = sent_at + pause
    log.info("sent %d records in %d batches to %s", *counts, topic)
    return FeedReport(*counts, started_at, utc_now())


def sheet_to_version(
    sheet: DataFrame,
    methods: DataFrame,
    work_dir: str,
    versions: VersionStore,
    start: datetime,
    version_id: str,
) -> ReprocessReport | None:
    """Publish a sheet, consume it into a new archive under ``work_dir``, and reprocess all of it.

    Fails if the archive and sheet row counts differ. An empty sheet produces no version.
    """
    spark = sheet.sparkSession
    topic = FileTopic(f"{work_dir}/topic")
    archive_path = f"{work_dir}/archive"
    publish_report = publish_sheet(sheet, topic, start)
    catch_up(spark, archive_output(topic.subscribe(spark), archive_path))
    check_counts(
        "archived records", read_archive(spark, archive_path).count(), sheet.count()
    )
    end = start + publish_report.batch_count * BATCH_INTERVAL
    return Reprocessor(archive_path, versions, methods).reprocess(
        start, end, version_id
    )
