"""Topic messages: publishing the sample sheet, decoding a backlog and auditing delivery."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.times import timestamp_lit
from tarnflow.operators import delivery_audits
from tarnflow.operators.decoding import POSITION, decode_records
from tarnflow.plans.publish import publish_live, publish_sheet
from tarnflow.queries.shared_sql import MESSAGE_RECORDS_SQL
from tarnflow.sources.scratch import create_scratch_dir
from tarnflow.sources.tables import read_table, spread
from tarnflow.sources.topics import FileTopic


def publish_sample_batches(
    spark: SparkSession, data_dir: str, start_time: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Publish the sample sheet to a file-backed topic and read the messages back.

    This feeds the consumer from a workbook. Each JSON message holds up to ten records, in sheet
    order. Timestamps are ten seconds apart from ``start_time``, but messages are sent without delay.
    """
    topic = FileTopic(create_scratch_dir(spark, "topic"))
    publish_sheet(read_table(spark, data_dir, "sample_sheet"), topic, start_time)
    return spark.read.parquet(topic.path).select(
        "batch_id",
        "first_row_no",
        "last_row_no",
        "record_count",
        "sent_at",
        F.col("msg_value").cast("string").alias("payload"),
    )


def publish_live_feed(
    spark: SparkSession, data_dir: str, pause: timedelta = timedelta(0)
) -> DataFrame:
    """Publish the sample sheet to a topic with wall-clock timestamps and read the messages back.

    Unlike scheduled timestamps, these are never in the future, so they cannot advance a running
    consumer's watermark too far and close its hourly windows early.
    """
    topic = FileTopic(create_scratch_dir(spark, "topic"))
    report = publish_live(
        read_table(spark, data_dir, "sample_sheet"), topic, pause=pause
    )
    return spark.read.parquet(topic.path).select(
        "batch_id",
        "record_count",
        "sent_at",
        F.col("msg_value").cast("string").alias("payload"),
        timestamp_lit(report.started).alias("run_started"),
        timestamp_lit(report.ended).alias("run_ended"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all stored messages into typed records, each with its position in the topic.

    Backfills decode exactly as the stream does: malformed messages produce no rows, fields of the
    wrong type become null, and resent messages produce duplicate records.
    """
    return decode_records(
        spread(read_table(spark, data_dir, "sample_messages")), *POSITION
    )


DECODE_MESSAGES_SQL = f"SELECT * EXCLUDE (msg_timestamp) FROM ({MESSAGE_RECORDS_SQL})"


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, offset gaps and duplicate messages per topic partition.

    Partition skew points to a poor message key, gaps to lost messages, and duplicates to retries.
    """
    return delivery_audits.partition_audit(
        read_table(spark, data_dir, "sample_messages")
    )


TOPIC_PARTITION_AUDIT_SQL = """
SELECT partition_no, count(*) AS message_count, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS byte_count,
    count(*) FILTER (octet_length(msg_value) > 0 AND msg_offset > first_sent) AS resent_count,
    min(msg_timestamp) AS first_arrival, max(msg_timestamp) AS last_arrival
FROM (
    SELECT *, min(msg_offset) OVER (PARTITION BY partition_no, msg_value) AS first_sent
    FROM sample_messages
)
GROUP BY partition_no
"""


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late records the streaming metrics could drop at each candidate watermark delay.

    Use this to tune the consumer's watermark: a longer delay drops fewer records but closes hourly
    windows later.
    """
    return delivery_audits.lateness_profile(
        spread(read_table(spark, data_dir, "sample_messages"))
    )


MESSAGE_LATENESS_PROFILE_SQL = f"""
WITH marked AS (
    SELECT date_trunc('hour', ingestion_timestamp) + INTERVAL 1 HOUR AS hour_end,
        max(ingestion_timestamp) OVER (
            ORDER BY msg_timestamp
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS high_mark
    FROM ({MESSAGE_RECORDS_SQL}) WHERE ingestion_timestamp IS NOT NULL
), counted AS (
    SELECT allowance_minutes, (SELECT count(*) FROM marked) AS record_count,
        (SELECT count(*) FROM marked WHERE hour_end + to_minutes(allowance_minutes) <= high_mark)
            AS late_count
    FROM (VALUES (0), (10), (60), (360), (1440)) allowances (allowance_minutes)
)
SELECT *, late_count / nullif(record_count, 0) AS late_share FROM counted
"""


def missing_batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of batch IDs missing from the archive.

    The ingestion timestamps on either side of a gap give the time range the producer should replay.
    """
    return delivery_audits.missing_batch_ranges(
        read_table(spark, data_dir, "raw_samples")
    )


MISSING_BATCH_RANGES_SQL = """
WITH batches AS (
    SELECT batch_id, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen
    FROM raw_samples WHERE batch_id IS NOT NULL GROUP BY batch_id
)
SELECT lag(batch_id) OVER in_order + 1 AS first_missing, batch_id - 1 AS last_missing,
    batch_id - lag(batch_id) OVER in_order - 1 AS missing_count,
    lag(last_seen) OVER in_order AS last_seen_before, first_seen AS first_seen_after
FROM batches WINDOW in_order AS (ORDER BY batch_id) QUALIFY missing_count > 0
"""
