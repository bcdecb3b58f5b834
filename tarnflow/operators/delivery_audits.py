"""Audits of record delivery to the archive: missing batches, duplicates, late data and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.times import HOUR_MICROS, MINUTE_MICROS, hour_start, utc_date
from tarnflow.operators.decoding import decode_records
from tarnflow.operators.ordering import with_preceding_max
from tarnflow.sources.scratch import materialize

ALLOWED_LATENESS_MINUTES = (0, 10, 60, 360, 1440)


def daily_volume(records: DataFrame) -> DataFrame:
    """Count records, batches and sites per ingestion day; null timestamps form their own group."""
    return records.groupBy(utc_date("ingestion_timestamp").alias("ingestion_day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct("site_id").alias("site_count"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )


def missing_batch_ranges(records: DataFrame) -> DataFrame:
    """Return the gaps in the batch ID sequence, with the ingestion times before and after each."""
    batches = materialize(
        records.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )
    with_previous = with_preceding_max(
        batches, {"previous": F.struct("batch_id", "last_seen")}, ["batch_id"]
    )
    first_missing = F.col("previous.batch_id") + 1
    return with_previous.filter(first_missing < F.col("batch_id")).select(
        first_missing.alias("first_missing"),
        (F.col("batch_id") - 1).alias("last_missing"),
        F.try_subtract("batch_id", first_missing).alias("missing_count"),
        F.col("previous.last_seen").alias("last_seen_before"),
        F.col("first_seen").alias("first_seen_after"),
    )


def partition_audit(messages: DataFrame) -> DataFrame:
    """Report each topic partition's volume, offset gaps and duplicate messages.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    size = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    digest = F.when(size > 0, F.unhex(F.sha2("msg_value", 256)))
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return (
        messages.withColumns({"size": size, "digest": digest})
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("message_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (F.count("*") - 1)).alias("missing_offsets"),
            F.sum("size").alias("byte_count"),
            (F.count("digest") - F.count_distinct("digest")).alias("resent_count"),
            F.min("msg_timestamp").alias("first_arrival"),
            F.max("msg_timestamp").alias("last_arrival"),
        )
    )


def lateness_profile(
    messages: DataFrame, watermark_delays: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Count the records that a streaming query could drop for each watermark delay, in minutes.

    A record is late if an earlier message had an ingestion timestamp at or after the end of the
    record's hourly window plus the delay.
    """
    hour_end = F.unix_micros(hour_start("ingestion_timestamp")) + HOUR_MICROS
    arrivals = materialize(
        decode_records(messages, "msg_timestamp")
        .groupBy("msg_timestamp", hour_end.alias("hour_end"))
        .agg(
            F.count("ingestion_timestamp").alias("records"),
            F.unix_micros(F.max("ingestion_timestamp")).alias("latest"),
        )
        .filter(F.col("records") > 0)
    )
    # Preceding rows with the same arrival time are from earlier hours, so cannot make a row late.
    with_high_watermark = with_preceding_max(
        arrivals, {"high_mark": F.col("latest")}, ["msg_timestamp", "hour_end"]
    )
    lateness_micros = F.col("high_mark") - F.col("hour_end")
    late_counts = [
        F.sum(F.when(lateness_micros >= minutes * MINUTE_MICROS, F.col("records")))
        for minutes in watermark_delays
    ]
    totals = with_high_watermark.agg(
        F.sum("records").alias("record_count"), F.array(*late_counts).alias("late")
    )
    counts_by_delay = F.explode(
        F.map_from_arrays(F.lit(list(watermark_delays)), "late")
    )
    return (
        totals.select(
            "record_count", counts_by_delay.alias("allowance_minutes", "late_count")
        )
        .fillna(0)
        .select("allowance_minutes", "record_count", "late_count")
        .withColumn("late_share", F.try_divide("late_count", "record_count"))
    )


def hourly_feed_activity(records: DataFrame) -> DataFrame:
    """Return the first and last ingestion timestamp and the record count per program and hour."""
    return (
        records.dropna(subset=["program_id", "ingestion_timestamp"])
        .groupBy("program_id", hour_start("ingestion_timestamp").alias("hour"))
        .agg(
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
            F.count("*").alias("sample_count"),
        )
    )


def feed_sessions(activity: DataFrame) -> DataFrame:
    """Sessionize ``hourly_feed_activity``, ending a session after more than an hour of inactivity.

    Such a gap cannot occur within a single hour, so hourly aggregates suffice at any record volume.
    """
    window = Window.partitionBy("program_id").orderBy("hour")
    gap_micros = F.unix_micros("first_ingested") - F.unix_micros(
        F.lag("last_ingested").over(window)
    )
    return (
        activity.withColumn("after_outage", gap_micros > HOUR_MICROS)
        .withColumn("session_no", F.count_if("after_outage").over(window))
        .groupBy("program_id", "session_no")
        .agg(
            F.min("first_ingested").alias("first_ingested"),
            F.max("last_ingested").alias("last_ingested"),
            F.sum("sample_count").alias("sample_count"),
        )
        .drop("session_no")
    )
