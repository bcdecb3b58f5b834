"""Serialization of samples into sequentially numbered JSON messages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from tarnflow.functions.names import quoted_col
from tarnflow.functions.times import to_micros, timestamp_lit, add_micros, format_utc
from tarnflow.operators.cells import cast_numerics_to_double
from tarnflow.operators.ordering import with_row_index

# Producer rate: records per message, and the interval between consecutive message timestamps.
BATCH_SIZE = 10
BATCH_INTERVAL = timedelta(seconds=10)


def _json_field(sample: Column, field: StructField) -> Column:
    value = sample[field.name]
    if isinstance(field.dataType, TimestampType):
        value = format_utc(value)
    return value.alias(field.name.upper())


def split_into_batches(samples: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch samples in ``row_no`` order, with IDs from 1; only the last batch may be partial."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one record, not {batch_size}")
    data_cols = [quoted_col(name) for name in samples.columns if name != "row_no"]
    return (
        cast_numerics_to_double(
            with_row_index(samples, "row_index", ["row_no"]), "row_no", "row_index"
        )
        .groupBy(F.expr(f"row_index div {batch_size:d} + 1").alias("batch_id"))
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.count("*").alias("record_count"),
            F.sort_array(F.collect_list(F.struct("row_no", *data_cols))).alias(
                "samples"
            ),
        )
    )


def serialize_batches(batches: DataFrame, sent_at: Column) -> DataFrame:
    """Serialize each batch to a JSON array in the ``payload`` column.

    Each object holds the sample's columns under uppercase keys, plus the batch timestamp and ID.
    The timestamp includes fractional seconds only when they are nonzero.
    """
    fields = batches.schema["samples"].dataType.elementType.fields[1:]
    micros = F.pmod(F.unix_micros("sent_at"), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise("")

    def build_record(sample: Column) -> Column:
        json_fields = (_json_field(sample, field) for field in fields)
        return F.struct(*json_fields, "ingestion_timestamp", "batch_id")

    payload = F.to_json(
        F.transform("samples", build_record), {"ignoreNullFields": "false"}
    )
    return (
        batches.withColumn("sent_at", sent_at)
        .withColumn(
            "ingestion_timestamp", F.concat(format_utc("sent_at", "T"), fraction)
        )
        .withColumn("payload", payload)
        .drop("samples", "ingestion_timestamp")
    )


def encode_batches(
    samples: DataFrame,
    start: datetime,
    batch_size: int = BATCH_SIZE,
    interval: timedelta = BATCH_INTERVAL,
) -> DataFrame:
    """Encode samples as JSON batches with timestamps ``interval`` apart, beginning at ``start``."""
    elapsed = (F.col("batch_id") - 1) * to_micros(interval)
    return serialize_batches(
        split_into_batches(samples, batch_size),
        add_micros(timestamp_lit(start), elapsed),
    )


def to_messages(batches: DataFrame, first_offset: int = 0) -> DataFrame:
    """Add the topic message columns to encoded batches, with the payload as UTF-8 bytes."""
    return batches.withColumns(
        {
            "partition_no": F.lit(0).cast("bigint"),
            "msg_offset": F.col("batch_id") - 1 + first_offset,
            "msg_timestamp": F.col("sent_at"),
            "msg_value": F.col("payload").cast("binary"),
        }
    ).drop("payload")
