"""Schemas for samples, records, messages, the sample sheet and the static tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# pH, then sulfate, calcium and acid neutralizing capacity in microequivalents per liter.
MEASURE_COLUMNS = ("ph_lab", "so4_ueq_l", "ca_ueq_l", "anc_ueq_l")

# Report column name for the mean of each measure.
AVG_COLUMN_NAMES = {
    "ph_lab": "avg_ph",
    "so4_ueq_l": "avg_sulfate",
    "ca_ueq_l": "avg_calcium",
    "anc_ueq_l": "avg_anc",
}

# Short name for each measure, used in time series.
SHORT_NAMES = dict(zip(MEASURE_COLUMNS, ("ph", "sulfate", "calcium", "anc")))

# Natural key of a physical sample. Duplicate deliveries share the same key.
SAMPLE_KEY = ("site_id", "date_smp", "sample_location", "sample_type")


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


SAMPLE_SCHEMA = StructType(
    _build_fields(
        site_id=StringType(),
        program_id=StringType(),
        date_smp=TimestampType(),
        sample_location=StringType(),
        sample_type=StringType(),
        waterbody_type=StringType(),
        ph_lab=DoubleType(),
        so4_ueq_l=DoubleType(),
        ca_ueq_l=DoubleType(),
        anc_ueq_l=DoubleType(),
    )
)

# A record is a delivered sample plus the producer's timestamp and batch ID.
RECORD_SCHEMA = StructType(
    SAMPLE_SCHEMA.fields
    + _build_fields(ingestion_timestamp=TimestampType(), batch_id=LongType())
)

MESSAGE_SCHEMA = StructType(
    _build_fields(
        partition_no=LongType(),
        msg_offset=LongType(),
        msg_timestamp=TimestampType(),
        msg_value=BinaryType(),
    )
)

# A received record also has the partition, offset and arrival timestamp of its source message.
MESSAGE_METADATA_COLUMNS = ("partition_no", "msg_offset", "msg_timestamp")
RECEIVED_RECORD_SCHEMA = StructType(
    [*(MESSAGE_SCHEMA[name] for name in MESSAGE_METADATA_COLUMNS), *RECORD_SCHEMA]
)

# The sample workbook: a row number followed by string columns.
SAMPLE_SHEET_SCHEMA = StructType(
    _build_fields(
        row_no=LongType(),
        **dict.fromkeys(SAMPLE_SCHEMA.names, StringType()),
        field_notes=StringType(),
    )
)

# The site catalog columns used by this library. A site may have multiple rows.
SITE = StructType(
    _build_fields(
        site_id=StringType(),
        program_id=StringType(),
        latdd=DoubleType(),
        londd=DoubleType(),
        site_elev=DoubleType(),
        site_name=StringType(),
        ecoregion_iii=StringType(),
    )
)

# Lab method history. ``end_year`` is null or NaN while a method is in use.
METHOD_SCHEMA = StructType(
    _build_fields(
        program_id=StringType(),
        parameter_name=StringType(),
        start_year=LongType(),
        end_year=DoubleType(),
        method_name=StringType(),
    )
)

# Discharge readings at stream sites, in cubic meters per second. IDs follow insertion order.
DISCHARGE_SCHEMA = StructType(
    _build_fields(
        reading_id=LongType(),
        site_id=StringType(),
        measured_at=TimestampType(),
        discharge_m3s=DoubleType(),
    )
)

# Stored hourly metrics, excluding the site count (exact in batch, approximate in streaming).
HOURLY_METRICS_SCHEMA = (
    "window_start timestamp, window_end timestamp, waterbody_type string, avg_ph double, "
    "std_ph double, avg_sulfate double, avg_calcium double, avg_anc double, sample_count bigint"
)
