"""DuckDB SQL fragments shared by multiple queries."""

from tarnflow.schemas import MEASURE_COLUMNS

_MEASURE_LIST = ", ".join(MEASURE_COLUMNS)
_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in MEASURE_COLUMNS
)

FINITE_SAMPLES_SQL = f"SELECT * REPLACE ({_FINITE_MEASURES}) FROM raw_samples"

MEASURE_VALUES_SQL = f"""
SELECT * FROM ({FINITE_SAMPLES_SQL}) UNPIVOT (measure_value FOR measure_name IN ({_MEASURE_LIST}))
"""

MEANS_SQL = """
avg(ph_lab) AS avg_ph, avg(so4_ueq_l) AS avg_sulfate, avg(ca_ueq_l) AS avg_calcium,
avg(anc_ueq_l) AS avg_anc
"""

METRICS_SQL = """
avg(ph_lab) AS avg_ph, stddev_samp(ph_lab) AS std_ph, avg(so4_ueq_l) AS avg_sulfate,
avg(ca_ueq_l) AS avg_calcium, avg(anc_ueq_l) AS avg_anc, count(*) AS sample_count
"""

SITE_POSITIONS_SQL = """
SELECT site_id, latdd, londd FROM site_info
WHERE site_id IS NOT NULL AND latdd BETWEEN -90 AND 90 AND londd BETWEEN -180 AND 180
    AND isfinite(latdd + londd)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY latdd, londd) = 1
"""

# Great-circle (haversine) distance in kilometers between the coordinates of rows a and b.
DISTANCE_SQL = """
2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latdd - a.latdd) / 2), 2)
    + cos(radians(a.latdd)) * cos(radians(b.latdd)) * pow(sin(radians(b.londd - a.londd) / 2), 2))))
"""


def hourly_metrics_sql(records_sql: str) -> str:
    """Return SQL for hourly metrics over a subquery whose measures must be finite or null."""
    return f"""
    SELECT date_trunc('hour', ingestion_timestamp) AS window_start,
        date_trunc('hour', ingestion_timestamp) + INTERVAL 1 HOUR AS window_end,
        waterbody_type, {METRICS_SQL}, count(DISTINCT site_id) AS unique_sites
    FROM ({records_sql}) WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL
    """


def join_methods_sql(records_sql: str) -> str:
    """Return SQL that left joins lab methods on program, repeating each record once per match."""
    return f"SELECT r.* FROM ({records_sql}) r LEFT JOIN lab_methods m ON r.program_id = m.program_id"


def parse_decimal_sql(column: str) -> str:
    """Return SQL that parses a string column as a finite decimal number, or null if invalid."""
    return rf"""
    CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END
    """


TYPED_SHEET_SQL = rf"""
SELECT row_no, nullif(site_id, '') AS site_id, nullif(program_id, '') AS program_id,
    CASE WHEN regexp_full_match(
            date_smp, ' *(\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{{4}}) *')
        THEN try_strptime(trim(date_smp), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END AS date_smp,
    nullif(sample_location, '') AS sample_location, nullif(sample_type, '') AS sample_type,
    nullif(waterbody_type, '') AS waterbody_type,
    {", ".join(f"{parse_decimal_sql(measure)} AS {measure}" for measure in MEASURE_COLUMNS)},
    nullif(field_notes, '') AS field_notes
FROM sample_sheet
"""

PARSED_MESSAGES_SQL = """
SELECT *, coalesce(list_bool_and([json_type(item) = 'OBJECT' FOR item IN items]), false) AS readable
FROM (
    SELECT *, CASE json_type(document)
        WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM sample_messages)
)
"""


def _text_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(item, '{name}') = 'VARCHAR' THEN item ->> '{name}' END"


def _time_field_sql(name: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match(item ->> '{name}', '\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(item ->> '{name}' AS TIMESTAMP) END
    """


def _number_field_sql(name: str) -> str:
    return f"""
    CASE WHEN json_type(item, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite(try_cast(item ->> '{name}' AS DOUBLE))
        THEN try_cast(item ->> '{name}' AS DOUBLE) END
    """


# All decoded records, prefixed with their message's partition, offset and arrival timestamp.
MESSAGE_RECORDS_SQL = f"""
SELECT partition_no, msg_offset, record_no::INTEGER AS record_no, msg_timestamp,
    {_text_field_sql("SITE_ID")} AS site_id, {_text_field_sql("PROGRAM_ID")} AS program_id,
    {_time_field_sql("DATE_SMP")} AS date_smp, {_text_field_sql("SAMPLE_LOCATION")} AS sample_location,
    {_text_field_sql("SAMPLE_TYPE")} AS sample_type, {_text_field_sql("WATERBODY_TYPE")} AS waterbody_type,
    {", ".join(f"{_number_field_sql(measure.upper())} AS {measure}" for measure in MEASURE_COLUMNS)},
    {_time_field_sql("ingestion_timestamp")} AS ingestion_timestamp,
    CASE WHEN json_type(item, 'batch_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(item ->> 'batch_id' AS BIGINT) END AS batch_id
FROM (
    SELECT partition_no, msg_offset, msg_timestamp, unnest(items) AS item,
        generate_subscripts(items, 1) AS record_no
    FROM ({PARSED_MESSAGES_SQL}) WHERE readable
)
"""

PAYLOAD_RECORDS_SQL = f"""
SELECT * EXCLUDE (partition_no, msg_offset, record_no, msg_timestamp) FROM ({MESSAGE_RECORDS_SQL})
"""
