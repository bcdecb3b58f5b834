"""Curated tables from the raw archive: valid records, samples, revision history and releases."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.decoding import decode_records
from tarnflow.operators.revisions import get_revisions
from tarnflow.plans import curation
from tarnflow.plans.release import release_dataset
from tarnflow.queries.shared_sql import (
    PAYLOAD_RECORDS_SQL,
    FINITE_SAMPLES_SQL,
    SITE_POSITIONS_SQL,
    TYPED_SHEET_SQL,
)
from tarnflow.schemas import AVG_COLUMN_NAMES
from tarnflow.sources.scratch import materialize, create_scratch_dir
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.tables import read_table, spread


def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and return the quarantined records with all their rejection reasons.

    Valid records are written separately, and the run fails unless the two row counts reconcile with
    the archive. Quarantined records keep their values so they can be corrected and resubmitted.
    """
    output_dir = create_scratch_dir(spark, "validated")
    records_df = read_table(spark, data_dir, "raw_samples")
    curation.validate(records_df, f"{output_dir}/valid", f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/quarantine")


_REASONS_SQL = """
concat_ws(',',
    CASE WHEN site_id IS NULL OR trim(site_id, ' ') = '' THEN 'no_site' END,
    CASE WHEN date_smp IS NULL THEN 'no_sample_date' END,
    CASE WHEN ingestion_timestamp IS NULL THEN 'no_ingestion_time' END,
    CASE WHEN date_smp > ingestion_timestamp THEN 'sampled_after_ingestion' END,
    CASE WHEN (isfinite(ph_lab) OR isfinite(so4_ueq_l) OR isfinite(ca_ueq_l) OR isfinite(anc_ueq_l))
        IS NOT TRUE THEN 'no_measures' END,
    CASE WHEN isfinite(ph_lab) AND (ph_lab < 0 OR ph_lab > 14) THEN 'ph_out_of_range' END,
    CASE WHEN isfinite(so4_ueq_l) AND so4_ueq_l < 0 OR isfinite(ca_ueq_l) AND ca_ueq_l < 0
        THEN 'negative_concentration' END
) AS reasons
"""

VALIDATE_SAMPLES_SQL = f"SELECT *, {_REASONS_SQL} FROM raw_samples WHERE reasons <> ''"


def _build_current_samples_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> SnapshotTable:
    table = SnapshotTable(spark, f"{output_dir}/current")
    curation.deduplicate(
        read_table(spark, data_dir, "raw_samples"), table, f"{output_dir}/set_aside"
    )
    return table


def deduplicate_replayed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each sample, with the number of copies received.

    The producer resends batches and replays samples, sometimes with revised values. The sample key
    is site, date, location and sample type; records without a site or date are quarantined.
    """
    return _build_current_samples_table(
        spark, data_dir, create_scratch_dir(spark, "samples")
    ).read()


_SAMPLE_KEY_SQL = "site_id, date_smp, sample_location, sample_type"
_LATEST_FIRST_SQL = """
ingestion_timestamp DESC, batch_id DESC, program_id DESC, waterbody_type DESC, ph_lab DESC,
so4_ueq_l DESC, ca_ueq_l DESC, anc_ueq_l DESC
"""

DEDUPLICATE_REPLAYED_SAMPLES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {_SAMPLE_KEY_SQL}) AS copy_count
FROM ({FINITE_SAMPLES_SQL}) WHERE site_id IS NOT NULL AND date_smp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_SAMPLE_KEY_SQL} ORDER BY {_LATEST_FIRST_SQL}) = 1
"""


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(spread(read_table(spark, data_dir, "sample_messages")))


_ALL_RECORDS_SQL = f"{FINITE_SAMPLES_SQL} UNION ALL {PAYLOAD_RECORDS_SQL}"


def sample_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's revisions with their validity intervals (SCD Type 2).

    The history is built from the archive, then updated with the topic's records, including late
    arrivals. It supports point-in-time queries, so past analyses can be reproduced.
    """
    table = SnapshotTable(spark, create_scratch_dir(spark, "sample-history"))
    curation.update_history(read_table(spark, data_dir, "raw_samples"), table)
    curation.update_history(_read_topic_records(spark, data_dir), table)
    return get_revisions(table.read())


SAMPLE_REVISION_HISTORY_SQL = f"""
WITH winners AS (
    SELECT *, [ph_lab, so4_ueq_l, ca_ueq_l, anc_ueq_l] AS measures FROM ({_ALL_RECORDS_SQL})
    WHERE site_id IS NOT NULL AND date_smp IS NOT NULL AND ingestion_timestamp IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY {_SAMPLE_KEY_SQL}, ingestion_timestamp ORDER BY {_LATEST_FIRST_SQL}) = 1
), changes AS (
    SELECT * FROM winners QUALIFY measures IS DISTINCT FROM
        lag(measures) OVER (PARTITION BY {_SAMPLE_KEY_SQL} ORDER BY ingestion_timestamp)
)
SELECT {_SAMPLE_KEY_SQL}, (row_number() OVER in_order)::INTEGER AS revision_no,
    ph_lab, so4_ueq_l, ca_ueq_l, anc_ueq_l,
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY {_SAMPLE_KEY_SQL} ORDER BY ingestion_timestamp)
"""


def release_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a release from the archive and the topic and return its manifest by program and year.

    Every input record is rejected, superseded by a later record for the same sample, or released
    with its site's coordinates. Released and rejected rows are stored with the manifest.
    """
    archive_df = read_table(spark, data_dir, "raw_samples")
    records_df = archive_df.unionByName(
        materialize(_read_topic_records(spark, data_dir))
    )
    sites_df = read_table(spark, data_dir, "site_info")
    return release_dataset(
        records_df, sites_df, create_scratch_dir(spark, "releases"), "first"
    )


RELEASE_CLEAN_DATASET_SQL = f"""
WITH judged AS (
    SELECT *, reasons = '' AND row_number()
        OVER (PARTITION BY reasons, {_SAMPLE_KEY_SQL} ORDER BY {_LATEST_FIRST_SQL}) = 1 AS released
    FROM (SELECT *, {_REASONS_SQL} FROM ({_ALL_RECORDS_SQL}))
)
SELECT program_id, year(date_smp)::INTEGER AS sample_year, count(*) AS received_count,
    count(*) FILTER (reasons <> '') AS rejected_count,
    count(*) FILTER (reasons = '' AND NOT released) AS superseded_count,
    count(*) FILTER (released) AS released_count,
    count(DISTINCT site_id) FILTER (released) AS site_count,
    count(*) FILTER (released AND latdd IS NULL) AS unplaced_count,
    {", ".join(f"avg({m}) FILTER (released) AS {name}" for m, name in AVG_COLUMN_NAMES.items())}
FROM judged LEFT JOIN ({SITE_POSITIONS_SQL}) USING (site_id) GROUP BY ALL
"""


def merge_sheet_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sample sheet and return the current samples with their merge actions.

    Sheet values overwrite those of matching samples, even when blank. Samples that are not in the
    sheet are left unchanged.
    """
    output_dir = create_scratch_dir(spark, "samples")
    table = _build_current_samples_table(spark, data_dir, output_dir)
    sheet_df = read_table(spark, data_dir, "sample_sheet")
    curation.upsert_sheet_edition(sheet_df, table, f"{output_dir}/sheet_set_aside")
    return table.read()


MERGE_SHEET_EDITION_SQL = f"""
WITH edition AS (
    SELECT * FROM ({TYPED_SHEET_SQL}) WHERE site_id IS NOT NULL AND date_smp IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY site_id, date_smp, sample_location, sample_type)
), sides AS (
    SELECT *, row_no IS NOT NULL AS from_sheet,
        row(program_id, waterbody_type, ph_lab, so4_ueq_l, ca_ueq_l, anc_ueq_l) AS content
    FROM (({DEDUPLICATE_REPLAYED_SAMPLES_SQL}) UNION ALL BY NAME SELECT * FROM edition)
)
SELECT site_id, program_id, date_smp, sample_location, sample_type, waterbody_type,
    ph_lab, so4_ueq_l, ca_ueq_l, anc_ueq_l,
    CASE WHEN NOT from_sheet THEN 'kept'
        WHEN lead(from_sheet) OVER sheet_first IS NULL THEN 'inserted'
        WHEN lead(content) OVER sheet_first IS NOT DISTINCT FROM content THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM sides
WINDOW sheet_first AS (
    PARTITION BY site_id, date_smp, sample_location, sample_type ORDER BY from_sheet DESC
)
QUALIFY row_number() OVER sheet_first = 1
"""


def load_measurement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records into a time-series table partitioned by year and read it back.

    This narrow table serves dashboards and is keyed by sample time rather than ingestion time.
    Records without a sample date are counted and rejected.
    """
    path = create_scratch_dir(spark, "measurements")
    curation.load_measurements(read_table(spark, data_dir, "raw_samples"), path)
    return curation.read_measurements(spark, path).drop("sample_year")


LOAD_MEASUREMENT_TABLE_SQL = f"""
SELECT date_smp AS sample_time, site_id, waterbody_type, ph_lab AS ph, so4_ueq_l AS sulfate,
    ca_ueq_l AS calcium, anc_ueq_l AS anc, batch_id
FROM ({FINITE_SAMPLES_SQL}) WHERE date_smp IS NOT NULL
"""
