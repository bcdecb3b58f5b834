"""Raw archive metrics by hour and waterbody type, with rollups and enrichment."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators import enrichment, metrics, rollups
from tarnflow.operators.decoding import decode_records
from tarnflow.plans.refresh import IncrementalMetrics, WorkingArchive
from tarnflow.plans.withdrawal import CorrectableArchive, find_invalid_ph_batches
from tarnflow.queries.shared_sql import (
    PAYLOAD_RECORDS_SQL,
    FINITE_SAMPLES_SQL,
    METRICS_SQL,
    hourly_metrics_sql,
)
from tarnflow.sources.scratch import create_scratch_dir, temporary_folder
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import store
from tarnflow.sources.tables import read_table, spread, get_table_path


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chemistry and volume metrics by ingestion hour and waterbody type.

    Returns the four measure means, the pH standard deviation, and record and site counts. Each
    record is counted once. Records without an ingestion timestamp are excluded; a null waterbody
    type forms its own group.
    """
    return metrics.hourly_metrics(read_table(spark, data_dir, "raw_samples"))


HOURLY_METRICS_SQL = hourly_metrics_sql(FINITE_SAMPLES_SQL)


def waterbody_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chemistry and volume metrics by waterbody type over the whole archive.

    Returns the same metrics as ``hourly_metrics`` for comparison across types. Records without an
    ingestion timestamp are included.
    """
    return metrics.waterbody_metrics(read_table(spark, data_dir, "raw_samples"))


WATERBODY_METRICS_SQL = f"""
SELECT waterbody_type, {METRICS_SQL}, count(DISTINCT site_id) AS unique_sites
FROM ({FINITE_SAMPLES_SQL}) GROUP BY ALL
"""


def rollup_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored hourly summaries into exact daily and weekly metrics.

    Unlike a mean of hourly means, the result matches aggregating the raw records, so dashboards
    never need to scan the archive. Weeks start on Monday.
    """
    summaries_df = metrics.hourly_summaries(read_table(spark, data_dir, "raw_samples"))
    return rollups.roll_up_metrics(
        store(summaries_df, create_scratch_dir(spark, "hourly-summaries"))
    )


ROLLUP_HOURLY_METRICS_SQL = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain,
        date_trunc('{grain}', ingestion_timestamp)::TIMESTAMP AS period_start, waterbody_type,
        {METRICS_SQL}, count(DISTINCT date_trunc('hour', ingestion_timestamp)) AS active_hours
    FROM ({FINITE_SAMPLES_SQL}) WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL
    """ for grain in ("day", "week"))


def approx_unique_sites_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct site counts per day, per week and overall from stored hourly sketches.

    A site reports in many hours, so hourly distinct counts are not additive. Sketches are mergeable.
    """
    sketches_df = rollups.hourly_site_sketches(
        read_table(spark, data_dir, "raw_samples")
    )
    return rollups.roll_up_sites(
        store(sketches_df, create_scratch_dir(spark, "site-sketches"))
    )


def refresh_touched_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's hourly metrics after an incremental refresh with the topic's records.

    The result matches a full recompute, but only the hours with new records are recomputed. These
    are flagged as ``refreshed``.
    """
    table = SnapshotTable(spark, create_scratch_dir(spark, "refreshed-metrics"))
    with temporary_folder(spark, "working-archive") as additions_dir:
        archive = WorkingArchive(
            spark, get_table_path(data_dir, "raw_samples"), additions_dir
        )
        updater = IncrementalMetrics(archive, table)
        updater.initialize()
        updater.add(
            decode_records(spread(read_table(spark, data_dir, "sample_messages"))),
            "topic",
        )
    return table.read()


REFRESH_TOUCHED_HOURS_SQL = f"""
WITH added AS ({PAYLOAD_RECORDS_SQL})
SELECT *, EXISTS (
    SELECT 1 FROM added WHERE date_trunc('hour', ingestion_timestamp) = window_start
) AS refreshed
FROM ({hourly_metrics_sql(f"{FINITE_SAMPLES_SQL} UNION ALL SELECT * FROM added")})
"""


def withdraw_faulty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw invalid batches and return hourly withdrawn and kept counts with corrected metrics.

    One out-of-range pH invalidates the whole batch. Its records are moved from a working copy of
    the archive to a separate directory, and only the affected hours are recomputed.
    """
    archive = CorrectableArchive(spark, create_scratch_dir(spark, "withdrawal"))
    records_df = read_table(spark, data_dir, "raw_samples")
    archive.initialize(records_df)
    archive.withdraw(find_invalid_ph_batches(records_df))
    return archive.balance()


WITHDRAW_FAULTY_BATCHES_SQL = f"""
WITH marked AS (
    SELECT *, batch_id IS NOT NULL
        AND count(*) FILTER (ph_lab NOT BETWEEN 0 AND 14) OVER (PARTITION BY batch_id) > 0 AS faulty
    FROM ({FINITE_SAMPLES_SQL})
), counts AS (
    SELECT date_trunc('hour', ingestion_timestamp) AS window_start, waterbody_type,
        count(*) FILTER (faulty) AS withdrawn_count, count(*) FILTER (NOT faulty) AS kept_count
    FROM marked GROUP BY ALL
)
SELECT c.*, avg_ph, std_ph, avg_sulfate, avg_calcium, avg_anc, unique_sites
FROM counts c LEFT JOIN ({hourly_metrics_sql("SELECT * FROM marked WHERE NOT faulty")}) m
    ON c.window_start = m.window_start AND c.waterbody_type IS NOT DISTINCT FROM m.waterbody_type
"""


def enrich_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join records to the site catalog to add coordinates and elevation for spatial analysis.

    A record appears once per matching catalog entry. Unmatched records are kept with nulls.
    """
    return enrichment.with_sites(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "site_info"),
    )


ENRICH_WITH_SITES_SQL = """
SELECT r.*, latdd, londd, site_elev
FROM raw_samples r LEFT JOIN site_info s ON r.site_id = s.site_id
"""


def method_fanout_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each program's row fan-out from joining samples to lab methods.

    Programs with more method rows are overweighted in any mean over the joined data.
    ``sample_share`` and ``enriched_share`` give their share of rows before and after the join.
    """
    return enrichment.method_fanout(
        read_table(spark, data_dir, "raw_samples"),
        read_table(spark, data_dir, "lab_methods"),
    )


METHOD_FANOUT_BY_PROGRAM_SQL = """
WITH programs AS (
    SELECT program_id, count(*) AS sample_rows,
        (SELECT count(*) FROM lab_methods m WHERE m.program_id = r.program_id) AS method_rows
    FROM raw_samples r GROUP BY program_id
), enriched AS (SELECT *, sample_rows * greatest(method_rows, 1) AS enriched_rows FROM programs)
SELECT *, sample_rows / sum(sample_rows) OVER () AS sample_share,
    enriched_rows / sum(enriched_rows) OVER () AS enriched_share
FROM enriched
"""
