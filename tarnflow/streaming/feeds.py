"""Row-level streaming sinks for quarantine, enrichment, alerting and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.times import hour_start
from tarnflow.operators.baselines import find_baseline_outliers, compute_site_baselines
from tarnflow.operators.decoding import POSITION, bad_messages, decode_records
from tarnflow.operators.enrichment import with_sites
from tarnflow.operators.joins import join_lookup
from tarnflow.schemas import RECORD_SCHEMA
from tarnflow.sources.archive import (
    append_to_archive,
    read_archive,
    read_spans,
    get_affected_windows,
)
from tarnflow.sources.scratch import materialize
from tarnflow.streaming.outputs import (
    StreamSink,
    build_parquet_sink,
    build_foreach_batch_sink,
)

_RECORD_COLUMNS = ("site_id", "program_id", "date_smp", "ph_lab")
_CATALOG_COLUMNS = ("program_id", "site_name", "ecoregion_iii", "site_elev")


def quarantine_output(messages: DataFrame, path: str) -> StreamSink:
    """Build a sink that quarantines undecodable messages with their payload and failure reason."""
    return build_parquet_sink(bad_messages(messages), path)


def build_site_enrichment_sink(
    messages: DataFrame, sites: DataFrame, path: str
) -> StreamSink:
    """Build a sink that enriches records from the site catalog; ``site_known`` flags a match."""
    records = decode_records(messages, *POSITION).select(*POSITION, *_RECORD_COLUMNS)
    flagged_sites = sites.withColumn("site_known", F.lit(True))
    enriched_df = with_sites(records, flagged_sites, (*_CATALOG_COLUMNS, "site_known"))
    return build_parquet_sink(enriched_df.fillna({"site_known": False}), path)


def build_alerts_sink(messages: DataFrame, history: DataFrame, path: str) -> StreamSink:
    """Build a sink for outliers against per-site baselines, which are fixed for the run."""
    baselines = materialize(compute_site_baselines(history))
    return build_parquet_sink(
        find_baseline_outliers(
            decode_records(messages, *POSITION), baselines, *POSITION
        ),
        path,
    )


def unique_records_output(records: DataFrame, path: str) -> StreamSink:
    """Build a sink that deduplicates records into an archive, however late duplicates arrive.

    Each micro-batch is checked against the archive itself, so no streaming state accumulates.
    Duplicates share the original's timestamp, so only the affected hours are read, and only rows
    with a matching hash are compared in full. Writes are idempotent: a batch retried after a
    restart appends only the rows that are still missing.
    """
    row_hash = F.xxhash64(*RECORD_SCHEMA.names).alias("row_hash")
    hour = hour_start("ingestion_timestamp").alias("ingestion_timestamp")

    def find_hash_matches(batch_df: DataFrame) -> DataFrame:
        keys = materialize(batch_df.select(hour, row_hash).distinct())
        archived_df = read_spans(
            batch_df.sparkSession, path, get_affected_windows(keys)
        ).select("*", row_hash)
        # Archived records are distinct, so there is no need to check them for skewed join keys.
        skew_probe_df = archived_df.limit(0)
        return join_lookup(
            archived_df, keys.select("row_hash"), "row_hash", "left_semi", skew_probe_df
        )

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        # The first batch may be an entire backlog, so skip the lookup if the archive is empty.
        is_initial_load = (
            batch_id == 0 and read_archive(batch_df.sparkSession, path).isEmpty()
        )
        existing_df = find_hash_matches(
            batch_df.limit(0) if is_initial_load else batch_df
        )
        new_df = (
            batch_df.select(*RECORD_SCHEMA.names, F.lit(False).alias("seen"))
            .unionByName(
                existing_df.select(*RECORD_SCHEMA.names, F.lit(True).alias("seen"))
            )
            .groupBy(RECORD_SCHEMA.names)
            .agg(F.bool_or("seen").alias("seen"))
            .filter(~F.col("seen"))
        )
        append_to_archive(new_df.drop("seen"), path)

    return build_foreach_batch_sink(records, path, append_new_records)
