"""Streaming jobs that run over the stored topic or archive until all input is processed."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.operators.decoding import decode_records
from tarnflow.operators.enrichment import with_weight
from tarnflow.operators.metrics import hourly_chemistry
from tarnflow.operators.reconciliation import (
    detect_inconsistent_hours,
    build_serving_view,
)
from tarnflow.plans.reprocess import Reprocessor
from tarnflow.queries.shared_sql import (
    PAYLOAD_RECORDS_SQL,
    FINITE_SAMPLES_SQL,
    MEASURE_VALUES_SQL,
    MESSAGE_RECORDS_SQL,
    METRICS_SQL,
    PARSED_MESSAGES_SQL,
    hourly_metrics_sql,
    join_methods_sql,
)
from tarnflow.schemas import (
    MESSAGE_METADATA_COLUMNS,
    MEASURE_COLUMNS,
    MESSAGE_SCHEMA,
    RECEIVED_RECORD_SCHEMA,
    RECORD_SCHEMA,
)
from tarnflow.sources.archive import read_archive
from tarnflow.sources.scratch import create_scratch_dir
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.tables import read_table, get_table_path
from tarnflow.sources.topics import FileTopic
from tarnflow.sources.versions import VersionStore
from tarnflow.streaming import consumer, feeds, views
from tarnflow.streaming.outputs import (
    StreamSink,
    build_parquet_sink,
    catch_up,
    drain_queries,
    running,
)
from tarnflow.streaming.replay import (
    assign_batch_by_time,
    replay_to_sink,
    replay_table,
    replaying,
    stream_in_place,
)

OutputFactory = Callable[[DataFrame, str], StreamSink]

DELIVERY_COUNT = 3
DELIVERY_DAYS = (datetime(2025, 3, 30), datetime(2025, 3, 31))

# A new subscriber's initial start time, and the start and end of its downtime.
FIRST_START = datetime(2025, 3, 29, 12)
DOWNTIME = (datetime(2025, 3, 30, 12), datetime(2025, 3, 31))


def _read_static_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "site_info"), read_table(
        spark, data_dir, "lab_methods"
    )


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_in_place(
        spark, get_table_path(data_dir, "sample_messages"), MESSAGE_SCHEMA
    )


def _replay(df: DataFrame, batch_no: Column, sink_factory: OutputFactory) -> str:
    """Replay rows to a sink in a new scratch directory and return its path."""
    path = create_scratch_dir(df.sparkSession, "stream-output")
    replay_to_sink(df, batch_no, lambda stream: sink_factory(stream, path))
    return path


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str],
    sink_factory: OutputFactory,
) -> str:
    """Replay table columns in batches to a sink in a new scratch directory and return its path."""
    source = get_table_path(data_dir, name)
    path = create_scratch_dir(spark, "stream-output")
    schema = read_table(spark, data_dir, name).select(*columns).schema
    replay_table(
        spark, source, schema, DELIVERY_COUNT, lambda stream: sink_factory(stream, path)
    )
    return path


def _stream_archive_to_view(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    sink_factory: OutputFactory,
) -> DataFrame:
    path = _replay_table(spark, data_dir, "raw_samples", columns, sink_factory)
    return SnapshotTable(spark, path).read()


def _stream_messages_to_parquet(
    spark: SparkSession, data_dir: str, sink_factory: OutputFactory
) -> DataFrame:
    path = create_scratch_dir(spark, "stream-output")
    catch_up(spark, sink_factory(_read_message_stream(spark, data_dir), path))
    return spark.read.parquet(path)


def _adapt_to_weighted_records(
    spark: SparkSession, data_dir: str, sink_factory: OutputFactory
) -> OutputFactory:
    """Wrap a sink factory to decode messages and weight records by the site and method tables."""
    sites, methods = _read_static_tables(spark, data_dir)
    return lambda messages, path: sink_factory(
        with_weight(decode_records(messages), sites, methods), path
    )


def _enriched_metrics_sql(records_sql: str) -> str:
    site_join_sql = f"SELECT r.* FROM ({records_sql}) r LEFT JOIN site_info s ON r.site_id = s.site_id"
    return f"""
    SELECT * RENAME (unique_sites AS approx_unique_sites)
    FROM ({hourly_metrics_sql(join_methods_sql(site_join_sql))})
    """


_IS_CLOSED_SQL = f"""
window_start + INTERVAL 2 HOUR <= (SELECT max(ingestion_timestamp) FROM ({MESSAGE_RECORDS_SQL}))
"""

# Flag whether each record's hourly window was still open when its daily batch arrived.
_DELIVERED_BY_DAY_SQL = f"""
WITH delivered AS (
    SELECT *, (msg_timestamp >= '2025-03-30')::INT + (msg_timestamp >= '2025-03-31')::INT AS run
    FROM ({MESSAGE_RECORDS_SQL})
), runs AS (SELECT run, max(ingestion_timestamp) AS newest FROM delivered GROUP BY run)
SELECT *, coalesce(
    date_trunc('hour', ingestion_timestamp) + INTERVAL 2 HOUR
        > (SELECT max(newest) FROM runs WHERE runs.run < delivered.run),
    true) AS in_time
FROM delivered
"""


def consume_sample_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full consumer on all messages in one batch and return the closed hourly windows.

    The same run archives every record and publishes the live view. Each record is weighted by
    its join fan-out against the site catalog and lab methods.
    """
    sites, methods = _read_static_tables(spark, data_dir)
    job = consumer.SampleConsumer(
        _read_message_stream(spark, data_dir),
        create_scratch_dir(spark, "consumer"),
        sites,
        methods,
    )
    job.catch_up()
    return job.closed_hours()


# This statement and the next two count distinct sites exactly; the streaming jobs approximate.
CLOSED_HOURS_SQL = (
    f"{_enriched_metrics_sql(MESSAGE_RECORDS_SQL)} WHERE {_IS_CLOSED_SQL}"
)


def stream_metrics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed hourly windows from three daily runs, excluding dropped late records.

    Open window state persists across restarts, and a window is never updated once written.
    """
    messages = read_table(spark, data_dir, "sample_messages")
    sink_factory = _adapt_to_weighted_records(
        spark, data_dir, consumer.closed_hours_output
    )
    return spark.read.parquet(
        _replay(
            messages, assign_batch_by_time("msg_timestamp", DELIVERY_DAYS), sink_factory
        )
    )


CLOSED_HOURS_OF_DAILY_RUNS_SQL = f"""
{_enriched_metrics_sql(f"SELECT * FROM ({_DELIVERED_BY_DAY_SQL}) WHERE in_time")}
WHERE {_IS_CLOSED_SQL}
"""


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live hourly view after several batches, including open windows and late records.

    Intended for dashboards that cannot wait for a window to close. Any row may still change.
    """
    sink_factory = _adapt_to_weighted_records(
        spark, data_dir, consumer.live_view_output
    )
    path = _replay_table(
        spark, data_dir, "sample_messages", MESSAGE_SCHEMA.names, sink_factory
    )
    return SnapshotTable(spark, path).read()


LIVE_VIEW_SQL = _enriched_metrics_sql(MESSAGE_RECORDS_SQL)


def consume_live_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer as a service until it catches up with a topic, and return its live view.

    The service subscribes to a file-based topic at the latest offsets, skipping the first morning's
    backlog. The remaining messages arrive while it runs. The ``consume`` command runs the same
    service on a broker topic until a sink fails.
    """
    messages = read_table(spark, data_dir, "sample_messages")
    root = create_scratch_dir(spark, "consumer")
    with replaying(
        messages, assign_batch_by_time("msg_timestamp", [FIRST_START])
    ) as replay:
        replay.deliver(0)
        message_stream = FileTopic(replay.inbox, from_newest=True).subscribe(
            spark, root
        )
        job = consumer.SampleConsumer(
            message_stream, root, *_read_static_tables(spark, data_dir)
        )
        with job.serving() as queries:
            replay.deliver(1)
            drain_queries(queries)
    return job.all_hours()


def _exclude_backlog_sql(source_sql: str) -> str:
    return f"""
    SELECT * FROM ({source_sql}) m WHERE NOT EXISTS (
        SELECT 1 FROM sample_messages b WHERE b.msg_timestamp < '{FIRST_START}'
            AND b.partition_no = m.partition_no AND b.msg_offset >= m.msg_offset
    )
    """


LIVE_VIEW_AFTER_BACKLOG_SQL = _enriched_metrics_sql(
    _exclude_backlog_sql(MESSAGE_RECORDS_SQL)
)


def subscribe_from_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages consumed over two runs by a subscriber starting at the latest offsets.

    The subscriber skips the initial backlog but receives all messages sent during its downtime.
    Each row includes the run number and the message's archived record count.
    """
    messages = read_table(spark, data_dir, "sample_messages")
    root = create_scratch_dir(spark, "subscriber")
    archive_path = f"{root}/archive"
    receipts_path = f"{root}/receipts"
    with replaying(
        messages, assign_batch_by_time("msg_timestamp", (FIRST_START, *DOWNTIME))
    ) as replay:
        for run_no, (backlog_batch, live_batch) in enumerate([(0, 1), (2, 3)], start=1):
            replay.deliver(backlog_batch)
            message_stream = FileTopic(replay.inbox, from_newest=True).subscribe(
                spark, root
            )
            consumed = message_stream.select(
                *MESSAGE_METADATA_COLUMNS, F.lit(run_no).alias("run_no")
            )
            receipt_sink = build_parquet_sink(consumed, receipts_path)
            sinks = consumer.archive_output(message_stream, archive_path), receipt_sink
            with running(spark, *sinks, interval=timedelta(0)) as queries:
                replay.deliver(live_batch)
                drain_queries(queries)
    archived = spark.read.schema(RECEIVED_RECORD_SCHEMA).parquet(archive_path)
    counts = archived.groupBy(*MESSAGE_METADATA_COLUMNS).agg(
        F.count("*").alias("record_count")
    )
    receipts = spark.read.schema(consumed.schema).parquet(receipts_path)
    return receipts.join(counts, list(MESSAGE_METADATA_COLUMNS), "left").fillna(
        {"record_count": 0}
    )


SUBSCRIBE_FROM_NEWEST_SQL = f"""
SELECT partition_no, msg_offset, msg_timestamp,
    1 + (msg_timestamp >= '{DOWNTIME[0]}')::INTEGER AS run_no, count(record_no) AS record_count
FROM ({_exclude_backlog_sql("SELECT * FROM sample_messages")})
LEFT JOIN ({MESSAGE_RECORDS_SQL}) USING (partition_no, msg_offset, msg_timestamp) GROUP BY ALL
"""


def stream_raw_archive(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 3, 30, 12)
) -> DataFrame:
    """Archive each streamed record exactly once across a restart and return the raw archive.

    Records are written without enrichment or filtering so that every metric can be recomputed
    from the archive.
    """
    messages = read_table(spark, data_dir, "sample_messages")
    path = _replay(
        messages,
        assign_batch_by_time("msg_timestamp", [stop_at]),
        consumer.archive_output,
    )
    return read_archive(spark, path)


STREAM_RAW_ARCHIVE_SQL = PAYLOAD_RECORDS_SQL


def _consume_daily(
    messages: DataFrame, max_lead: timedelta | None = None
) -> consumer.SampleConsumer:
    root = create_scratch_dir(messages.sparkSession, "consumer")
    with replaying(
        messages, assign_batch_by_time("msg_timestamp", DELIVERY_DAYS)
    ) as replay:
        job = consumer.SampleConsumer(
            replay.stream, root, live_view=False, max_lead=max_lead
        )
        for _ in replay.deliveries():
            job.catch_up()
    return job


def hold_back_wrong_clocks(
    spark: SparkSession, data_dir: str, max_lead: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return hourly metrics for the field logger topic's closed windows and quarantined records.

    Clock skew in one logger could advance the watermark past every open window. Records timestamped
    more than ``max_lead`` after arrival are archived and quarantined instead of joining a window.
    """
    job = _consume_daily(read_table(spark, data_dir, "logger_messages"), max_lead)
    quarantined = hourly_chemistry(read_archive(spark, job.held_path))
    closed = job.closed_hours().select(
        F.lit("closed").alias("status"), *quarantined.columns
    )
    return closed.union(quarantined.select(F.lit("held"), "*")).drop("window_end")


HOLD_BACK_WRONG_CLOCKS_SQL = f"""
WITH sample_messages AS (SELECT * FROM logger_messages), delivered AS (
    SELECT *, (msg_timestamp >= '2025-03-30')::INT + (msg_timestamp >= '2025-03-31')::INT AS run,
        ingestion_timestamp > msg_timestamp + INTERVAL 1 HOUR AS held,
        date_trunc('hour', ingestion_timestamp) AS window_start
    FROM ({MESSAGE_RECORDS_SQL}) WHERE ingestion_timestamp IS NOT NULL
), runs AS (
    SELECT run, max(ingestion_timestamp) AS newest FROM delivered WHERE NOT held GROUP BY run
)
SELECT CASE WHEN held THEN 'held' ELSE 'closed' END AS status, window_start, waterbody_type,
    {METRICS_SQL}
FROM delivered
WHERE held OR run <= (SELECT min(run) FROM runs WHERE newest >= window_start + INTERVAL 2 HOUR)
GROUP BY ALL
"""


def find_inconsistent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed hourly windows with fewer records than the archive after three daily runs.

    The missing records arrived after the window closed, so these windows need reprocessing.
    """
    job = _consume_daily(read_table(spark, data_dir, "sample_messages"))
    stream_metrics = job.closed_hours()
    return detect_inconsistent_hours(
        stream_metrics, read_archive(spark, job.archive_path), job.lateness
    )


FIND_INCONSISTENT_HOURS_SQL = f"""
SELECT * FROM (
    SELECT date_trunc('hour', ingestion_timestamp) AS window_start, waterbody_type,
        count(*) FILTER (in_time) AS stream_count, count(*) AS batch_count,
        avg(ph_lab) FILTER (in_time) AS stream_avg_ph, avg(ph_lab) AS batch_avg_ph
    FROM ({_DELIVERED_BY_DAY_SQL}) GROUP BY ALL
)
WHERE stream_count <> batch_count AND {_IS_CLOSED_SQL}
"""


def repair_inconsistent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed windows of three daily runs, reprocessing those that dropped late records.

    Every served window then matches the archive; ``source_name`` identifies the recomputed ones.
    """
    job = _consume_daily(read_table(spark, data_dir, "sample_messages"))
    stream_metrics = job.closed_hours()
    versions = VersionStore(spark, create_scratch_dir(spark, "metric-versions"))
    Reprocessor(job.archive_path, versions).repair(
        stream_metrics, job.lateness, "repair"
    )
    return build_serving_view(versions.read_all(), versions.coverage(), stream_metrics)


REPAIR_INCONSISTENT_HOURS_SQL = f"""
WITH wrong AS ({FIND_INCONSISTENT_HOURS_SQL})
SELECT CASE WHEN window_start IN (SELECT window_start FROM wrong) THEN 'repair' ELSE 'live' END
        AS source_name,
    * EXCLUDE (unique_sites)
FROM ({hourly_metrics_sql(PAYLOAD_RECORDS_SQL)}) WHERE {_IS_CLOSED_SQL}
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that yield no records and return their metadata and rejection reason.

    The consumer skips these messages to keep running, so they would otherwise be silently dropped.
    The quarantine directory also retains their raw payloads.
    """
    quarantine = _stream_messages_to_parquet(spark, data_dir, feeds.quarantine_output)
    return quarantine.select(
        "partition_no", "msg_offset", "msg_timestamp", "byte_count", "reason"
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset, msg_timestamp, coalesce(octet_length(msg_value), 0) AS byte_count,
    CASE WHEN byte_count = 0 THEN 'empty' WHEN document IS NULL THEN 'not_json'
        ELSE 'no_records' END AS reason
FROM ({PARSED_MESSAGES_SQL}) WHERE NOT readable
"""


def stream_site_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed records from the site catalog, keeping its program ID in a separate column.

    ``site_known`` distinguishes an unmatched site from one whose catalog attributes are null.
    """
    sites = read_table(spark, data_dir, "site_info")
    return _stream_messages_to_parquet(
        spark,
        data_dir,
        lambda messages, path: feeds.build_site_enrichment_sink(messages, sites, path),
    )


STREAM_SITE_ENRICHMENT_SQL = f"""
SELECT partition_no, msg_offset, record_no, r.site_id, r.program_id, date_smp, ph_lab,
    s.program_id AS site_program_id, site_name, ecoregion_iii, site_elev,
    s.site_id IS NOT NULL AS site_known
FROM ({MESSAGE_RECORDS_SQL}) r LEFT JOIN site_info s ON r.site_id = s.site_id
"""


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed values more than three standard deviations from their site's historical mean.

    A baseline requires at least ten archived values with nonzero variance. The stream never updates
    baselines, so a persistent shift keeps raising alerts.
    """
    history = read_table(spark, data_dir, "raw_samples")
    return _stream_messages_to_parquet(
        spark,
        data_dir,
        lambda messages, path: feeds.build_alerts_sink(messages, history, path),
    )


STREAM_BASELINE_ALERTS_SQL = f"""
WITH baselines AS (
    SELECT site_id, measure_name, avg(measure_value) AS baseline_mean,
        stddev_samp(measure_value) AS deviation
    FROM ({MEASURE_VALUES_SQL}) GROUP BY ALL
    HAVING count(*) >= 10 AND min(measure_value) < max(measure_value)
), arriving AS (
    SELECT * FROM ({MESSAGE_RECORDS_SQL})
    UNPIVOT (measure_value FOR measure_name IN (ph_lab, so4_ueq_l, ca_ueq_l, anc_ueq_l))
)
SELECT partition_no, msg_offset, record_no, site_id, measure_name, measure_value, baseline_mean,
    (measure_value - baseline_mean) / deviation AS z_score
FROM arriving JOIN baselines USING (site_id, measure_name) WHERE abs(z_score) > 3
"""


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the streamed archive records within and across batches.

    Duplicates must match on all twelve columns. A sample replayed with a new timestamp is retained.
    """
    path = _replay_table(
        spark, data_dir, "raw_samples", RECORD_SCHEMA.names, feeds.unique_records_output
    )
    return read_archive(spark, path)


STREAM_DROP_RESENT_ROWS_SQL = "SELECT DISTINCT * FROM raw_samples"


def stream_latest_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample for each site, upserted after every batch.

    Intended for a map of current conditions. A late-arriving sample never overwrites a newer one.
    """
    columns = ("site_id", "date_smp", "ingestion_timestamp", *MEASURE_COLUMNS)
    return _stream_archive_to_view(
        spark, data_dir, columns, views.latest_by_site_output
    )


STREAM_LATEST_BY_SITE_SQL = f"""
SELECT site_id, date_smp, ingestion_timestamp, ph_lab, so4_ueq_l, ca_ueq_l, anc_ueq_l,
    count(*) OVER (PARTITION BY site_id) AS sample_count
FROM ({FINITE_SAMPLES_SQL})
WHERE site_id IS NOT NULL AND date_smp <= coalesce(ingestion_timestamp, date_smp)
QUALIFY row_number() OVER (
    PARTITION BY site_id ORDER BY date_smp DESC, ingestion_timestamp DESC, ph_lab DESC,
        so4_ueq_l DESC, ca_ueq_l DESC, anc_ueq_l DESC
) = 1
"""


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics over six-hour windows with a one-hour slide, updated after every batch.

    Gives dashboards smoother metrics than hourly tumbling windows when data arrives in bursts.
    """
    columns = ("waterbody_type", "ingestion_timestamp", *MEASURE_COLUMNS)
    return _stream_archive_to_view(
        spark, data_dir, columns, views.sliding_metrics_output
    )


STREAM_SLIDING_METRICS_SQL = f"""
SELECT date_trunc('hour', ingestion_timestamp) - to_hours(back) AS window_start,
    date_trunc('hour', ingestion_timestamp) + to_hours(6 - back) AS window_end,
    waterbody_type, {METRICS_SQL}
FROM (SELECT *, unnest(range(6)) AS back FROM ({FINITE_SAMPLES_SQL}))
WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each program's ingestion sessions, updated after every batch.

    More than an hour of inactivity ends a session, so gaps between sessions represent outages.
    """
    columns = ("program_id", "ingestion_timestamp")
    return _stream_archive_to_view(spark, data_dir, columns, views.feed_sessions_output)


STREAM_FEED_SESSIONS_SQL = """
WITH stamps AS (
    SELECT program_id, ingestion_timestamp AS stamp, count(*) AS records FROM raw_samples
    WHERE program_id IS NOT NULL AND ingestion_timestamp IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, stamp - lag(stamp) OVER (PARTITION BY program_id ORDER BY stamp) AS gap FROM stamps
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1 HOUR)
        OVER (PARTITION BY program_id ORDER BY stamp) AS session_no
    FROM gaps
)
SELECT program_id, min(stamp) AS first_ingested, max(stamp) AS last_ingested,
    sum(records)::BIGINT AS sample_count
FROM numbered GROUP BY program_id, session_no
"""
