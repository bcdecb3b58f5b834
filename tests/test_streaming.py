import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tarnflow.operators.joins import join_lookup
from tarnflow.operators.reconciliation import detect_inconsistent_hours
from tarnflow.schemas import RECORD_SCHEMA
from tarnflow.session import settings
from tarnflow.sources.archive import read_archive, read_range, read_spans, write_archive
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import write_parquet
from tarnflow.sources.topics import FileTopic, stream_parquet_dir, open_topic
from tarnflow.streaming import feeds, views
from tarnflow.streaming.consumer import SampleConsumer, archive_output
from tarnflow.streaming.outputs import catch_up, build_foreach_batch_sink
from tarnflow.streaming.replay import replay_table, stream_in_place
from tests.building import (
    TRUNCATED_TEXT,
    CORRUPT_BYTES,
    NAN,
    at,
    with_read_counter,
    messages,
    methods,
    records,
    collect_sorted_rows,
    sent,
    sites,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def topic(inbox) -> FileTopic:
    return FileTopic(inbox)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def simulate_crash_before_commit(output_path: str) -> None:
    """Delete the latest checkpoint commit, leaving the last micro-batch written but uncommitted."""
    commits_dir = Path(output_path) / "_progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def process_batch_twice(spark, inbox, sink, *rows) -> None:
    """Process the rows as a micro-batch, then reprocess it after a simulated crash."""
    write_parquet(records(spark, *rows), inbox, mode="append")
    catch_up(spark, sink)
    simulate_crash_before_commit(sink.path)
    catch_up(spark, sink)


def test_late_records_update_archive_and_live_view_but_not_finalized_windows(
    spark, topic, out
):
    def send_and_consume(*payloads):
        topic.send(messages(spark, *payloads))
        consumer = SampleConsumer(topic.subscribe(spark), out)
        consumer.catch_up()
        return consumer

    def collect_window_counts(df):
        return collect_sorted_rows(df, "window_start", "sample_count")

    consumer = send_and_consume([sent(0.5), sent(1.5), sent(2), {}], TRUNCATED_TEXT)
    assert collect_window_counts(spark.read.parquet(consumer.metrics_path)) == [
        (at(0), 1)
    ]
    for path in (consumer.archive_path, consumer.metrics_path, consumer.live_view_path):
        simulate_crash_before_commit(path)
    send_and_consume([sent(0.6), sent(1.6), sent(3.999)])
    consumer.catch_up()

    metrics_df = spark.read.parquet(consumer.metrics_path)
    archive_df = read_archive(spark, consumer.archive_path)
    assert collect_window_counts(metrics_df) == [(at(0), 1), (at(1), 2)]
    live_df = SnapshotTable(spark, consumer.live_view_path).read()
    assert collect_window_counts(live_df) == [
        (at(0), 2),
        (at(1), 2),
        (at(2), 1),
        (at(3), 1),
    ]
    assert archive_df.count() == 7
    inconsistent_df = detect_inconsistent_hours(
        metrics_df, archive_df, consumer.lateness
    )
    assert collect_sorted_rows(
        inconsistent_df, "window_start", "stream_count", "batch_count"
    ) == [(at(0), 1, 2)]


def test_first_batch_is_never_late_and_metrics_are_weighted(
    spark, either_join, topic, out
):
    old_record = {"ingestion_timestamp": "1904-01-01T00:30:00"}
    matched_record = sent(0, site_id="a", program_id="p", ph_lab=4.0)
    topic.send(
        messages(
            spark,
            [matched_record, sent(0, site_id="b", ph_lab=11.0), sent(2), old_record],
        )
    )
    sites_df = sites(spark, *[{"site_id": "a", "program_id": "other"}] * 2)
    methods_df = methods(spark, *[{"program_id": "p"}] * 3)
    consumer = SampleConsumer(
        topic.subscribe(spark), out, sites_df, methods_df, console=True
    )
    consumer.catch_up()
    columns = ("window_start", "avg_ph", "sample_count", "approx_unique_sites")
    assert collect_sorted_rows(spark.read.parquet(consumer.metrics_path), *columns) == [
        (datetime(1904, 1, 1), None, 1, 0),
        (at(0), 5.0, 7, 2),
    ]


def test_backfill_with_old_modification_times_is_archived(spark, topic, out):
    sink = archive_output(topic.subscribe(spark), out)
    topic.send(messages(spark, [sent(1)]))
    catch_up(spark, sink)
    existing_files = set(Path(topic.path).iterdir())
    topic.send(messages(spark, [sent(2)]))
    eight_days_ago = time.time() - 8 * 86_400
    for file in set(Path(topic.path).iterdir()) - existing_files:
        os.utime(file, (eight_days_ago, eight_days_ago))
    catch_up(spark, sink)
    assert read_archive(spark, out).count() == 2


def test_read_range_prunes_partitions_of_streamed_archive(spark, topic, out):
    topic.send(messages(spark, [sent(1), sent(30), {}]))
    catch_up(spark, archive_output(topic.subscribe(spark), out))
    (out_of_range_file,) = Path(out, "ingestion_day=2025-03-04").glob("*.parquet")
    out_of_range_file.write_bytes(CORRUPT_BYTES)
    assert collect_sorted_rows(
        read_range(spark, out, at(0), at(2)), "ingestion_timestamp"
    ) == [(at(1),)]


def test_latest_starting_offsets_skip_backlog_only_on_first_start(spark, inbox, out):
    topic = open_topic(f"{inbox}?startingOffsets=latest")
    for offset in range(3):
        topic.send(messages(spark, [sent(offset)], first_offset=offset))
        catch_up(spark, archive_output(topic.subscribe(spark, out), out))
    assert collect_sorted_rows(read_archive(spark, out), "ingestion_timestamp") == [
        (at(1),),
        (at(2),),
    ]


def test_far_future_records_are_archived_and_reported_without_advancing_watermark(
    spark, topic, out
):
    consumer = SampleConsumer(
        topic.subscribe(spark), out, live_view=False, max_lead=timedelta(hours=3)
    )
    for batch in ([sent(0.5), sent(24 * 365), {}], [sent(0.6), sent(3), sent(3.001)]):
        topic.send(messages(spark, batch))
        consumer.catch_up()
    metrics_df, future_df = (
        spark.read.parquet(path) for path in (consumer.metrics_path, consumer.held_path)
    )
    assert collect_sorted_rows(metrics_df, "window_start", "sample_count") == [
        (at(0), 2)
    ]
    future_rows = collect_sorted_rows(future_df, "ingestion_timestamp", "msg_timestamp")
    assert future_rows == [(at(3.001), at(0)), (at(24 * 365), at(0))]
    assert read_archive(spark, consumer.archive_path).count() == 6


def test_enrichment_splits_skewed_join_key_across_tasks_without_broadcast(
    spark, topic, out
):
    batch = [
        {"SITE_ID": "hot" if n % 2 else str(n), "PH_LAB": n / 7} for n in range(200)
    ]
    topic.send(messages(spark, *[batch] * 80).repartition(8))
    sites_df = sites(
        spark, *({"site_id": site} for site in ("hot", *map(str, range(200))))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with settings(spark, skew_join_conf):
        catch_up(
            spark,
            feeds.build_site_enrichment_sink(topic.subscribe(spark), sites_df, out),
        )
    hot_site_df = spark.read.parquet(out).filter("site_id = 'hot'")
    rows_per_task = [
        count
        for _, count in hot_site_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_task) == 8000 and max(rows_per_task) <= 4000


def test_serve_stops_all_queries_when_one_fails(spark, topic, out):
    Path(topic.path, "part-0.parquet").write_bytes(CORRUPT_BYTES)
    with pytest.raises(StreamingQueryException):
        SampleConsumer(topic.subscribe(spark), out).serve(timedelta(seconds=1))
    assert spark.streams.active == []


def test_malformed_messages_are_quarantined_exactly_once_with_raw_payload(
    spark, topic, out
):
    sink = feeds.quarantine_output(topic.subscribe(spark), out)
    for offset in (0, 10):
        # Synthetic non-UTF-8 payload, resent at a later offset.
        topic.send(messages(spark, b"\xff\xfe", [{}], first_offset=offset))
        catch_up(spark, sink)
        simulate_crash_before_commit(out)
    catch_up(spark, sink)
    actual = collect_sorted_rows(
        spark.read.parquet(out), "msg_offset", "msg_value", "reason"
    )
    assert actual == [(0, b"\xff\xfe", "not_json"), (10, b"\xff\xfe", "not_json")]


def test_enrichment_distinguishes_unknown_site_from_site_with_null_attributes(
    spark, either_join, topic, out
):
    topic.send(messages(spark, [{"SITE_ID": site} for site in ("a", "b", "c", None)]))
    sites_df = sites(
        spark, *[{"site_id": "a", "program_id": "p"}] * 2, {"site_id": "b"}, {}
    )
    catch_up(
        spark, feeds.build_site_enrichment_sink(topic.subscribe(spark), sites_df, out)
    )
    assert collect_sorted_rows(
        spark.read.parquet(out), "site_id", "site_program_id", "site_known"
    ) == [
        (None, None, False),
        ("a", "p", True),
        ("a", "p", True),
        ("b", None, True),
        ("c", None, False),
    ]


def test_alerts_require_sufficient_history_with_nonzero_variance(
    spark, either_join, topic, out
):
    ph_by_site = {
        "varied": [5.0, 7.0] * 5,
        "short": [5.0, 7.0] * 4 + [6.0, NAN],
        "constant": [6.1] * 12,
    }
    history = [
        {"site_id": site, "ph_lab": ph}
        for site, values in ph_by_site.items()
        for ph in values
    ]
    batch = [
        {"SITE_ID": site, "PH_LAB": ph}
        for site in ph_by_site
        for ph in (2.0, 9.0, 10.0)
    ]
    topic.send(messages(spark, batch))
    catch_up(
        spark,
        feeds.build_alerts_sink(topic.subscribe(spark), records(spark, *history), out),
    )
    actual = collect_sorted_rows(
        spark.read.parquet(out), "site_id", "measure_value", "baseline_mean"
    )
    assert actual == [("varied", 2.0, 6.0), ("varied", 10.0, 6.0)]


def test_deduplicates_records_across_batches_and_restarts(spark, inbox, out):
    sink = feeds.unique_records_output(
        stream_parquet_dir(spark, inbox, RECORD_SCHEMA), out
    )
    record = {"ingestion_timestamp": at(0), "site_id": "a", "ph_lab": NAN}
    process_batch_twice(spark, inbox, sink, record, record, {})
    variants = [
        {**record, "ph_lab": None},
        {**record, "site_id": "A"},
        {**record, "batch_id": 2},
    ]
    process_batch_twice(spark, inbox, sink, record, {}, *variants)
    assert (
        read_archive(spark, out).count()
        == read_archive(spark, out).distinct().count()
        == 5
    )


def test_deduplication_compares_only_stored_records_matching_batch(
    spark, inbox, out, monkeypatch
):
    sink = feeds.unique_records_output(
        stream_parquet_dir(spark, inbox, RECORD_SCHEMA), out
    )
    stored_rows = [
        {"ingestion_timestamp": at(hour), "batch_id": n}
        for hour in range(5)
        for n in (1, 2)
    ]
    join_counts = []

    def spy_join_lookup(df, *args):
        join_counts.append((df.count(), (matched_df := join_lookup(df, *args)).count()))
        return matched_df

    monkeypatch.setattr(feeds, "join_lookup", spy_join_lookup)
    for batch in (stored_rows, [stored_rows[0], stored_rows[-1]]):
        write_parquet(records(spark, *batch), inbox, mode="append")
        catch_up(spark, sink)
    assert join_counts == [(0, 0), (4, 2)]


def test_duplicate_lookup_scans_each_join_side_once(
    spark, either_join, inbox, out, monkeypatch
):
    stream_df, input_counter = with_read_counter(
        stream_parquet_dir(spark, inbox, RECORD_SCHEMA)
    )
    sink = feeds.unique_records_output(stream_df, out)
    stored_counters, read_counts = [], []

    def spy_read_spans(*args):
        stored_df, counter = with_read_counter(read_spans(*args))
        stored_counters.append(counter)
        return stored_df

    monkeypatch.setattr(feeds, "read_spans", spy_read_spans)
    for batch_ids in ((1, 2, 3), (3, 4)):
        write_parquet(
            records(spark, *({"batch_id": n} for n in batch_ids)), inbox, mode="append"
        )
        catch_up(spark, sink)
        read_counts.append((input_counter.value, stored_counters[-1].value))
    assert collect_sorted_rows(read_archive(spark, out), "batch_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    # Each micro-batch is also scanned for the write. The first has no stored records to look up.
    assert read_counts == [(3, 0), (3 + 2 * 2, 3)]


def test_deduplicates_against_preexisting_archive(spark, either_join, inbox, out):
    stored_rows = {}, {"site_id": "a"}, {"ingestion_timestamp": at(0.5), "ph_lab": NAN}
    write_archive(records(spark, *stored_rows), out)
    sink = feeds.unique_records_output(
        stream_parquet_dir(spark, inbox, RECORD_SCHEMA), out
    )
    # The first new row has a hash collision with a stored row because the hash skips nulls.
    new_rows = {"program_id": "a"}, {"ingestion_timestamp": at(0.5)}
    process_batch_twice(spark, inbox, sink, *stored_rows, *new_rows, *new_rows)
    write_parquet(records(spark), inbox, mode="append")
    catch_up(spark, sink)
    assert (
        read_archive(spark, out).count()
        == read_archive(spark, out).distinct().count()
        == 5
    )


def test_latest_by_site_keeps_newest_sample_and_is_idempotent(spark, inbox, out):
    sink = views.latest_by_site_output(
        stream_parquet_dir(spark, inbox, RECORD_SCHEMA), out
    )
    latest_sample = {"site_id": "a", "date_smp": at(5)}
    process_batch_twice(
        spark,
        inbox,
        sink,
        {**latest_sample, "ph_lab": 6.0},
        {**latest_sample, "ph_lab": NAN},
    )
    future_sample = {"site_id": "a", "date_smp": at(9), "ingestion_timestamp": at(8)}
    older_sample = {"site_id": "a", "date_smp": at(1), "ph_lab": 9.0}
    process_batch_twice(
        spark,
        inbox,
        sink,
        older_sample,
        future_sample,
        {"site_id": "b"},
        {"date_smp": at(1)},
    )
    latest_df = SnapshotTable(spark, out).read()
    actual = collect_sorted_rows(
        latest_df, "site_id", "date_smp", "ph_lab", "sample_count"
    )
    assert actual == [("a", at(5), 6.0, 3)]


def test_late_record_merges_two_sessions(spark, inbox, out):
    sink = views.feed_sessions_output(
        stream_parquet_dir(spark, inbox, RECORD_SCHEMA), out
    )

    def process_and_collect(*hours):
        rows = [{"program_id": "p", "ingestion_timestamp": at(hour)} for hour in hours]
        process_batch_twice(spark, inbox, sink, *rows, {"program_id": "p"})
        return collect_sorted_rows(SnapshotTable(spark, out).read())

    assert process_and_collect(0.5, 1.5, 2.501) == [
        ("p", at(0.5), at(1.5), 2),
        ("p", at(2.501), at(2.501), 1),
    ]
    assert process_and_collect(2) == [("p", at(0.5), at(2.501), 4)]


def test_streams_existing_directory_in_place_into_sliding_windows(spark, inbox, out):
    write_parquet(records(spark, {"ingestion_timestamp": at(5.5)}, {}), inbox)
    catch_up(
        spark,
        views.sliding_metrics_output(stream_in_place(spark, inbox, RECORD_SCHEMA), out),
    )
    actual = collect_sorted_rows(
        SnapshotTable(spark, out).read(), "window_start", "window_end", "sample_count"
    )
    assert actual == [(at(hour), at(hour + 6), 1) for hour in range(6)]


@pytest.mark.parametrize("file_count", [1, 6], ids=["dealt", "in_place"])
def test_replay_table_emits_all_rows_across_multiple_batches(
    spark, inbox, out, file_count
):
    source_df = spark.range(12, numPartitions=file_count)
    write_parquet(source_df, inbox)
    batches = []

    def build_sink(stream_df):
        return build_foreach_batch_sink(
            stream_df, out, lambda df, _: batches.append(collect_sorted_rows(df))
        )

    replay_table(spark, inbox, source_df.schema, 3, build_sink)
    assert [len(batch) for batch in batches] == [4, 4, 4]
    assert sorted(row for batch in batches for row in batch) == collect_sorted_rows(
        source_df
    )
