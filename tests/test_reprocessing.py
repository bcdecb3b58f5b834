from contextlib import suppress
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tarnflow.operators.metrics import hourly_metrics
from tarnflow.operators.reconciliation import compare_metrics, build_serving_view
from tarnflow.plans import refresh
from tarnflow.plans.refresh import IncrementalMetrics, WorkingArchive
from tarnflow.plans.reprocess import Reprocessor
from tarnflow.plans.withdrawal import CorrectableArchive
from tarnflow.sources.archive import read_archive
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import write_parquet
from tarnflow.sources.versions import VersionStore
from tests.building import CORRUPT_BYTES, at, methods, records, collect_sorted_rows


def make_records_at_hours(spark, *hours, **fields):
    return records(
        spark, *({"ingestion_timestamp": at(hour), **fields} for hour in hours)
    )


@pytest.fixture
def job(spark, tmp_path):
    methods_df = methods(spark, *[{"program_id": "p"}] * 3)
    return Reprocessor(
        f"{tmp_path}/archive", VersionStore(spark, f"{tmp_path}/metrics"), methods_df
    )


def test_rerun_overwrites_only_its_own_version(spark, tmp_path, job):
    write_parquet(
        make_records_at_hours(spark, 0, 0.5, 1, 2, program_id="p"), job.archive
    )
    report = job.reprocess(at(0), at(1), "a")
    assert report.path == f"{tmp_path}/metrics/version_a"
    assert report.stage_counts == {
        "read": 4,
        "in_range": 3,
        "enriched": 9,
        "written": 2,
    }
    assert len(report.preview) == 2
    job.reprocess(at(0), at(9), run_time=at(13.5))
    job.reprocess(at(2), at(2), "a")
    empty_report = job.reprocess(at(50), at(60), "none")
    assert empty_report.stage_counts == {
        "read": 4,
        "in_range": 0,
        "enriched": 0,
        "written": 0,
    }
    (tmp_path / "metrics" / "_spark_metadata").mkdir()
    (tmp_path / "metrics" / "version_notes.txt").touch()
    assert collect_sorted_rows(job.versions.inventory()) == [
        ("version_a", 1, 3, at(2), at(2)),
        ("version_none", 0, 0, None, None),
        ("version_reprocessed_20250303_133000", 3, 12, at(0), at(2)),
    ]


def test_daily_version_covers_2000_days_up_to_run_time(spark, job):
    start_hour = -2000 * 24
    write_parquet(
        make_records_at_hours(spark, start_hour - 0.01, start_hour, 0, 0.01),
        job.archive,
    )
    assert job.reprocess_daily(at(0)).stage_counts["in_range"] == 2
    job.reprocess_daily(at(1))
    job.reprocess_daily(at(24))
    assert job.versions.ids() == ["daily_20250303", "daily_20250304"]


def test_reprocess_skips_empty_archive_and_raises_on_corrupt_file(spark, tmp_path, job):
    assert job.reprocess(at(0), at(1)) is None
    write_parquet(records(spark), job.archive)
    assert job.reprocess_daily(at(0)) is None
    (tmp_path / "archive" / "z.parquet").write_bytes(CORRUPT_BYTES)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job.reprocess(at(0), at(1))
    assert not (tmp_path / "metrics").exists()
    assert collect_sorted_rows(job.versions.inventory()) == []


def test_reprocess_rejects_unsafe_ids_and_reversed_ranges(spark, job):
    write_parquet(make_records_at_hours(spark, 0), job.archive)
    with pytest.raises(ValueError, match="an id"):
        job.reprocess(at(0), at(1), "a/../../archive")
    with pytest.raises(ValueError, match="before its start"):
        job.reprocess(at(1), at(0))


def test_repair_reprocesses_only_hours_with_missing_records(spark, job):
    hours = (0.5, 1.2, 2.5, 3.2, 4, 9)
    lateness = timedelta(hours=1)
    live_df = hourly_metrics(make_records_at_hours(spark, *hours[:-1]))
    write_parquet(make_records_at_hours(spark, *hours), job.archive)
    assert job.repair(live_df, lateness) is None

    decades_ago = -24 * 365 * 24
    write_parquet(
        make_records_at_hours(spark, decades_ago, 1.7, 3.7), job.archive, mode="append"
    )
    assert job.repair(live_df, lateness, "fix").stage_counts["in_range"] == 5
    assert (
        job.repair(live_df, lateness, "recent", since=at(3.5)).stage_counts["in_range"]
        == 2
    )
    serving_df = build_serving_view(
        job.versions.read_all(), job.versions.coverage(), live_df
    )
    assert collect_sorted_rows(
        serving_df, "window_start", "source_name", "sample_count"
    ) == [
        (at(decades_ago), "fix", 1),
        (at(0), "live", 1),
        (at(1), "fix", 2),
        (at(2), "live", 1),
        (at(3), "recent", 2),
        (at(4), "live", 1),
    ]


def test_failed_write_preserves_existing_version_and_adds_none(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    metrics_df = hourly_metrics(make_records_at_hours(spark, 0, 1))
    store.write(metrics_df, "a", at(0), at(2))
    failing_df = metrics_df.withColumn(
        "avg_ph", F.raise_error("stopped").cast("double")
    )
    for version_id in "ab":
        with pytest.raises(Exception, match="stopped"):
            store.write(failing_df, version_id, at(0), at(2))
    (tmp_path / "version_unfinished").mkdir()
    assert collect_sorted_rows(store.inventory(), "version_name", "row_count") == [
        ("version_a", 2)
    ]


def test_compare_metrics_detects_differences_beyond_rounding_error(spark):
    old_df = make_records_at_hours(spark, 0, 1, 2, 3, ca_ueq_l=5.0)
    new_df = (
        make_records_at_hours(spark, 1, 4, ca_ueq_l=5.0 + 1e-12)
        .union(make_records_at_hours(spark, 2, ca_ueq_l=5.1))
        .union(make_records_at_hours(spark, 3))
    )
    diff_df = compare_metrics(hourly_metrics(old_df), hourly_metrics(new_df))
    statuses = [
        status for _, status in collect_sorted_rows(diff_df, "window_start", "status")
    ]
    assert statuses == ["removed", "same", "changed", "changed", "added"]


def test_serving_view_uses_latest_version_covering_the_full_hour(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.write(
        hourly_metrics(make_records_at_hours(spark, 0, 1, 2, 3, 4)),
        "older",
        at(0),
        at(4),
    )
    newer_end = at(3) + timedelta(seconds=1)
    store.write(
        hourly_metrics(make_records_at_hours(spark, 0.5, 1, 3)),
        "newer",
        at(0.5),
        newer_end,
    )
    live_df = hourly_metrics(make_records_at_hours(spark, -1, 2, 4))
    serving_df = build_serving_view(store.read_all(), store.coverage(), live_df)
    assert collect_sorted_rows(serving_df, "window_start", "source_name") == [
        (at(-1), "live"),
        (at(0), "older"),
        (at(1), "newer"),
        (at(3), "older"),
        (at(4), "live"),
    ]


def test_refresh_replaces_affected_hours_and_is_idempotent(spark, tmp_path):
    archive = WorkingArchive(spark, f"{tmp_path}/archive", f"{tmp_path}/additions")
    write_parquet(
        make_records_at_hours(spark, 0, 1, 30, waterbody_type="Lake"), archive.original
    )
    incremental_metrics = IncrementalMetrics(
        archive, SnapshotTable(spark, f"{tmp_path}/metrics")
    )
    incremental_metrics.initialize()
    late_df = make_records_at_hours(spark, 1.5, 50, waterbody_type="Pond").union(
        records(spark, {})
    )
    for _ in range(2):
        incremental_metrics.add(late_df, "late")
        columns = ("window_start", "waterbody_type", "sample_count", "refreshed")
        assert collect_sorted_rows(incremental_metrics.table.read(), *columns) == [
            (at(0), "Lake", 1, False),
            (at(1), "Lake", 1, True),
            (at(1), "Pond", 1, True),
            (at(30), "Lake", 1, False),
            (at(50), "Pond", 1, True),
        ]
        assert archive.read().count() == 6
    assert read_archive(spark, archive.original).count() == 3


def test_refresh_aggregates_only_affected_hours(spark, tmp_path, monkeypatch):
    archive = WorkingArchive(spark, f"{tmp_path}/archive", f"{tmp_path}/additions")
    write_parquet(make_records_at_hours(spark, *range(24 * 30)), archive.original)
    incremental_metrics = IncrementalMetrics(
        archive, SnapshotTable(spark, f"{tmp_path}/metrics")
    )
    incremental_metrics.initialize()
    row_counts = []
    monkeypatch.setattr(
        refresh,
        "hourly_metrics",
        lambda df: row_counts.append(df.count()) or hourly_metrics(df),
    )
    incremental_metrics.add(
        make_records_at_hours(spark, *range(0, 24 * 30, 12)), "late"
    )
    assert row_counts == [2 * 60]


@pytest.mark.parametrize("stopped_at", [None, "records", "metrics"])
def test_withdrawal_can_be_retried_after_partial_failure(spark, tmp_path, stopped_at):
    null_timestamp_df = records(spark, {"batch_id": 1})
    faulty_df = make_records_at_hours(spark, 0, 0, 30, batch_id=1, ph_lab=20.0).union(
        null_timestamp_df
    )
    archive = CorrectableArchive(spark, str(tmp_path))
    archive.initialize(
        faulty_df.union(make_records_at_hours(spark, 0.5, 60, ph_lab=6.0))
    )
    batches_df = records(spark, {"batch_id": 1}, {"batch_id": 1}, {})
    if stopped_at:
        getattr(archive, stopped_at).upsert = Mock(side_effect=OSError)
    with suppress(OSError):
        archive.withdraw(batches_df)

    archive = CorrectableArchive(spark, str(tmp_path))
    archive.withdraw(batches_df)
    assert collect_sorted_rows(
        read_archive(spark, archive.withdrawn_path)
    ) == collect_sorted_rows(faulty_df)
    assert collect_sorted_rows(
        archive.balance(), "window_start", "withdrawn_count", "kept_count", "avg_ph"
    ) == [
        (None, 1, 0, None),
        (at(0), 2, 1, 6.0),
        (at(30), 1, 0, None),
        (at(60), 0, 1, 6.0),
    ]
