from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarnflow.session import run_concurrently, settings
from tarnflow.sources import archive, scratch, storage
from tarnflow.sources.snapshots import SnapshotTable, partition_by_period
from tarnflow.sources.tables import spread
from tests.building import (
    CORRUPT_BYTES,
    at,
    get_physical_plan,
    records,
    collect_sorted_rows,
)


def test_read_range_is_inclusive_and_prunes_partitions(spark, tmp_path):
    timestamps = [at(-1), at(0), at(24), at(24.001), at(72), None]
    records_df = records(spark, *({"ingestion_timestamp": ts} for ts in timestamps))
    archive.write_archive(records_df, str(tmp_path))
    for file in (tmp_path / "ingestion_day=2025-03-06").glob("*.parquet"):
        file.write_bytes(CORRUPT_BYTES)
    in_range_df = archive.read_range(spark, str(tmp_path), at(0), at(24))
    assert collect_sorted_rows(in_range_df, "ingestion_timestamp") == [
        (at(0),),
        (at(24),),
    ]
    assert "GreaterThanOrEqual(ingestion_timestamp" in get_physical_plan(in_range_df)
    windows = archive.get_affected_windows(
        records(spark, {"ingestion_timestamp": at(-0.5)}, {})
    )
    in_windows_df = archive.read_spans(spark, str(tmp_path), windows)
    assert collect_sorted_rows(in_windows_df, "ingestion_timestamp") == [
        (None,),
        (at(-1),),
    ]


@pytest.mark.parametrize("write", [archive.write_archive, storage.write_parquet])
def test_read_spans_returns_only_affected_hours_regardless_of_day_count(
    spark, tmp_path, write
):
    def make_records(hours):
        return records(spark, *({"ingestion_timestamp": at(hour)} for hour in hours))

    def read_affected_windows(hours):
        return archive.read_spans(
            spark, str(tmp_path), archive.get_affected_windows(make_records(hours))
        )

    write(make_records([-5, 0.999, 1, 2, 3.999, 4]), str(tmp_path))
    for days in (1, 21, 400):
        result_df = read_affected_windows(
            [24 * day + hour for day in range(days) for hour in (1.5, 3)]
        )
        assert collect_sorted_rows(result_df, "ingestion_timestamp") == [
            (at(1),),
            (at(3.999),),
        ]
        assert "GreaterThanOrEqual(ingestion_timestamp" in get_physical_plan(result_df)
    assert read_affected_windows([]).count() == 0


def test_spread_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert spread(partitioned_df) is partitioned_df
    assert 2 * spread(partitioned_df.coalesce(1)).rdd.getNumPartitions() >= cores


def test_probe_archive_reports_each_status(spark, tmp_path):
    archive_dir = tmp_path / "archive"

    def get_status():
        return archive.probe_archive(spark, str(archive_dir)).status

    assert get_status() == "missing"
    archive_dir.mkdir()
    assert get_status() == "empty"
    storage.write_parquet(records(spark), str(archive_dir))
    assert get_status() == "empty"
    storage.write_parquet(records(spark, {}), str(archive_dir))
    assert get_status() == "ready"
    (archive_dir / "z.parquet").write_bytes(CORRUPT_BYTES)
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert get_status() == "failed"


def test_read_archive_applies_declared_schema_to_external_files(spark, tmp_path):
    external_df = spark.sql("SELECT 7 AS BATCH_ID, 'x' AS extra, 'a' AS SITE_ID")
    for df in (external_df, records(spark, {"site_id": "b", "ph_lab": 6.0})):
        storage.write_parquet(df, str(tmp_path), mode="append")
    actual = collect_sorted_rows(
        archive.read_archive(spark, str(tmp_path)), "site_id", "ph_lab", "batch_id"
    )
    assert actual == [("a", None, 7), ("b", 6.0, None)]


def test_write_parquet_stores_timestamp_statistics_and_preserves_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    storage.write_parquet(
        spark.range(1).select(F.lit(at(0))).coalesce(1), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
    assert spark.conf.getAll == original_conf


def test_snapshot_builds_on_previous_version_and_failed_publish_has_no_effect(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    assert not table.exists()
    table.publish(spark.range(1))
    for _ in range(4):
        table.publish(table.read().select((F.col("id") + 1).alias("id")))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("id"))
        )
    table.publish(spark.range(9), number=4)
    with pytest.raises(ValueError):
        table.publish(spark.range(9), number=0)
    assert collect_sorted_rows(table.read()) == [(4,)]


def test_old_snapshot_stays_readable_until_retention_expires(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).publish(spark.range(1))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    old_snapshot_df = table.read()
    for _ in range(5):
        table.publish(spark.range(3))
    assert collect_sorted_rows(old_snapshot_df) == [(0,), (1,)]
    table.retention = timedelta(0)
    table.publish(spark.range(4))
    assert table.unused_folders() == [str(previous_run_dir)]
    assert table.read().count() == 4


def test_upsert_does_not_rewrite_unaffected_partitions(spark, either_join, tmp_path):
    def make_records(*hours):
        records_df = records(
            spark, *({"date_smp": hour and at(hour)} for hour in hours)
        )
        return records_df.select("date_smp", F.lit("new").alias("state"))

    table = SnapshotTable(spark, str(tmp_path), retention=timedelta(0))
    table.publish(
        make_records(None, 1, 2, 30, 60),
        part_by=partition_by_period("date_smp", days=1),
    )
    unaffected_files = set(table.read(around=make_records(30)).inputFiles())
    table.upsert(
        make_records(None, 1, 60, 90),
        ["date_smp"],
        lambda _: make_records(1, 90),
        {"state": "old"},
    )
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    expected = [(at(1), "new"), (at(2), "old"), (at(30), "old"), (at(90), "new")]
    assert collect_sorted_rows(table.read()) == expected


@pytest.mark.parametrize("days", [3, 20])
def test_range_partitioned_publish_writes_one_file_per_partition(spark, tmp_path, days):
    original_conf = spark.conf.getAll
    records_df = records(
        spark, *({"date_smp": at(24 * (n % days))} for n in range(3 * days))
    )
    table = SnapshotTable(spark, str(tmp_path))
    table.publish(
        records_df.coalesce(1),
        part_by=partition_by_period("date_smp", days=1),
        ranged_by="date_smp",
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(records_df)
    assert len(table.read().inputFiles()) == days
    assert spark.conf.getAll == original_conf


def test_temporary_folder_is_created_under_scratch_root_and_cleaned_up(spark):
    scratch_root = scratch.get_scratch_root(spark)
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(f"{scratch_root}/") and storage.exists(
            spark, temp_dir
        )
    assert not storage.exists(spark, temp_dir) and storage.exists(spark, scratch_root)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize("target", ["data", "data/", "data/inner", "."])
def test_rejects_overlapping_source_and_target_paths(spark, tmp_path, target):
    storage.validate_disjoint_paths(spark, f"{tmp_path}/data", f"{tmp_path}/data2")
    with pytest.raises(ValueError, match="overlaps"):
        storage.validate_disjoint_paths(
            spark, f"file:{tmp_path}/data", f"{tmp_path}/{target}"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: finished.append(True)])
    assert finished == [True]


def test_run_concurrently_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("job.owner", "caller")
    assert run_concurrently(spark, [lambda: sc.getLocalProperty("job.owner")]) == [
        "caller"
    ]
