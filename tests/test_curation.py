import pytest
from pyspark.sql import functions as F

from tarnflow.operators import partitioning
from tarnflow.operators.cells import parse_samples
from tarnflow.operators.revisions import (
    get_revisions_as_of,
    revision_history,
    get_revisions,
)
from tarnflow.operators.samples import (
    find_conflicting_values,
    current_samples,
    upsert_samples,
)
from tarnflow.plans import curation
from tarnflow.plans.curation import SplitReport
from tarnflow.plans.release import release_dataset
from tarnflow.schemas import SAMPLE_SCHEMA
from tarnflow.session import settings
from tarnflow.sources import snapshots
from tarnflow.sources.archive import read_archive, write_archive
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import write_parquet
from tests.building import (
    INF,
    NAN,
    at,
    with_read_counter,
    records,
    collect_sorted_rows,
    sheet,
    count_shuffles,
    sites,
)
from tests.comparing import assert_same_table

SAMPLE_A = {"site_id": "a", "date_smp": at(0)}


@pytest.fixture
def write_shuffles(spark, monkeypatch):
    """Record the shuffle count of each snapshot write, with automatic broadcast joins disabled."""
    shuffle_counts = []

    def write_spy(df, *args, **options):
        shuffle_counts.append(count_shuffles(df))
        write_parquet(df, *args, **options)

    monkeypatch.setattr(snapshots, "write_parquet", write_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_counts


def test_deduplication_keeps_entire_latest_record_and_ranks_nulls_lowest(spark):
    latest = {**SAMPLE_A, "ingestion_timestamp": at(2), "batch_id": 1}
    df = records(
        spark,
        {**SAMPLE_A, "batch_id": 9, "ph_lab": 1.0},
        {**SAMPLE_A, "ingestion_timestamp": at(1), "ca_ueq_l": 2.0},
        {**latest, "ph_lab": NAN, "ca_ueq_l": 3.0},
        {**latest, "ph_lab": 4.0},
        {**latest, "ph_lab": 4.0},
        {**SAMPLE_A, "sample_type": "", "ph_lab": INF},
        {"site_id": "a"},
    )
    actual = collect_sorted_rows(
        current_samples(df), "sample_type", "ph_lab", "ca_ueq_l", "copy_count"
    )
    assert actual == [(None, 4.0, None, 5), ("", None, None, 1)]


def test_sheet_upsert_applies_changes_and_is_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/current")
    existing_rows = [
        {"site_id": site, "date_smp": at(0), "ph_lab": 6.0} for site in "abc"
    ]
    curation.deduplicate(records(spark, *existing_rows, {}), table, f"{tmp_path}/aside")
    sheet_rows = [("b", "7"), ("b", "6.0"), ("c", "n.d."), ("d", "5"), ("", "5")]
    sheet_df = sheet(
        spark,
        *(
            {"site_id": site, "date_smp": "3/3/2025", "ph_lab": ph}
            for site, ph in sheet_rows
        ),
    )
    curation.upsert_sheet_edition(sheet_df, table, f"{tmp_path}/sheet_aside")
    assert collect_sorted_rows(table.read(), "site_id", "ph_lab", "merge_action") == [
        ("a", 6.0, "kept"),
        ("b", 6.0, "unchanged"),
        ("c", None, "updated"),
        ("d", 5.0, "inserted"),
    ]
    merged_rows = collect_sorted_rows(table.read(), *SAMPLE_SCHEMA.names)
    curation.upsert_sheet_edition(sheet_df, table, f"{tmp_path}/sheet_aside")
    assert collect_sorted_rows(table.read(), *SAMPLE_SCHEMA.names) == merged_rows
    assert spark.read.parquet(f"{tmp_path}/aside").count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sheet_aside"), "row_no"
    ) == [(5,)]


def test_upsert_rewrites_only_affected_partition(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/current")
    existing_df = records(
        spark, *({"site_id": "a", "date_smp": at(-9000 * n)} for n in range(3))
    )
    curation.deduplicate(existing_df, table, f"{tmp_path}/aside")
    files_before = set(table.read().inputFiles())
    sheet_df = sheet(spark, {"site_id": "a", "date_smp": "3/3/2025", "ph_lab": "7"})
    curation.upsert_sheet_edition(sheet_df, table, f"{tmp_path}/aside")
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        3,
        2,
    )
    assert collect_sorted_rows(table.read(), "merge_action") == [
        ("kept",),
        ("kept",),
        ("updated",),
    ]


def test_deduplicate_and_upsert_use_one_shuffle_each(spark, tmp_path, write_shuffles):
    table = SnapshotTable(spark, f"{tmp_path}/current")
    existing_rows = (
        SAMPLE_A,
        {**SAMPLE_A, "site_id": "b"},
        {"site_id": "c", "date_smp": at(-9000)},
    )
    curation.deduplicate(records(spark, *existing_rows), table, f"{tmp_path}/aside")
    files_before = set(table.read().inputFiles())
    sheet_rows = (
        {"site_id": site, "date_smp": "3/3/2025", "ph_lab": "7"} for site in "ad"
    )
    sheet_df = sheet(spark, *sheet_rows)
    for existing_action, new_action in (
        ("updated", "inserted"),
        ("unchanged", "unchanged"),
    ):
        curation.upsert_sheet_edition(sheet_df, table, f"{tmp_path}/sheet_aside")
        assert collect_sorted_rows(
            table.read(), "site_id", "ph_lab", "merge_action"
        ) == [
            ("a", 7.0, existing_action),
            ("b", None, "kept"),
            ("c", None, "kept"),
            ("d", 7.0, new_action),
        ]
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert write_shuffles == [1, 1, 1]


@pytest.mark.parametrize("task_rows", [1000, 50], ids=["ordinary", "crowded"])
def test_upsert_results_are_unaffected_by_skew_handling(spark, monkeypatch, task_rows):
    monkeypatch.setattr(partitioning, "TASK_ROWS", task_rows)
    replays = ({**SAMPLE_A, "batch_id": n, "ph_lab": 9.0 - n} for n in range(6))
    current_df = current_samples(
        records(spark, *replays, {**SAMPLE_A, "site_id": "b"}), ranged=True
    )
    assert collect_sorted_rows(current_df, "site_id", "ph_lab", "copy_count") == [
        ("a", 4.0, 6),
        ("b", None, 1),
    ]
    sheet_rows = [
        {"site_id": site, "date_smp": "3/3/2025", "ph_lab": ph}
        for site in "ac"
        for ph in "987653"
    ]
    merged_df = upsert_samples(
        current_df.union(current_df), parse_samples(sheet(spark, *sheet_rows))
    )
    assert collect_sorted_rows(merged_df, "site_id", "ph_lab", "merge_action") == [
        *[("a", 3.0, "updated")] * 2,
        *[("b", None, "kept")] * 2,
        ("c", 3.0, "inserted"),
    ]


def test_quarantining_records_requires_no_extra_scan(spark, tmp_path):
    unkeyed_rows = [{}, {}, {"site_id": "a"}, {"date_smp": at(0), "ph_lab": INF}]
    archive_df, reads = with_read_counter(
        records(spark, SAMPLE_A, *unkeyed_rows, SAMPLE_A)
    )
    table = SnapshotTable(spark, f"{tmp_path}/current")
    curation.deduplicate(archive_df, table, f"{tmp_path}/aside")
    assert collect_sorted_rows(table.read(), "site_id", "copy_count") == [("a", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/aside")
    ) == collect_sorted_rows(records(spark, *unkeyed_rows))
    assert reads.value == 2 * 6


@pytest.mark.parametrize(
    "repeated, shuffles", [({}, 1), (SAMPLE_A, 2)], ids=["aside", "named"]
)
def test_only_records_with_sample_key_trigger_skew_handling(
    spark, tmp_path, monkeypatch, write_shuffles, repeated, shuffles
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 50)
    archive_df = records(spark, *[repeated] * 9, {**SAMPLE_A, "site_id": "b"})
    curation.deduplicate(
        archive_df, SnapshotTable(spark, f"{tmp_path}/current"), f"{tmp_path}/aside"
    )
    assert write_shuffles == [shuffles]


def test_upserts_sheet_into_empty_table(spark, either_join, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/current")
    curation.deduplicate(records(spark), table, f"{tmp_path}/aside")
    sheet_df = sheet(spark, {"site_id": "a", "date_smp": "3/3/2025"}, {})
    curation.upsert_sheet_edition(sheet_df, table, f"{tmp_path}/sheet_aside")
    assert collect_sorted_rows(table.read(), "site_id", "merge_action") == [
        ("a", "inserted")
    ]
    assert spark.read.parquet(f"{tmp_path}/aside").isEmpty()


def test_late_record_splits_revision_and_replay_is_idempotent(spark, tmp_path):
    def make_records(*readings):
        rows = (
            {**SAMPLE_A, "ingestion_timestamp": at(hour), "ph_lab": ph}
            for hour, ph in readings
        )
        return records(spark, *rows, SAMPLE_A)

    table = SnapshotTable(spark, str(tmp_path))
    curation.update_history(
        make_records((1, 6.0), (1.5, 6.0), (3, 6.0), (5, NAN), (6, None)), table
    )
    for _ in range(2):
        curation.update_history(make_records((1.2, 7.0), (1.2, 5.0), (6.5, 6.0)), table)
        revisions_df = get_revisions(table.read())
        assert collect_sorted_rows(
            revisions_df, "revision_no", "ph_lab", "valid_from", "valid_to"
        ) == [
            (1, 6.0, at(1), at(1.2)),
            (2, 7.0, at(1.2), at(1.5)),
            (3, 6.0, at(1.5), at(5)),
            (4, None, at(5), at(6.5)),
            (5, 6.0, at(6.5), None),
        ]
    for hour, expected in ((0, []), (1.2, [(2,)]), (99, [(5,)])):
        assert (
            collect_sorted_rows(
                get_revisions_as_of(table.read(), at(hour)), "revision_no"
            )
            == expected
        )


def test_history_load_and_update_use_one_shuffle_each(spark, tmp_path, write_shuffles):
    table = SnapshotTable(spark, str(tmp_path))
    first_row = {**SAMPLE_A, "ingestion_timestamp": at(2), "ph_lab": 6.0}
    other_rows = {**first_row, "site_id": "b"}, {
        **first_row,
        "site_id": "c",
        "date_smp": at(-9000),
    }
    curation.update_history(records(spark, first_row, *other_rows), table)
    files_before = set(table.read().inputFiles())
    late_df = records(spark, {**first_row, "ingestion_timestamp": at(1), "ph_lab": 7.0})
    for _ in range(2):
        curation.update_history(late_df, table)
        assert collect_sorted_rows(
            get_revisions(table.read()), "site_id", "revision_no", "ph_lab", "valid_to"
        ) == [
            ("a", 1, 7.0, at(2)),
            ("a", 2, 6.0, None),
            ("b", 1, 6.0, None),
            ("c", 1, 6.0, None),
        ]
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert write_shuffles == [1, 1, 1]


def test_skew_handling_produces_same_history_and_preserves_untouched_samples(
    spark, monkeypatch
):
    rows = [
        {**SAMPLE_A, "site_id": site, "ingestion_timestamp": at(n / 3), "ph_lab": ph}
        for site, row_count in (("a", 9), ("b", 9), ("c", 2), ("d", 2))
        for n, ph in enumerate(
            (6.0, 7.0, 7.0, 7.0, NAN, None, 6.0, 6.0, 5.0)[:row_count]
        )
    ]
    existing_df = revision_history(records(spark, *rows))
    marked_df = existing_df.withColumn("revision_no", -F.col("revision_no"))
    late_rows = [
        {**SAMPLE_A, "site_id": site, "ingestion_timestamp": at(0.5)} for site in "ac"
    ]
    rebuilt_df = revision_history(records(spark, *rows, *late_rows))
    touched = "site_id IN ('a', 'c')"
    expected_df = rebuilt_df.filter(touched).union(marked_df.filter(f"NOT {touched}"))
    baseline_df = revision_history(records(spark, *late_rows), marked_df)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 50)
    skew_handled_df = revision_history(records(spark, *late_rows), marked_df)
    assert count_shuffles(skew_handled_df) > count_shuffles(baseline_df)
    assert (
        collect_sorted_rows(skew_handled_df)
        == collect_sorted_rows(baseline_df)
        == collect_sorted_rows(expected_df)
    )


def test_history_scans_inputs_once_for_probe_and_once_for_shuffle(spark):
    rows = [
        {**SAMPLE_A, "ingestion_timestamp": at(ph), "ph_lab": ph}
        for ph in (5.0, 6.0, 7.0)
    ]
    existing_df, existing_reads = with_read_counter(
        revision_history(records(spark, *rows[1:]))
    )
    late_df, late_reads = with_read_counter(records(spark, rows[0]))
    actual = collect_sorted_rows(
        revision_history(late_df, existing_df), "revision_no", "ph_lab"
    )
    assert actual == [(1, 5.0), (2, 6.0), (3, 7.0)]
    assert (existing_reads.value, late_reads.value) == (2 * 2, 2 * 1)


def test_history_handles_edge_cases_and_duplicates_and_sorts_by_date(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1000)
    base_row = {**SAMPLE_A, "ingestion_timestamp": at(1)}
    dates = at(-1_000_000), at(0), at(1_000_000)
    # The last two keys have the same hash because the hash function skips nulls.
    key_variants = {}, {"sample_type": "x"}, {"sample_location": "x"}
    valid_rows = [
        {**base_row, "date_smp": date, **variant}
        for date in dates
        for variant in key_variants
    ]
    invalid_rows = (
        {},
        SAMPLE_A,
        {**base_row, "site_id": None},
        {**base_row, "date_smp": None},
    )
    history_df = revision_history(
        records(spark, *valid_rows, *invalid_rows, *valid_rows)
    )
    columns = "date_smp", "sample_location", "sample_type"
    expected = [(*map(row.get, columns), 1) for row in valid_rows]
    assert collect_sorted_rows(history_df, *columns, "revision_no") == expected
    assert [row.date_smp for row in history_df.collect()] == [
        row["date_smp"] for row in valid_rows
    ]
    assert revision_history(records(spark)).isEmpty()


def test_date_range_partitions_are_balanced_despite_skewed_day_and_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1000)
    row_id = F.col("id")
    day = F.when(row_id < 8000, 0).otherwise(row_id % 500 - 250)
    df = spark.range(20_000).select(
        F.timestamp_seconds(day * 86_400).alias("time"),
        F.greatest(row_id, F.lit(3999)).alias("site"),
    )

    def tag_partition_id(partitioned_df, _task):
        return partitioned_df.select("time", F.spark_partition_id().alias("task"))

    def tag_hot_keys(hot_df):
        return hot_df.select("time", F.lit(-1).alias("task"))

    tagged_df = partitioning.transform_by_key(
        df, ["time", "site"], tag_partition_id, tag_hot_keys
    )
    stats_df = tagged_df.groupBy("task").agg(F.count("*"), F.min("time"), F.max("time"))
    hot_key_stats, *partition_stats = collect_sorted_rows(stats_df)
    assert hot_key_stats[:2] == (-1, 4000)
    assert len(partition_stats) == 20 and all(
        700 < size < 900 for _, size, *_ in partition_stats
    )
    bounds = [bound for _, _, *time_range in partition_stats for bound in time_range]
    assert bounds == sorted(bounds)


def test_release_reconciles_row_counts_and_preserves_other_releases(spark, tmp_path):
    rows = [
        {**SAMPLE_A, "ingestion_timestamp": at(ph), "ph_lab": ph}
        for ph in (5.0, 6.0, 15.0)
    ]
    archive_df = records(spark, *rows, {**rows[0], "site_id": "b"}, {})
    catalog_df = sites(
        spark, *({"site_id": "a", "latdd": lat, "londd": 2.0} for lat in (1.0, 3.0))
    )
    for release_id in ("other", "this"):
        release_dataset(archive_df.limit(0), catalog_df, str(tmp_path), release_id)
    assert collect_sorted_rows(
        release_dataset(archive_df, catalog_df, str(tmp_path), "this")
    ) == [
        (None, None, 1, 1, 0, 0, 0, 0, None, None, None, None),
        (None, 2025, 4, 1, 1, 2, 2, 1, 5.5, None, None, None),
    ]
    released_df = spark.read.parquet(f"{tmp_path}/release_this/samples")
    assert collect_sorted_rows(released_df, "site_id", "ph_lab", "latdd") == [
        ("a", 6.0, 1.0),
        ("b", 5.0, None),
    ]
    assert spark.read.parquet(f"{tmp_path}/release_other/manifest").isEmpty()


def test_conflicts_require_distinct_finite_values_for_same_sample(spark, either_join):
    df = records(
        spark,
        *(
            {**SAMPLE_A, "ph_lab": ph, "ca_ueq_l": 1.0}
            for ph in (5.0, 5.0, 6.0, 7.0, NAN, None)
        ),
        {**SAMPLE_A, "ca_ueq_l": INF, "anc_ueq_l": 0.0},
        {**SAMPLE_A, "anc_ueq_l": -0.0},
        # These two distinct sample keys have the same hash because the hash function skips nulls.
        {**SAMPLE_A, "sample_location": "x", "ph_lab": 1.0},
        {**SAMPLE_A, "sample_type": "x", "ph_lab": 2.0},
    )
    assert collect_sorted_rows(find_conflicting_values(df)) == [
        ("a", at(0), None, None, "ph_lab", 3, 5.0, 7.0)
    ]


def test_validation_reports_all_rejection_reasons_and_preserves_row_count(
    spark, tmp_path
):
    valid_row = {**SAMPLE_A, "ingestion_timestamp": at(0), "anc_ueq_l": -5.0}
    cases = [
        ({**valid_row, "ph_lab": 14.0, "so4_ueq_l": -INF}, None),
        ({**valid_row, "ph_lab": NAN}, None),
        ({}, "no_site,no_sample_date,no_ingestion_time,no_measures"),
        ({**valid_row, "site_id": "  ", "anc_ueq_l": NAN}, "no_site,no_measures"),
        ({**valid_row, "date_smp": at(1)}, "sampled_after_ingestion"),
        (
            {**valid_row, "ph_lab": -0.1, "ca_ueq_l": -1.0},
            "ph_out_of_range,negative_concentration",
        ),
    ]
    df = records(spark, *(row for row, _ in cases))
    assert curation.validate(df, f"{tmp_path}/ok", f"{tmp_path}/bad") == SplitReport(
        2, 4
    )
    actual = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad"), "reasons")
    assert actual == sorted((reasons,) for _, reasons in cases if reasons)


def test_load_measurements_is_idempotent(spark, tmp_path):
    df = records(
        spark, *[{**SAMPLE_A, "ph_lab": NAN, "so4_ueq_l": 9.0}] * 2, {"site_id": "a"}
    )
    for _ in range(2):
        assert curation.load_measurements(df, str(tmp_path)) == SplitReport(2, 1)
    loaded_df = curation.read_measurements(spark, str(tmp_path))
    assert (
        collect_sorted_rows(loaded_df, "sample_time", "ph", "sulfate")
        == [(at(0), None, 9.0)] * 2
    )
    assert (tmp_path / "sample_year=2025").is_dir()


def test_compaction_preserves_rows_and_writes_one_file_per_day(spark, tmp_path):
    rows = [{"ingestion_timestamp": at(hour), "ph_lab": NAN} for hour in range(48)] * 2
    df = records(spark, *rows, {})
    source = f"{tmp_path}/small"
    target = f"{tmp_path}/compact"
    write_parquet(df.repartition(6), source)
    curation.compact_archive(spark, source, target)
    assert_same_table(read_archive(spark, target), df)
    assert len(list(tmp_path.glob("compact/ingestion_day=*/*.parquet"))) == 3
    with pytest.raises(ValueError, match="overlaps"):
        curation.compact_archive(spark, source, source)


def test_skewed_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [
        {"ingestion_timestamp": at(0), "batch_id": batch_id} for batch_id in range(8000)
    ]
    df = records(spark, *rows, {"ingestion_timestamp": at(24)}).repartition(8)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        write_archive(df, str(tmp_path))
    assert len(list(tmp_path.glob("ingestion_day=2025-03-03/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("ingestion_day=2025-03-04/*.parquet"))) == 1


def test_fingerprint_detects_values_moved_between_columns_and_ignores_row_order(spark):
    first = {"site_id": "a"}
    second = {"program_id": "a"}
    fingerprints = [
        curation.fingerprint(records(spark, *rows))
        for rows in ([first, second], [second, first], [first, first], [second, second])
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3
