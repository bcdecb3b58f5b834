import pytest

from tarnflow import cli
from tarnflow.commands.reports import discover_queries
from tarnflow.plans import publish
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import write_parquet
from tarnflow.sources.topics import FileTopic
from tarnflow.sources.versions import VersionStore
from tests.building import (
    TRUNCATED_TEXT,
    at,
    messages,
    methods,
    get_physical_plan,
    records,
    collect_sorted_rows,
    sent,
    sites,
    write_csv,
    write_sample_sheet,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test session and expands ``@name`` to ``tmp_path/name``."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


def test_pipeline_runs_end_to_end_from_workbooks_to_versioned_metrics(
    spark, tmp_path, run, capsys
):
    sample = {
        "site_id": "a",
        "program_id": "p",
        "date_smp": "2004-05-17",
        "ph_lab": "6.5",
    }
    write_sample_sheet(tmp_path / "samples.csv", [sample] * 3)
    write_csv(tmp_path / "sites.csv", [["SITE ID"], ["a"]])
    write_csv(tmp_path / "methods.csv", [["PROGRAM.ID"], ["p"], ["p"]])
    for command in (
        "load-static @sites.csv @sites @methods.csv @methods",
        "publish @samples.csv @topic --batch-size 2 --start 2025-04-01",
        "consume @topic @sites @methods @stream --once --console",
        "compact @stream/archive @archive",
        "reprocess @archive @metrics --start 2025-04-01 --end 2025-04-01T00:00:05 --version-id v1",
        "reprocess-daily @archive @metrics --methods @methods --run-time 2025-04-03T01:00+02:00",
        "versions @metrics",
        "convert @samples.csv @converted",
        "validate @converted @valid @quarantine",
        "deduplicate @valid @current @aside",
        "merge-sheet @samples.csv @current @aside",
        "load-measurements @valid @measurements",
    ):
        assert run(command) == 0, command
    inventory_df = VersionStore(spark, f"{tmp_path}/metrics").inventory()
    totals = collect_sorted_rows(inventory_df, "version_name", "sample_total")
    assert totals == [("version_daily_20250402", 6), ("version_v1", 2)]
    assert "version_daily_20250402" in capsys.readouterr().out
    current_df = SnapshotTable(spark, f"{tmp_path}/current").read()
    assert collect_sorted_rows(current_df, "site_id", "merge_action") == [
        ("a", "unchanged")
    ]


def test_repair_recomputes_closed_window_with_late_data(spark, tmp_path, run):
    write_parquet(sites(spark, *[{"site_id": "a"}] * 2), f"{tmp_path}/sites")
    write_parquet(methods(spark), f"{tmp_path}/methods")
    for hours in ((0.5, 1.5, 5), (0.6,)):
        batch = [sent(hour, site_id="a") for hour in hours]
        FileTopic(f"{tmp_path}/topic").send(messages(spark, batch))
        assert run("consume @topic @sites @methods @stream --once") == 0
    for command in (
        "repair @stream/archive @stream/closed_hours @metrics --sites @sites --version-id fix",
        "merged-metrics @stream/closed_hours @metrics --output @served",
        "compare-versions @metrics fix fix",
    ):
        assert run(command) == 0, command
    merged_df = spark.read.parquet(f"{tmp_path}/served")
    actual = collect_sorted_rows(
        merged_df, "window_start", "source_name", "sample_count"
    )
    assert actual == [(at(0), "fix", 4), (at(1), "live", 2)]


def test_streaming_commands_write_side_outputs(spark, tmp_path, run):
    write_parquet(sites(spark), f"{tmp_path}/sites")
    FileTopic(f"{tmp_path}/topic").send(
        messages(spark, [sent(1, site_id="a")] * 2, TRUNCATED_TEXT)
    )
    write_sample_sheet(tmp_path / "samples.csv", [{"site_id": "a"}] * 3)
    assert run("convert @samples.csv @archive") == 0
    for command, row_count in (
        ("quarantine @topic @bad", 1),
        ("enrich @topic @sites @enriched", 2),
        ("alert @topic @archive @alerts", 0),
        ("follow unique-records @archive @unique", 1),
    ):
        assert run(f"{command} --once") == 0, command
        assert (
            spark.read.parquet(f"{tmp_path}/{command.rpartition('@')[2]}").count()
            == row_count
        )
    assert run("refresh @archive @additions @hours @unique again") == 0
    assert collect_sorted_rows(
        SnapshotTable(spark, f"{tmp_path}/hours").read(), "sample_count"
    ) == [(4,)]


def test_numeric_looking_site_ids_are_joined_as_strings(spark, tmp_path, run):
    header = ["SITE ID", "SITE NAME", "PROGRAM ID", "ECOREGION III", "SITE ELEV"]
    catalog_rows = [[site, f"site {site}", "1", "", ""] for site in ("007", "12", "")]
    write_csv(tmp_path / "sites.csv", [header, *catalog_rows])
    write_csv(tmp_path / "methods.csv", [["PROGRAM.ID"], ["1"]])
    batch = [{"SITE_ID": site} for site in ("007", "12", "7")]
    FileTopic(f"{tmp_path}/topic").send(messages(spark, batch))
    assert run("load-static @sites.csv @sites @methods.csv @methods") == 0
    assert run("enrich @topic @sites @enriched --once") == 0
    actual = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/enriched"), "site_id", "site_name"
    )
    assert actual == [("007", "site 007"), ("12", "site 12"), ("7", None)]
    assert (
        run("load-static @sites.csv @numbers @methods.csv @methods --text-columns") == 0
    )
    assert run("enrich @topic @numbers @refused --once") == 1


def test_publish_parses_csv_once_and_avoids_future_timestamps(
    spark, tmp_path, run, monkeypatch
):
    plans, publish_sheet = [], publish.publish_sheet

    def publish_sheet_spy(sheet_df, *args):
        plans.append(get_physical_plan(sheet_df))
        publish_sheet(sheet_df, *args)

    monkeypatch.setattr(publish, "publish_sheet", publish_sheet_spy)
    write_sample_sheet(tmp_path / "samples.csv", [{"site_id": "a"}] * 30)
    assert run("publish @samples.csv @topic --batch-size 1") == 0
    assert run("publish-live @samples.csv @topic --pause-seconds 0") == 0
    topic_df = spark.read.parquet(f"{tmp_path}/topic")
    assert topic_df.filter("sent_at <= current_timestamp()").count() == 33
    assert len(plans) == 1 and "csv" not in plans[0]


def test_as_of_release_and_withdraw_commands_write_expected_rows(spark, tmp_path, run):
    sample = {"site_id": "a", "date_smp": at(0)}
    rows = [
        {**sample, "ingestion_timestamp": at(n), "batch_id": n, "ph_lab": 5.0 + n}
        for n in (1, 2)
    ]
    write_parquet(records(spark, *rows), f"{tmp_path}/archive")
    write_parquet(records(spark, rows[1]), f"{tmp_path}/batches")
    write_parquet(sites(spark), f"{tmp_path}/sites")
    for command in (
        "update-history @archive @history",
        "samples-as-of @history --at 2025-03-03T01:30 --output @then",
        "release @archive @sites @releases spring",
        "withdraw @archive @corrected @batches",
    ):
        assert run(command) == 0, command
    expected_ph = {
        "then": 6,
        "releases/release_spring/samples": 7,
        "corrected/withdrawn": 7,
    }
    for output_dir, ph in expected_ph.items():
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{output_dir}"), "ph_lab"
        ) == [(ph,)]


def test_job_refuses_to_overwrite_input(spark, tmp_path, run):
    write_parquet(spark.range(3), f"{tmp_path}/archive")
    assert run("validate @archive @valid @archive") == 1
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 3


@pytest.mark.parametrize(
    "line",
    [
        "convert @absent.csv @archive",
        "load-static @absent.csv @sites @missing.csv @methods",
        "consume @ @absent @absent @stream --once",
    ],
)
def test_failed_job_exits_with_error_status(run, tmp_path, line):
    assert run(line) == 1
    assert list(tmp_path.iterdir()) == []


def test_query_runs_by_name_and_all_queries_have_docstrings(
    spark, run, tmp_path, small_data
):
    assert run(f"query table_shapes {small_data} --output @shapes") == 0
    assert spark.read.parquet(f"{tmp_path}/shapes").count() == 3
    assert all(query.__doc__ for query in discover_queries().values())


def test_help_includes_docstring_for_every_command(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.name, "--help"])
        assert command.run.__doc__ in capsys.readouterr().out
