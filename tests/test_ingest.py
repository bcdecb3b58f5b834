import gzip
import json

import pytest

from tarnflow.operators.cells import parse_samples
from tarnflow.operators.samples import upsert_samples
from tarnflow.plans import exploration, ingest
from tarnflow.schemas import SAMPLE_SCHEMA, SAMPLE_SHEET_SCHEMA
from tarnflow.session import settings
from tarnflow.sources.archive import read_archive
from tarnflow.sources.sheets import read_sample_sheet, read_sheet
from tarnflow.sources.tables import read_table, get_table_path
from tests.building import (
    SAMPLE_HEADER,
    at,
    collect_sorted_rows,
    write_csv,
    write_sample_sheet,
)
from tests.comparing import assert_same_table


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_conversion_preserves_special_characters(spark, tmp_path, line_end):
    notes = [
        'a, "b"',
        "back\\",
        '\\"',
        "two\nlines",
        "a\r\nb\rc",
        "  padded  ",
        "µ°😀",
        '"',
        "#1",
    ]
    rows = [
        {"site_id": "007", "ph_lab": "n.d.", "field_notes": note}
        for note in [*notes, ""]
    ]
    source = write_sample_sheet(tmp_path / "sheet.csv", rows, line_end)
    target = str(tmp_path / "archive")
    for _ in range(2):
        report = ingest.convert_sample_sheet(spark, source, target, at(5))
    assert (report.row_count, len(report.preview)) == (len(rows), 5)
    expected_columns = [*SAMPLE_SHEET_SCHEMA.names, "ingestion_timestamp", "batch_id"]
    assert report.schema.names == [name.upper() for name in expected_columns]
    actual = collect_sorted_rows(spark.read.parquet(target), "row_no", "field_notes")
    assert actual == list(enumerate([*notes, None], start=1))
    columns = ("site_id", "ph_lab", "ingestion_timestamp", "batch_id")
    assert set(collect_sorted_rows(read_archive(spark, target), *columns)) == {
        ("007", None, at(5), 1)
    }


@pytest.mark.parametrize(
    "lines",
    [[SAMPLE_HEADER[::-1], ["1"] * 12], [SAMPLE_HEADER, ["1", "too few cells"]]],
    ids=["other_headers", "short_row"],
)
def test_conversion_fails_on_a_malformed_file(spark, tmp_path, lines):
    source = tmp_path / "sheet"
    source.mkdir()
    write_sample_sheet(source / "sound.csv", [{}])
    write_csv(source / "malformed.csv", lines)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest.convert_sample_sheet(
            spark, str(source), str(tmp_path / "archive"), at(0)
        )


def test_read_sample_sheet_accepts_any_layout_with_required_columns(spark, tmp_path):
    headers = [
        "Water Temp.C",
        *(name.upper() for name in reversed(SAMPLE_SCHEMA.names)),
    ]
    lines = [headers, ["4.5", *"0123456789"], ["", *"abcdefghij"]]
    sheet_df = read_sample_sheet(spark, write_csv(tmp_path / "wide.csv", lines))
    assert sheet_df.columns == [*SAMPLE_SHEET_SCHEMA.names, "water_temp_c"]
    parsed_rows = collect_sorted_rows(
        parse_samples(sheet_df), "row_no", "site_id", "ph_lab", "water_temp_c"
    )
    assert parsed_rows == [(1, "9", 3.0, "4.5"), (2, "j", None, None)]
    with pytest.raises(ValueError, match="lacks.*site_id"):
        read_sample_sheet(spark, write_csv(tmp_path / "narrow.csv", [headers[:-1]]))


def test_reads_sheet_from_parquet(spark, small_data):
    sheet_df = read_sample_sheet(
        spark, get_table_path(small_data, "sample_sheet"), "parquet"
    )
    assert_same_table(sheet_df, read_table(spark, small_data, "sample_sheet"))


def test_csv_with_single_line_rows_is_split_into_multiple_partitions(spark, tmp_path):
    rows = [{"field_notes": 'a, "b"'}] * 200
    source = write_sample_sheet(tmp_path / "sheet.csv", rows, "\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        sheet_df = read_sample_sheet(spark, source, "csv-lines")
        assert sheet_df.rdd.getNumPartitions() > 3
        assert collect_sorted_rows(sheet_df, "row_no", "field_notes") == [
            (row_no, 'a, "b"') for row_no in range(1, 201)
        ]


def test_reads_sheet_from_json_lines(spark, tmp_path):
    source = tmp_path / "sheet.json"
    target = str(tmp_path / "archive")
    source.write_text(json.dumps({"row no": 1, "site id": "a", "ph lab": 6.5}))
    ingest.convert_sample_sheet(spark, str(source), target, at(0), "json")
    assert collect_sorted_rows(read_archive(spark, target), "site_id", "ph_lab") == [
        ("a", 6.5)
    ]
    raw_df = read_sheet(spark, str(source), "json")
    assert raw_df.first().asDict() == {"ph_lab": "6.5", "row_no": "1", "site_id": "a"}


@pytest.mark.parametrize(
    "headers", [["A B", "a.b"], ["Name", "NAME"], ["same", "same"]]
)
def test_header_collision_fails_job_but_valid_sheet_still_loads(
    spark, tmp_path, headers
):
    invalid_path = write_csv(tmp_path / "bad.csv", [headers, ["1", "2"]])
    valid_path = write_csv(
        tmp_path / "good.csv", [[" Site ID ", "START.YEAR"], ["a", "1990"]]
    )
    with pytest.raises(ValueError, match="collide"):
        ingest.load_static_tables(
            spark, {invalid_path: f"{tmp_path}/bad", valid_path: f"{tmp_path}/good"}
        )
    assert not (tmp_path / "bad").exists()
    loaded_df = spark.read.parquet(f"{tmp_path}/good")
    assert loaded_df.dtypes == [("Site_ID", "string"), ("START_YEAR", "bigint")]


def test_explore_writes_all_tables_and_returns_summary_metrics(spark, tmp_path):
    lake_row = {"site_id": "007", "waterbody_type": "Lake", "date_smp": "2004-05-17"}
    samples = [
        {**lake_row, "ph_lab": "5", "so4_ueq_l": "30"},
        {**lake_row, "ph_lab": "6", "so4_ueq_l": "10"},
        {"site_id": "8", "waterbody_type": "Pond", "ph_lab": "n.d."},
    ]
    site_lines = [
        ["ROW NO", "SITE ID", "PROGRAM ID", "LATDD", "LONDD", "SITE ELEV"],
        ["1", "007", "p", "1", "2", "300"],
        ["2", "8", "p", "1", "2", "<0.01"],
    ]
    metrics_df = exploration.explore(
        spark,
        write_sample_sheet(tmp_path / "samples.csv", samples),
        write_csv(tmp_path / "sites.csv", site_lines),
        write_csv(tmp_path / "methods.csv", [["PROGRAM.ID"], ["p"]]),
        str(tmp_path / "out"),
    )
    actual = {(section, item): value for section, item, value in metrics_df.collect()}
    expected = {
        ("rows", "sample_sheet"): 3,
        ("columns", "site_sheet"): 5,
        ("missing", "ph_lab"): pytest.approx(100 / 3),
        ("distinct", "program_id"): 0,
        ("distinct", "waterbody_type"): 2,
        ("year_ph", "2004"): 5.5,
        ("correlation", "ph_lab,so4_ueq_l"): pytest.approx(-1),
        ("correlation", "ph_lab,ca_ueq_l"): None,
        ("median_ph", "Lake"): 5.5,
        ("median_ph", "Pond"): None,
    }
    assert {key: actual[key] for key in expected} == expected
    points_df = spark.read.parquet(f"{tmp_path}/out/report/elevation_ph_points")
    assert collect_sorted_rows(points_df) == [(300.0, 5.0, 1), (300.0, 6.0, 1)]
    assert len(list(tmp_path.glob("out/typed/*/_SUCCESS"))) == 3
    assert len(list(tmp_path.glob("out/report/*/_SUCCESS"))) == 10


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_long_multiline_headers_are_not_truncated(spark, tmp_path, line_end):
    headers = [f"{'long' * 200}\n{i}" for i in range(31)]
    path = write_csv(tmp_path / "wide sheet.csv", [headers, ["x"] * 31], line_end)
    assert read_sheet(spark, path).first().asDict() == dict.fromkeys(headers, "x")


def test_reads_gzipped_csv_with_cr_line_endings(spark, tmp_path):
    (tmp_path / "old.csv.gz").write_bytes(gzip.compress(b"a,b\r1,2\r3,4\r"))
    assert collect_sorted_rows(read_sheet(spark, f"{tmp_path}/old.csv.gz")) == [
        ("1", "2"),
        ("3", "4"),
    ]


@pytest.mark.parametrize("file_format", ["csv", "csv-lines"])
def test_row_numbers_follow_file_and_block_order(spark, tmp_path, file_format):
    for file_no, positions in (
        (1, range(2)),
        (2, range(2, 300)),
        (10, range(300, 350)),
    ):
        rows = [
            ["a", "", "2004-05-17", "", "", "", str(position), "", "", ""]
            for position in positions
        ]
        write_csv(tmp_path / f"part {file_no}.csv", [SAMPLE_SCHEMA.names, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        parsed_df = parse_samples(read_sample_sheet(spark, str(tmp_path), file_format))
        assert [
            position
            for _, position in collect_sorted_rows(parsed_df, "row_no", "ph_lab")
        ] == list(range(350))
        assert collect_sorted_rows(
            upsert_samples(parsed_df.limit(0), parsed_df), "ph_lab"
        ) == [(349.0,)]
