"""Test that WARC archives round-trip regardless of input split boundaries."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tarnflow.llm import queries
from tarnflow.llm.web.warc import extract_archived_pages, read_warc, write_warc
from tarnflow.llm.web.warc_records import RecordScanner, gzip_record
from tarnflow.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def get_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resource(block, level=6):
    return gzip_record({"WARC-Type": "resource"}, block, level)


def scan_record_blocks(archive, split_bytes):
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in RecordScanner(pa.BufferReader(archive)).records(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("step", [1, 7, 200, 70_000, 10**6])
def test_each_record_is_read_once_despite_embedded_gzip_headers(step):
    # Synthetic payloads that look like the start of a record, stored without compression.
    payloads = [
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"plain"),
        resource(b"in") + resource(b"side"),
    ]
    blocks = [
        b"",
        *payloads,
        random.Random(1).randbytes(90_000 if step > 7 else 90),
        b"last",
    ]
    assert (
        scan_record_blocks(b"".join(resource(block, 0) for block in blocks), step)
        == blocks
    )


@pytest.mark.parametrize("step", [30, 170, 10**6])
def test_corrupt_archive_raises_error(step):
    # Synthetic records, deliberately corrupted below.
    archive = b"".join(resource(b"record %d" % n) for n in range(8))
    for corrupted in (
        archive[:-5],
        b"x" + archive,
        archive[:300] + b"\0\0\0" + archive[303:],
    ):
        with pytest.raises(ValueError, match="damaged"):
            scan_record_blocks(corrupted, step)


def test_round_trips_edge_case_rows_and_revisit_records(spark, either_join, tmp_path):
    dup_html = "<p>é\r\n\r\nWARC/1.1</p>"
    long_html = " ".join(generate_words(1, 200_000))
    rows = [
        (1, "http://a/", dup_html),
        *[(9, None, dup_html)] * 2,
        (None, "http://b/\r\nX: y", dup_html),
    ]
    rows += [(2, "http://c/", None), (3, "http://d/", ""), (4, "http://e/", long_html)]
    output_dir = str(tmp_path / "100% é")
    assert write_warc(pages(spark, rows), output_dir) == 7
    records_df = read_warc(spark, output_dir, split_bytes=5000)
    assert collect_sorted_tuples(extract_archived_pages(records_df)) == [
        (None, *get_length_and_digest(dup_html), "revisit", 9, "http://b/%0D%0AX:%20y"),
        (1, *get_length_and_digest(dup_html), "revisit", 9, "http://a/"),
        (2, *get_length_and_digest(""), "revisit", 3, "http://c/"),
        (3, *get_length_and_digest(""), "response", None, "http://d/"),
        (4, *get_length_and_digest(long_html), "response", None, "http://e/"),
        *[(9, *get_length_and_digest(dup_html), "response", None, None)] * 2,
    ]
    records = records_df.collect()
    assert sorted(row.payload.decode() for row in records) == [
        "",
        "",
        "",
        "",
        dup_html,
        dup_html,
        long_html,
    ]
    assert len({row.headers["warc-record-id"] for row in records}) == len(set(rows))


def test_writes_standard_gzip_without_deduplicating_small_payloads(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_warc(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    counts = [
        content.count(b"WARC/1.1\r\nWARC-Type: " + warc_type)
        for warc_type in (b"response", b"revisit")
    ]
    assert counts == [3, 1]


def test_round_trips_empty_table(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)) == 0
    assert extract_archived_pages(read_warc(spark, str(tmp_path))).isEmpty()


def test_round_trip_query_returns_every_page(spark, medium_data):
    rows = collect_sorted_tuples(read_table(spark, medium_data, "pages"))
    expected = [
        (page_id, *get_length_and_digest(html), "response", None, url)
        for page_id, url, html in rows
    ]
    assert (
        collect_sorted_tuples(queries.warc_round_trip(spark, medium_data)) == expected
    )
