"""Write pages to WARC archives, and read archives of any size in parallel.

Each record is a separate gzip member. A read task scans its split for the first valid member and
reads the records that start within the split, so no index is needed.

A null ``html`` is written as an empty payload, and long payloads are not truncated. The header for
a null ``url`` or ``page_id`` is omitted. Rows tied for a payload's largest ID are all written as
responses, and duplicate rows produce duplicate records. Other columns are ignored. An empty
DataFrame writes no files, and a directory without archives yields no records.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.support.blocks import Columns, map_batches, iter_text_blocks
from tarnflow.llm.support.files import create_output_dir, create_file, open_file
from tarnflow.llm.support.lookups import left_join_results
from tarnflow.llm.support.workspace import workspace
from tarnflow.llm.web.warc_records import RecordScanner, gzip_record, extract_payload
from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, payload binary, digest string"
_BATCH_BYTES = 2**21
_MIN_SPLIT_BYTES = 2**20
_MAX_SPLIT_BYTES = 2**27


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)


def _build_page_record(page: dict, date: str, compression_level: int) -> bytes:
    """Build a page's WARC record. IDs are deterministic so a revisit can reference its original."""

    def record_id(target_page: dict) -> str:
        identity = repr((date, page["key"], target_page["page_id"], target_page["url"]))
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_base32(page['key'])}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    original = page["original"]
    if original is None or original["page_id"] == page["page_id"]:
        return gzip_record(headers, http_headers + page["payload"], compression_level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return gzip_record(headers | revisit_headers, http_headers, compression_level)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    crawl_time: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 4,
) -> int:
    """Write one record per row and one file per task, and return the record count.

    ``output_dir`` must be new or empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` is written as the response, and the others
    as revisit records that reference it.
    """
    output_uri = create_output_dir(pages.sparkSession, output_dir)
    date = (
        (crawl_time or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        blocks = iter_text_blocks(batches, column="payload")
        if (first_block := next(blocks, None)) is None:
            return
        with create_file(output_uri, f"part-{partition_id:05}.warc.gz") as stream:
            rows = (
                page
                for block in chain([first_block], blocks)
                for page in block.to_pylist()
            )
            for count, page in enumerate(rows, 1):
                stream.write(_build_page_record(page, date, compression_level))
        yield {"records": [count]}

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    digest = F.unhex(F.sha1("payload")).alias("key")
    hashed_pages = pages.select(F.col("page_id").cast("bigint"), "url", payload).select(
        "*", digest
    )
    with workspace(pages.sparkSession, "warc") as save:
        dedup_candidates = hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        digests = save(
            dedup_candidates.select("key", F.struct("page_id", "url").alias("page"))
        )
        originals = save(
            digests.groupBy("key")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .drop("copies")
        )
        counts = map_batches(
            left_join_results(hashed_pages, originals, digests),
            write_partition,
            "records bigint",
        )
        return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Return the ``file``, ``offset``, ``headers`` and ``payload`` of each ``*.warc.gz`` record.

    Header names are lowercased, and ``digest`` is the base32 SHA-1 of the payload as read. Files
    are read in splits of ``split_bytes``, sized by default to use all cores. A corrupt archive
    fails the job rather than silently dropping records.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files = (
        reader.option("recursiveFileLookup", True).load(path).select("path", "length")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    split_size = split_bytes or min(
        max(bytes_per_core // 4, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES
    )
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_size))
    ).alias("start")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from _read_split(
                split["path"], split["start"], split["start"] + split_size
            )

    splits = files.filter(F.col("length") > 0).select("path", start_offsets)
    num_partitions = total_bytes // max(split_size, _MIN_SPLIT_BYTES) + 1
    return map_batches(
        splits.repartition(num_partitions), read_partition, _RECORD_SCHEMA
    )


def _read_split(path: str, start: int, end: int) -> Iterator[Columns]:
    def to_columns(rows: list[tuple]) -> Columns:
        return dict(
            zip(
                ("file", "offset", "headers", "payload", "digest"),
                map(list, zip(*rows)),
            )
        )

    rows, buffered_bytes = [], 0
    with open_file(quote(path, safe=":/@")) as file:
        for record in RecordScanner(file).records(start, end):
            payload = extract_payload(record)
            digest = _base32(hashlib.sha1(payload).digest())
            rows.append(
                (path, record.offset, list(record.headers.items()), payload, digest)
            )
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= _BATCH_BYTES:
                yield to_columns(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_columns(rows)


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by ``write_warc``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url``. A revisit takes its size and digest from the response it references.
    """
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    pages = materialize(
        records.select(
            headers["warc-page-id"].cast("bigint").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
            F.struct(F.length("payload").cast("bigint").alias("bytes"), "digest").alias(
                "payload"
            ),
        )
    )
    responses = pages.filter(is_response)
    revisits = pages.filter(~is_response).drop("payload")
    originals = responses.select(
        "response", "payload", F.col("page_id").alias("refers_to")
    )
    referenced_ids = materialize(revisits.select("response").distinct())
    referenced_originals = materialize(
        join_lookup(originals, referenced_ids, "response", "left_semi").distinct()
    )
    resolved_revisits = join_lookup(revisits, referenced_originals, "response")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        F.col("payload.bytes").alias("payload_bytes"),
        F.col("payload.digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
