"""Test data builders and helpers. All sites, programs and readings in the tests are synthetic."""

import csv
import io
import json
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.schemas import (
    MESSAGE_SCHEMA,
    METHOD_SCHEMA,
    RECORD_SCHEMA,
    SAMPLE_SHEET_SCHEMA,
    SITE,
)
from tarnflow.sources.tables import create_small_df

NAN = float("nan")
INF = float("inf")
SAMPLE_HEADER = [name.replace("_", " ") for name in SAMPLE_SHEET_SCHEMA.names]

# Synthetic, deliberately corrupt file contents and message payload.
CORRUPT_BYTES = b"damaged on purpose"
TRUNCATED_TEXT = "cut off ["


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after midnight on Monday, 3 March 2025."""
    return datetime(2025, 3, 3) + timedelta(hours=hours)


def _from_dicts(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, unknown_columns
    return create_small_df(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema.toDDL()
    )


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of archive records. Unspecified columns are null."""
    return _from_dicts(spark, rows, RECORD_SCHEMA)


def sheet(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a sample sheet DataFrame. ``row_no`` defaults to the 1-based row position."""
    numbered_rows = [
        {"row_no": row_no, **row} for row_no, row in enumerate(rows, start=1)
    ]
    return _from_dicts(spark, numbered_rows, SAMPLE_SHEET_SCHEMA)


def sites(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a site catalog DataFrame."""
    return _from_dicts(spark, rows, SITE)


def methods(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a lab method history DataFrame."""
    return _from_dicts(spark, rows, METHOD_SCHEMA)


def messages(spark: SparkSession, *payloads, first_offset: int = 0) -> DataFrame:
    """Build messages one second apart, JSON-encoding any payload that is not str, bytes or None."""

    def encode_payload(payload) -> bytes | None:
        if payload is None or isinstance(payload, bytes):
            return payload
        return (payload if isinstance(payload, str) else json.dumps(payload)).encode()

    rows = [
        (0, offset, at(offset / 3600), encode_payload(payload))
        for offset, payload in enumerate(payloads, start=first_offset)
    ]
    return create_small_df(spark, rows, MESSAGE_SCHEMA.toDDL())


def sent(hours: float, **fields) -> dict:
    """Build a message payload with uppercased ``fields`` and an ingestion time of ``at(hours)``."""
    uppercase_fields = {name.upper(): value for name, value in fields.items()}
    return {"ingestion_timestamp": at(hours).isoformat(), **uppercase_fields}


def write_csv(path: Path, lines: list[list[str]], line_end: str = "\n") -> str:
    """Write a CSV file in the Excel dialect and return its path."""
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(lines)
    return str(path)


def write_sample_sheet(path: Path, rows: list[dict], line_end: str = "\n") -> str:
    """Write a sample sheet CSV file, leaving unspecified cells empty."""
    lines = [
        [str(row_no), *(row.get(name, "") for name in SAMPLE_SHEET_SCHEMA.names[1:])]
        for row_no, row in enumerate(rows, start=1)
    ]
    return write_csv(path, [SAMPLE_HEADER, *lines], line_end)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Return the number of shuffles in the physical plan."""
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))
