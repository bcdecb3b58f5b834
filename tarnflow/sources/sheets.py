"""Readers for workbook sheets exported as CSV, JSON Lines or Parquet.

The ``csv`` format allows multiline cells, so each file is read by a single task. Export a large
sheet as multiple files, or as ``csv-lines``: CSV with one line per row, which Spark can split.
"""

import csv
import io
import re
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tarnflow.functions.names import (
    quoted_col,
    rename_columns,
    rename_headers,
    tidy_name,
    working_name,
)
from tarnflow.operators.joins import join_lookup
from tarnflow.schemas import SAMPLE_SCHEMA, SAMPLE_SHEET_SCHEMA
from tarnflow.session import get_conf_bytes
from tarnflow.sources.storage import read_head_bytes
from tarnflow.sources.tables import create_small_df

SHEET_FORMATS = ("csv", "csv-lines", "json", "parquet")

# RFC 4180, as exported by spreadsheets: quotes are doubled; backslashes and spaces are literal.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INITIAL_READ_BYTES = 2**14

# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class _CsvHead:
    """The raw headers of a CSV export and whether it uses CRLF line endings."""

    headers: list[str]
    carriage_returns: bool

    @classmethod
    def of_file(
        cls, spark: SparkSession, path: str, num_bytes: int = _INITIAL_READ_BYTES
    ) -> "_CsvHead":
        """Read a file's header, which may be multiline, doubling the read size until it fits."""
        head_bytes = read_head_bytes(spark, path, num_bytes)
        lines = io.StringIO(
            head_bytes.decode("utf-8-sig", "replace"), newline=""
        ).readlines()
        reader = csv.reader(lines)
        headers = next(reader, [])
        if len(head_bytes) == num_bytes and reader.line_num == len(lines):
            return cls.of_file(spark, path, 2 * num_bytes)
        return cls(
            headers, bool(headers) and lines[reader.line_num - 1].endswith("\r\n")
        )

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "_CsvHead":
        """Read the header from the first file under ``path`` that has one."""
        files = sorted(map(unquote, spark.read.text(path).inputFiles()))
        heads = (cls.of_file(spark, file) for file in files)
        return next((head for head in heads if head.headers), cls([], False))

    def options(self, file_format: str) -> dict[str, str]:
        """Return CSV reader options, with per-file header validation unless a header is blank."""
        options = {**CSV_OPTIONS, "enforceSchema": str(not all(self.headers))}
        if file_format == "csv-lines":
            options["multiLine"] = "false"
        elif self.carriage_returns:
            # Set CRLF explicitly, as Spark's auto-detection would also normalize it inside cells.
            options["lineSep"] = "\r\n"
        return options


def _read_cells(
    spark: SparkSession, path: str, file_format: str, declared_schema: StructType
) -> DataFrame:
    """Read a sheet with normalized column names, using declared types and defaulting to string."""
    if file_format not in SHEET_FORMATS:
        raise ValueError(
            f"a sheet's format is one of {SHEET_FORMATS}, not {file_format!r}"
        )
    reader = spark.read.option("mode", "FAILFAST")
    column_types = {field.name: field.dataType for field in declared_schema}

    def get_column_type(header: str) -> DataType:
        return column_types.get(working_name(header), StringType())

    if not file_format.startswith("csv"):
        df = rename_columns(
            reader.load(path, file_format, primitivesAsString=True), tidy_name
        )
        return df.select(
            [quoted_col(name).cast(get_column_type(name)) for name in df.columns]
        )

    head = _CsvHead.of(spark, path)
    if not head.headers:
        raise ValueError(f"{path} has no headers")
    headers = [
        header or f"column {index}"
        for index, header in enumerate(head.headers, start=1)
    ]
    column_names = rename_headers(headers, tidy_name)
    schema = StructType(
        [StructField(header, get_column_type(header)) for header in headers]
    )
    return (
        reader.options(**head.options(file_format))
        .schema(schema)
        .csv(path)
        .toDF(*column_names)
    )


def _natural_sort_key(path: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-2`` sorts before ``part-10``."""
    tokens = re.split(r"(\d+)", unquote(path))
    return [int(token) if index % 2 else token for index, token in enumerate(tokens)]


def _with_row_number(df: DataFrame, path: str) -> DataFrame:
    """Add a ``row_no`` column ordered by file, block offset and position within the block.

    Spark reads the largest blocks first, so its row IDs reflect source order only within a block.
    Block indexes are derived from file sizes, which leaves gaps but avoids a second data scan.
    """
    spark = df.sparkSession
    size_conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    )
    min_block_bytes = max(min(get_conf_bytes(spark, key) for key in size_conf_keys), 1)
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "length")
    )
    files = sorted(
        files_df.collect(), key=lambda file: (_natural_sort_key(file[0]), file)
    )
    block_offsets = accumulate(
        (length // min_block_bytes + 1 for _, length in files), initial=0
    )
    offsets_df = create_small_df(
        spark,
        zip((name for name, _ in files), block_offsets),
        "_file string, _first_block bigint",
    )
    indexed_df = df.select(
        F.struct("*").alias("cells"),
        F.col("_metadata.file_path").alias("_file"),
        F.expr(f"_metadata.file_block_start div {min_block_bytes}").alias("block"),
        (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("place"),
    )
    row_no = (
        (F.col("_first_block") + F.col("block")) * _ROWS_PER_TASK + F.col("place") + 1
    )
    return join_lookup(indexed_df, offsets_df, "_file").select(
        "cells.*", row_no.alias("row_no")
    )


def read_sheet(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read any sheet as string columns with normalized names, rejecting name collisions.

    The read fails if a CSV file's headers differ from the first file's, or if a row has the wrong
    number of fields.
    """
    return _read_cells(spark, path, file_format, StructType())


def read_sample_sheet(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read the sample sheet using ``SAMPLE_SHEET_SCHEMA``, appending extra columns as strings.

    Header matching ignores order and case, and treats spaces and dots as underscores. All ten
    sample columns are required. If ``row_no`` is missing, it is generated in file order.
    """
    df = rename_columns(
        _read_cells(spark, path, file_format, SAMPLE_SHEET_SCHEMA), working_name
    )
    # JSON has no header row, so all-null columns are absent from the export.
    required_cols = ["site_id"] if file_format == "json" else SAMPLE_SCHEMA.names
    if missing_required := [name for name in required_cols if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {missing_required}")
    if "row_no" not in df.columns:
        df = _with_row_number(df, path)
    missing_optional = [
        name for name in SAMPLE_SHEET_SCHEMA.names if name not in df.columns
    ]
    extra_cols = [
        quoted_col(name) for name in df.columns if name not in SAMPLE_SHEET_SCHEMA.names
    ]
    aligned_df = df.withColumns(
        dict.fromkeys(missing_optional, F.lit(None).cast("string"))
    )
    return aligned_df.select(*SAMPLE_SHEET_SCHEMA.names, *extra_cols)
