"""Parsing and type inference for the text cells of a workbook sheet."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarnflow.functions.measures import finite
from tarnflow.functions.names import quoted_col, working_name
from tarnflow.functions.parsing import (
    parse_decimal,
    parse_flag,
    parse_integer,
    parse_iso_date,
    parse_sheet_date,
    text_or_null,
)
from tarnflow.functions.times import timestamp_lit
from tarnflow.schemas import MEASURE_COLUMNS

_SAMPLE_PARSERS = {
    "date_smp": parse_sheet_date,
    **dict.fromkeys(MEASURE_COLUMNS, parse_decimal),
}

# Candidate column types as (parser, nullable) pairs, most specific first.
_COLUMN_TYPES = (
    (parse_integer, False),
    (parse_decimal, True),
    (parse_flag, False),
    (parse_iso_date, True),
)


def _sample_cell(name: str) -> Column:
    if name in _SAMPLE_PARSERS:
        return _SAMPLE_PARSERS[name](F.trim(name))
    return text_or_null(quoted_col(name))


def parse_samples(sheet: DataFrame) -> DataFrame:
    """Parse the sample sheet into typed columns. Invalid cells become null; no rows are dropped."""
    data_cols = [name for name in sheet.columns if name != "row_no"]
    return sheet.select(
        "row_no", *(_sample_cell(name).alias(name) for name in data_cols)
    )


def find_parse_errors(sheet: DataFrame) -> DataFrame:
    """Return the non-blank date and measure cells that ``parse_samples`` cannot parse."""
    invalid_values = [
        F.when((F.trim(name) != "") & _sample_cell(name).isNull(), F.col(name))
        for name in _SAMPLE_PARSERS
    ]
    error_map = F.map_from_arrays(
        F.lit(list(_SAMPLE_PARSERS)), F.array(*invalid_values)
    )
    exploded = sheet.select(
        "row_no", F.explode(error_map).alias("column_name", "cell_text")
    )
    return exploded.filter(F.col("cell_text").isNotNull())


def add_batch_metadata(
    samples: DataFrame, run_time: datetime, batch_id: int = 1
) -> DataFrame:
    """Add a constant ``batch_id`` and an ``ingestion_timestamp`` of ``run_time`` to each sample."""
    return samples.withColumns(
        {
            "ingestion_timestamp": timestamp_lit(run_time),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
    )


def parse_site_positions(sheet: DataFrame) -> DataFrame:
    """Parse each site's program, position and elevation from the site sheet."""
    return sheet.select(
        *(text_or_null(F.col(name)).alias(name) for name in ("site_id", "program_id")),
        *(
            parse_decimal(F.trim(name)).alias(name)
            for name in ("latdd", "londd", "site_elev")
        ),
    )


def infer_types(sheet: DataFrame, text_columns: Collection[str] = ()) -> DataFrame:
    """Convert each column to the first type that parses all its cells; empty cells become null.

    Tries bigint, double, boolean and timestamp, then falls back to string. Integer columns with
    missing values become double, and boolean columns with missing values remain strings.
    ``text_columns`` (case-insensitive) also remain strings, to preserve IDs such as ``007``.
    """
    raw_cols = [quoted_col(name) for name in sheet.columns]
    cell = F.col("cell")
    type_checks = [
        F.bool_and(F.when(cell != "", parse(cell).isNotNull()).otherwise(nullable))
        for parse, nullable in _COLUMN_TYPES
    ]
    exploded = sheet.select(F.posexplode(F.array(*raw_cols)).alias("position", "cell"))
    first_match_index = F.array_position(F.array(*type_checks, F.lit(True)), True) - 1
    parser_indices = dict(exploded.groupBy("position").agg(first_match_index).collect())
    text_names = set(map(working_name, text_columns))
    parser_indices |= {
        i: -1
        for i, name in enumerate(sheet.columns)
        if working_name(name) in text_names
    }
    parsers = [*(parse for parse, _ in _COLUMN_TYPES), text_or_null]
    typed_cols = [
        parsers[parser_indices.get(i, 0)](col) for i, col in enumerate(raw_cols)
    ]
    return sheet.select(typed_cols).toDF(*sheet.columns)


def cast_numerics_to_double(df: DataFrame, *exclude_cols: str) -> DataFrame:
    """Cast numeric columns not in ``exclude_cols`` to JSON-safe doubles (finite or null)."""
    return df.withColumns(
        {
            field.name: finite(quoted_col(field.name).cast("double"))
            for field in df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in exclude_cols
        }
    )
