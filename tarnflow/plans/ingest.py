"""Workbook ingestion: load samples into a raw archive, and sites and methods into tables."""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tarnflow.functions.names import archive_name, rename_columns
from tarnflow.operators.cells import infer_types, add_batch_metadata, parse_samples
from tarnflow.sources.sheets import read_sample_sheet, read_sheet
from tarnflow.sources.storage import (
    validate_disjoint_paths,
    write_parquet,
    write_concurrently,
)
from tarnflow.sources.tables import TableReport, verify_table

log = logging.getLogger(__name__)


def convert_sample_sheet(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    file_format: str = "csv",
) -> TableReport:
    """Convert the sample sheet to a raw archive, overwriting any existing one, and verify it.

    All rows are retained, cast to their types and assigned to batch 1, timestamped ``run_time``.
    """
    validate_disjoint_paths(spark, source, target)
    records = add_batch_metadata(
        parse_samples(read_sample_sheet(spark, source, file_format)), run_time
    )
    write_parquet(rename_columns(records, archive_name), target)
    return verify_table(spark, target)


def load_static_table(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "csv",
    text_columns: Collection[str] = (),
) -> TableReport:
    """Load a sheet into a table with normalized column names and inferred types, and verify it."""
    try:
        validate_disjoint_paths(spark, source, target)
        write_parquet(
            infer_types(read_sheet(spark, source, file_format), text_columns), target
        )
        return verify_table(spark, target)
    except Exception as error:
        log.error("cannot load %s: %s", source, error)
        raise


def load_static_tables(
    spark: SparkSession,
    targets: Mapping[str, str],
    file_format: str = "csv",
    text_columns: Collection[str] = (),
) -> list[TableReport]:
    """Load each source sheet into its target. All loads are attempted; any failure fails the job."""
    loads = [
        partial(load_static_table, spark, source, target, file_format, text_columns)
        for source, target in targets.items()
    ]
    return write_concurrently(spark, loads)
