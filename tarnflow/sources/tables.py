"""Read Parquet tables and verify them after a write."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.functions.names import rename_columns, working_name
from tarnflow.schemas import (
    DISCHARGE_SCHEMA,
    MESSAGE_SCHEMA,
    METHOD_SCHEMA,
    RECORD_SCHEMA,
    SAMPLE_SHEET_SCHEMA,
    SITE,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_TABLE_SCHEMAS = {
    "raw_samples": RECORD_SCHEMA,
    "sample_messages": MESSAGE_SCHEMA,
    "logger_messages": MESSAGE_SCHEMA,
    "stream_discharge": DISCHARGE_SCHEMA,
    "sample_sheet": SAMPLE_SHEET_SCHEMA,
    "site_info": SITE,
    "lab_methods": METHOD_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_static(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with its stored types and lowercase column names; fail if it is missing."""
    return rename_columns(spark.read.parquet(path), working_name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, using its declared schema if it has one."""
    path = get_table_path(data_dir, name)
    if name in _TABLE_SCHEMAS:
        return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(path)
    return read_static(spark, path)


def spread(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores before expensive parsing if the scan would leave most idle.

    A table that already has enough partitions is never shuffled. For a streaming DataFrame,
    pass a batch read of its source table as ``source_df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * num_partitions < parallelism else df


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class TableReport:
    """Row count, schema and preview rows of a stored table."""

    path: str
    row_count: int
    schema: StructType
    preview: list[Row]


def verify_table(spark: SparkSession, path: str) -> TableReport:
    """Read back a written table, then log and return its row count, schema and first rows."""
    df = spark.read.parquet(path)
    report = TableReport(path, df.count(), df.schema, df.take(PREVIEW_ROWS))
    log.info(
        "%s holds %d rows of %s", path, report.row_count, report.schema.simpleString()
    )
    for row in report.preview:
        log.info("  %s", row)
    return report
