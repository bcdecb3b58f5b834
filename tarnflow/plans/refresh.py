"""Incremental refresh of stored hourly metrics as records are appended to the archive."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.operators.metrics import hourly_metrics
from tarnflow.sources.archive import (
    IngestionWindows,
    read_archive,
    read_spans,
    get_affected_windows,
    write_archive,
)
from tarnflow.sources.snapshots import SnapshotTable, partition_by_period
from tarnflow.sources.storage import validate_disjoint_paths, exists
from tarnflow.sources.versions import validate_id

METRIC_PARTITIONING = partition_by_period("window_start", days=30)


@dataclass(frozen=True)
class WorkingArchive:
    """An appendable working copy of an archive.

    The copy is shallow: the ``original`` files are read in place and never modified, and each
    load is written to its own directory under ``additions``.
    """

    spark: SparkSession
    original: str
    additions: str

    def _paths(self) -> list[str]:
        addition_paths = [self.additions] if exists(self.spark, self.additions) else []
        return [self.original, *addition_paths]

    def append(self, records: DataFrame, load_id: str) -> DataFrame:
        """Append records, overwriting any previous attempt at this load, and read them back."""
        validate_disjoint_paths(self.spark, self.original, self.additions)
        path = f"{self.additions}/load_id={validate_id(load_id)}"
        write_archive(records, path)
        return read_archive(self.spark, path)

    def read(self) -> DataFrame:
        """Read all records."""
        return reduce(
            DataFrame.union, (read_archive(self.spark, path) for path in self._paths())
        )

    def read_spans(self, windows: IngestionWindows) -> DataFrame:
        """Read the records in the given hourly ingestion windows. See ``archive.read_spans``."""
        dfs = (read_spans(self.spark, path, windows) for path in self._paths())
        return reduce(DataFrame.union, dfs)


@dataclass(frozen=True)
class IncrementalMetrics:
    """An archive's hourly metrics table, refreshed incrementally with each load.

    Affected hours are recomputed from the archive rather than incremented, so loads are idempotent
    and safe to retry after an interruption.
    """

    archive: WorkingArchive
    table: SnapshotTable

    def initialize(self) -> None:
        """Build the metrics table from the full archive."""
        metrics = hourly_metrics(self.archive.read())
        self.table.publish(
            metrics.withColumn("refreshed", F.lit(False)), part_by=METRIC_PARTITIONING
        )

    def add(self, records: DataFrame, load_id: str) -> None:
        """Archive new records and upsert metrics for the affected hours, flagged ``refreshed``."""
        new_records = self.archive.append(records, load_id).dropna(
            subset="ingestion_timestamp"
        )
        windows = get_affected_windows(new_records)
        refreshed = hourly_metrics(self.archive.read_spans(windows)).withColumn(
            "refreshed", F.lit(True)
        )
        self.table.upsert(
            windows.hours, ["window_start"], lambda _: refreshed, {"refreshed": False}
        )
