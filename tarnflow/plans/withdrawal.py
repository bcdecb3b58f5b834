"""Removal of invalid batches from a working archive and its derived metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.functions.times import hour_start
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.metrics import HOUR_KEY, STATISTICS, hourly_metrics
from tarnflow.operators.validation import PH_RANGE
from tarnflow.plans.refresh import METRIC_PARTITIONING
from tarnflow.sources.archive import (
    read_archive,
    get_affected_windows,
    filter_by_windows,
)
from tarnflow.sources.snapshots import SnapshotTable, partition_by_period
from tarnflow.sources.storage import make_dirs, store, write_concurrently

_DAILY_PARTITIONING = partition_by_period("ingestion_timestamp", days=1)


def find_invalid_ph_batches(records: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each record whose pH is finite but outside ``PH_RANGE``."""
    return records.filter(~finite("ph_lab").between(*PH_RANGE)).select("batch_id")


class CorrectableArchive:
    """An archive, its hourly metrics and its withdrawn records, stored under one root directory.

    A withdrawal is committed when the archive's new snapshot is published. Withdrawn records are
    stored under that snapshot number and used to bring the metrics up to date, so a run that is
    interrupted at any point is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.withdrawn_path = f"{root}/withdrawn"
        self.records = SnapshotTable(spark, f"{root}/archive")
        self.metrics = SnapshotTable(spark, f"{root}/metrics")

    def initialize(self, records: DataFrame) -> None:
        """Create the day-partitioned working copy and its metrics table if they do not exist."""
        make_dirs(self.spark, self.withdrawn_path)
        writes = {
            self.records: lambda: self.records.publish(records, 0, _DAILY_PARTITIONING),
            self.metrics: lambda: self.metrics.publish(
                hourly_metrics(records), 0, METRIC_PARTITIONING
            ),
        }
        write_concurrently(
            self.spark, [write for table, write in writes.items() if not table.exists()]
        )

    def _folder_of(self, snapshot_number: int) -> str:
        return f"{self.withdrawn_path}/withdrawal={snapshot_number}"

    def _correct_metrics(self) -> None:
        if (snapshot_number := self.records.number()) > self.metrics.number():
            withdrawn = read_archive(self.spark, self._folder_of(snapshot_number))
            windows = get_affected_windows(
                withdrawn.dropna(subset="ingestion_timestamp")
            )
            corrected = hourly_metrics(
                filter_by_windows(self.records.read(around=withdrawn), windows)
            )
            self.metrics.upsert(
                windows.hours,
                ["window_start"],
                lambda _: corrected,
                number=snapshot_number,
            )

    def withdraw(self, batches: DataFrame) -> None:
        """Withdraw records by ``batch_id``, rewriting only the affected daily partitions."""
        self._correct_metrics()
        batch_ids = batches.select("batch_id").distinct()
        matched_records = join_lookup(
            self.records.read(), batch_ids, "batch_id", "left_semi"
        )
        withdrawn = store(matched_records, self._folder_of(self.records.number() + 1))
        self.records.upsert(withdrawn, ["batch_id"], lambda df: df.limit(0))
        self._correct_metrics()

    def balance(self) -> DataFrame:
        """Return withdrawn and retained counts with stored metrics, per hour and waterbody type."""
        window_start = hour_start("ingestion_timestamp").alias("window_start")
        withdrawn = read_archive(self.spark, self.withdrawn_path)
        records_by_status = {"withdrawn": withdrawn, "kept": self.records.read()}
        combined = self.metrics.read()
        for status, records in records_by_status.items():
            flagged = records.select(
                window_start, "waterbody_type", F.lit(True).alias(status)
            )
            combined = combined.unionByName(flagged, allowMissingColumns=True)
        return combined.groupBy(*HOUR_KEY).agg(
            *(F.count(status).alias(f"{status}_count") for status in records_by_status),
            *(F.max(name).alias(name) for name in (*STATISTICS, "unique_sites")),
        )
