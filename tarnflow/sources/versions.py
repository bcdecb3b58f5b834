"""Versioned metrics: one ``version_<id>`` directory per reprocessing run, under a common root."""

import json
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.times import as_utc, utc_now
from tarnflow.schemas import HOURLY_METRICS_SCHEMA
from tarnflow.sources.storage import (
    exists,
    list_subdirs,
    read_metadata_file,
    replacing,
    write_note,
    write_parquet,
)

VERSION_PREFIX = "version_"

_COVERAGE_FILE = "_coverage.json"
_COMMIT_MARKERS = (_COVERAGE_FILE, "_SUCCESS")
_METRICS_SCHEMA = f"{HOURLY_METRICS_SCHEMA}, unique_sites bigint"


def validate_id(identifier: str) -> str:
    """Return the ID if it is safe to use in a directory name; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", identifier):
        raise ValueError(
            f"an id holds only letters, digits, '_', '.' and '-': {identifier!r}"
        )
    return identifier


@dataclass(frozen=True)
class Coverage:
    """The ingestion time range a version was computed from, and when it was written.

    A ``sparse`` version covers only the hours in its range for which it has rows.
    """

    version_id: str
    start: datetime
    end: datetime
    written_at: datetime
    sparse: bool = False


@dataclass(frozen=True)
class VersionStore:
    """Reads and writes metric versions under one root. All metadata is read from storage."""

    spark: SparkSession
    root: str

    def path(self, version_id: str) -> str:
        """Return a version's directory."""
        return f"{self.root}/{VERSION_PREFIX}{version_id}"

    def ids(self) -> list[str]:
        """Return the committed version IDs, skipping unrelated and incomplete directories."""
        return [
            name.removeprefix(VERSION_PREFIX)
            for name in list_subdirs(self.spark, self.root)
            if name.startswith(VERSION_PREFIX)
            and any(
                exists(self.spark, f"{self.root}/{name}/{marker}")
                for marker in _COMMIT_MARKERS
            )
        ]

    def write(
        self,
        metrics: DataFrame,
        version_id: str,
        start: datetime,
        end: datetime,
        sparse: bool = False,
    ) -> str:
        """Write hourly metrics as a version and return its directory.

        An existing version with the same ID is replaced only after the write completes.
        """
        path = self.path(validate_id(version_id))
        with replacing(self.spark, path) as staging_dir:
            write_parquet(metrics, staging_dir, mode="error")
            timestamps = {"start": start, "end": end, "written_at": utc_now()}
            metadata = {key: as_utc(ts).isoformat() for key, ts in timestamps.items()}
            metadata["sparse"] = sparse
            write_note(
                self.spark, f"{staging_dir}/{_COVERAGE_FILE}", json.dumps(metadata)
            )
        return path

    def read(self, version_id: str) -> DataFrame:
        """Read one version."""
        return self.spark.read.schema(_METRICS_SCHEMA).parquet(self.path(version_id))

    def read_all(self) -> DataFrame:
        """Read all versions, if any, in a single scan and add a ``version_id`` column."""
        df = self.spark.read.schema(_METRICS_SCHEMA).parquet(
            *map(self.path, self.ids())
        )
        version_id = F.regexp_extract(
            "_metadata.file_path", f"/{VERSION_PREFIX}([^/]*)/[^/]*$", 1
        )
        return df.select(version_id.alias("version_id"), "*")

    def coverage(self) -> list[Coverage]:
        """Return the recorded coverage of committed versions, newest first."""
        coverages = []
        for version_id in self.ids():
            raw_json = read_metadata_file(
                self.spark, f"{self.path(version_id)}/{_COVERAGE_FILE}"
            )
            if raw_json is not None:
                metadata = json.loads(raw_json)
                sparse = metadata.pop("sparse", False)
                timestamps = {
                    key: datetime.fromisoformat(ts) for key, ts in metadata.items()
                }
                coverages.append(Coverage(version_id, **timestamps, sparse=sparse))
        return sorted(coverages, key=lambda version: version.written_at, reverse=True)

    def inventory(self) -> DataFrame:
        """Return one row per version with its counts and time range, including empty versions."""
        version_ids_df = self.spark.range(1).select(
            F.explode(F.lit(self.ids()).cast("array<string>")).alias("version_id")
        )
        return (
            self.read_all()
            .unionByName(version_ids_df, allowMissingColumns=True)
            .groupBy(
                F.concat(F.lit(VERSION_PREFIX), "version_id").alias("version_name")
            )
            .agg(
                F.count("window_start").alias("row_count"),
                F.coalesce(F.sum("sample_count"), F.lit(0)).alias("sample_total"),
                F.min("window_start").alias("first_window"),
                F.max("window_start").alias("last_window"),
            )
        )
