"""Jobs that recompute hourly metrics for a time range from the raw archive into a named version."""

import logging
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tarnflow.functions.times import as_utc, utc_now
from tarnflow.operators.enrichment import with_weight
from tarnflow.operators.metrics import hourly_metrics
from tarnflow.operators.reconciliation import detect_inconsistent_hours
from tarnflow.plans.accounting import get_observed_counts
from tarnflow.sources.archive import (
    probe_archive,
    read_archive,
    read_range,
    read_spans,
    get_affected_windows,
)
from tarnflow.sources.tables import PREVIEW_ROWS
from tarnflow.sources.versions import VersionStore

log = logging.getLogger(__name__)

DAILY_SPAN = timedelta(days=2000)
STAGES = ("read", "in_range", "enriched", "written")


@dataclass(frozen=True)
class ReprocessReport:
    """Summary of a written version, with the row count for each stage in ``STAGES``."""

    version_id: str
    path: str
    stage_counts: dict[str, int]
    preview: list[Row]


def _resolve_version_id(
    version_id: str | None, run_time: datetime | None = None
) -> str:
    if version_id is None:
        return f"reprocessed_{as_utc(run_time or utc_now()):%Y%m%d_%H%M%S}"
    return version_id


@dataclass(frozen=True)
class Reprocessor:
    """Writes versioned hourly metrics from a single archive.

    Records are weighted to match the enrichment join fan-out: once per ``methods`` row for their
    program and once per ``sites`` row for their site. Without either table, each counts once.
    """

    archive: str
    versions: VersionStore
    methods: DataFrame | None = None
    sites: DataFrame | None = None

    def reprocess(
        self,
        start: datetime,
        end: datetime,
        version_id: str | None = None,
        run_time: datetime | None = None,
    ) -> ReprocessReport | None:
        """Write a metrics version for records ingested from ``start`` to ``end``, inclusive.

        A rerun overwrites only that version. The default ID is derived from the run time. Nothing
        is written if the archive is missing or empty; an unreadable archive raises an error.
        """
        if as_utc(start) > as_utc(end):
            raise ValueError(f"the range ends at {end}, before its start at {start}")
        spark = self.versions.spark
        probe = probe_archive(spark, self.archive)
        if probe.error:
            raise probe.error
        if not probe.has_data:
            log.warning("no data to reprocess: %s is %s", self.archive, probe.status)
            return None
        records = read_range(spark, self.archive, start, end)
        return self._write(
            records,
            probe.row_count,
            _resolve_version_id(version_id, run_time),
            start,
            end,
        )

    def _write(
        self,
        records: DataFrame,
        archived_count: int,
        version_id: str,
        start: datetime,
        end: datetime,
        sparse: bool = False,
    ) -> ReprocessReport:
        records = with_weight(records, self.sites, self.methods)
        # Observing counts on the output rows avoids an extra scan and keeps them exact even if an
        # upstream stage is retried after executor loss.
        observation = Observation()
        metrics = hourly_metrics(records, record_count=F.count("*")).observe(
            observation,
            F.sum("record_count").alias("in_range"),
            F.sum("sample_count").alias("enriched"),
            F.count("*").alias("written"),
        )
        path = self.versions.write(
            metrics.drop("record_count"), version_id, start, end, sparse
        )

        stage_counts = dict(
            zip(
                STAGES, [archived_count, *get_observed_counts(observation, *STAGES[1:])]
            )
        )
        preview = self.versions.read(version_id).take(PREVIEW_ROWS)
        log.info("wrote %s; rows per stage: %s", path, stage_counts)
        for row in preview:
            log.info("  %s", row)
        return ReprocessReport(version_id, path, stage_counts, preview)

    def reprocess_daily(self, run_time: datetime) -> ReprocessReport | None:
        """Reprocess the ``DAILY_SPAN`` lookback ending at ``run_time`` into that day's version."""
        log.info("existing versions: %s", self.versions.ids())
        return self.reprocess(
            run_time - DAILY_SPAN, run_time, f"daily_{as_utc(run_time):%Y%m%d}"
        )

    def repair(
        self,
        streamed_metrics: DataFrame,
        lateness: timedelta,
        version_id: str | None = None,
        since: datetime | None = None,
    ) -> ReprocessReport | None:
        """Recompute only the hourly windows that a stream closed before all their records arrived.

        The stream must have used the same archive, weights and lateness. Hours before ``since``,
        if given, are not checked. Nothing is written if all closed windows match the archive.
        """
        spark = self.versions.spark
        archived = read_archive(spark, self.archive)
        if since is not None:
            since_hour = as_utc(since).replace(minute=0, second=0, microsecond=0)
            archived = read_range(spark, self.archive, since_hour, datetime.max)
        weighted = with_weight(archived, self.sites, self.methods)
        inconsistent_hours = detect_inconsistent_hours(
            streamed_metrics, weighted, lateness
        )
        windows = get_affected_windows(
            inconsistent_hours.select(
                F.col("window_start").alias("ingestion_timestamp")
            )
        )
        if not windows.days:
            log.info("all closed hours agree with %s", self.archive)
            return None
        start = datetime.combine(min(windows.days), time.min)
        end = datetime.combine(max(windows.days), time.max)
        records = read_spans(spark, self.archive, windows)
        return self._write(
            records,
            archived.count(),
            _resolve_version_id(version_id),
            start,
            end,
            sparse=True,
        )
