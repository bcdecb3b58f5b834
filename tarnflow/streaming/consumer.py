"""Consume samples into a raw archive, finalized hourly metrics and a live view of all hours."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnflow.functions.times import to_micros, add_micros
from tarnflow.operators.decoding import decode_records
from tarnflow.operators.enrichment import with_weight
from tarnflow.operators.metrics import streaming_hourly_metrics
from tarnflow.schemas import (
    MESSAGE_METADATA_COLUMNS,
    HOURLY_METRICS_SCHEMA,
    RECEIVED_RECORD_SCHEMA,
)
from tarnflow.sources.archive import (
    PARTITION_COLUMN,
    stream_archive,
    with_ingestion_day,
)
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.streaming.outputs import (
    StreamSink,
    build_parquet_sink,
    await_queries,
    catch_up,
    build_preview_sink,
    build_snapshot_sink,
    running,
)

WATERMARK_DELAY = timedelta(hours=1)


def archive_output(messages: DataFrame, path: str) -> StreamSink:
    """Build a sink that appends every decoded record to a raw archive partitioned by day.

    Late and duplicate records are included, each with its partition, offset and arrival time.
    """
    records = with_ingestion_day(decode_records(messages, *MESSAGE_METADATA_COLUMNS))
    return build_parquet_sink(records, path, partition_by=[PARTITION_COLUMN])


def exceeds_clock_skew(max_lead: timedelta) -> Column:
    """Flag records timestamped more than ``max_lead`` after their message arrived."""
    max_valid_timestamp = add_micros("msg_timestamp", to_micros(max_lead))
    return F.coalesce(F.col("ingestion_timestamp") > max_valid_timestamp, F.lit(False))


def closed_hours_output(
    records: DataFrame, path: str, lateness: timedelta = WATERMARK_DELAY
) -> StreamSink:
    """Build a sink that appends each hour's metrics once, when the watermark passes its end.

    ``lateness`` is the watermark delay. Records that arrive after their window closes are dropped.
    """
    return build_parquet_sink(
        streaming_hourly_metrics(records, lateness), path, aggregated=True
    )


def live_view_output(records: DataFrame, path: str) -> StreamSink:
    """Build a snapshot sink for all hourly metrics, including open windows and late records."""
    return build_snapshot_sink(streaming_hourly_metrics(records), path)


def build_console_sink(records: DataFrame, path: str) -> StreamSink:
    """Build a sink that prints the live view's latest hours; ``path`` holds only the checkpoint."""
    sorted_metrics = streaming_hourly_metrics(records).orderBy(
        "window_start", ascending=False
    )
    return build_preview_sink(sorted_metrics, path)


@dataclass(frozen=True)
class SampleConsumer:
    """Runs all sinks for a message stream, writing to directories under ``root``.

    The topic is read and decoded once, into the archive. Both metric sinks stream from the archive,
    so they read only the columns they need and never count an unarchived record. With ``sites`` or
    ``methods``, each record is weighted by the number of rows the enrichment joins would produce.

    Records timestamped more than ``max_lead`` (if set) after arrival are archived and quarantined.
    They are excluded from metrics, so clock skew cannot advance the watermark past open windows.
    """

    messages: DataFrame
    root: str
    sites: DataFrame | None = None
    methods: DataFrame | None = None
    lateness: timedelta = WATERMARK_DELAY
    live_view: bool = True
    console: bool = False
    max_lead: timedelta | None = None

    @property
    def archive_path(self) -> str:
        return f"{self.root}/archive"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/closed_hours"

    @property
    def live_view_path(self) -> str:
        return f"{self.root}/live_view"

    @property
    def held_path(self) -> str:
        return f"{self.root}/held"

    @cached_property
    def _archive_output(self) -> StreamSink:
        return archive_output(self.messages, self.archive_path)

    @cached_property
    def _metric_outputs(self) -> list[StreamSink]:
        """The sinks downstream of the archive. The archive sink must be started first."""
        records = stream_archive(
            self.messages.sparkSession, self.archive_path, RECEIVED_RECORD_SCHEMA
        )
        sinks = []
        if self.max_lead is not None:
            is_future_dated = exceeds_clock_skew(self.max_lead)
            sinks.append(
                build_parquet_sink(records.filter(is_future_dated), self.held_path)
            )
            records = records.filter(~is_future_dated)
        weighted_df = with_weight(records, self.sites, self.methods)
        sinks.append(closed_hours_output(weighted_df, self.metrics_path, self.lateness))
        if self.live_view:
            sinks.append(live_view_output(weighted_df, self.live_view_path))
        if self.console:
            sinks.append(build_console_sink(weighted_df, f"{self.root}/console"))
        return sinks

    def closed_hours(self) -> DataFrame:
        """Read the metrics for finalized hourly windows, if any."""
        schema = f"{HOURLY_METRICS_SCHEMA}, approx_unique_sites bigint"
        return self.messages.sparkSession.read.schema(schema).parquet(self.metrics_path)

    def all_hours(self) -> DataFrame:
        """Read the live view, which is empty until the first record arrives."""
        view = SnapshotTable(self.messages.sparkSession, self.live_view_path)
        return view.read() if view.exists() else self.closed_hours().limit(0)

    def catch_up(self) -> None:
        """Process the messages that have arrived since the last run, then stop."""
        spark = self.messages.sparkSession
        with running(spark, self._archive_output) as archive_queries:
            # Compute the weights while the archive query is running.
            metric_sinks = self._metric_outputs
            await_queries(archive_queries)
        catch_up(spark, *metric_sinks)

    @contextmanager
    def serving(
        self, interval: timedelta = timedelta(0)
    ) -> Iterator[list[StreamingQuery]]:
        """Run all sinks for the duration of a ``with`` block, starting the archive first."""
        spark = self.messages.sparkSession
        with (
            running(spark, self._archive_output, interval=interval) as archive_queries,
            running(spark, *self._metric_outputs, interval=interval) as metric_queries,
        ):
            yield [*archive_queries, *metric_queries]

    def serve(self, interval: timedelta = timedelta(seconds=10)) -> None:
        """Run until any query terminates, then stop the others and propagate any failure."""
        with self.serving(interval) as queries:
            await_queries(queries, until=any)
