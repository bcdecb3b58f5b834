"""Build streaming sinks and manage their queries.

Each sink stores its checkpoint in a hidden subdirectory of its output path, so the data and the
checkpoint always stay together.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnflow.functions.times import format_interval
from tarnflow.session import settings
from tarnflow.sources.snapshots import RETENTION, SnapshotTable
from tarnflow.sources.storage import is_local_path, use_microsecond_timestamps

log = logging.getLogger(__name__)

_CORES_PER_STATE_PARTITION = 16
_MIN_STATE_PARTITIONS = 2
_POLL_SECONDS = 0.5

# On a local file system, renames are atomic and Hadoop already checksums files. Spark's own
# safeguards for both would spawn a dozen processes per checkpoint file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSink:
    """A restartable stream writer and its output path.

    ``aggregated`` marks an hourly aggregation. It pre-aggregates before the shuffle and has little
    state, so it uses few state partitions, since each one commits files in every micro-batch.
    """

    writer: DataStreamWriter
    path: str
    aggregated: bool = False

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        # A no-data micro-batch is needed to finalize windows after the last input batch.
        conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
        if self.aggregated:
            num_partitions = (
                spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION
            )
            conf["spark.sql.shuffle.partitions"] = str(
                max(num_partitions, _MIN_STATE_PARTITIONS)
            )
        if is_local_path(spark, self.path):
            conf |= _LOCAL_CHECKPOINT_CONF
        return conf

    def start(self, spark: SparkSession, interval: timedelta | None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if None."""
        writer = self.writer.option("checkpointLocation", f"{self.path}/_progress")
        if interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(interval))
        log.info("starting the output to %s", self.path)
        with settings(spark, self._settings(spark)):
            return writer.start()


def build_parquet_sink(
    df: DataFrame, path: str, aggregated: bool = False, partition_by: Sequence[str] = ()
) -> StreamSink:
    """Build a sink that appends to a Parquet directory with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    return StreamSink(writer, path, aggregated)


def build_foreach_batch_sink(
    df: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> StreamSink:
    """Build a ``foreachBatch`` sink. ``process_batch`` must be idempotent to handle retries."""
    return StreamSink(df.writeStream.foreachBatch(process_batch), path)


def build_snapshot_sink(
    agg_df: DataFrame,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    retention: timedelta = RETENTION,
) -> StreamSink:
    """Build a sink that publishes the full aggregate as a ``SnapshotTable`` every micro-batch.

    ``transform`` converts the aggregate to the view. It runs in batch mode, so any operator works.
    """
    table = SnapshotTable(agg_df.sparkSession, path, retention)

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        # Write retried batches too, because state is only committed when the batch is consumed.
        table.publish(transform(batch_df))

    return StreamSink(
        agg_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot),
        path,
        True,
    )


def build_preview_sink(agg_df: DataFrame, path: str) -> StreamSink:
    """Build a sink that prints the first rows of a streaming aggregate after each micro-batch."""
    return StreamSink(
        agg_df.writeStream.outputMode("complete").format("console"), path, True
    )


def _stop_query(query: StreamingQuery, path: str) -> None:
    query.stop()
    if log.isEnabledFor(logging.INFO):
        sizes = [progress.numInputRows for progress in query.recentProgress]
        log.info(
            "stopped the output to %s; its latest deliveries held %d rows",
            path,
            sum(sizes),
        )


@contextmanager
def running(
    spark: SparkSession, *outputs: StreamSink, interval: timedelta | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start the sinks and yield their queries, stopping them all on exit, even after an error."""
    with use_microsecond_timestamps(spark), ExitStack() as stack:
        queries = []
        for sink in outputs:
            queries.append(sink.start(spark, interval))
            stack.callback(_stop_query, queries[-1], sink.path)
        yield queries


def await_queries(queries: Sequence[StreamingQuery], until: Callable = all) -> None:
    """Block until ``all`` or ``any`` of the queries terminate. Failures are raised immediately."""
    terminated = False
    while not terminated:
        terminated = until([query.awaitTermination(_POLL_SECONDS) for query in queries])


def drain_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries, ordered upstream first, have processed all available input."""
    for query in queries:
        # The first call may return on a source poll that started before the last files arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def catch_up(spark: SparkSession, *outputs: StreamSink) -> None:
    """Resume the sinks from their checkpoints, process all available input, then stop."""
    with running(spark, *outputs) as queries:
        await_queries(queries)


def serve(spark: SparkSession, *outputs: StreamSink, interval: timedelta) -> None:
    """Run the sinks until any query terminates, then stop the others and propagate any failure."""
    with running(spark, *outputs, interval=interval) as queries:
        await_queries(queries, until=any)
