"""Materialized views maintained from a record stream. Late records are never dropped.

Each view is a ``SnapshotTable``. State grows with the number of distinct hours or sites,
not with the number of records.
"""

from functools import partial

from pyspark.sql import DataFrame

from tarnflow.operators.delivery_audits import feed_sessions, hourly_feed_activity
from tarnflow.operators.metrics import hourly_summaries, sliding_metrics
from tarnflow.operators.samples import latest_by_site
from tarnflow.sources.snapshots import SnapshotTable, partition_by_hash
from tarnflow.streaming.outputs import (
    StreamSink,
    build_foreach_batch_sink,
    build_snapshot_sink,
)


def sliding_metrics_output(records: DataFrame, path: str, hours: int = 6) -> StreamSink:
    """Build a sink for sliding-window metrics. Each record is aggregated once, into its hour."""
    return build_snapshot_sink(
        hourly_summaries(records), path, partial(sliding_metrics, hours=hours)
    )


def feed_sessions_output(records: DataFrame, path: str) -> StreamSink:
    """Build a sink that sessionizes each program's feed; a late record may merge two sessions."""
    return build_snapshot_sink(hourly_feed_activity(records), path, feed_sessions)


def latest_by_site_output(
    records: DataFrame, path: str, part_count: int = 16
) -> StreamSink:
    """Build a sink that upserts the latest sample for each site. Batch retries are idempotent.

    Sites are hashed into ``part_count`` partitions, and a batch rewrites only those it affects.
    """
    table = SnapshotTable(records.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists():
            merge = partial(latest_by_site, batch_df)
            table.upsert(batch_df, ["site_id"], merge, number=batch_id)
        else:
            table.publish(
                latest_by_site(batch_df),
                batch_id,
                partition_by_hash("site_id", part_count),
            )

    return build_foreach_batch_sink(records, path, upsert_batch)
