"""Replay stored data through a streaming job for backfills or test runs."""

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.functions.times import timestamp_lit
from tarnflow.sources.scratch import temporary_folder
from tarnflow.sources.storage import (
    is_file,
    list_subdirs,
    make_dirs,
    move,
    write_parquet,
)
from tarnflow.sources.tables import spread
from tarnflow.sources.topics import stream_parquet_dir
from tarnflow.streaming.outputs import StreamSink, catch_up


def stream_in_place(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory without copying it, as one micro-batch by default."""
    source_df = spark.read.schema(schema).parquet(path)
    if is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return spread(stream_parquet_dir(spark, path, schema, files_per_trigger), source_df)


def assign_batch_by_time(time_col: str, boundaries: Sequence[datetime]) -> Column:
    """Derive a batch ID from a timestamp column, starting a new batch at each boundary."""
    return sum(
        F.when(F.col(time_col) >= timestamp_lit(ts), 1).otherwise(0)
        for ts in boundaries
    )


@dataclass(frozen=True)
class StreamReplay:
    """A file ``stream``, its input directory (``inbox``) and its staged batches (``waiting``)."""

    stream: DataFrame
    inbox: str
    waiting: Mapping[int, str]

    def deliver(self, batch_id: int) -> None:
        """Move a staged batch, if it exists, into the input directory."""
        if batch_id in self.waiting:
            move(
                self.stream.sparkSession,
                self.waiting[batch_id],
                f"{self.inbox}/{batch_id}",
            )

    def deliveries(self) -> Iterator[int]:
        """Move one staged batch into the input directory per iteration and yield its ID."""
        for batch_id in sorted(self.waiting):
            self.deliver(batch_id)
            yield batch_id


@contextmanager
def replaying(rows: DataFrame, delivery_no: Column) -> Iterator[StreamReplay]:
    """Split rows into batches by ``delivery_no``, staged for the duration of a ``with`` block.

    Empty input produces one empty batch so that the sinks still create their output.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        write_parquet(
            spread(rows.withColumn("delivery", delivery_no)), staging_dir, ["delivery"]
        )
        if not list_subdirs(spark, staging_dir):
            write_parquet(rows, f"{staging_dir}/delivery=0")
        make_dirs(spark, input_dir)
        dir_names = list_subdirs(spark, staging_dir)
        batch_dirs = {
            int(name.partition("=")[2]): f"{staging_dir}/{name}" for name in dir_names
        }
        yield StreamReplay(
            stream_parquet_dir(spark, input_dir, rows.schema), input_dir, batch_dirs
        )


def replay_to_sink(
    rows: DataFrame, delivery_no: Column, build_sink: Callable[[DataFrame], StreamSink]
) -> None:
    """Replay rows into a sink, restarting its query between batches."""
    with replaying(rows, delivery_no) as replay:
        sink = build_sink(replay.stream)
        for _ in replay.deliveries():
            catch_up(rows.sparkSession, sink)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int,
    build_sink: Callable[[DataFrame], StreamSink],
) -> None:
    """Replay a table into a sink in several batches, reading only the columns in ``schema``.

    A table with enough files is streamed in place, a few files per trigger. One with fewer files
    than batches is copied, with its rows assigned to batches round-robin.
    """
    df = spark.read.schema(schema).parquet(path).select(schema.names)
    files_per_trigger = len(df.inputFiles()) // num_batches
    if files_per_trigger:
        catch_up(
            spark, build_sink(stream_in_place(spark, path, schema, files_per_trigger))
        )
    else:
        replay_to_sink(
            df, F.pmod(F.monotonically_increasing_id(), F.lit(num_batches)), build_sink
        )
