"""File system utilities for any storage Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tarnflow.session import T, run_concurrently, settings

_TEMP_SUFFIX = ".draft"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system rather than HDFS or an object store."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def validate_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ValueError if paths are equal or nested, as writing one would corrupt the other."""
    resolved = (resolve_hadoop_path(spark, path) for path in paths)
    qualified = (
        fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in resolved
    )
    for outer, inner in pairwise(sorted(qualified)):
        if inner.startswith(outer):
            raise ValueError(f"{inner} overlaps {outer}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return sorted subdirectory names, or an empty list if the path does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds.

    Existing data is backed up to a sibling ``_replaced`` directory rather than deleted.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    run_id = uuid.uuid4().hex
    staging_dir = f"{parent}/_staging-{run_id}"
    try:
        yield staging_dir
    except BaseException:
        fs.delete(resolve_hadoop_path(spark, staging_dir)[1], True)
        raise
    if fs.exists(hadoop_path):
        make_dirs(spark, f"{parent}/_replaced")
        move(spark, path, f"{parent}/_replaced/{hadoop_path.getName()}-{run_id}")
    move(spark, staging_dir, path)


def read_head_bytes(spark: SparkSession, path: str, byte_count: int) -> bytes:
    """Return the first bytes of a file, decompressed if its extension matches a codec."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(
                byte_count
            )
        )
    finally:
        stream.close()


def create_file_stream_reader(
    spark: SparkSession, schema: StructType
) -> DataStreamReader:
    """Return a file stream reader that picks up new files regardless of modification time."""
    return spark.readStream.schema(schema).option("maxFileAge", "1000000d")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file by writing a temporary file and renaming it."""
    temp_path = path + _TEMP_SUFFIX
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def list_metadata_files(spark: SparkSession, path: str) -> list[str]:
    """Return sorted names of committed metadata files, or an empty list if the path is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.endswith(_TEMP_SUFFIX))


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as microseconds. The default INT96 has no statistics for data skipping."""
    return settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a DataFrame as a Parquet table, overwriting any existing table by default."""
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    with use_microsecond_timestamps(rows.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def write_by_period(
    rows: DataFrame, path: str, period_col: str, mode: str = "overwrite"
) -> None:
    """Write a table partitioned by period, with few files per partition.

    Rebalancing writes one file per small partition and splits skewed ones across tasks.
    """
    write_parquet(rows.hint("rebalance", period_col), path, [period_col], mode)


def write_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent writes in parallel using ``run_concurrently``."""
    # Set the config around all writes so the first to finish does not reset it for the others.
    with use_microsecond_timestamps(spark):
        return run_concurrently(spark, writes)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
