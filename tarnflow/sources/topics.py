"""Message topics backed by Kafka or by a directory of Parquet files."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.schemas import MESSAGE_SCHEMA
from tarnflow.sources.storage import (
    exists,
    create_file_stream_reader,
    read_metadata_file,
    write_note,
    write_parquet,
)

_START_OFFSETS_FILE = "_start_offsets.json"
_LATEST_OFFSETS_SUFFIX = "?startingOffsets=latest"


class Topic(Protocol):
    """Interface for producing and consuming messages that match ``schemas.MESSAGE_SCHEMA``."""

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Return the topic's messages as a stream. ``checkpoint_dir`` is unique to the consumer."""

    def next_offset(self, spark: SparkSession) -> int:
        """Return the offset a producer should assign to its next message."""

    def send(self, messages: DataFrame) -> None:
        """Publish messages to the topic."""


def stream_parquet_dir(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    reader = create_file_stream_reader(spark, schema).option(
        "recursiveFileLookup", "true"
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a directory of Parquet files.

    A new consumer starts with the existing files. With ``from_newest`` it starts after the latest
    offset of each partition instead. Those offsets are checkpointed immediately, so messages sent
    during later downtime are not missed.
    """

    path: str
    from_newest: bool = False

    def _newest_offsets(self, spark: SparkSession) -> dict[int, int]:
        if not exists(spark, self.path):
            return {}
        df = (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )
        return dict(df.groupBy("partition_no").max("msg_offset").collect())

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str | None = None
    ) -> DataFrame:
        messages = stream_parquet_dir(spark, self.path, MESSAGE_SCHEMA)
        if not self.from_newest:
            return messages
        if checkpoint_dir is None:
            raise ValueError(
                "starting at the newest offsets needs a folder to save them in"
            )
        if (
            offsets_json := read_metadata_file(
                spark, f"{checkpoint_dir}/{_START_OFFSETS_FILE}"
            )
        ) is None:
            offsets_json = json.dumps(self._newest_offsets(spark))
            write_note(spark, f"{checkpoint_dir}/{_START_OFFSETS_FILE}", offsets_json)
        offsets = F.from_json(F.lit(offsets_json), "map<string, bigint>")
        start_offset = F.try_element_at(offsets, F.col("partition_no").cast("string"))
        return messages.filter(
            start_offset.isNull() | (F.col("msg_offset") > start_offset)
        )

    def next_offset(self, spark: SparkSession) -> int:
        return max(self._newest_offsets(spark).values(), default=-1) + 1

    def send(self, messages: DataFrame) -> None:
        write_parquet(messages, self.path, mode="append")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Consumers resume from their checkpoint, or start at the latest offsets.

    Requires Spark's Kafka connector on the classpath. ``options`` are extra connector options;
    they may contain credentials and are never logged.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, min_partitions: int) -> dict[str, str]:
        """Return the Kafka source options for subscribing to this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            # Without this, a single task would read and decode an entire hot partition.
            "minPartitions": str(min_partitions),
            **self.options,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint_dir: str | None = None
    ) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def next_offset(self, spark: SparkSession) -> int:
        """Return 0, since the broker assigns offsets."""
        return 0

    def send(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        values = messages.select(F.col("msg_value").alias("value"))
        values.write.format("kafka").options(**options).save()


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the message schema."""
    return df.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("value").alias("msg_value"),
    )


def open_topic(uri: str) -> Topic:
    """Return the topic for ``kafka://host:port[,host:port]/name[?option=value]`` or a directory.

    A directory URI may end in ``?startingOffsets=latest``.
    """
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FileTopic(
            uri.removesuffix(_LATEST_OFFSETS_SUFFIX),
            uri.endswith(_LATEST_OFFSETS_SUFFIX),
        )
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError("a broker topic is written kafka://host:port/name")
    return KafkaTopic(parts.netloc, name, dict(parse_qsl(parts.query)))
