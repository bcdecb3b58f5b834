"""Apply vectorized functions to a DataFrame in blocks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.llm.support.arrays import lengths_to_offsets, run_starts

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 2**19

# Each batch sent to Python has several copies in memory outside the executor's heap.
BATCH_BYTES = 2**22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | list]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks that exceed ``block_bytes`` of text by at most their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block_starts = np.flatnonzero(
            run_starts(lengths_to_offsets(sizes)[:-1] // block_bytes)
        )
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    The setting is not restored, as Spark reads it at execution time. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _release_freed_memory() -> None:
    """Release freed memory to the operating system.

    Executors reuse several Python workers across tasks. Without this, each worker would retain the
    peak memory of its largest task.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
    passthrough: Iterable[str] = (),
) -> DataFrame:
    """Transform each partition's batches with ``func``, which yields arrays keyed by column name.

    The output has the ``passthrough`` columns, typed as in ``df``, followed by those in ``ddl``.
    """
    _limit_arrow_batch_size(df.sparkSession)
    schema = StructType(
        [*(df.schema[name] for name in passthrough), *StructType.fromDDL(ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_output_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            batch = pa.record_batch(
                [columns[name] for name in schema.names], schema=arrow_schema
            )
            if len(batch):
                yield batch

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from iter_output_batches(batches)
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns that ``func`` computes from it."""
    passthrough = [name for name in df.columns if name != "text"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, block_bytes):
            yield {**{name: block[name] for name in passthrough}, **func(block["text"])}

    return map_batches(df, process_batches, ddl, passthrough)
