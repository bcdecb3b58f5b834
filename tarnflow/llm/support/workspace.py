"""Intermediate tables that survive executor loss and are deleted when their operator finishes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tarnflow.sources.scratch import temporary_folder
from tarnflow.sources.storage import store

SaveFn = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[SaveFn]:
    """Yield a function that writes a DataFrame to shared temporary storage and reads it back.

    Tables are stored as Parquet, so later steps read only the columns they need. They are deleted
    when the ``with`` block exits; use ``materialize`` for results that must outlive it.
    """
    with temporary_folder(spark, label) as folder:
        table_ids = count()
        yield lambda df: store(df, f"{folder}/{next(table_ids)}")
