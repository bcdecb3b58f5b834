"""Join per-document results to the matching documents without shuffling the whole corpus."""

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.support.arrays import matrix_to_list_array
from tarnflow.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    estimate_table_bytes,
)

_MOST_FILTER_CELLS = 2**22
_MAX_KEYS_PER_BLOCK = 24
_PROBE_SHIFTS = (0, 6, 12, 18)
_BLOCK_SHIFT = 24


def document_key() -> Column:
    """Build a document key from the ID and a text hash, which disambiguates null and reused IDs.

    Rows with the same ID and text are the same document. Keys sort by ID, nulls first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _bloom_block_index(hashes: Column, size: int) -> Column:
    return F.shiftright(hashes, _BLOCK_SHIFT).bitwiseAND(size - 1).cast("int")


def _bloom_bit_mask(hashes: Column) -> Column:
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(hashes, shift).bitwiseAND(63).cast("int")
        for shift in _PROBE_SHIFTS
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _build_bloom_blocks(hashes_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MB from a column of 64-bit hashes.

    The filter has no false negatives and few false positives. It is only a prefilter for an exact
    join, so when over capacity it falls back to a single saturated block that matches everything.
    """
    num_hashes = hashes_df.count()
    num_blocks = min(2 ** (num_hashes // 2).bit_length(), _MOST_FILTER_CELLS)
    if num_hashes > _MAX_KEYS_PER_BLOCK * num_blocks:
        return np.full(1, -1, np.int64)
    populated_blocks = (
        hashes_df.toDF("hash")
        .groupBy(_bloom_block_index(F.col("hash"), num_blocks).alias("cell"))
        .agg(F.bit_or(_bloom_bit_mask(F.col("hash"))).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[populated_blocks["cell"].to_numpy()] = populated_blocks["bits"].to_numpy()
    return blocks


class BloomFilter:
    """A size-bounded, broadcast Bloom filter for hashes computed with NumPy inside a task."""

    def __init__(self, hashes_df: DataFrame):
        self._cells = hashes_df.sparkSession.sparkContext.broadcast(
            _build_bloom_blocks(hashes_df)
        )

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for signed hashes: no false negatives, few false positives."""
        blocks = self._cells.value
        masks = reduce(
            operator.or_, (1 << (hashes >> shift & 63) for shift in _PROBE_SHIFTS)
        )
        return blocks[hashes >> _BLOCK_SHIFT & len(blocks) - 1] & masks == masks


def might_contain(df: DataFrame, key: str) -> Column:
    """Return a Bloom filter predicate for the ``key`` values in ``df``, allowing false positives.

    The filter is a scalar subquery, so the predicate runs in the scan's generated code. A task
    that also runs vectorized Python code then needs one Python worker rather than two.
    """
    blocks = _build_bloom_blocks(df.select(F.xxhash64(key)))
    if (blocks == -1).all():
        return F.lit(True)
    filter_df = df.sparkSession.createDataFrame(
        pa.table({"cells": matrix_to_list_array(blocks[None])})
    )
    hashes = F.xxhash64(key)
    block = F.get(filter_df.scalar(), _bloom_block_index(hashes, len(blocks)))
    return _bloom_bit_mask(hashes).bitwiseAND(F.bitwise_not(block)) == 0


def _fits_broadcast(df: DataFrame) -> bool:
    return estimate_table_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def left_join_results(
    rows: DataFrame, results_df: DataFrame, same_keys: DataFrame | None = None
) -> DataFrame:
    """Left-join materialized results to wide rows on ``key``, shuffling only rows that may match.

    If keys may be skewed, pass ``same_keys``, a cheap-to-scan DataFrame with the same keys as
    ``rows``, to use for hot key detection.
    """
    if _fits_broadcast(results_df):
        return rows.join(F.broadcast(results_df), "key", "left")
    might_match = might_contain(results_df, "key")
    skew_probe_df = results_df if same_keys is None else same_keys
    joined_df = join_lookup(
        rows.filter(might_match), results_df, "key", same_keys=skew_probe_df
    )
    return joined_df.unionByName(rows.filter(~might_match), allowMissingColumns=True)


def join_document_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join results to documents, nesting each document in ``row`` to avoid name collisions."""
    return left_join_results(
        docs_df.select(F.struct("*").alias("row"), document_key()), results_df
    )


def join_document_text(selected_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join document ``text`` to a materialized DataFrame with unique document keys."""
    texts_df = docs_df.select(document_key(), "text")
    if _fits_broadcast(selected_df):
        return texts_df.join(F.broadcast(selected_df), "key").dropDuplicates(["key"])
    texts_df = texts_df.filter(might_contain(selected_df, "key")).dropDuplicates(
        ["key"]
    )
    return texts_df.join(selected_df.hint("merge"), "key")
