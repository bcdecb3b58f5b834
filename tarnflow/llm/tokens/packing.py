"""Pack tokenized documents into fixed-length training sequences, stored as binary shards.

An end-of-text token is appended to each document. Only documents longer than the sequence length
are split, into full sequences plus a remainder, and no tokens are dropped. Each task packs its own
partition, one shard of a few million tokens at a time, which avoids a shuffle and bounds memory.

A shard is a NumPy ``.npz`` file with these arrays:

``input_ids``
    Token id matrix with one sequence per row, right-padded with the end-of-text token.
``position_ids``
    Matrix of the same shape. Positions restart at 0 for each segment and are 0 for padding.
``cu_seqlens``
    Cumulative segment lengths in row-major order, excluding padding.
``row_segments``
    Segment offsets: row ``r`` holds segments ``row_segments[r]`` up to ``row_segments[r + 1]``.
``doc_ids``, ``doc_offsets``
    Each segment's document id and token offset within that document.

Only shards listed in the directory's ``manifest`` table are valid; failed tasks may leave orphans.

Null and empty texts produce a single end-of-text token. Rows are not deduplicated. Document ids are
integers, with nulls stored as ``NULL_ID_SENTINEL``. Other columns are ignored. Empty input produces
an empty manifest.
"""

import uuid
import zipfile
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    matrix_to_binary_array,
)
from tarnflow.llm.support.blocks import Columns, map_batches
from tarnflow.llm.support.files import (
    create_output_dir,
    create_file,
    open_file,
    qualify_path,
)
from tarnflow.llm.tokens.best_fit import best_fit_decreasing
from tarnflow.llm.tokens.ranks import RankTokenizer
from tarnflow.sources.storage import store

NULL_ID_SENTINEL = -(2**63)

Shard = dict[str, np.ndarray]

_MANIFEST_SCHEMA = "shard string, n_rows bigint, n_segments bigint, n_tokens bigint"
_SEQUENCE_SCHEMA = """
    shard string, row int, id_bytes int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>
"""
_SHARDS_PER_READ_TASK = 8
_TOKENS_PER_READ_BATCH = 2**20


def pack(
    doc_ids: np.ndarray, ids: np.ndarray, counts: np.ndarray, length: int, pad: int
) -> Shard:
    """Pack documents into a shard, given their concatenated token ``ids`` and token ``counts``."""
    segments_per_doc = -(-counts // length)
    doc_indices = lengths_to_segment_ids(segments_per_doc)
    doc_offsets = concat_ranges(0, segments_per_doc) * length
    sizes = np.minimum(counts[doc_indices] - doc_offsets, length)
    rows, columns = best_fit_decreasing(sizes, length)

    input_ids = np.full((rows.max() + 1, length), pad, ids.dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(length, dtype=ids.dtype)
    starts = lengths_to_offsets(counts)[doc_indices] + doc_offsets
    for row, column, start, size in np.column_stack(
        [rows, columns, starts, sizes]
    ).tolist():
        input_ids[row, column : column + size] = ids[start : start + size]
        position_ids[row, column : column + size] = positions[:size]
    row_major_order = np.lexsort([columns, rows])
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "cu_seqlens": lengths_to_offsets(sizes[row_major_order]),
        "row_segments": lengths_to_offsets(np.bincount(rows)),
        "doc_ids": doc_ids[doc_indices[row_major_order]],
        "doc_offsets": doc_offsets[row_major_order],
    }


def _write_shard(shard: Shard, folder_uri: str) -> Columns:
    """Write a shard under a name unique across task attempts and return its manifest row."""
    name = f"{uuid.uuid4().hex}.npz"
    with create_file(folder_uri, name) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        for key, values in shard.items():
            member = zipfile.ZipInfo(f"{key}.npy")
            # Position ids compress about 100x, while token ids barely compress.
            if key != "input_ids":
                member.compress_type = zipfile.ZIP_DEFLATED
            with archive.open(member, "w", force_zip64=True) as member_file:
                np.save(member_file, values)
    return {
        "shard": [name],
        "n_rows": [len(shard["input_ids"])],
        "n_segments": [len(shard["doc_ids"])],
        "n_tokens": shard["cu_seqlens"][-1:],
    }


def write_packed(
    docs: DataFrame,
    folder: str,
    tokenizer: RankTokenizer,
    sequence_length: int = 2048,
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Pack all documents into a new or empty directory and return the manifest.

    A shard is flushed after the first block of documents that brings it to ``shard_tokens`` or more.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    folder_uri = create_output_dir(docs.sparkSession, folder)
    eot_id = tokenizer.end_of_text
    id_dtype = "<u2" if max(eot_id, sequence_length - 1) < 2**16 else "<u4"

    def iter_shard_buffers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[tuple[np.ndarray, ...]]]:
        buffer = []
        for block, ids, counts in tokenizer.encode_blocks(batches):
            ids_with_eot = np.insert(
                ids.astype(id_dtype), lengths_to_offsets(counts)[1:], eot_id
            )
            buffer.append(
                (
                    block["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy(),
                    ids_with_eot,
                    counts + 1,
                )
            )
            if sum(len(ids) for _, ids, _ in buffer) >= shard_tokens:
                yield buffer
                buffer = []
        if buffer:
            yield buffer

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffer in iter_shard_buffers(batches):
            shard = pack(*map(np.concatenate, zip(*buffer)), sequence_length, eot_id)
            yield _write_shard(shard, folder_uri)

    text_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return store(
        map_batches(text_df, write_shards, _MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def _iter_sequence_batches(name: str, shard: Shard) -> Iterator[Columns]:
    n_rows, sequence_length = shard["input_ids"].shape
    rows_per_batch = max(_TOKENS_PER_READ_BATCH // sequence_length, 1)
    for start, end in pairwise([*range(0, n_rows, rows_per_batch), n_rows]):
        offsets = shard["row_segments"][start : end + 1]
        segments = slice(offsets[0], offsets[-1])
        segments_per_row = np.diff(offsets)
        row_starts = np.repeat(shard["cu_seqlens"][offsets[:-1]], segments_per_row + 1)
        cu_seqlens = (
            shard["cu_seqlens"][concat_ranges(offsets[:-1], segments_per_row + 1)]
            - row_starts
        )
        doc_ids = shard["doc_ids"][segments]
        yield {
            "shard": [name] * (end - start),
            "row": np.arange(start, end),
            "id_bytes": np.full(end - start, shard["input_ids"].itemsize),
            "input_ids": matrix_to_binary_array(shard["input_ids"][start:end]),
            "position_ids": matrix_to_binary_array(shard["position_ids"][start:end]),
            "cu_seqlens": to_list_array(cu_seqlens, segments_per_row + 1),
            "doc_ids": to_list_array(
                pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL), segments_per_row
            ),
            "doc_offsets": to_list_array(
                shard["doc_offsets"][segments], segments_per_row
            ),
        }


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read packed shards as one row per sequence, with that sequence's slice of each array.

    ``input_ids`` and ``position_ids`` are little-endian integers of ``id_bytes`` bytes each.
    """
    folder_uri = qualify_path(spark, folder)
    shards = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select("shard")
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, shards.count() // _SHARDS_PER_READ_TASK
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name in (name for batch in batches for name in batch["shard"].to_pylist()):
            with open_file(f"{folder_uri}/{name}") as stream:
                yield from _iter_sequence_batches(name, dict(np.load(stream)))

    return map_batches(shards.repartition(n_partitions), read_shards, _SEQUENCE_SCHEMA)
