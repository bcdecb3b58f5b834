"""Encode and decode documents with the streaming BPE transducer.

``ids`` is a binary column of little-endian unsigned 32-bit integers. The vocabulary file is read
on the driver and shipped in the task closure. No shuffle is required.

Null text is encoded as an empty string, and null ids decode to an empty string. Long texts and
words are encoded in windows, without truncation. Each input row produces one output row, including
duplicates and rows with a null ``doc_id``, so empty input produces empty output. Other columns are
ignored. Special token strings in the text are encoded as special tokens.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnflow.llm.support.blocks import Columns, map_batches, iter_text_blocks
from tarnflow.llm.tokens.transducer import TextDecoder
from tarnflow.llm.tokens.vocabulary import WINDOW_BYTES, Vocabulary

# Use multiple windows per block, since the last window is rarely full.
_BLOCK_BYTES = 2 * WINDOW_BYTES
_IDS_PER_STEP = 2**14


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        ids, counts = vocabulary.encode(block["text"])
        ids_per_doc = [part.tobytes() for part in np.split(ids, counts.cumsum()[:-1])]
        yield {"doc_id": block["doc_id"], "n_tokens": counts, "ids": ids_per_doc}


def _decode_packed_ids(decoder: TextDecoder, packed_ids: bytes | None) -> str:
    ids = np.frombuffer(packed_ids or b"", "<u4")
    chunks = (
        ids[start : start + _IDS_PER_STEP]
        for start in range(0, len(ids), _IDS_PER_STEP)
    )
    return "".join(map(decoder.feed, chunks)) + decoder.finish()


def _map_with_vocabulary(
    df: DataFrame,
    path: str,
    func: Callable[[Vocabulary, Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    content = Path(path).read_text(encoding="utf-8")
    return map_batches(
        df, lambda batches: func(Vocabulary(content), batches), schema, ["doc_id"]
    )


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids``."""
    text_df = docs.select("doc_id", "text")
    return _map_with_vocabulary(
        text_df, path, _encode_batches, "n_tokens bigint, ids binary"
    )


def decode_documents(
    encoded_df: DataFrame, path: str, readable: bool = False
) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. See ``Vocabulary.decoder``."""

    def decode(
        vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        decoder = vocabulary.decoder(readable)
        for block in iter_text_blocks(batches, column="ids"):
            texts = [
                _decode_packed_ids(decoder, ids) for ids in block["ids"].to_pylist()
            ]
            yield {"doc_id": block["doc_id"], "text": texts}

    return _map_with_vocabulary(
        encoded_df.select("doc_id", "ids"), path, decode, "text string"
    )


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text in a single pass."""

    def round_trip(
        vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        decoder = vocabulary.decoder()
        for block in _encode_batches(vocabulary, batches):
            yield {
                **block,
                "decoded": [_decode_packed_ids(decoder, ids) for ids in block["ids"]],
            }

    text_df = docs.select("doc_id", "text")
    return _map_with_vocabulary(
        text_df, path, round_trip, "n_tokens bigint, ids binary, decoded string"
    )
