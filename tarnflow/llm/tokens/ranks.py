"""Fast batch encoding with a ``tiktoken`` rank file, used for token counting and packing."""

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tarnflow.llm.support.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    dictionary_encode_slices,
    gathered,
)
from tarnflow.llm.support.blocks import iter_text_blocks
from tarnflow.llm.tokens.vocabulary import WORD_PATTERN

# Large enough that most words in a block are duplicates.
_BLOCK_BYTES = 2**23

# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by non-whitespace, which are always token boundaries."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
    return is_word_start


class RankTokenizer:
    """A byte-level tokenizer without special tokens. ``end_of_text`` is the highest rank plus one.

    ``version`` combines the file stem and a content hash, so counts from a modified file are
    tracked separately.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(self._content).hexdigest()[:12]}"
        )
        self.end_of_text = 1 + max(self._ranks().values())

    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._content.splitlines())
        return {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }

    def encoding(self) -> tiktoken.Encoding:
        """Build a ``tiktoken.Encoding`` from the vocabulary."""
        ranks = self._ranks()
        return tiktoken.Encoding(
            "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode ``text``, yielding each block with its concatenated ids and per-row token counts."""
        encoding = self.encoding()
        token_lengths = np.zeros(self.end_of_text, np.int64)
        for token, rank in self._ranks().items():
            token_lengths[rank] = len(token)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield block, *_encode_texts(block["text"], encoding, token_lengths)


def _encode_texts(
    texts: pa.Array, encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words, encode each distinct word once, and gather the ids in text order."""
    data, text_offsets = get_bytes_and_offsets(texts)
    boundaries = _mark_word_starts(data)
    boundaries[text_offsets[text_offsets > 0] - 1] = False
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    unique_words, word_indices = dictionary_encode_slices(data, boundaries)

    # Encode distinct words in long runs, splitting only where adjacent words could merge.
    word_bytes, word_offsets = get_bytes_and_offsets(unique_words)
    is_safe_boundary = _mark_word_starts(word_bytes)[word_offsets[:-1]] & (
        np.diff(word_offsets) > 1
    )
    run_offsets = [0, *word_offsets[:-1][~is_safe_boundary], len(word_bytes)]
    runs = (
        word_bytes[start:end].tobytes().decode() for start, end in pairwise(run_offsets)
    )
    ids = np.concatenate(
        [encoding.encode_to_numpy(run, disallowed_special=()) for run in runs]
    )

    id_offsets = np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets)
    return gathered(
        ids, id_offsets, word_indices, np.searchsorted(boundaries, text_offsets)
    )
