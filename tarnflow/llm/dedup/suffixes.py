"""Vectorized suffix selection and matching for a word-level sparse suffix array.

A suffix is selected at each window's minimizer (the n-gram with the smallest hash), so identical
windows select a suffix at the same offset. Each suffix represents the windows that selected it,
from ``first_window`` to ``last_window``, and is truncated at the end of the last one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnflow.llm.support.arrays import (
    get_bytes_and_offsets,
    mix64,
    matrix_to_binary_array,
    run_starts,
)
from tarnflow.llm.support.blocks import Columns
from tarnflow.llm.support.words import TokenizedTexts

SELECTED_SUFFIX_SCHEMA = """
    gram bigint, position int, first_window int, last_window int, echo_start int, echo_end int
"""
ENCODED_SUFFIX_SCHEMA = """
    gram bigint, position int, first_window int, last_window int, pieces bigint,
    suffix binary, before binary
"""
MATCH_SCHEMA = "start int, end int, later boolean, gram bigint, window bigint"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum passage length and partitioning parameters for passage deduplication.

    Only ``min_words`` affects the result. Shorter n-grams select fewer suffixes, but produce more
    false positive candidates. An n-gram with more than ``piece_rows`` suffixes is salted into
    pieces that are sorted separately.
    """

    min_words: int = 50
    gram_words: int = 16
    piece_rows: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words < self.min_words or self.piece_rows < 1:
            raise ValueError(
                "a gram must be shorter than a passage, and nothing may be empty"
            )

    @property
    def slack(self) -> int:
        """Maximum offset, in words, of a selected suffix from the start of its window."""
        return self.min_words - self.gram_words


def select_suffixes(block: pa.RecordBatch, config: PassageDedupConfig) -> Columns:
    """Return the suffixes at minimizer positions, each with the hash of its leading n-gram.

    Periodic text would produce one identical suffix per period. Only the first of such a run is
    returned, with the span of its repetitions in ``echo_start`` and ``echo_end``.
    """
    words = TokenizedTexts(block["text"])
    minimizers = words.minimizers(config.gram_words, config.min_words)
    text_idx = words.text_of(minimizers.position)
    window_ends = minimizers.last_window + config.min_words
    run_first = np.flatnonzero(
        run_starts(text_idx, words.span_hashes(minimizers.first_window, window_ends))
    )
    run_last = np.append(run_first, len(text_idx))[1:] - 1
    text_starts = words.bounds[text_idx[run_first]]
    is_singleton = run_first == run_last
    return {
        "key": block["key"].take(text_idx[run_first]),
        "gram": minimizers.hash[run_first].view(np.int64),
        "position": minimizers.position[run_first] - text_starts,
        "first_window": minimizers.first_window[run_first] - text_starts,
        "last_window": minimizers.last_window[run_first] - text_starts,
        "echo_start": pa.array(
            minimizers.last_window[run_first] + 1 - text_starts, mask=is_singleton
        ),
        "echo_end": pa.array(window_ends[run_last] - text_starts, mask=is_singleton),
    }


def encode_suffixes(block: pa.RecordBatch, config: PassageDedupConfig) -> Columns:
    """Encode each suffix in the ``wanted`` column, along with its preceding words in reverse.

    Each word is encoded as 32 bits of its hash. Positions outside the suffix's windows are zeroed.
    """
    words = TokenizedTexts(block["text"])
    word_hashes = words.hashes.astype(np.uint32)
    text_idx = pc.list_parent_indices(block["wanted"]).to_numpy()
    candidates = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
    positions, first_window, last_window = (
        (candidates[name].to_numpy() + words.bounds[text_idx])[:, None]
        for name in ("position", "first_window", "last_window")
    )

    def encode_words(offsets: np.ndarray) -> pa.Array:
        word_idx = positions + offsets
        in_bounds = (word_idx >= first_window) & (
            word_idx < last_window + config.min_words
        )
        return matrix_to_binary_array(
            word_hashes.take(word_idx, mode="clip") * in_bounds
        )

    return {
        "key": block["key"].take(text_idx),
        **dict(zip(candidates.schema.names, candidates.columns)),
        "suffix": encode_words(np.arange(config.min_words)),
        "before": encode_words(-1 - np.arange(config.slack)),
    }


def _piece_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(batch["gram"].to_numpy(), batch["piece"].to_numpy())


def rebatch_by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that no ``(gram, piece)`` group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        if last_piece_start := np.flatnonzero(_piece_starts(combined))[-1]:
            yield combined.slice(0, last_piece_start)
        pending = [combined.slice(last_piece_start)]
    yield from pending


def _compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def _argsort_by_corpus_position(batch: pa.RecordBatch) -> np.ndarray:
    corpus_positions = pa.table(
        [*batch["key"].flatten(), batch["position"]], ["id", "text", "position"]
    )
    sort_keys = [(name, "ascending") for name in corpus_positions.column_names]
    return (
        pc.sort_indices(corpus_positions, sort_keys, null_placement="at_start")
        .to_numpy()
        .astype(np.int64)
    )


def match_adjacent_suffixes(
    batch: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[Columns]:
    """Find duplicate windows in a batch of sorted suffixes.

    The LCP of adjacent suffixes gives the match length to the right. Sorting by the preceding words
    gives the match length to the left. Suffixes share the window that starts ``offset`` words
    earlier if they match that far to the left and for the rest of the window to the right.

    Spans with ``later`` false cover all duplicate windows; those with ``later`` true exclude first
    occurrences. If an n-gram is salted into multiple pieces, each piece's first occurrences are
    also emitted individually, with ``later`` null and the window hash in ``window``.
    """
    num_rows = len(batch)
    window_size = config.min_words
    suffixes, left_context = (
        get_bytes_and_offsets(batch[name])[0].view(np.uint32).reshape(num_rows, -1)
        for name in ("suffix", "before")
    )
    right_lcp = np.where(_piece_starts(batch), 0, _compute_lcp_array(suffixes))
    left_order = pc.sort_indices(batch["before"]).to_numpy()
    left_lcp = _compute_lcp_array(left_context[left_order])
    left_rank = left_order.argsort()

    positions = batch["position"].to_numpy()
    corpus_order = _argsort_by_corpus_position(batch)
    min_offsets = (positions - batch["last_window"].to_numpy())[corpus_order]
    max_offsets = (positions - batch["first_window"].to_numpy())[corpus_order]
    is_salted = batch["pieces"].to_numpy() > 1
    hash_weights = mix64(np.arange(1, window_size + 1, dtype=np.uint64))
    duplicate_mask, later_mask = np.zeros((2, num_rows, config.slack + 1), bool)

    def build_spans(
        row_idx: np.ndarray,
        first_offset: np.ndarray | int,
        last_offset: np.ndarray | int,
    ) -> Columns:
        bounds = {
            "start": positions[row_idx] - first_offset,
            "end": positions[row_idx] - last_offset + window_size,
        }
        null_columns = dict.fromkeys(
            ("later", "gram", "window"), pa.nulls(len(row_idx))
        )
        return {"key": batch["key"].take(row_idx), **bounds, **null_columns}

    for offset in range(config.slack + 1):
        row_idx = corpus_order[(min_offsets <= offset) & (offset <= max_offsets)]
        right_run_ids = np.cumsum(right_lcp < window_size - offset)[row_idx]
        left_run_ids = np.cumsum(left_lcp < offset)[left_rank[row_idx]]
        groups = np.unique_all(right_run_ids * (num_rows + 1) + left_run_ids)
        duplicate_mask[row_idx, offset] = later_mask[row_idx, offset] = (
            groups.counts[groups.inverse_indices] > 1
        )
        first_idx = row_idx[groups.indices]
        later_mask[first_idx, offset] = False
        first_idx = first_idx[is_salted[first_idx]]
        windows = np.hstack(
            [
                left_context[first_idx, :offset][:, ::-1],
                suffixes[first_idx, : window_size - offset],
            ]
        )
        hashes = {
            "gram": batch["gram"].take(first_idx),
            "window": (windows @ hash_weights).view(np.int64),
        }
        yield {**build_spans(first_idx, offset, offset), **hashes}

    for mask, is_later in ((duplicate_mask, False), (later_mask, True)):
        # All windows of a suffix overlap at its n-gram, so any subset merges into a single span.
        row_idx = np.flatnonzero(mask.any(axis=1))
        first_offset, last_offset = config.slack - mask[row_idx, ::-1].argmax(
            axis=1
        ), mask[row_idx].argmax(axis=1)
        yield {
            **build_spans(row_idx, first_offset, last_offset),
            "later": np.full(len(row_idx), is_later),
        }
