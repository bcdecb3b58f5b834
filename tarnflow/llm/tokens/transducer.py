"""Streaming byte-pair encoding in constant memory, and incremental decoding back to text.

Based on Berglund and van der Merwe, "Formalizing BPE tokenization" (NCMA 2023), who show that a
merge list needs only a fixed lookahead. The transducer fills a fixed-size buffer from a word,
applies the merges, emits the tokens that end before the lookahead, and resumes from there. Steps
are vectorized across many words, so each one takes only a few array operations.
"""

import codecs
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from tarnflow.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)

_NO_MERGE = np.iinfo(np.int32).max


class MergeList:
    """BPE merge rules ``(left, right, merged)`` in priority order, i.e. by ascending ``merged`` id.

    ``end_of_word_ids`` maps each id to its end-of-word variant. The buffer holds ``step_symbols``
    symbols in addition to the lookahead.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        end_of_word_ids: np.ndarray,
        step_symbols: int = 4096,
    ):
        merged_ids = [merged for *_, merged in merges]
        if any(a >= b for a, b in pairwise(merged_ids)) or any(
            max(a, b) >= c for a, b, c in merges
        ):
            raise ValueError(
                "each merge must make a new token, numbered after all earlier ones"
            )
        self._word_ends = end_of_word_ids
        self._pairs = pd.Index(
            [left << 32 | right for left, right, _ in merges], np.int64
        )
        self._made = np.array([*merged_ids, _NO_MERGE], np.int32)
        sizes = [1] * len(end_of_word_ids)
        for left, right, merged in merges:
            sizes[merged] = sizes[left] + sizes[right]
        self._sizes = np.array(sizes)
        self.lookahead = _compute_lookahead_bound(merges, sizes)
        self.capacity = self.lookahead + max(step_symbols, *sizes)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._made[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _apply(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to several buffers and return the tokens with their start positions.

        Each pass applies every buffer's highest-priority merge at all non-overlapping matches.
        """
        output = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        is_last = np.zeros(len(tokens), bool)
        is_last[offsets[1:] - 1] = True
        candidates = np.full_like(tokens, _NO_MERGE)
        changed = np.flatnonzero(~is_last)
        while len(tokens):
            candidates[changed] = self._merge_of(tokens[changed], tokens[changed + 1])
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            best = np.repeat(
                np.minimum.reduceat(candidates, offsets[:-1]), np.diff(offsets)
            )
            is_active = best != _NO_MERGE
            output[positions[~is_active]] = tokens[~is_active]

            matches = _drop_overlapping_pairs(
                np.flatnonzero((candidates == best) & is_active)
            )
            tokens[matches], candidates[matches], is_last[matches] = (
                best[matches],
                _NO_MERGE,
                is_last[matches + 1],
            )
            is_active[matches + 1] = False
            is_stale = np.zeros(len(tokens), bool)
            is_stale[matches] = is_stale[matches - 1] = True
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            candidates = candidates[active]
            is_last = is_last[active]
            positions = positions[active]
            changed = np.flatnonzero(is_stale[active] & ~is_last)
        starts = np.flatnonzero(output >= 0)
        return output[starts], starts

    def transduce(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode words of any length, yielding word indices and their stable tokens at each step."""
        word_indices = np.arange(len(starts))
        while (is_active := starts < ends).any():
            word_indices = word_indices[is_active]
            starts = starts[is_active]
            ends = ends[is_active]
            buffer_lengths = np.minimum(ends - starts, self.capacity)
            buffers = symbols[concat_ranges(starts, buffer_lengths)].astype(np.int32)
            offsets = lengths_to_offsets(buffer_lengths)
            at_word_end = starts + buffer_lengths == ends
            last_positions = offsets[1:][at_word_end] - 1
            buffers[last_positions] = self._word_ends[buffers[last_positions]]

            tokens, positions = self._apply(buffers, offsets)
            buffer_indices = lengths_to_segment_ids(buffer_lengths)[positions]
            sizes = self._sizes[tokens]
            is_stable = (
                positions + sizes
                <= (offsets[1:] - np.where(at_word_end, 0, self.lookahead))[
                    buffer_indices
                ]
            )
            yield word_indices[buffer_indices[is_stable]], tokens[is_stable]
            starts = starts + np.bincount(buffer_indices, sizes * is_stable).astype(
                np.int64
            )


def _compute_lookahead_bound(
    merges: Sequence[tuple[int, int, int]], sizes: Sequence[int]
) -> int:
    """Return an upper bound on how many trailing symbols further input can retokenize.

    Instability propagates left one token at a time, and only through successively later merges: a
    merge makes its left token unstable if its right token can be the first unstable one.
    ``unstable_lengths[token]`` is the length of the longest unstable suffix that can start with
    that token, given the merges processed so far.
    """
    unstable_lengths = [0] * len(sizes)
    for left, right, merged in merges:
        unstable_lengths[left] = unstable_lengths[merged] = max(
            unstable_lengths[left], sizes[left] + unstable_lengths[right]
        )
    return max(unstable_lengths)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs from left to right, so that ``aaa`` merges to ``aa a``."""
    is_run_start = run_starts(positions - np.arange(len(positions)))
    return positions[
        (positions - np.maximum.accumulate(positions * is_run_start)) & 1 == 0
    ]


class TextDecoder:
    """An incremental token decoder whose only state is the bytes of an incomplete UTF-8 character.

    ``token_bytes`` maps each id to its bytes, or to None for ids to skip. ``separator`` is inserted
    between tokens. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: np.ndarray, separator: bytes = b""):
        self._spellings = token_bytes
        self._separator = separator
        self._unfinished: bytes | None = None

    def feed(self, ids: np.ndarray) -> str:
        """Decode token ids to text, buffering any incomplete trailing character."""
        in_range_ids = ids[ids < len(self._spellings)]
        if not (parts := list(filter(None, self._spellings[in_range_ids].tolist()))):
            return ""
        if self._unfinished is not None:
            parts.insert(0, self._unfinished)
        data = self._separator.join(parts)
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for the next text."""
        pending_bytes, self._unfinished = self._unfinished or b"", None
        return pending_bytes.decode(errors="replace")
