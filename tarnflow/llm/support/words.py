"""Vectorized word tokenization using offsets and 64-bit hashes instead of Python strings."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarnflow.llm.support.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
    run_starts,
    segment_sums,
    sliding_argmin,
)

# Lookup tables marking which UTF-8 byte values are part of a word.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


class Minimizers(NamedTuple):
    """N-grams with the minimum hash in a window, and the starts of the first and last such window."""

    hash: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


class TokenizedTexts:
    """The words of a block of texts, indexed consecutively across all texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``bounds[t]:bounds[t + 1]``
    and bytes ``byte_bounds[t]:byte_bounds[t + 1]``, the last of which is an appended newline.
    Null text is treated as empty.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_SPACE, fold_case: bool = False
    ):
        data, byte_bounds = get_bytes_and_offsets(texts)
        # Pad the buffer so that an 8-byte read is safe from any position.
        joined = np.insert(data, byte_bounds[1:], ord("\n")).tobytes() + b" " * 8
        if fold_case:
            joined = joined.lower()
        is_word_byte = np.frombuffer(joined.translate(alphabet), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.data = np.frombuffer(joined, np.uint8)
        self.byte_bounds = byte_bounds + np.arange(len(byte_bounds))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the words at ``positions`` as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self.data),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return gaps_and_words.take(2 * positions + 1).cast(pa.binary())

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash ranges of ``data`` in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = chunks[offsets] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(content) + remaining.view(np.uint64))

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_ids = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_ids] - 1) // 8
        offsets = np.repeat(starts[long_ids], n_extra) + 8 * concat_ranges(1, n_extra)
        hashes[long_ids] += segment_sums(
            hash_chunks(offsets, np.repeat(ends[long_ids], n_extra) - offsets),
            lengths_to_offsets(n_extra),
        )
        return hashes

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.byte_hashes(self.starts, self.ends)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.starts)
        prefixes = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(count, _HASH_BASE, np.uint64).cumprod(),
            out=prefixes[1:],
        )
        return (
            prefixes,
            np.full(count + 1, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod(),
        )

    def span_hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the polynomial rolling hash of each word span, in constant time per span."""
        prefixes, inverse_powers = self._polynomial
        return mix64((prefixes[ends] - prefixes[starts]) * inverse_powers[starts])

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        count = max(len(self.starts) - size + 1, 0)
        return self.span_hashes(slice(count), slice(size, size + count))

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of ``size``-word windows in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every ``size``-word window that fits within one text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(size))

    def minimizers(self, ngram_size: int, window_size: int) -> Minimizers:
        """Select each window's minimum-hash n-gram, so identical windows select the same one."""
        ngrams = self.gram_hashes(ngram_size)
        windows = self.window_starts(window_size)
        selected = sliding_argmin(ngrams, window_size - ngram_size + 1)[windows]
        first = np.flatnonzero(run_starts(selected))
        last = np.append(first, len(selected))[1:] - 1
        return Minimizers(
            ngrams[selected[first]], selected[first], windows[first], windows[last]
        )
