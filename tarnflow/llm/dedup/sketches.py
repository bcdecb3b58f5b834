"""Compute shingle sets and MinHash sketches using one-permutation hashing.

Based on Li, Owen and Zhang, "One permutation hashing" (NIPS 2012), and Shrivastava, "Optimal
densification for fast and accurate minwise hashing" (ICML 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnflow.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    matrix_to_binary_array,
    matrix_to_list_array,
    run_starts,
    segment_sums,
)
from tarnflow.llm.support.blocks import Columns, map_texts
from tarnflow.llm.support.words import TokenizedTexts

PARITY_CELLS = 16

_MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity ``s`` shares no bucket with probability of about
    ``(1 - s ** band_rows) ** bands``. ``band_rows`` is maximized while keeping this false negative
    rate within ``miss_chance`` at the threshold; above the threshold, the rate drops sharply.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the similarity is from 1 to 100 percent, over one word or more"
            )
        if not self.band_rows:
            raise ValueError(
                f"{self.bands} bands would miss too many pairs of this similarity"
            )

    @property
    def band_rows(self) -> int:
        """Number of signature values per LSH band."""
        threshold = self.min_percent / 100
        miss_rates = (
            (1 - threshold**rows) ** self.bands for rows in range(1, _MAX_BAND_ROWS + 1)
        )
        return sum(rate <= self.miss_chance for rate in miss_rates)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes."""
    words = TokenizedTexts(texts, fold_case=True)
    counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = words.span_hashes(starts, starts + lengths)
    for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    distinct_mask = run_starts(lengths_to_segment_ids(counts), hashes)
    return hashes[distinct_mask], segment_sums(
        distinct_mask, lengths_to_offsets(counts)
    )


def build_probe_order(num_bins: int) -> np.ndarray:
    """Build a pseudorandom densification probe order for each bin, starting with the bin itself.

    Entry ``[source, bin]`` is ``attempt * num_bins + source``, so the minimum over any set of
    sources identifies the one that the bin probes first.
    """
    sort_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(sort_keys, 0)
    attempts = sort_keys.argsort(axis=0).argsort(axis=0)
    return (attempts * num_bins + np.arange(num_bins)[:, None]).astype(np.uint32)


def compute_minhash_signatures(
    hashes: np.ndarray, sizes: np.ndarray, probe_order: np.ndarray
) -> np.ndarray:
    """Return the minimum hash per bin, filling empty bins from the first non-empty bin probed."""
    num_bins = len(probe_order)
    text_idx = lengths_to_segment_ids(sizes)
    bin_idx = ((hashes >> 32) * num_bins >> 32).view(np.int64)
    is_bin_min = run_starts(text_idx, bin_idx)
    signatures = np.zeros((len(sizes), num_bins), np.uint64)
    signatures[text_idx[is_bin_min], bin_idx[is_bin_min]] = hashes[is_bin_min]
    filled_offsets = lengths_to_offsets(
        segment_sums(is_bin_min, lengths_to_offsets(sizes))
    )
    for signature, filled_bins in zip(
        signatures, np.split(bin_idx[is_bin_min], filled_offsets[1:-1])
    ):
        if 0 < len(filled_bins) < num_bins:
            signature[:] = signature[probe_order[filled_bins].min(axis=0) % num_bins]
    return signatures


def compute_sketches(df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Replace each text with its set's ``size``, 128-bit ``digest`` and one LSH bucket per band."""
    probe_order = build_probe_order(config.bands * config.band_rows)
    bin_salts = mix64(np.arange(1, len(probe_order) + 1, dtype=np.uint64))

    def sketch_texts(texts: pa.Array) -> Columns:
        hashes, sizes = compute_shingle_sets(texts, config.shingle_words)
        digest_halves = [
            segment_sums(values, lengths_to_offsets(sizes))
            for values in (hashes, mix64(hashes))
        ]
        bands = mix64(
            compute_minhash_signatures(hashes, sizes, probe_order) ^ bin_salts
        ).reshape(len(texts), config.bands, -1)
        return {
            "size": sizes,
            "digest": matrix_to_binary_array(np.column_stack(digest_halves)),
            "buckets": matrix_to_list_array(bands.sum(axis=2).view(np.int64)),
        }

    return map_texts(
        df, sketch_texts, "size bigint, digest binary, buckets array<bigint>"
    )


def compute_shingles_with_parity(df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Replace each text with its ``shingles`` and a bitmap in which each shingle toggles one bit.

    The Hamming distance between ``parity`` bitmaps is a lower bound on how many shingles differ.
    """
    num_bits = 64 * PARITY_CELLS

    def shingle_texts(texts: pa.Array) -> Columns:
        hashes, sizes = compute_shingle_sets(texts, config.shingle_words)
        bit_idx = (hashes % num_bits).view(np.int64)
        parity = np.zeros((len(texts), PARITY_CELLS), np.int64)
        np.bitwise_xor.at(
            parity, (lengths_to_segment_ids(sizes), bit_idx // 64), 1 << bit_idx % 64
        )
        return {
            "shingles": to_list_array(hashes.view(np.int64), sizes),
            "parity": matrix_to_list_array(parity),
        }

    return map_texts(df, shingle_texts, "shingles array<bigint>, parity array<bigint>")
