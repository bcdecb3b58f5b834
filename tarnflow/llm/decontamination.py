"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). The fingerprint of a word window is its minimum n-gram hash. Identical windows have
the same fingerprint, so joining document and benchmark fingerprints finds every shared window.
Each candidate match is then extended over the surrounding words, which makes the result exact.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Benchmark
items are split into sliding windows of ``window_words`` words; a shorter item with at least one
word forms a single window.

Null and empty texts have no words and never match; long texts are not truncated. Duplicate document
rows get the same result, and ids may be null or non-unique. Items that share an id count as one
item. An item with a null id still flags documents, but is omitted from ``item_ids``. Other columns
are ignored, and an empty benchmark flags no documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.support.arrays import to_list_array, concat_ranges
from tarnflow.llm.support.blocks import Columns, map_texts
from tarnflow.llm.support.lookups import (
    BloomFilter,
    document_key,
    join_document_results,
)
from tarnflow.llm.support.spans import merge_spans
from tarnflow.llm.support.words import ALPHANUMERIC, TokenizedTexts
from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

# ``before`` holds the words preceding the n-gram in reverse order; ``onward`` starts at the n-gram.
_FINGERPRINT_SCHEMA = """
    n_words bigint,
    fingerprints array<struct<
        hash: bigint, window: bigint, position: bigint, before: array<binary>, onward: array<binary>
    >>
"""


@dataclass(frozen=True)
class WinnowingConfig:
    """Match length that counts as contamination and fingerprint n-gram size, both in words."""

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "a gram needs at least one word, and at most those of a window"
            )


def _compute_fingerprints(
    words: TokenizedTexts,
    window_size: int,
    gram_size: int,
    bloom_filter: BloomFilter | None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Compute winnowing fingerprints for one window size, as (text indices, fingerprints)."""
    minimizers = words.minimizers(gram_size, window_size)
    hashes = minimizers.hash.view(np.int64)
    positions = minimizers.position
    if bloom_filter is not None:
        mask = bloom_filter.passes(hashes)
        hashes, positions = hashes[mask], positions[mask]
    text_idx = words.text_of(positions)
    n_before = np.minimum(positions - words.bounds[text_idx], window_size - gram_size)
    n_onward = np.minimum(words.bounds[text_idx + 1] - positions, window_size)
    fields = {
        "hash": hashes,
        "window": np.full(len(positions), window_size),
        "position": positions - words.bounds[text_idx],
        "before": to_list_array(
            words.spelled(np.repeat(positions, n_before) - concat_ranges(1, n_before)),
            n_before,
        ),
        "onward": to_list_array(
            words.spelled(concat_ranges(positions, n_onward)), n_onward
        ),
    }
    return text_idx, pa.record_batch(fields).to_struct_array()


def _winnow(
    df: DataFrame,
    window_sizes: Sequence[int],
    gram_words: int,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Replace each text with its word count and its fingerprints for all window sizes."""

    def fingerprint_texts(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)
        results = [
            _compute_fingerprints(words, size, min(size, gram_words), bloom_filter)
            for size in window_sizes
        ]
        text_idx = np.concatenate([indices for indices, _ in results])
        sorted_fingerprints = pa.concat_arrays(
            [fingerprints for _, fingerprints in results]
        ).take(text_idx.argsort())
        counts = np.bincount(text_idx, minlength=len(texts))
        return {
            "n_words": words.counts,
            "fingerprints": to_list_array(sorted_fingerprints, counts),
        }

    return map_texts(df, fingerprint_texts, _FINGERPRINT_SCHEMA)


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``n_words`` and its benchmark matches as unmerged spans."""
    items = benchmark.select("item_id", "text")
    word_counts = map_texts(
        items, lambda texts: {"n": TokenizedTexts(texts, ALPHANUMERIC).counts}, "n int"
    )
    short_lengths = (
        word_counts.filter(F.col("n").between(1, config.window_words - 1))
        .select("n")
        .distinct()
    )
    window_sizes = [config.window_words, *(row.n for row in short_lengths.collect())]

    item_fingerprints = materialize(
        _winnow(items, window_sizes, config.gram_words)
        .select("item_id", "n_words", F.inline("fingerprints"))
        .filter(F.col("window") == F.least("n_words", F.lit(config.window_words)))
        .select("hash", "window", "item_id", "before", "onward")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )
    bloom_filter = BloomFilter(item_fingerprints.select("hash"))
    texts = docs.select(document_key(), "text")
    winnowed = materialize(
        _winnow(texts, window_sizes, config.gram_words, bloom_filter)
    )

    doc_fingerprints = winnowed.select("key", F.inline("fingerprints"))
    spans = (
        join_lookup(doc_fingerprints, item_fingerprints, ["hash", "window"], "inner")
        .withColumn(
            "start", F.col("position") - _common_prefix_length("before", "item_before")
        )
        .withColumn(
            "end", F.col("position") + _common_prefix_length("onward", "item_onward")
        )
        .filter(F.col("end") - F.col("start") >= F.col("window"))
    )
    return winnowed.select("key", "n_words"), spans.select(
        "key", "item_id", "start", "end"
    )


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return the merged spans of matching windows for each document and benchmark item.

    The columns are ``doc_id``, ``item_id``, and the word positions ``start`` and ``end``.
    """
    _, spans = _match_benchmark(docs, benchmark, config)
    return merge_spans(spans, "key", "item_id").select(
        "key.doc_id", "item_id", "start", "end"
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row.

    ``n_hit`` is the number of words covered by any matching window, and ``item_ids`` is the sorted
    list of matching benchmark items.
    """
    word_counts, spans = _match_benchmark(docs, benchmark, config)
    positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    hits = spans.groupBy("key").agg(
        F.size(F.array_distinct(positions)).cast("bigint").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop rows that contain any benchmark window, leaving the other rows unchanged."""
    _, spans = _match_benchmark(docs, benchmark, config)
    contaminated_keys = materialize(
        spans.select("key", F.lit(True).alias("hit")).distinct()
    )
    return (
        join_document_results(docs, contaminated_keys)
        .filter(F.col("hit").isNull())
        .select("row.*")
    )
