"""Document-level counts and the derived ratios used as features by the quality models.

Words are split on ASCII whitespace and compared exactly. Null text is treated as empty.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.support.arrays import (
    mix64,
    lengths_to_segment_ids,
    run_starts,
    segment_sums,
)
from tarnflow.llm.support.blocks import map_texts
from tarnflow.llm.support.lookups import might_contain
from tarnflow.llm.support.sampling import hash_sample
from tarnflow.llm.support.words import NON_SPACE, TokenizedTexts
from tarnflow.sources.scratch import materialize

Counts = dict[str, np.ndarray]

_REPEAT_NGRAM_SIZE = 5

# Bytes counted for each character class. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(256) if NON_SPACE[byte] and byte >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
}

COUNT_NAMES = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
)
COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_NAMES)

# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "doubled_share": ("n_doubled_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)


def _link_duplicate_hashes(
    hashes: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays pairing each text's duplicate hashes, adjacent in sort order."""
    keys = hashes + mix64(texts.view(np.uint64))
    order = keys.argsort()
    duplicates = np.flatnonzero(~run_starts(keys[order]))
    return order[duplicates - 1], order[duplicates]


def _character_counts(words: TokenizedTexts) -> Counts:
    bin_ids = np.repeat(256 * np.arange(len(words.counts)), np.diff(words.byte_bounds))
    bin_ids += words.data[: len(bin_ids)]
    counts = np.bincount(bin_ids, minlength=256 * len(words.counts)).reshape(-1, 256)
    return {
        name: counts[:, list(chars)].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _line_counts(words: TokenizedTexts) -> Counts:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.append(first_words[1:], len(words.starts))
    text_ids = words.text_of(first_words[has_words])
    _, duplicates = _link_duplicate_hashes(
        words.byte_hashes(starts[has_words], ends[has_words]), text_ids
    )
    return {
        "n_lines": np.bincount(text_ids, minlength=len(words.counts)),
        "n_dup_lines": np.bincount(text_ids[duplicates], minlength=len(words.counts)),
    }


def _repeat_counts(words: TokenizedTexts) -> Counts:
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    text_ids = lengths_to_segment_ids(words.window_counts(_REPEAT_NGRAM_SIZE))
    pairs = _link_duplicate_hashes(
        words.gram_hashes(_REPEAT_NGRAM_SIZE)[starts], text_ids
    )
    is_repeated, is_doubled = np.zeros((2, len(words.starts)), bool)
    is_repeated[
        starts[np.concatenate(pairs)][:, None] + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    is_doubled[1:] = words.hashes[1:] == words.hashes[:-1]
    is_doubled[words.bounds[:-1][words.counts > 0]] = False
    return {
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_doubled_words": segment_sums(is_doubled, words.bounds),
    }


def count_statistics(texts: pa.Array) -> Counts:
    """Compute the counts in ``COUNT_NAMES`` for each text.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a 5-gram that occurs more than once, and ``n_doubled_words`` counts words equal to the
    preceding word.
    """
    words = TokenizedTexts(texts)
    counts = {
        **_character_counts(words),
        **_line_counts(words),
        **_repeat_counts(words),
    }
    return {"n_words": words.counts, **counts}


def build_feature_matrix(
    counts: Counts | pa.RecordBatch | pa.Table, damping: int = 0
) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text.

    ``damping`` is added to the denominators so that a few unusual characters do not make a short
    text an outlier. The ratio 0/0 is treated as 0.
    """
    values = {name: np.asarray(counts[name], float) for name in COUNT_NAMES}
    ratios = (
        values[num] / np.maximum(values[den] + damping, 1)
        for num, den in RATIOS.values()
    )
    return np.column_stack([values["n_words"], *ratios])


def compute_labelled_statistics(
    docs: DataFrame, labels: DataFrame, max_labels: int | None = None
) -> DataFrame:
    """Return ``doc_id``, the counts and ``quality`` for each document row labelled 0 or 1.

    Other labels are ignored, and duplicate labels are dropped. If ``max_labels`` is set, at most
    that many labels are sampled and only their texts are processed. Text is never shuffled.
    """
    doc_id = F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    valid_labels = labels.select(doc_id, "quality").filter(F.col("quality").isin(0, 1))
    if max_labels is not None:
        valid_labels = materialize(hash_sample(valid_labels, max_labels))
    texts = docs.select("doc_id", "text").filter(might_contain(valid_labels, "doc_id"))
    return map_texts(texts, count_statistics, COUNT_SCHEMA).join(
        valid_labels.distinct(), "doc_id"
    )
