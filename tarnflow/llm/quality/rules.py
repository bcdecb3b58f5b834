"""Quality filtering with two fixed rules and gradient-boosted trees for the other thresholds.

A text is rejected if it has fewer than ten words, or if over 20% of its words are in repeated
5-grams. The trees classify the rest. Monotonic constraints ensure that, all else equal, a stronger
junk signal never raises the score, even with noisy labels.

Null and empty texts have no words and are rejected. Long texts are not truncated. Identical texts
get identical results, and a score of exactly 0.5 passes. Features come from the text column only.
With no labels, the trees accept every text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.quality.statistics import (
    COUNT_SCHEMA,
    FEATURES,
    count_statistics,
    build_feature_matrix,
    compute_labelled_statistics,
)
from tarnflow.llm.quality.trees import BoostingConfig, Forest, fit_forest
from tarnflow.llm.support.blocks import Columns, map_texts

_SCORED_SCHEMA = f"{COUNT_SCHEMA}, score double"

MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "doubled_share": -1,
}


@dataclass(frozen=True)
class QualityRules:
    """The fitted trees and the thresholds of the fixed rules."""

    forest: Forest
    min_words: int = 10
    max_repeat_percent: int = 20

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the counts, ``score``, ``base_failed`` and ``kept`` for each row."""

        def score_texts(texts: pa.Array) -> Columns:
            counts = count_statistics(texts)
            return {
                **counts,
                "score": self.forest.probabilities(build_feature_matrix(counts)),
            }

        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (
            map_texts(docs.select("doc_id", "text"), score_texts, _SCORED_SCHEMA)
            .withColumn("base_failed", (n_words < self.min_words) | is_repetitive)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityRules:
    """Fit on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Documents are sampled deterministically by hash, and only their counts reach the driver.
    ``monotonic`` maps a feature to 1 for a non-decreasing score or -1 for a non-increasing one.
    """
    if not (set(monotonic) <= set(FEATURES) and set(monotonic.values()) <= {-1, 0, 1}):
        raise ValueError(f"a constraint maps one of {FEATURES} to -1, 0 or 1")
    examples = compute_labelled_statistics(docs, labels, max_examples)
    # Limit again, because one label can join to any number of document rows.
    sample = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    directions = [monotonic.get(name, 0) for name in FEATURES]
    quality = sample["quality"].to_numpy()
    return QualityRules(
        fit_forest(build_feature_matrix(sample), quality, directions, boosting)
    )
