"""A quality classifier: regularized quadratic discriminant analysis of document statistics.

Based on Friedman, "Regularized discriminant analysis" (JASA 1989). Each class (junk or good) is
modelled as a Gaussian over transformed statistics. The moments are additive, so training takes one
pass over all labelled documents, and the model is two small Cholesky factors at any corpus size.

Texts with no words, including null and empty ones, score 0 and are excluded from training. Long
texts are not truncated. Identical texts get identical scores, and a score of exactly 0.5 counts as
good. Features come from the text column only. Unless both classes have labels, every text with
words scores the smoothed fraction of good labels, or 0.5 if there are no labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.quality.statistics import (
    FEATURES,
    count_statistics,
    build_feature_matrix,
    compute_labelled_statistics,
)
from tarnflow.llm.support.blocks import (
    Columns,
    map_texts,
    map_batches,
    iter_text_blocks,
)

_DAMPING = 10


def _transform_features(counts) -> np.ndarray:
    """Build features, applying log1p to reduce skew and a square root to stabilize variance."""
    return np.sqrt(np.log1p(build_feature_matrix(counts, _DAMPING)))


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal with the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each feature row, up to a constant shared by all Gaussians."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(self.whitening.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """Class-conditional distributions of junk and good text, and the prior log odds of good."""

    junk: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of transformed features."""
        log_ratio = self.good.log_density(features) - self.junk.log_density(features)
        return np.exp(-np.logaddexp(0, -(self.prior_log_odds + log_ratio)))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        counts = count_statistics(texts)
        return np.where(
            counts["n_words"] > 0, self.probabilities(_transform_features(counts)), 0
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the ``predicted`` label for each row."""
        texts = docs.select("doc_id", "text")
        scores = map_texts(
            texts, lambda block: {"score": self._scores(block)}, "score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, without modifying or shuffling them."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([self._scores(block["text"]) for block in blocks])
            )

        return docs.filter(quality_score("text") >= min_score)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``[1, *features]`` with itself for each class."""
    size = 1 + len(FEATURES)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros((2, size, size))
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _transform_features(batch)]
            )
            for label, class_moments in enumerate(moments):
                class_rows = design_matrix[batch["quality"].to_numpy() == label]
                class_moments += class_rows.T @ class_rows
        yield {"cell": np.arange(moments.size), "value": moments.ravel()}

    partial_sums = map_batches(
        examples, compute_partial_sums, "cell bigint, value double"
    )
    totals = np.zeros((2, size, size))
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        totals.flat[flat_index] = value
    return totals


def build_classifier_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityClassifier:
    """Build the classifier from the moments of the two classes."""
    counts = moments[:, 0, 0]
    totals = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian.of(
            np.zeros(totals.shape[1]), np.eye(totals.shape[1])
        )
        return QualityClassifier(standard_normal, standard_normal, prior_log_odds)

    means = totals / counts[:, None]
    count = counts.sum()
    scatters = products - totals[:, :, None] * means[:, None, :]
    variances = products.sum(axis=0).diagonal() / count - np.square(
        totals.sum(axis=0) / count
    )
    blended = (1 - pooling) * scatters / counts[:, None, None] + pooling * sum(
        scatters
    ) / count
    # Constant features get the same placeholder variance in both classes, so they cancel out.
    target = np.diag(np.where(variances > 1e-12, variances, 1))
    covariances = (1 - shrinkage) * blended + shrinkage * target
    return QualityClassifier(*map(Gaussian.of, means, covariances), prior_log_odds)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityClassifier:
    """Fit the classifier on all documents whose ``quality`` in ``labels`` is 0 or 1.

    Each class covariance is blended with the pooled covariance by weight ``pooling``, then shrunk
    towards the overall feature variances by weight ``shrinkage`` to keep it positive definite.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling and shrinkage are shares, and some shrinkage is needed"
        )
    examples = compute_labelled_statistics(docs, labels).filter(F.col("n_words") > 0)
    return build_classifier_from_moments(
        _compute_class_moments(examples), pooling, shrinkage
    )
