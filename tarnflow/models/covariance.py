"""Column means and covariances: the sufficient statistics for the linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from tarnflow.functions.moments import varies


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates for ``count``, ``means`` and the population ``covariance`` matrix.

    The columns must not contain nulls. A constant column gets covariances of exactly 0.
    """
    has_variance = {name: varies(name) for name in columns}
    entries = {}
    for a, b in combinations_with_replacement(columns, 2):
        value = F.var_pop(a) if a == b else F.covar_pop(a, b)
        entries[a, b] = entries[b, a] = F.when(
            has_variance[a] & has_variance[b], value
        ).otherwise(0.0)
    return [
        F.count("*").alias("count"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.array(*(entries[a, b] for b in columns)) for a in columns)).alias(
            "covariance"
        ),
    ]


@dataclass(frozen=True)
class Moments:
    """The result of ``moment_aggregates`` for one group of rows."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        return cls(
            row["count"],
            np.array(row["means"], float),
            np.array(row["covariance"], float),
        )


def solve_weights(covariance: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve ``covariance @ weights = target``, even with constant or collinear columns."""
    scale = np.sqrt(np.diag(covariance))
    scale[scale == 0] = 1.0
    inverse = np.linalg.pinv(
        covariance / np.outer(scale, scale), rcond=1e-10, hermitian=True
    )
    return inverse @ (target / scale) / scale


def linear_predictor(
    columns: Sequence[str], weights: np.ndarray, intercept: float
) -> Column:
    """Return the intercept plus the weighted sum of ``columns``."""
    terms = (F.col(name) * float(weight) for name, weight in zip(columns, weights))
    return sum(terms, F.lit(float(intercept)))
