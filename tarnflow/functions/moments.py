"""Numerically stable variance and correlation aggregates that avoid division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(value: Column | str) -> Column:
    """Aggregate: whether the values are non-constant. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def squared_deviations(value: Column | str) -> Column:
    """Aggregate: the sum of squared deviations from the mean."""
    return F.var_pop(value) * F.count(value)


def weighted_squared_deviations(value: Column, weight: Column) -> Column:
    """Aggregate: ``squared_deviations`` with ``weight`` as a frequency weight.

    The sum of w(x - mean)^2 equals n * (cov(wx, x) - mean * cov(w, x)). Spark updates covariances
    incrementally from deviations, so this runs in a single pass, as streaming requires, and avoids
    the catastrophic cancellation of a naive sum of squares.
    """
    mean = F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))
    mean_sq_dev = F.covar_pop(weight * value, value) - mean * F.covar_pop(weight, value)
    return F.greatest(F.count(value) * mean_sq_dev, F.lit(0.0))


def pooled_squared_deviations(
    count_col: str, sum_col: str, sum_sq_dev_col: str
) -> Column:
    """Aggregate: the overall ``squared_deviations``, merged from partial aggregates."""
    between_group_sq_dev = weighted_squared_deviations(
        F.try_divide(sum_col, count_col), F.col(count_col)
    )
    return F.sum(sum_sq_dev_col) + between_group_sq_dev


def sample_stddev(sum_sq_dev: Column, count: Column) -> Column:
    """Return the sample standard deviation from summary statistics, or null if ``count`` < 2."""
    return F.when(count > 1, F.sqrt(sum_sq_dev / (count - 1)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns, or null if either is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), r)
