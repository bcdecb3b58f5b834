"""Row count observation and reconciliation for jobs."""

from pyspark.sql import Observation


class RowCountMismatchError(RuntimeError):
    """Raised when a job's output rows do not reconcile with its input."""


def get_observed_counts(observation: Observation, *names: str) -> list[int]:
    """Return counts observed during a write, defaulting to 0 as Spark omits them for empty plans."""
    metrics = observation.get
    return [metrics.get(name) or 0 for name in names]


def check_counts(label: str, actual: int, expected: int) -> None:
    """Raise ``RowCountMismatchError`` if the actual and expected counts differ."""
    if actual != expected:
        raise RowCountMismatchError(f"{label}: found {actual}, expected {expected}")
