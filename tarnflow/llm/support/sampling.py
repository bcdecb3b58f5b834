"""Bounded, deterministic sampling of labelled rows for training small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by taking those with the smallest hashes.

    Rows whose hash is too large to plausibly be selected are filtered out first. Otherwise every
    task would send its own ``max_rows`` rows to the single task that applies the global limit.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    is_candidate = row_hash <= min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.filter(is_candidate).orderBy(row_hash).limit(max_rows)
