"""Skew-aware range partitioning that keeps partition sizes constant as a table grows."""

import math
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.times import utc_date

# About 200 MB of records, which a task can sort without spilling.
TASK_ROWS = 1_000_000

_PROBE_ROWS_PER_TASK = 1000
_HOT_KEY_FRACTION = 0.1
_HASHES_PER_DAY = 2**32

_RANGE_KEY_COL = "_place"
_TASK_COL = "_task"

KeyTransform = Callable[[DataFrame, str], DataFrame]
HotKeyTransform = Callable[[DataFrame], DataFrame]


def task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks for ``row_count`` rows, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(row_count / TASK_ROWS))


def _day_number(time_col: str) -> Column:
    return F.coalesce(F.unix_date(utc_date(time_col)), F.lit(0)).cast("bigint")


def date_prefixed_hash(time_col: str, key_hash: Column) -> Column:
    """Prefix a key hash with the UTC date of ``time_col``, so that it sorts by date first."""
    return _day_number(time_col) * _HASHES_PER_DAY + F.pmod(
        key_hash, F.lit(_HASHES_PER_DAY)
    )


def _probe_fraction() -> float:
    return min(_PROBE_ROWS_PER_TASK / TASK_ROWS, 1.0)


def is_probe_row() -> Column:
    """Return a random predicate that lets callers draw the probe sample during their own scan."""
    return F.rand(seed=0) < _probe_fraction()


def _count_probe_rows(
    probe: DataFrame, hot_key_threshold: float
) -> tuple[Counter[int], Counter[int]]:
    """Count the probe sample's regular rows by ``day`` and its hot-key rows by ``key``."""
    counts_df = probe.groupingSets([["day"], ["day", "key"]], "day", "key").count()
    day_counts, hot_key_counts = Counter(), Counter()
    is_hot_key = F.col("count") >= hot_key_threshold
    for day, key, count in counts_df.filter(F.isnull("key") | is_hot_key).collect():
        if key is None:
            day_counts[day] += count
        else:
            day_counts[day] -= count
            hot_key_counts[key] += count
    return day_counts, hot_key_counts


def _compute_range_boundaries(
    day_counts: Mapping[int, int], num_partitions: int
) -> list[float]:
    """Return the ``date_prefixed_hash`` boundaries between partitions, which may split a day."""
    days = sorted(day for day, count in day_counts.items() if count)
    if not days:
        return []
    cumulative_counts = list(accumulate(day_counts[day] for day in days))
    boundaries = []
    for partition_id in range(1, num_partitions):
        row_offset = cumulative_counts[-1] * partition_id / num_partitions
        index = bisect(cumulative_counts, row_offset)
        remaining_fraction = (cumulative_counts[index] - row_offset) / day_counts[
            days[index]
        ]
        boundaries.append((days[index] + 1 - remaining_fraction) * _HASHES_PER_DAY)
    return boundaries


def _repartition_by_boundaries(
    rows: DataFrame, place: Column, cuts: Sequence[float]
) -> DataFrame:
    """Repartition by the given boundaries, avoiding the sampling scan of ``repartitionByRange``."""
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=_RANGE_KEY_COL, outputCol=_TASK_COL)
    bucketed_df = bucketizer.transform(rows.withColumn(_RANGE_KEY_COL, place))
    bucketed_df = bucketed_df.select(F.col(_TASK_COL).cast("int"), *rows.columns)
    return bucketed_df.repartitionById(len(splits) - 1, _TASK_COL)


def transform_by_key(
    rows: DataFrame,
    key: Sequence[str],
    transform: KeyTransform,
    hot_key_transform: HotKeyTransform,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Range-partition by date in one shuffle, then apply a transform that groups or windows by key.

    The first key column must be a timestamp; large days are split by key hash. ``transform`` also
    receives the name of the partition ID column, and avoids another shuffle by adding it to the key.

    A hot key is one that would fill a tenth of a partition. Its rows are passed unshuffled to
    ``hot_key_transform``, which must give the same result without moving them to one partition.
    One probe sample determines the boundaries and hot keys, and never affects the result. The input
    is scanned for the sample and again for the transform, so materialize it if it is expensive to
    compute, or pass a ``probe`` sampled with ``is_probe_row``.
    """
    key_hash = F.xxhash64(*key)
    fraction = _probe_fraction()
    day = _day_number(key[0])
    range_key = date_prefixed_hash(key[0], key_hash)
    if probe is None:
        probe = rows.sample(fraction, seed=0)
    probe_keys_df = probe.select(day.alias("day"), key_hash.alias("key"))
    day_counts, hot_key_counts = _count_probe_rows(
        probe_keys_df, _HOT_KEY_FRACTION * TASK_ROWS * fraction
    )
    num_partitions = task_count(
        rows.sparkSession, (day_counts.total() + hot_key_counts.total()) / fraction
    )
    boundaries = _compute_range_boundaries(day_counts, num_partitions)
    if not hot_key_counts:
        return transform(
            _repartition_by_boundaries(rows, range_key, boundaries), _TASK_COL
        )
    is_hot_key = key_hash.isin(list(hot_key_counts))
    regular_df = transform(
        _repartition_by_boundaries(rows.filter(~is_hot_key), range_key, boundaries),
        _TASK_COL,
    )
    return regular_df.unionByName(hot_key_transform(rows.filter(is_hot_key)))
