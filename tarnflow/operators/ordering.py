"""Cumulative aggregates and quantiles over a whole table, without a single-partition sort.

Rows are split into range buckets of roughly equal size. Each bucket is processed independently,
and only its total is carried forward to later buckets. Bucket boundaries never affect the result.
The input is scanned several times, so materialize it if it is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.session import get_shuffle_partitions
from tarnflow.sources.scratch import materialize

_BUCKET_COL = "_slice"
_POSITION_COL = "_position"
_BOUNDARIES_COL = "_cuts"

# Use several buckets per partition to reduce skew when buckets hash to the same partition.
_BUCKETS_PER_PARTITION = 8
_SAMPLE_ROWS_PER_BUCKET = 20


def _sample_for_boundaries(df: DataFrame) -> DataFrame:
    """Sample rows to pick bucket boundaries; the size scales with partitions, not row count."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sample_size = _SAMPLE_ROWS_PER_BUCKET * num_buckets
    return df.sample(sample_size / max(df.count(), sample_size), seed=0)


def _bucketize_by_number(df: DataFrame, column: str) -> DataFrame:
    numeric_df = df.withColumn(_POSITION_COL, F.col(column).cast("double"))
    sorted_sample = sorted(
        value
        for (value,) in _sample_for_boundaries(
            numeric_df.select(_POSITION_COL)
        ).collect()
    )
    boundaries = sorted(set(sorted_sample[::_SAMPLE_ROWS_PER_BUCKET])) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=_POSITION_COL,
        outputCol=_BUCKET_COL,
    )
    return bucketizer.transform(numeric_df).drop(_POSITION_COL)


def _bucketize_by_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_key = F.struct(*order_by)
    boundaries = F.filter(
        F.sort_array(F.collect_list(sort_key)),
        lambda _, i: i % _SAMPLE_ROWS_PER_BUCKET == 0,
    )
    boundaries_df = materialize(
        _sample_for_boundaries(df.select(*order_by)).agg(boundaries)
    )
    max_boundaries = (
        2 * _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    step_sizes = [2**power for power in reversed(range(max_boundaries.bit_length()))]

    def binary_search_step(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(_BOUNDARIES_COL, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc)

    bucket_id = F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)
    return (
        df.withColumn(_BOUNDARIES_COL, boundaries_df.scalar())
        .withColumn(_BUCKET_COL, bucket_id)
        .drop(_BOUNDARIES_COL)
    )


def _assign_range_buckets(df: DataFrame, *order_by: str) -> DataFrame:
    """Assign bucket IDs from fixed boundaries, so that task retries produce the same buckets."""
    return (
        _bucketize_by_number(df, *order_by)
        if len(order_by) == 1
        else _bucketize_by_key(df, order_by)
    )


def _with_preceding_aggregate(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    bucketed_df = _assign_range_buckets(df, *order_by)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding.partitionBy(*group_by).orderBy(_BUCKET_COL)
    preceding_rows = preceding.partitionBy(*group_by, _BUCKET_COL).orderBy(*order_by)
    carry_cols = {name: f"_carried_{name}" for name in values}

    bucket_totals_df = bucketed_df.groupBy(*group_by, _BUCKET_COL).agg(
        *(aggregate(value).alias(carry_cols[name]) for name, value in values.items())
    )
    carry_df = bucket_totals_df.withColumns(
        {
            name: aggregate(F.col(name)).over(preceding_buckets)
            for name in carry_cols.values()
        }
    )
    within_bucket_df = bucketed_df.withColumns(
        {name: aggregate(value).over(preceding_rows) for name, value in values.items()}
    )
    return within_bucket_df.join(carry_df, [*group_by, _BUCKET_COL]).select(
        *df.columns,
        *(combine(F.col(carry_cols[name]), F.col(name)).alias(name) for name in values),
    )


def with_preceding_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each value's cumulative sum per group, excluding the current row (0 for the first row).

    If ``order_by`` is a single column, it must hold finite numbers or timestamps. That column and
    the ``group_by`` columns must be non-null.
    """

    def null_safe_add(carry: Column, within_bucket: Column) -> Column:
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within_bucket, F.lit(0))

    return _with_preceding_aggregate(
        df, values, order_by, group_by, F.sum, null_safe_add
    )


def with_preceding_max(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_preceding_sums``, but add the cumulative maximum (null for the first row)."""
    return _with_preceding_aggregate(df, values, order_by, group_by, F.max, F.greatest)


def with_row_index(df: DataFrame, index_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order."""
    return with_preceding_sums(df, {index_col: F.lit(1)}, order_by)


def exact_quantiles(
    counts_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``value_count`` and named quantiles, given counts per distinct value.

    Quantile ``p`` interpolates between the sorted values around rank ``p * (value_count - 1)``.
    Bucket sizes identify which buckets contain those ranks, and only those buckets are sorted.
    """
    bucketed_df = _assign_range_buckets(counts_df, value_col)
    ranks = {name: (F.col("value_count") - 1) * p for name, p in probabilities.items()}
    group_window = Window.partitionBy(*group_by)
    bucket_size = F.sum(count_col)
    end = F.sum(bucket_size).over(group_window.orderBy(_BUCKET_COL))
    bucket_ranges_df = bucketed_df.groupBy(*group_by, _BUCKET_COL).agg(
        F.sum(bucket_size).over(group_window).alias("value_count"),
        (end - bucket_size).alias("start"),
        end.alias("end"),
    )
    start = F.col("start")
    contains_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank > start - 1) & (rank < F.col("end")),
    )
    bucket_window = Window.partitionBy(*group_by, _BUCKET_COL).orderBy(value_col)
    count_below = start + F.sum(count_col).over(bucket_window) - F.col(count_col)

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col(value_col)))

    def interpolate_quantile(rank: Column) -> Column:
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        bucketed_df.join(
            bucket_ranges_df.filter(contains_rank), [*group_by, _BUCKET_COL]
        )
        .withColumn("below", count_below)
        .groupBy(*group_by, "value_count")
        .agg(*(interpolate_quantile(rank).alias(name) for name, rank in ranks.items()))
    )
