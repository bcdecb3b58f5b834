"""Fixed-size uniform sampling, deterministic for a given seed regardless of the data layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANDOM_BITS = 52
_SHARD_COUNT = 1024


def _exponential_variate(*hash_cols: Column | str) -> Column:
    """Derive a deterministic, exponentially distributed value from a hash of the given columns."""
    bits = F.shiftrightunsigned(F.xxhash64(*hash_cols), 64 - _RANDOM_BITS)
    return -F.log((bits + 0.5) / 2.0**_RANDOM_BITS)


def _top_n_per_group(df: DataFrame, group_col: str, n: int) -> DataFrame:
    """Keep the ``n`` rows with the smallest ``arrival`` per group, with their rank as ``draw_no``."""

    def take_top_n(candidates_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy("arrival", "identity")
        )
        return candidates_df.withColumn("draw_no", rank).filter(F.col("draw_no") <= n)

    # Spark prunes partitions before the shuffle only up to this threshold; above it, prune by shard.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, group_col, F.pmod("identity", F.lit(_SHARD_COUNT)))
    return take_top_n(df, group_col)


def sample_per_group(
    df: DataFrame, group_col: str, count_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group, uniformly and without replacement.

    Each row of ``df`` is distinct and represents ``count_col`` identical copies. Every copy gets an
    exponential arrival time and the earliest are selected. For n copies, the first arrival has rate
    n, the next interarrival time has rate n - 1, and so on. Only the earliest rows therefore need
    to be exploded, each to at most ``sample_size`` copies, regardless of its count.
    """
    value_cols = [name for name in df.columns if name not in (group_col, count_col)]
    hashed_df = df.withColumn(
        "identity", F.xxhash64(F.lit(seed), group_col, *value_cols)
    )
    first_arrival = _exponential_variate("identity", F.lit(0).cast("bigint")) / F.col(
        count_col
    )
    candidates_df = _top_n_per_group(
        hashed_df.withColumn("arrival", first_arrival), group_col, sample_size
    )

    remaining_draws = sample_size - F.col("draw_no")
    copy_no = F.explode(
        F.sequence(F.lit(0), F.least(F.col(count_col) - 1, remaining_draws))
    )
    interarrival = _exponential_variate("identity", "copy_no") / (
        F.col(count_col) - F.col("copy_no")
    )
    arrival = F.sum(interarrival).over(
        Window.partitionBy(group_col, *value_cols).orderBy("copy_no")
    )
    exploded_df = candidates_df.withColumn("copy_no", copy_no).withColumn(
        "arrival", arrival
    )

    null_safe_key = F.struct(group_col).alias("_group")
    group_sizes_df = df.groupBy(null_safe_key).agg(F.sum(count_col).alias("group_size"))
    sampled_df = (
        _top_n_per_group(exploded_df, group_col, sample_size)
        .select("*", null_safe_key)
        .join(group_sizes_df, "_group")
    )
    return sampled_df.select(group_col, "draw_no", "group_size", *value_cols)
