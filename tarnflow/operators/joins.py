"""Skew-aware joins between a large DataFrame and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tarnflow.functions.names import quoted_col
from tarnflow.session import get_shuffle_partitions, get_conf_bytes

_SKEW_SAMPLE_FRACTION = 0.01
_SALTS_PER_PARTITION = 8

# Keys beyond this limit each hold under 0.1% of the rows. Adaptive execution handles that skew.
_MAX_HOT_KEYS = 1000

_SALT_COL = "_salt"
_WORD_BYTES = 8
_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes, including its fixed-width slot in the row."""
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = _WORD_BYTES * F.array_size(value).cast("bigint")
    elif isinstance(data_type, (ArrayType, MapType)):
        payload_bytes = F.octet_length(F.to_json(value))
    elif isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        payload_bytes = F.lit(0)
    return _WORD_BYTES + F.coalesce(payload_bytes, F.lit(0)).cast("bigint")


def estimate_table_bytes(df: DataFrame) -> int:
    """Scan a table to estimate its in-memory size in bytes."""
    column_sizes = (
        _estimate_value_bytes(quoted_col(field.name), field.dataType)
        for field in df.schema
    )
    return df.agg(F.sum(sum(column_sizes, F.lit(_WORD_BYTES)))).first()[0] or 0


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for each key, proportional to its sampled frequency."""
    # Cast to df's key types before hashing, so both sides of the join get the same salt count.
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    sampled_keys = df.select(key_hash.alias("key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    key_counts = dict(
        sampled_keys.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    sample_size = key_counts.pop(None, 0)
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    hot_key_salts = {
        key: salts
        for key, count in key_counts.items()
        if (salts := total_salts * count // sample_size) > 1
    }
    if not hot_key_salts:
        return F.lit(1)
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_key_salts)), F.lit(list(hot_key_salts.values()))
    )
    return F.coalesce(F.try_element_at(salts_by_key, key_hash), F.lit(1))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    same_keys: DataFrame | None = None,
    stream_salts: int = 1,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a static lookup table, mitigating key skew.

    The lookup is broadcast only if its estimated size is within the session's threshold. Otherwise
    hot keys are salted and their lookup rows are replicated for each salt. The salt is derived from
    the input partition ID, so identical rows are also distributed and task retries are
    deterministic.

    The lookup is read twice, so materialize it if it is expensive to compute. Pass ``same_keys`` to
    sample hot keys from a DataFrame that has the same keys as ``df`` but is cheaper to read.

    Streams cannot be sampled up front, but adaptive execution splits skewed partitions in each
    micro-batch. It is disabled for stateful streams, which should salt all keys via ``stream_salts``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup join is one of {_JOIN_TYPES}, not {how!r}")
    spark = lookup_df.sparkSession
    keys = [on] if isinstance(on, str) else list(on)
    if estimate_table_bytes(lookup_df) <= get_broadcast_threshold(spark):
        return df.join(F.broadcast(lookup_df), keys, how)

    if df.isStreaming:
        salt_count = F.lit(stream_salts)
    else:
        salt_count = _salt_count(df if same_keys is None else same_keys, keys)
    salted_df = df.withColumn(_SALT_COL, F.pmod(F.spark_partition_id(), salt_count))
    if df.isStreaming and stream_salts > 1:
        # Without a repartition, the join would run in the stream's few state store partitions.
        salted_df = salted_df.repartition(
            get_shuffle_partitions(spark), *keys, _SALT_COL
        )
    replicated_lookup = lookup_df.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    # Force a sort-merge join so the planner cannot broadcast based on its own, lower size estimate.
    return salted_df.join(
        replicated_lookup.hint("merge"), [*keys, _SALT_COL], how
    ).drop(_SALT_COL)
