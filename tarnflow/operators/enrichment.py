"""Enrich batch or streaming records with the site catalog and the method history.

Neither table has unique join keys, so joins fan out: dozens of rows per record for the methods.
Metrics use no columns from either table, so they apply the fan-out factor as a weight instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

WEIGHT = "weight"
SITE_POSITION = ("latdd", "londd", "site_elev")

# The weight lookup holds only duplicate keys, so there are few rows to replicate per salt.
_WEIGHT_SALT_BUCKETS = 16


def _cast_join_key(records: DataFrame, lookup_df: DataFrame, key: str) -> Column:
    """Cast the lookup key to the records' type. Reject casts to string: the source text is lost."""
    target_type = records.schema[key].dataType
    source_type = lookup_df.schema[key].dataType
    if isinstance(target_type, StringType) and not isinstance(source_type, StringType):
        raise TypeError(
            f"{key} is stored as {source_type.simpleString()}; load it as a text column"
        )
    return F.col(key).cast(target_type).alias(key)


def enrich(
    records: DataFrame,
    lookup_df: DataFrame,
    key: str,
    prefix: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Left join records to a lookup table on ``key``, keeping every match.

    Lookup columns whose names collide with record columns get ``prefix``. Null keys never match,
    unless ``match_nulls`` makes the join null-safe.
    """
    record_cols = set(records.columns) - {key}
    lookup_df = lookup_df.withColumnsRenamed(
        {name: prefix + name for name in record_cols & set(lookup_df.columns)}
    )
    lookup_df = lookup_df.withColumn(key, _cast_join_key(records, lookup_df, key))
    lookup_cols = [name for name in lookup_df.columns if name != key]
    if match_nulls:
        null_safe_key = {"_key": F.struct(key)}
        joined = join_lookup(
            records.withColumns(null_safe_key),
            lookup_df.withColumns(null_safe_key).drop(key),
            "_key",
        )
    else:
        joined = join_lookup(records, lookup_df, key)
    return joined.select(*records.columns, *lookup_cols)


def with_sites(
    records: DataFrame, sites: DataFrame, columns: Sequence[str] = SITE_POSITION
) -> DataFrame:
    """Join site catalog columns on ``site_id``. The catalog's program becomes ``site_program_id``."""
    return enrich(records, sites.select("site_id", *columns), "site_id", "site_")


def with_methods(records: DataFrame, methods: DataFrame) -> DataFrame:
    """Left join each record to all method rows for its program."""
    return enrich(records, methods, "program_id", "method_")


def with_weight(
    records: DataFrame, sites: DataFrame | None = None, methods: DataFrame | None = None
) -> DataFrame:
    """Add ``weight``, the number of rows a record would produce if joined to the given tables."""
    weighted = records.withColumn(WEIGHT, F.lit(1).cast("bigint"))
    for lookup_df, key in ((sites, "site_id"), (methods, "program_id")):
        if lookup_df is None:
            continue
        join_key = _cast_join_key(records, lookup_df, key)
        key_counts = lookup_df.groupBy(join_key).agg(F.count("*").alias("listings"))
        duplicate_keys = key_counts.filter(F.col("listings") > 1)
        if records.isStreaming:
            duplicate_keys = materialize(duplicate_keys)
        weighted = (
            join_lookup(
                weighted, duplicate_keys, key, stream_salts=_WEIGHT_SALT_BUCKETS
            )
            .withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce("listings", F.lit(1)))
            .drop("listings")
        )
    return weighted.select(*records.columns, WEIGHT)


def method_fanout(records: DataFrame, methods: DataFrame) -> DataFrame:
    """Return each program's row count and share of all rows, before and after the methods join."""
    sample_counts = records.groupBy("program_id").agg(F.count("*").alias("sample_rows"))
    method_counts = methods.groupBy("program_id").agg(F.count("*").alias("method_rows"))
    program_counts = materialize(
        sample_counts.join(method_counts, "program_id", "left")
        .fillna({"method_rows": 0})
        .withColumn(
            "enriched_rows", F.col("sample_rows") * F.greatest("method_rows", F.lit(1))
        )
    )
    sample_total, enriched_total = program_counts.agg(
        F.sum("sample_rows"), F.sum("enriched_rows")
    ).first()
    return program_counts.withColumns(
        {
            "sample_share": F.col("sample_rows") / sample_total,
            "enriched_share": F.col("enriched_rows") / enriched_total,
        }
    )
