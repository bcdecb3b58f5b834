"""Data profiling: table sizes, missing values, distinct counts and annual summaries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, TimestampType

from tarnflow.functions.measures import finite
from tarnflow.functions.names import quoted_col
from tarnflow.functions.times import utc_year


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table."""
    shapes = [
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, shapes)


def _is_missing(field: StructField) -> Column:
    value = quoted_col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's null or NaN count and the table's ``row_count``, in a single pass."""
    counts = F.array(*(F.count_if(_is_missing(field)) for field in df.schema))
    totals_df = df.agg(F.count("*").alias("row_count"), counts.alias("counts"))
    counts_map = F.map_from_arrays(F.lit(df.columns), "counts")
    return totals_df.select(
        F.explode(counts_map).alias("column_name", "missing_count"), "row_count"
    )


def missing_shares(counts_df: DataFrame) -> DataFrame:
    """Rank the columns in ``missing_counts`` by percent missing, omitting those that round to 0.00.

    The percentage uses decimal arithmetic, so that half-even rounding handles ties exactly.
    """
    decimal_pct = F.try_divide(
        (F.col("missing_count") * 100).cast("decimal(19,0)"),
        F.col("row_count").cast("decimal(19,0)"),
    )
    percentages_df = counts_df.withColumn(
        "missing_pct", F.bround(decimal_pct, 2).cast("double")
    )
    entry = F.struct(
        -F.col("missing_pct"), "column_name", "missing_count", "missing_pct"
    )
    ranked_df = percentages_df.filter(F.col("missing_pct") > 0).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return ranked_df.select(F.posexplode("entries").alias("place", "entry")).select(
        (F.col("place") + 1).alias("rank_no"),
        "entry.column_name",
        "entry.missing_count",
        "entry.missing_pct",
    )


def distinct_summary(samples: DataFrame) -> DataFrame:
    """Count distinct sites, distinct programs and rows per waterbody type (including null)."""
    aliases = {
        "site_id": "sites",
        "program_id": "programs",
        "waterbody_type": "waterbody_type",
    }
    is_waterbody_type = F.col("kind") == "waterbody_type"
    value = F.col("value")
    columns = [F.col(name).alias(alias) for name, alias in aliases.items()]
    unpivoted_df = samples.unpivot([], columns, "kind", "value")
    zero_counts_df = samples.sparkSession.range(1).select(
        F.explode(F.lit(["sites", "programs"])), F.lit(None), F.lit(0)
    )
    increment = F.when(is_waterbody_type, F.col("count")).otherwise(
        value.isNotNull().cast("int")
    )
    return (
        unpivoted_df.groupBy("kind", "value")
        .count()
        .union(zero_counts_df)
        .groupBy("kind", F.when(is_waterbody_type, value).alias("label"))
        .agg(F.sum(increment).alias("total"))
    )


def annual_summary(samples: DataFrame) -> DataFrame:
    """Return the sample count and mean pH per sampling year, ordered by year."""
    return (
        samples.filter(F.col("date_smp").isNotNull())
        .groupBy(utc_year("date_smp").alias("sample_year"))
        .agg(
            F.count("*").alias("sample_count"), F.avg(finite("ph_lab")).alias("avg_ph")
        )
        .orderBy("sample_year")
    )


def _comparable_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, DoubleType):
        value = F.when(value == 0, 0.0).otherwise(value)
    return value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type, with its row, null and distinct counts."""
    cells_df = df.select(
        F.posexplode(F.array(*map(_comparable_text, df.schema))).alias("place", "cell")
    )
    counts_df = cells_df.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("cell").isNull()).alias("null_count"),
        F.count_distinct("cell").alias("distinct_count"),
    )
    types = F.map_from_arrays(
        F.lit(df.columns), F.lit([dtype for _, dtype in df.dtypes])
    )
    schema_df = df.sparkSession.range(1).select(
        F.posexplode(types).alias("place", "column_name", "data_type")
    )
    profile_df = schema_df.join(counts_df, "place", "left").fillna(0)
    return profile_df.select(
        (F.col("place") + 1).alias("column_no"), *profile_df.columns[1:]
    )
