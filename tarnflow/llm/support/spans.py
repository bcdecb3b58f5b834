"""Half-open intervals ``[start, end)`` of word positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans. Each ``keys`` group must belong to a single document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_count = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("gaps_before", gap_count)
        .groupBy(*keys, "gaps_before")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps_before")
    )
