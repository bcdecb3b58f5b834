"""How the values of each sample changed from one delivery to the next.

A history has a row for every stamp under which a sample was delivered, since a late record may
fall between any two of them. The rows that start a revision have its ``revision_no``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnflow.functions.measures import nullify_non_finite_measures
from tarnflow.functions.times import hour_start, timestamp_lit
from tarnflow.operators.samples import (
    SAMPLE_VALUES,
    date_prefixed_sample_hash,
    has_sample_key,
    transform_by_sample,
)
from tarnflow.schemas import MEASURE_COLUMNS, RECORD_SCHEMA, SAMPLE_KEY

_INGESTION_TIME_COL = "ingestion_timestamp"
_HASHED_SAMPLE_KEY = ("key_hash", "sample")
_SAMPLE_HOUR_KEY = (*_HASHED_SAMPLE_KEY, "hour")


def filter_timestamped_deliveries(records: DataFrame) -> DataFrame:
    """Keep the records that name a sample and have a stamp."""
    return records.filter(
        has_sample_key() & F.col(_INGESTION_TIME_COL).isNotNull()
    ).select(RECORD_SCHEMA.names)


def _deduplicate_deliveries(deliveries: DataFrame, *task: str) -> DataFrame:
    """Keep the winning record of each sample and stamp, and tell whether one was ``added``."""
    return (
        deliveries.select(date_prefixed_sample_hash(), "*")
        .groupBy("key_hash", *SAMPLE_KEY, *task, _INGESTION_TIME_COL)
        .agg(
            F.max(F.struct("batch_id", *SAMPLE_VALUES)).alias("winner"),
            F.max("stored").alias("stored"),
            F.bool_or(F.isnull("stored")).alias("added"),
        )
        .select(
            "key_hash",
            *SAMPLE_KEY,
            *task,
            _INGESTION_TIME_COL,
            "winner.*",
            "stored",
            "added",
        )
    )


def _build_history(
    deliveries: DataFrame, revision_no: Column, valid_to: Column
) -> DataFrame:
    """Number the ``touched`` samples anew, and leave the others as they were stored."""
    anew = F.struct(
        revision_no.cast("int").alias("revision_no"), valid_to.alias("valid_to")
    )
    place = F.when(F.col("touched"), anew).otherwise(F.col("stored"))
    return deliveries.withColumn("place", place).select(*RECORD_SCHEMA.names, "place.*")


def _number_revisions_by_sample(records: DataFrame, task: str) -> DataFrame:
    """Run through each sample's deliveries in one order, so that they are sorted only once."""
    in_order = Window.partitionBy("key_hash", *SAMPLE_KEY, task).orderBy(
        _INGESTION_TIME_COL
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*MEASURE_COLUMNS)
    deliveries = _deduplicate_deliveries(records, task).withColumns(
        {
            "start": F.when(
                ~F.lag(values).over(in_order).eqNullSafe(values),
                F.col(_INGESTION_TIME_COL),
            ),
            "touched": F.bool_or("added").over(whole),
        }
    )
    number = F.when(F.col("start").isNotNull(), F.count("start").over(so_far))
    return _build_history(
        deliveries, number, F.expr("lead(start) IGNORE NULLS").over(in_order)
    )


def _preceding_window(window: WindowSpec, order: Column) -> WindowSpec:
    return window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _compute_cross_hour_state(deliveries: DataFrame) -> DataFrame:
    """Return what each hour of a sample needs to know of its other hours."""
    hours = deliveries.groupBy(*_SAMPLE_HOUR_KEY).agg(
        F.min(F.struct(_INGESTION_TIME_COL, "values")).alias("first"),
        F.max_by("values", _INGESTION_TIME_COL).alias("last_values"),
        F.count_if("changed").alias("changes"),
        F.min(F.when(F.col("changed"), F.col(_INGESTION_TIME_COL))).alias(
            "first_change"
        ),
        F.bool_or("added").alias("added"),
    )
    sample = Window.partitionBy(*_HASHED_SAMPLE_KEY)
    opens = F.col("opens")
    values_before = F.lag("last_values").over(sample.orderBy("hour"))
    earlier = F.sum(F.col("changes") + opens.cast("int")).over(
        _preceding_window(sample, F.asc("hour"))
    )
    first_start = F.when(opens, F.col("first")[_INGESTION_TIME_COL]).otherwise(
        F.col("first_change")
    )
    return hours.withColumn(
        "opens", ~values_before.eqNullSafe(F.col("first.values"))
    ).select(
        *_SAMPLE_HOUR_KEY,
        opens,
        F.coalesce(earlier, F.lit(0)).alias("earlier_revisions"),
        F.min(first_start)
        .over(_preceding_window(sample, F.desc("hour")))
        .alias("later_start"),
        F.bool_or("added").over(sample).alias("touched"),
    )


def _number_revisions_by_hour(records: DataFrame) -> DataFrame:
    """Compare deliveries an hour at a time; only a summary of each hour meets the others."""
    in_hour = Window.partitionBy(*_SAMPLE_HOUR_KEY)
    values = F.col("values")
    deliveries = (
        _deduplicate_deliveries(records)
        .withColumns(
            {"sample": F.struct(*SAMPLE_KEY), "hour": hour_start(_INGESTION_TIME_COL)}
        )
        .drop(*SAMPLE_KEY)
        .withColumn("values", F.struct(*MEASURE_COLUMNS))
        .withColumn(
            "changed",
            F.lag(values).over(in_hour.orderBy(_INGESTION_TIME_COL)) != values,
        )
    )
    starts = F.coalesce("changed", "opens")
    number = F.col("earlier_revisions") + F.count_if(starts).over(
        in_hour.orderBy(_INGESTION_TIME_COL)
    )
    next_start = F.min(F.when(starts, F.col(_INGESTION_TIME_COL))).over(
        _preceding_window(in_hour, F.desc(_INGESTION_TIME_COL))
    )
    joined = deliveries.join(
        _compute_cross_hour_state(deliveries).hint("merge"), list(_SAMPLE_HOUR_KEY)
    )
    valid_to = F.coalesce(next_start, "later_start")
    return _build_history(
        joined.select("*", "sample.*"), F.when(starts, number), valid_to
    )


def revision_history(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return the winning record of each sample and stamp, with ``revision_no`` and ``valid_to``.

    ``earlier`` is this function's result for the records before. Its samples are brought up to date
    if the new records touch them, and are otherwise left as they are. A sample that is replayed
    without end is shared by many tasks, by the hour; all other rows are shuffled once.
    """
    deliveries = nullify_non_finite_measures(
        filter_timestamped_deliveries(records)
    ).withColumn(
        "stored", F.lit(None).cast("struct<revision_no: int, valid_to: timestamp>")
    )
    if earlier is not None:
        stored = F.struct("revision_no", "valid_to").alias("stored")
        deliveries = deliveries.unionByName(
            earlier.select(*RECORD_SCHEMA.names, stored)
        )
    return transform_by_sample(
        deliveries, _number_revisions_by_sample, _number_revisions_by_hour
    )


def get_revisions(history: DataFrame) -> DataFrame:
    """Return one row per revision, valid from its first stamp up to that of the next revision."""
    return history.filter(F.col("revision_no").isNotNull()).select(
        *SAMPLE_KEY,
        "revision_no",
        *MEASURE_COLUMNS,
        F.col(_INGESTION_TIME_COL).alias("valid_from"),
        "valid_to",
    )


def get_revisions_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the revision of each sample that was valid at a moment."""
    begun, ended = (
        F.col(end) <= timestamp_lit(moment) for end in ("valid_from", "valid_to")
    )
    return get_revisions(history).filter(begun & (F.col("valid_to").isNull() | ~ended))
