"""Deduplication, upserts and conflict detection for the physical samples in delivered records."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.measures import unpivot_measures, nullify_non_finite_measures
from tarnflow.functions.moments import varies
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.partitioning import (
    HotKeyTransform,
    KeyTransform,
    date_prefixed_hash,
    transform_by_key,
)
from tarnflow.schemas import MEASURE_COLUMNS, RECORD_SCHEMA, SAMPLE_SCHEMA, SAMPLE_KEY
from tarnflow.sources.scratch import materialize

SAMPLE_VALUES = ("program_id", "waterbody_type", *MEASURE_COLUMNS)
SAMPLE_TIME = "date_smp"
_SITE_STATE_COLUMNS = ("date_smp", "ingestion_timestamp", *MEASURE_COLUMNS)


def has_sample_key() -> Column:
    """Check whether a row has the site and date required to identify a sample."""
    return F.col("site_id").isNotNull() & F.col("date_smp").isNotNull()


def sample_hash() -> Column:
    """Hash the sample key. Sorting by the hash first avoids most full-key comparisons."""
    return F.xxhash64(*SAMPLE_KEY).alias("key_hash")


def date_prefixed_sample_hash() -> Column:
    """Hash the sample key with a date prefix, so that sorting by it clusters rows by period."""
    return date_prefixed_hash(SAMPLE_TIME, sample_hash()).alias("key_hash")


def transform_by_sample(
    df: DataFrame,
    transform: KeyTransform,
    hot_key_transform: HotKeyTransform,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform_by_key`` on the sample key, range-partitioning by ``SAMPLE_TIME``."""
    key = [SAMPLE_TIME, *(name for name in SAMPLE_KEY if name != SAMPLE_TIME)]
    return transform_by_key(df, key, transform, hot_key_transform, probe)


def _top_ranked_values(*order_by: Column | str) -> Column:
    """Aggregate the top-ranked row's values into a ``best`` struct; nulls rank lowest.

    Unlike a window function, this partially aggregates hot keys before the shuffle.
    """
    return F.max(F.struct(*order_by)).alias("best")


def _latest_deliveries(key_hash: Column, records: DataFrame, *task: str) -> DataFrame:
    return (
        records.groupBy(key_hash, *SAMPLE_KEY, *task)
        .agg(
            _top_ranked_values("ingestion_timestamp", "batch_id", *SAMPLE_VALUES),
            F.count("*").alias("copy_count"),
        )
        .select("*", "best.*")
        .select(*RECORD_SCHEMA.names, "copy_count")
    )


def current_samples(
    records: DataFrame, ranged: bool = False, probe: DataFrame | None = None
) -> DataFrame:
    """Return the latest delivery of each sample, with its delivery count.

    Ties are broken by batch ID and then by value, so the result is independent of input order.
    ``ranged`` partitions the result with ``transform_by_sample``, so it can be written by period
    without a shuffle. Passing a ``probe`` of the records that have a sample key then saves a scan.
    """
    valid_df = nullify_non_finite_measures(records.filter(has_sample_key()))
    if ranged:
        deduplicate = partial(_latest_deliveries, date_prefixed_sample_hash())
        return transform_by_sample(valid_df, deduplicate, deduplicate, probe)
    return _latest_deliveries(sample_hash(), valid_df)


def _upsert_samples(sides: DataFrame, *task: str) -> DataFrame:
    """Update each stored sample from its last matching sheet row, and insert new samples."""
    from_sheet = F.col("from_sheet")
    new_values = F.col("new")
    sample_window = Window.partitionBy("key_hash", *SAMPLE_KEY, *task).orderBy(
        from_sheet
    )
    full_window = sample_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Wrap the values in a struct for a null-safe comparison.
    values = F.struct(*SAMPLE_VALUES)
    last_row = F.max(F.when(from_sheet, F.struct("row_no", values.alias("new")))).over(
        full_window
    )
    action = (
        F.when(from_sheet, "inserted")
        .when(new_values.isNull(), "kept")
        .when(values == new_values, "unchanged")
        .otherwise("updated")
    )
    return (
        sides.select(date_prefixed_sample_hash(), "*")
        .withColumns(
            {"new": last_row["new"], "place": F.row_number().over(sample_window)}
        )
        .filter(~from_sheet | (F.col("place") == 1))
        .select(
            *SAMPLE_KEY,
            F.coalesce(new_values, values).alias("merged"),
            action.alias("merge_action")
        )
        .select("*", "merged.*")
        .select(*SAMPLE_SCHEMA.names, "merge_action")
    )


def _upsert_hot_key_samples(sides: DataFrame) -> DataFrame:
    """Upsert hot-key samples, pre-aggregating their sheet rows to reduce the shuffle."""
    deduplicated_df = (
        sides.filter("from_sheet")
        .groupBy(*SAMPLE_KEY, "from_sheet")
        .agg(_top_ranked_values("row_no", *SAMPLE_VALUES))
        .select(*SAMPLE_KEY, "from_sheet", "best.*")
    )
    return _upsert_samples(sides.filter("NOT from_sheet").unionByName(deduplicated_df))


def upsert_samples(current: DataFrame, edition: DataFrame) -> DataFrame:
    """Upsert a typed sheet into the current samples, labeling each with its ``merge_action``.

    A sample's last sheet row overwrites all its values, even with nulls. No rows are deleted.
    """
    target_df = current.select(*SAMPLE_SCHEMA.names).withColumn(
        "from_sheet", F.lit(False)
    )
    source_df = edition.filter(has_sample_key()).select(*SAMPLE_SCHEMA.names, "row_no")
    source_df = source_df.withColumn("from_sheet", F.lit(True))
    combined_df = target_df.unionByName(source_df, allowMissingColumns=True)
    return transform_by_sample(combined_df, _upsert_samples, _upsert_hot_key_samples)


def find_conflicting_values(records: DataFrame) -> DataFrame:
    """Find each sample and measure whose deliveries have conflicting finite values.

    Conflicts are rare, so a first pass finds candidates by their compact key hash, and only their
    rows are shuffled in full. The second pass groups by the full key to resolve hash collisions.
    """
    valid_df = nullify_non_finite_measures(records.filter(has_sample_key()))
    hashed_df = valid_df.select(*SAMPLE_KEY, *MEASURE_COLUMNS, sample_hash())
    candidates_df = (
        hashed_df.groupBy("key_hash")
        .agg(F.greatest(*map(varies, MEASURE_COLUMNS)).alias("conflicts"))
        .filter("conflicts")
        .select("key_hash")
    )
    deliveries = join_lookup(
        hashed_df, materialize(candidates_df), "key_hash", "left_semi"
    )
    return (
        unpivot_measures(deliveries, *SAMPLE_KEY)
        .groupBy(*SAMPLE_KEY, "measure_name")
        .agg(
            F.count_distinct("measure_value").alias("distinct_values"),
            F.min("measure_value").alias("least_value"),
            F.max("measure_value").alias("greatest_value"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def latest_by_site(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return the latest sample and the record count for each site.

    Pass a previous result as ``earlier`` to update it incrementally.
    Records with a sampling time after their ingestion time are ignored.
    """
    is_future_dated = F.coalesce(
        F.col("date_smp") > F.col("ingestion_timestamp"), F.lit(False)
    )
    df = nullify_non_finite_measures(
        records.filter(has_sample_key() & ~is_future_dated)
    ).select(
        "site_id", *_SITE_STATE_COLUMNS, F.lit(1).cast("bigint").alias("sample_count")
    )
    if earlier is not None:
        df = df.unionByName(earlier)
    return (
        df.groupBy("site_id")
        .agg(
            _top_ranked_values(*_SITE_STATE_COLUMNS),
            F.sum("sample_count").alias("sample_count"),
        )
        .select("site_id", "best.*", "sample_count")
    )
