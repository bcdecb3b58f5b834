"""Dataset releases for analysts: valid, deduplicated samples with coordinates and a manifest."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.times import utc_year
from tarnflow.operators.enrichment import with_sites
from tarnflow.operators.maps import site_positions
from tarnflow.operators.samples import current_samples
from tarnflow.operators.validation import split_valid
from tarnflow.plans.accounting import check_counts
from tarnflow.schemas import AVG_COLUMN_NAMES
from tarnflow.sources.storage import replacing, store, write_concurrently
from tarnflow.sources.versions import validate_id

log = logging.getLogger(__name__)

_COUNT_COLUMNS = [
    f"{status}_count" for status in ("received", "rejected", "superseded", "released")
]


def _aggregate_by_program_year(
    df: DataFrame, count_col: str, *aggregates: Column
) -> DataFrame:
    # Wrap the keys in a struct so that joins on program and year are null-safe.
    group_key = F.struct("program_id", utc_year("date_smp").alias("sample_year"))
    return df.groupBy(group_key.alias("group")).agg(
        F.count("*").alias(count_col), *aggregates
    )


def _build_manifest(
    records: DataFrame, rejected: DataFrame, released: DataFrame
) -> DataFrame:
    aggregates = (
        F.count_distinct("site_id").alias("site_count"),
        F.count_if(F.col("latdd").isNull()).alias("unplaced_count"),
        *(F.avg(measure).alias(name) for measure, name in AVG_COLUMN_NAMES.items()),
    )
    return (
        _aggregate_by_program_year(records, "received_count")
        .join(_aggregate_by_program_year(rejected, "rejected_count"), "group", "left")
        .join(
            _aggregate_by_program_year(released, "released_count", *aggregates),
            "group",
            "left",
        )
        .fillna(0, ["rejected_count", "released_count", "site_count", "unplaced_count"])
        .withColumn(
            "superseded_count",
            F.expr("received_count - rejected_count - released_count"),
        )
        .select(
            "group.*",
            *_COUNT_COLUMNS,
            "site_count",
            "unplaced_count",
            *AVG_COLUMN_NAMES.values(),
        )
    )


def release_dataset(
    records: DataFrame, sites: DataFrame, root: str, release_id: str
) -> DataFrame:
    """Write ``samples``, ``rejected`` and ``manifest`` to ``release_<id>``; return the manifest.

    Validation runs before deduplication, so an invalid record never supersedes a valid one. An
    existing release with the same ID is replaced only after the row counts reconcile.
    """
    spark = records.sparkSession
    path = f"{root}/release_{validate_id(release_id)}"
    valid, invalid = split_valid(records)
    enriched = with_sites(
        current_samples(valid), site_positions(sites), ("latdd", "londd")
    )
    with replacing(spark, path) as staging_dir:
        tables = {"rejected": invalid, "samples": enriched}
        writes = (
            partial(store, df, f"{staging_dir}/{name}") for name, df in tables.items()
        )
        rejected, released = write_concurrently(spark, writes)
        manifest = store(
            _build_manifest(records, rejected, released), f"{staging_dir}/manifest"
        )
        totals = (
            manifest.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .fillna(0)
            .first()
        )
        duplicate_count = released.agg(F.sum(F.col("copy_count") - 1)).first()[0] or 0
        check_counts("superseded records", totals.superseded_count, duplicate_count)
    log.info("released %s: %s", path, totals.asDict())
    return spark.read.schema(manifest.schema).parquet(f"{path}/manifest")
