"""Jobs that build curated tables from the raw archive and check for data loss."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.functions.times import utc_year
from tarnflow.operators.cells import parse_samples
from tarnflow.operators.partitioning import is_probe_row
from tarnflow.operators.revisions import filter_timestamped_deliveries, revision_history
from tarnflow.operators.samples import (
    SAMPLE_TIME,
    current_samples,
    has_sample_key,
    upsert_samples,
)
from tarnflow.operators.validation import split_valid
from tarnflow.plans.accounting import RowCountMismatchError, check_counts
from tarnflow.schemas import SAMPLE_KEY, SHORT_NAMES
from tarnflow.session import run_concurrently
from tarnflow.sources.archive import read_archive, write_archive
from tarnflow.sources.scratch import materialize
from tarnflow.sources.snapshots import SnapshotTable, partition_by_period
from tarnflow.sources.storage import (
    validate_disjoint_paths,
    store,
    write_by_period,
    write_parquet,
    write_concurrently,
)

log = logging.getLogger(__name__)

SAMPLE_PARTITIONING = partition_by_period("date_smp", days=365)

_MEASUREMENT_SCHEMA = (
    "sample_time timestamp, site_id string, waterbody_type string, ph double, sulfate double, "
    "calcium double, anc double, batch_id bigint, sample_year int"
)


@dataclass(frozen=True)
class SplitReport:
    """Counts of the input rows a job accepted and rejected."""

    accepted: int
    rejected: int


def _reconcile_split_counts(
    label: str, source: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> SplitReport:
    count_actions = [source.count, accepted.count, rejected.count]
    total, *split_counts = run_concurrently(source.sparkSession, count_actions)
    check_counts(label, sum(split_counts), total)
    log.info("%s: %d accepted, %d rejected", label, *split_counts)
    return SplitReport(*split_counts)


def validate(records: DataFrame, valid_path: str, quarantine_path: str) -> SplitReport:
    """Write valid records and quarantine invalid ones with their rejection reasons."""
    valid, rejected = split_valid(records)
    writes = [
        partial(store, valid, valid_path),
        partial(store, rejected, quarantine_path),
    ]
    return _reconcile_split_counts(
        "validated records", records, *write_concurrently(records.sparkSession, writes)
    )


def deduplicate(
    records: DataFrame,
    table: SnapshotTable,
    quarantine_path: str,
    part_by: str = SAMPLE_PARTITIONING,
) -> None:
    """Publish the current version of each sample and quarantine records without a sample key."""
    # Collect the records to quarantine and the partitioning probe rows in a single scan.
    unkeyed_or_probe = materialize(records.filter(~has_sample_key() | is_probe_row()))
    write_parquet(unkeyed_or_probe.filter(~has_sample_key()), quarantine_path)
    current = current_samples(
        records, ranged=True, probe=unkeyed_or_probe.filter(has_sample_key())
    )
    table.publish(current, part_by=part_by, ranged_by=SAMPLE_TIME)


def upsert_sheet_edition(
    sheet: DataFrame, table: SnapshotTable, quarantine_path: str
) -> None:
    """Upsert an edition of the sample sheet into the affected partitions of the sample table."""
    edition = materialize(parse_samples(sheet))
    write_parquet(edition.filter(~has_sample_key()), quarantine_path)
    keyed_samples = edition.filter(has_sample_key())
    merge_fn = partial(upsert_samples, edition=edition)
    table.merge_in(
        keyed_samples,
        SAMPLE_KEY,
        merge_fn,
        {"merge_action": "kept"},
        ranged_by=SAMPLE_TIME,
    )


def update_history(
    records: DataFrame, table: SnapshotTable, part_by: str = SAMPLE_PARTITIONING
) -> None:
    """Merge records into the sample revision history, handling late and duplicate deliveries."""
    if not table.exists():
        table.publish(revision_history(records), part_by=part_by, ranged_by=SAMPLE_TIME)
        return
    new_records = materialize(filter_timestamped_deliveries(records))
    table.merge_in(
        new_records,
        SAMPLE_KEY,
        partial(revision_history, new_records),
        ranged_by=SAMPLE_TIME,
    )


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read the measurement table. Filtering on ``sample_year`` enables partition pruning."""
    return spark.read.schema(_MEASUREMENT_SCHEMA).parquet(path)


def load_measurements(records: DataFrame, path: str) -> SplitReport:
    """Write the measurement time series partitioned by year, overwriting any previous load.

    ``sample_time`` must not be null, so records without a sample date are rejected.
    """
    has_sample_date = F.col("date_smp").isNotNull()
    measurements = records.filter(has_sample_date).select(
        F.col("date_smp").alias("sample_time"),
        "site_id",
        "waterbody_type",
        *(finite(measure).alias(name) for measure, name in SHORT_NAMES.items()),
        "batch_id",
        utc_year("date_smp").alias("sample_year"),
    )
    write_by_period(measurements, path, "sample_year")
    loaded = read_measurements(records.sparkSession, path)
    return _reconcile_split_counts(
        "measurements", records, loaded, records.filter(~has_sample_date)
    )


def fingerprint(rows: DataFrame) -> Row:
    """Return the row count and order-independent checksums of a DataFrame."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*rows.columns, *(F.isnull(name) for name in rows.columns))
    # Pairs of duplicate rows cancel out in the XOR but not in the sum. The sum uses only 24 bits
    # of each hash to avoid overflow.
    checksums = F.bit_xor("row_hash"), F.sum(F.shiftright("row_hash", 40))
    return rows.select(row_hash.alias("row_hash")).agg(F.count("*"), *checksums).first()


def compact_archive(spark: SparkSession, source: str, target: str) -> None:
    """Compact an archive into a few files per ingestion day and verify that the rows match.

    The source is not modified.
    """
    validate_disjoint_paths(spark, source, target)
    records = read_archive(spark, source)
    source_fingerprint, _ = run_concurrently(
        spark, [partial(fingerprint, records), partial(write_archive, records, target)]
    )
    target_fingerprint = fingerprint(read_archive(spark, target))
    if source_fingerprint != target_fingerprint:
        raise RowCountMismatchError(f"{target} does not hold the rows of {source}")
    log.info("compacted %d records into %s", target_fingerprint[0], target)
