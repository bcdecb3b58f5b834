"""A snapshot-based Parquet table that supports overwrites and upserts during concurrent reads."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.times import utc_now
from tarnflow.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    estimate_table_bytes,
)
from tarnflow.session import settings
from tarnflow.sources.scratch import materialize
from tarnflow.sources.storage import (
    list_subdirs,
    list_metadata_files,
    resolve_hadoop_path,
    read_metadata_file,
    write_note,
    write_parquet,
)

RETENTION = timedelta(hours=1)

_PARTITION_COLUMN = "table_part"

# With input range-partitioned by time, each task writes to few table partitions. One open writer
# per partition avoids sorting by partition. Past this limit, Spark sorts the remaining rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def _period_expr_prefix(time_col: str) -> str:
    return f"unix_seconds({time_col}) div"


def partition_by_period(time_col: str, days: int) -> str:
    """Return a SQL partition expression that buckets ``time_col`` into periods of ``days`` days."""
    return f"{_period_expr_prefix(time_col)} {days * 86_400:d}"


def partition_by_hash(key: str, count: int) -> str:
    """Return a SQL partition expression that hashes ``key`` into ``count`` buckets."""
    return f"pmod(xxhash64({key}), {count:d})"


def _build_key_struct(key: Sequence[str]) -> Column:
    return F.struct(*key).alias("table_key")


@dataclass(frozen=True)
class _Snapshot:
    """A snapshot manifest that maps each partition to its data directory.

    Partitions stored outside ``folder`` have the ``unmatched`` column values applied on read.
    """

    number: int
    part_by: str | None
    schema: str = ""
    folder: str = ""
    parts: dict[str, str] = field(default_factory=dict)
    unmatched: dict[str, object] = field(default_factory=dict)

    def part(self) -> Column:
        return F.coalesce(
            F.expr(self.part_by or "0").cast("string"), F.lit("none")
        ).alias(_PARTITION_COLUMN)

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {part for (part,) in rows.select(self.part()).distinct().collect()}

    def followed(
        self, number: int, touched: set[str], unmatched: Mapping[str, object] | None
    ) -> "_Snapshot":
        """Create a successor snapshot that inherits the partitions not in ``touched``."""
        inherited_parts = {
            part: folder for part, folder in self.parts.items() if part not in touched
        }
        return _Snapshot(
            number, self.part_by, parts=inherited_parts, unmatched=dict(unmatched or {})
        )

    def is_by_period_of(self, time_col: str | None) -> bool:
        return bool(
            time_col
            and self.part_by
            and self.part_by.startswith(_period_expr_prefix(time_col))
        )

    def grouped(self, rows: DataFrame, ranged_by: str | None = None) -> DataFrame:
        """Add the partition column and rebalance on it if needed.

        Rebalancing limits the file count for small partitions and splits large ones across tasks.
        """
        partitioned_df = rows.select("*", self.part())
        if not self.part_by or self.is_by_period_of(ranged_by):
            return partitioned_df
        return partitioned_df.hint("rebalance", _PARTITION_COLUMN)

    def marked(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.lit(value) for name, value in self.unmatched.items()}
        )


class SnapshotTable:
    """A single-writer table stored as numbered snapshots.

    Each snapshot is written to a new directory and becomes visible only once its manifest is
    committed. It can therefore be derived from the current snapshot, which stays intact if the
    write is interrupted.

    A writer deletes its own files once they have been unreferenced for ``retention``, so reads must
    finish within that period. Files from earlier runs are never deleted; use ``unused_folders`` to
    find them.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self.spark = spark
        self.path = path
        self.retention = retention
        self._unused_since: dict[str, datetime | None] = {}

    def _current(self) -> _Snapshot:
        if (number := self.number()) < 0:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return _Snapshot(
            **json.loads(
                read_metadata_file(self.spark, f"{self.path}/_snapshots/{number}")
            )
        )

    def number(self) -> int:
        """Return the current snapshot number, or -1 if there is none."""
        return max(
            map(int, list_metadata_files(self.spark, f"{self.path}/_snapshots")),
            default=-1,
        )

    def exists(self) -> bool:
        """Return whether a snapshot has been published."""
        return self.number() >= 0

    def _scan(self, snapshot: _Snapshot, parts: Iterable[str]) -> DataFrame:
        paths = (
            f"{self.path}/{snapshot.parts[part]}/{_PARTITION_COLUMN}={part}"
            for part in parts
        )
        return self.spark.read.schema(snapshot.schema).parquet(*paths)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions of rows in ``around``."""
        snapshot = self._current()
        parts = set(snapshot.parts)
        if around is not None:
            parts &= snapshot.parts_of(around)
        inherited_parts = {
            part for part in parts if snapshot.parts[part] != snapshot.folder
        }
        if not (inherited_parts and snapshot.unmatched):
            return self._scan(snapshot, parts)
        inherited_df = snapshot.marked(self._scan(snapshot, inherited_parts))
        return self._scan(snapshot, parts - inherited_parts).union(inherited_df)

    def _new_number(self, requested: int | None) -> int | None:
        current = self.number()
        if requested is not None and requested < current:
            raise ValueError(
                f"{self.path} is at snapshot {current}, beyond {requested}"
            )
        return (
            current + 1
            if requested is None
            else requested if requested > current else None
        )

    def publish(
        self,
        rows: DataFrame,
        number: int | None = None,
        part_by: str | None = None,
        ranged_by: str | None = None,
    ) -> None:
        """Publish ``rows`` as the current snapshot, using ``number`` or the next one in sequence.

        Republishing the current number is a no-op, so a stream can safely replay its last batch
        after a restart. ``part_by`` is an expression from ``partition_by_period`` or
        ``partition_by_hash`` that lets ``upsert`` rewrite individual partitions. ``ranged_by``
        names a time column that ``rows`` is already range-partitioned on; partitioning by periods
        of that column needs no shuffle.
        """
        if (number := self._new_number(number)) is not None:
            self._commit_grouped(_Snapshot(number, part_by), rows, ranged_by)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        unmatched: Mapping[str, object] | None = None,
        number: int | None = None,
    ) -> None:
        """Pass the rows matching ``changes`` on ``key`` to ``merge`` and replace them with its output.

        Only affected partitions are rewritten, and their unmatched rows are not shuffled as long as
        the keys can be broadcast. All unmatched rows in the table take the column values in
        ``unmatched``. Key comparison is null-safe.
        """
        if (number := self._new_number(number)) is None:
            return
        current_snapshot = self._current()
        key_struct = _build_key_struct(key)
        keys_df = materialize(
            changes.select(key_struct, current_snapshot.part()).distinct()
        )
        touched = {
            part for (part,) in keys_df.select(_PARTITION_COLUMN).distinct().collect()
        }
        existing_df = self._scan(
            current_snapshot, touched & current_snapshot.parts.keys()
        ).select(key_struct, "*")
        matched_df, unmatched_df = (
            join_lookup(
                existing_df, keys_df.drop(_PARTITION_COLUMN), "table_key", how
            ).drop("table_key")
            for how in ("left_semi", "left_anti")
        )
        next_snapshot = current_snapshot.followed(number, touched, unmatched)
        merged_df = merge(matched_df)
        unmatched_df = next_snapshot.marked(unmatched_df).select(
            *merged_df.columns, next_snapshot.part()
        )
        self._commit(
            next_snapshot, next_snapshot.grouped(merged_df).union(unmatched_df)
        )

    def merge_in(
        self,
        changes: DataFrame,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        unmatched: Mapping[str, object] | None = None,
        ranged_by: str | None = None,
    ) -> None:
        """Upsert using a ``merge`` function that also passes through unmatched rows.

        If the keys are too large to broadcast, selecting the matched rows would shuffle more data
        than the merge itself. In that case ``merge`` receives every row in the affected partitions
        and must apply the ``unmatched`` values to the unmatched rows. ``ranged_by`` describes the
        range partitioning of its output, as in ``publish``.
        """
        if estimate_table_bytes(
            changes.select(_build_key_struct(key))
        ) <= get_broadcast_threshold(self.spark):
            self.upsert(changes, key, merge, unmatched)
            return
        current_snapshot = self._current()
        touched = current_snapshot.parts_of(changes)
        merged_df = merge(
            self._scan(current_snapshot, touched & current_snapshot.parts.keys())
        )
        next_snapshot = current_snapshot.followed(
            current_snapshot.number + 1, touched, unmatched
        )
        self._commit_grouped(next_snapshot, merged_df, ranged_by)

    def _commit_grouped(
        self, snapshot: _Snapshot, rows: DataFrame, ranged_by: str | None
    ) -> None:
        with settings(
            self.spark,
            _UNSORTED_WRITE_CONF if snapshot.is_by_period_of(ranged_by) else {},
        ):
            self._commit(snapshot, snapshot.grouped(rows, ranged_by))

    def _commit(self, snapshot: _Snapshot, rows: DataFrame) -> None:
        folder = f"data/{uuid.uuid4().hex}"
        manifest_path = f"_snapshots/{snapshot.number}"
        write_parquet(rows, f"{self.path}/{folder}", [_PARTITION_COLUMN], mode="error")
        partition_dirs = list_subdirs(self.spark, f"{self.path}/{folder}")
        parts = snapshot.parts | {
            name.removeprefix(f"{_PARTITION_COLUMN}="): folder
            for name in partition_dirs
        }
        schema = rows.drop(_PARTITION_COLUMN).schema.toDDL()
        snapshot = replace(snapshot, schema=schema, folder=folder, parts=parts)
        write_note(
            self.spark, f"{self.path}/{manifest_path}", json.dumps(asdict(snapshot))
        )
        self._unused_since |= {folder: None, manifest_path: None}
        self._expire(in_use={manifest_path, *parts.values()})

    def _expire(self, in_use: set[str]) -> None:
        now = utc_now()
        for unused_path in self._unused_since.keys() - in_use:
            self._unused_since[unused_path] = self._unused_since[unused_path] or now
            if now - self._unused_since[unused_path] >= self.retention:
                fs, hadoop_path = resolve_hadoop_path(
                    self.spark, f"{self.path}/{unused_path}"
                )
                fs.delete(hadoop_path, True)
                del self._unused_since[unused_path]

    def unused_folders(self) -> list[str]:
        """Return the data directories that the current snapshot does not reference."""
        data_dirs = {
            f"data/{name}" for name in list_subdirs(self.spark, f"{self.path}/data")
        }
        unused_dirs = data_dirs.difference(self._current().parts.values())
        return [f"{self.path}/{name}" for name in sorted(unused_dirs)]
