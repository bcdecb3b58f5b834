"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Committing a batch processes only that batch's rows: they are aggregated per group, written as a
delta, and then committed with a marker file named after the batch id. Totals are the sum of the
committed deltas. Commits are idempotent: a replayed batch is skipped because its marker exists,
and a batch that fails before writing its marker does not affect the totals.

A null source or language forms its own group. Null and empty texts count as documents with zero
tokens, and long texts are not truncated. Rows are not deduplicated. Other columns are ignored.
Empty batches are committed normally, and groups whose totals are both zero are omitted.
"""

import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.support.blocks import Columns, map_batches
from tarnflow.llm.tokens.ranks import RankTokenizer
from tarnflow.sources.storage import (
    list_metadata_files,
    read_metadata_file,
    write_note,
    write_parquet,
)
from tarnflow.sources.tables import create_small_df

GROUP = ("source", "lang", "tokenizer_version")

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: RankTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer_version``."""
    passthrough_cols = ["doc_id", "source", "lang"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block, _, counts in tokenizer.encode_blocks(batches):
            yield {
                **{name: block[name] for name in passthrough_cols},
                "n_tokens": counts,
            }

    counts_df = map_batches(
        docs.select(*passthrough_cols, "text"),
        count,
        "n_tokens bigint",
        passthrough_cols,
    )
    return counts_df.withColumn("tokenizer_version", F.lit(tokenizer.version))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP),
        F.lit(sign).alias("n_documents"),
        (sign * F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"),
    )


def inserts(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Combine deltas of any kind with ``union``."""
    return _to_signed_deltas(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their originally inserted counts."""
    return _to_signed_deltas(counts, -1)


def compute_revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source, language or tokenizer has changed."""
    return deletes(before).union(inserts(after))


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return (
        deltas.groupBy(*GROUP)
        .agg(*sum_exprs)
        .filter("n_documents != 0 OR n_tokens != 0")
    )


class TokenLedger:
    """A directory of deltas, commit markers and snapshots. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def batches(self) -> list[str]:
        """Return the ids of the committed batches."""
        return list_metadata_files(self._spark, f"{self._folder}/commits")

    def _store(self, totals: DataFrame) -> str:
        table_name = uuid.uuid4().hex
        write_parquet(totals, f"{self._folder}/tables/{table_name}", mode="error")
        return table_name

    def commit(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Commit a batch of deltas and return True, or False if its id was already committed."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", str(batch_id), re.ASCII):
            raise ValueError(
                f"a batch id has letters, digits, - and _ only, not {batch_id!r}"
            )
        marker_path = f"{self._folder}/commits/{batch_id}"
        if read_metadata_file(self._spark, marker_path) is not None:
            return False
        write_note(self._spark, marker_path, self._store(_aggregate_deltas(deltas)))
        return True

    def _latest_snapshot(self) -> dict[str, list[str]]:
        names = list_metadata_files(self._spark, f"{self._folder}/snapshots")
        if not names:
            return {"batches": [], "tables": []}
        return json.loads(
            read_metadata_file(
                self._spark, f"{self._folder}/snapshots/{max(names, key=int)}"
            )
        )

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per group for the batches committed so far."""
        snapshot = self._latest_snapshot()
        new_batch_ids = sorted(set(self.batches()) - set(snapshot["batches"]))
        delta_names = [
            read_metadata_file(self._spark, f"{self._folder}/commits/{batch_id}")
            for batch_id in new_batch_ids
        ]
        paths = [
            f"{self._folder}/tables/{name}" for name in snapshot["tables"] + delta_names
        ]
        if not paths:
            return create_small_df(self._spark, [], _TOTALS_SCHEMA)
        return _aggregate_deltas(
            self._spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)
        )

    def compact(self) -> None:
        """Snapshot the current totals so that later reads can skip the earlier deltas."""
        batch_ids = self.batches()
        if batch_ids != self._latest_snapshot()["batches"]:
            snapshot = json.dumps(
                {"batches": batch_ids, "tables": [self._store(self.totals())]}
            )
            write_note(
                self._spark, f"{self._folder}/snapshots/{len(batch_ids)}", snapshot
            )
