"""Test the shared utilities for tokenization, batching, Bloom filters, sampling and files."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow import session
from tarnflow.llm.support import lookups
from tarnflow.llm.support.blocks import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_batches,
    iter_text_blocks,
)
from tarnflow.llm.support.files import create_file
from tarnflow.llm.support.sampling import hash_sample
from tarnflow.llm.support.words import TokenizedTexts
from tarnflow.llm.support.workspace import workspace
from tarnflow.sources.storage import exists
from tests.llm.corpora import collect_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aaaaaaaaaaaabé\0 \n"), min_size=1))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(rb"\S+", (text or "").encode()) for text in texts]
    tokens = tokenized.spelled(np.arange(len(tokenized.starts))).to_pylist()
    assert (tokens, tokenized.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(zip(tokens, tokenized.hashes)))
        == len(set(tokens))
        == len(set(tokenized.hashes))
    )


def test_text_blocks_preserve_rows_and_split_after_oversized_row():
    batch = pa.record_batch({"text": ["ab", None, "x" * 50, "cd", "", "efghijkl", "m"]})
    assert [
        len(block) for block in iter_text_blocks([batch, batch[:0]], block_bytes=10)
    ] == [3, 3, 1]


def get_batch_lengths(spark, rows, row_bytes):
    texts = spark.range(rows, numPartitions=1).select(
        F.repeat(F.lit("x"), row_bytes).alias("text")
    )
    lengths = map_batches(
        texts, lambda batches: ({"n": [len(batch)]} for batch in batches), "n bigint"
    )
    return [row.n for row in lengths.collect()]


def test_map_batches_limits_batch_size_for_long_texts(spark):
    lengths = get_batch_lengths(spark, rows=20, row_bytes=BATCH_BYTES // 4)
    assert sum(lengths) == 20 and max(lengths) <= 4


def test_map_batches_respects_configured_batch_size(spark):
    with session.settings(spark, {BATCH_BYTES_CONFIG_KEY: str(8 * BATCH_BYTES)}):
        assert get_batch_lengths(spark, rows=20, row_bytes=BATCH_BYTES // 4) == [20]


@pytest.mark.parametrize("most_cells, most_passing", [(2**22, 2100), (4, 20_000)])
def test_bloom_filter_false_positives_do_not_change_join_results(
    spark, either_join, monkeypatch, most_cells, most_passing
):
    monkeypatch.setattr(lookups, "_MOST_FILTER_CELLS", most_cells)
    df = spark.range(20_000).toDF("key")
    lookup_df = df.filter("key % 10 = 0").withColumn("found", -F.col("key"))
    assert (
        2000
        <= df.filter(lookups.might_contain(lookup_df, "key")).count()
        <= most_passing
    )
    assert collect_sorted_tuples(
        lookups.left_join_results(df, lookup_df)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_sql_and_numpy_bloom_filters_match_same_keys(spark, count):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(count).selectExpr("nullif(id, 0) AS key")
    hashes = df.select(F.xxhash64("key")).toArrow()[0].to_numpy()
    expected = hashes[
        lookups.BloomFilter(keys_df.select(F.xxhash64("key"))).passes(hashes)
    ]
    filtered_df = df.filter(lookups.might_contain(keys_df, "key"))
    assert sorted(
        filtered_df.select(F.xxhash64("key")).toArrow()[0].to_numpy()
    ) == sorted(expected)
    assert keys_df.exceptAll(filtered_df).isEmpty()


def test_might_contain_does_not_use_python_workers(spark, capsys):
    spark.range(100).filter(lookups.might_contain(spark.range(10), "id")).explain()
    plan = capsys.readouterr().out
    assert "Filter" in plan and "Python" not in plan


@pytest.mark.parametrize("count", [0, 30, 50_000])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, count):
    df = spark.range(count)
    assert collect_sorted_tuples(hash_sample(df, 40)) == collect_sorted_tuples(
        df.orderBy(F.xxhash64("id")).limit(40)
    )


def test_failed_write_preserves_existing_file(tmp_path):
    with create_file(tmp_path.as_uri(), "part") as stream:
        stream.write(b"whole")
    with pytest.raises(OSError), create_file(tmp_path.as_uri(), "part") as stream:
        stream.write(b"ha")
        raise OSError("the executor is gone")
    assert (tmp_path / "part").read_bytes() == b"whole"


def test_workspace_deletes_intermediate_tables_on_exit(spark):
    with workspace(spark, "test") as save:
        files = save(spark.range(3)).inputFiles()
        assert all(exists(spark, file) for file in files)
    assert files and not any(exists(spark, file) for file in files)
