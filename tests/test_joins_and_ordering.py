import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnflow.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    estimate_table_bytes,
)
from tarnflow.operators.ordering import (
    exact_quantiles,
    with_preceding_max,
    with_preceding_sums,
    with_row_index,
)
from tarnflow.session import settings
from tarnflow.sources.tables import create_small_df
from tests.building import get_physical_plan, collect_sorted_rows
from tests.comparing import approx_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_skewed_rows(spark, row_count):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 1, F.col("id") % 997)
    return spark.range(0, row_count, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_builtin_join(spark, either_join, how):
    skewed_df = make_skewed_rows(spark, 3000)
    lookup_df = create_small_df(
        spark, [(0, "a"), (0, "a"), (5, "b"), (None, "c")], "key int, text string"
    )
    assert collect_sorted_rows(
        join_lookup(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


def test_large_lookup_is_not_broadcast_and_hot_key_is_split_across_partitions(spark):
    skewed_df = make_skewed_rows(spark, 60_000)
    lookup_df = spark.range(997).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 100)
    )
    assert estimate_table_bytes(lookup_df) > 100_000
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(skewed_df, lookup_df, "key")
    )
    with settings(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_df = join_lookup(skewed_df, lookup_df, "key")
        assert "Broadcast" not in get_physical_plan(joined_df)
        partition_counts_df = (
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < 60_000 / 4


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("10485760b", 10 << 20), ("2GB", 2 << 30)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, text, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: text}):
        assert get_broadcast_threshold(spark) == size


def test_running_aggregates_carry_across_range_buckets(spark):
    rng = random.Random(2)
    sort_keys = rng.sample(range(-(10**15), 10**15), 600)
    rows = sorted(
        (rng.choice("aab"), sort_key, rng.randrange(100)) for sort_key in sort_keys
    )
    df = create_small_df(
        spark, rng.sample(rows, 600), "kind string, place bigint, amount bigint"
    )
    expected_sums, expected_maxima = [], []
    for group in "ab":
        amounts = [amount for row_group, _, amount in rows if row_group == group]
        expected_sums += [0, *accumulate(amounts[:-1])]
        expected_maxima += [None, *accumulate(amounts[:-1], max)]
    args = (df, {"before": F.col("amount")}, ["place"], ["kind"])
    assert [
        row[-1] for row in collect_sorted_rows(with_preceding_sums(*args))
    ] == expected_sums
    assert [
        row[-1] for row in collect_sorted_rows(with_preceding_max(*args))
    ] == expected_maxima


@pytest.mark.parametrize("names", ["", "a", "abc"])
def test_row_index_breaks_ties_with_secondary_sort_keys(spark, names):
    df = create_small_df(
        spark, [(1.0, name) for name in names[::-1]], "level double, name string"
    )
    indexed_df = with_row_index(df, "index", ["level", "name"])
    assert collect_sorted_rows(indexed_df, "index", "name") == list(enumerate(names))


def test_row_index_uses_multiple_partitions_when_first_sort_key_is_constant(spark):
    df = spark.range(4000).select(
        F.lit(1.0).alias("level"), F.format_string("%04d", "id")
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            BROADCAST_THRESHOLD_KEY: "-1",
        },
    ):
        indexed_df = with_row_index(
            df.toDF("level", "name"), "index", ["level", "name"]
        )
        rows = indexed_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row["index"] == int(row.name) for row in rows)
    assert np.bincount([row.task for row in rows]).max() < 4000 / 3


def test_weighted_quantiles_interpolate_across_range_buckets(spark):
    rng = random.Random(9)
    groups = {
        "heavy": {-1.0: 1, 2.5: 500, 7.0: 2},
        "lone": {4.0: 1},
        "many": {rng.gauss(0, 9): rng.randint(1, 3) for _ in range(400)},
        "wide": {-90.0: 1, 90.0: 1},
    }
    probabilities = {"least": 0.0, "low": 0.1, "middle": 0.5, "greatest": 1.0}
    rows = [
        (name, *entry) for name, counts in groups.items() for entry in counts.items()
    ]
    df = create_small_df(spark, rows, "name string, value double, copies bigint")
    expected = []
    for name, counts in groups.items():
        values = np.repeat(list(counts), list(counts.values()))
        expected.append(
            (name, len(values), *np.quantile(values, list(probabilities.values())))
        )
    quantiles_df = exact_quantiles(df, ["name"], "value", "copies", probabilities)
    assert collect_sorted_rows(quantiles_df) == approx_rows(expected)
