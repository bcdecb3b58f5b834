import random
import re
import statistics
from datetime import datetime

import pytest

from tarnflow.operators import enrichment, metrics, rollups
from tarnflow.queries.metrics import approx_unique_sites_rollup, hourly_metrics
from tests.building import (
    INF,
    NAN,
    at,
    methods,
    get_physical_plan,
    records,
    collect_sorted_rows,
    sites,
)
from tests.comparing import assert_same_table, run_duckdb_sql


def make_random_records(spark, count=300):
    rng = random.Random(3)
    rows = [
        {
            "site_id": rng.choice(["a", "a", "b", "c", None]),
            "program_id": rng.choice(["p", "q", "r", None]),
            "waterbody_type": rng.choice(["Lake", "lake", None]),
            "ph_lab": rng.choice([rng.uniform(4, 8)] * 4 + [None, NAN, INF]),
            "anc_ueq_l": rng.choice([rng.uniform(-50, 50), -INF]),
            "ingestion_timestamp": rng.choice([at(rng.uniform(-6, 6))] * 9 + [None]),
        }
        for _ in range(count)
    ]
    return records(spark, *rows)


def test_hourly_metrics_average_finite_values_and_count_all_timestamped_rows(spark):
    df = records(
        spark,
        {"ingestion_timestamp": at(0), "ph_lab": 6.0, "site_id": "a"},
        {"ingestion_timestamp": at(0.999), "ph_lab": NAN, "site_id": "a"},
        {"ingestion_timestamp": at(0.5), "ph_lab": INF},
        {"ingestion_timestamp": at(1)},
        {"ingestion_timestamp": datetime(1969, 12, 31, 23, 30)},
        {"ph_lab": 1.0},
    )
    columns = (
        "window_start",
        "window_end",
        "avg_ph",
        "std_ph",
        "sample_count",
        "unique_sites",
    )
    assert collect_sorted_rows(metrics.hourly_metrics(df), *columns) == [
        (datetime(1969, 12, 31, 23), datetime(1970, 1, 1), None, None, 1, 0),
        (at(0), at(1), 6.0, None, 3, 1),
        (at(1), at(2), None, None, 1, 0),
    ]


def test_weighted_metrics_match_fanout_join_metrics(spark, either_join):
    df = make_random_records(spark)
    site_ids = [*"aaab", None, None]
    sites_df = sites(
        spark, *({"site_id": site, "program_id": "r"} for site in site_ids)
    )
    methods_df = methods(
        spark, *({"program_id": program} for program in [*"pppppq", None, None])
    )
    joined_df = enrichment.with_methods(
        enrichment.with_sites(df, sites_df, ["program_id"]), methods_df
    )
    weighted_df = enrichment.with_weight(df, sites_df, methods_df)
    assert_same_table(
        metrics.hourly_metrics(weighted_df), metrics.hourly_metrics(joined_df)
    )


@pytest.mark.parametrize("low, high", [(6.1, 6.1), (1e6 + 0.01, 1e6 + 0.02)])
def test_weighted_stddev_is_numerically_stable_at_low_variance(spark, low, high):
    rows = [
        {"program_id": "p", "ph_lab": low},
        {"program_id": "q", "ph_lab": high},
    ] * 50
    weighted_df = enrichment.with_weight(
        records(spark, *rows).repartition(7),
        methods=methods(spark, *[{"program_id": "p"}] * 37),
    )
    expected = statistics.stdev([low] * 50 * 37 + [high] * 50)
    actual = metrics.waterbody_metrics(weighted_df).first()["std_ph"]
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-12)


def test_enrichment_preserves_program_id_and_supports_null_safe_join(
    spark, either_join
):
    df = records(
        spark, {"site_id": "a", "program_id": "own"}, {"program_id": "no site"}
    )
    sites_df = sites(
        spark, {"site_id": "a", "program_id": "listed"}, {"program_id": "no id"}
    )
    for match_nulls, null_key_match in ((False, None), (True, "no id")):
        enriched_df = enrichment.enrich(df, sites_df, "site_id", "site_", match_nulls)
        actual = collect_sorted_rows(enriched_df, "program_id", "site_program_id")
        assert actual == [("no site", null_key_match), ("own", "listed")]


def test_weekly_rollup_matches_direct_aggregation(spark):
    df = make_random_records(spark)
    weekly_df = rollups.roll_up_metrics(metrics.hourly_summaries(df), ["week"])
    assert {start for (start,) in collect_sorted_rows(weekly_df, "period_start")} == {
        at(-7 * 24),
        at(0),
    }
    columns = ("waterbody_type", *metrics.STATISTICS, "sample_count")
    expected_df = metrics.waterbody_metrics(df.filter(df.ingestion_timestamp >= at(0)))
    latest_week_df = weekly_df.filter(weekly_df.period_start == at(0))
    assert_same_table(latest_week_df.select(*columns), expected_df.select(*columns))


def test_site_sketches_are_exact_at_low_cardinality(spark, small_data):
    exact_sql = """
    SELECT grain, if(grain = 'all', NULL, if(grain = 'day', date_trunc('day', ingestion_timestamp),
            date_trunc('week', ingestion_timestamp)))::TIMESTAMP AS period_start,
        waterbody_type, count(*) AS sample_count, count(DISTINCT site_id) AS approx_unique_sites
    FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain FROM raw_samples)
    WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL
    """
    assert_same_table(
        approx_unique_sites_rollup(spark, small_data),
        run_duckdb_sql(small_data, exact_sql),
    )


def test_high_cardinality_site_estimates_ignore_duplicates_and_order(spark):
    rows = [
        {"site_id": f"s{n}", "waterbody_type": "Lake", "ingestion_timestamp": at(n % 3)}
        for n in range(30_000)
    ]
    df = records(spark, *rows, {"ingestion_timestamp": at(0)})

    def estimate_site_counts(source_df):
        overall_df = rollups.roll_up_sites(
            rollups.hourly_site_sketches(source_df), ["all"]
        )
        return collect_sorted_rows(overall_df, "waterbody_type", "approx_unique_sites")

    baseline = estimate_site_counts(df)
    assert baseline == [(None, 0), ("Lake", pytest.approx(30_000, rel=0.05))]
    assert estimate_site_counts(df.union(df).repartition(5)) == baseline


def test_site_count_scan_prunes_measure_columns(spark, small_data):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(hourly_metrics(spark, small_data)),
    )
    site_scans = [columns for columns in scans if "site_id" in columns]
    assert site_scans == [
        "site_id:string,waterbody_type:string,ingestion_timestamp:timestamp"
    ]
