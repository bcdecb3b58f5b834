import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tarnflow.operators import boxplots, correlations, histograms, profile
from tarnflow.operators.sampling import sample_per_group
from tarnflow.queries import exploration
from tarnflow.queries.shared_sql import MEASURE_VALUES_SQL
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.tables import create_small_df
from tests.building import INF, NAN, get_physical_plan, records, collect_sorted_rows
from tests.comparing import run_duckdb_sql


def test_missing_percentages_round_half_to_even(spark):
    counts = [("a", 1), ("b", 3), ("c", 5), ("d", 203), ("e", 0)]
    df = create_small_df(
        spark,
        [(*count, 20_000) for count in counts],
        "column_name string, missing_count bigint, row_count bigint",
    )
    actual = collect_sorted_rows(profile.missing_shares(df))
    assert actual == [(1, "d", 203, 1.02), (2, "b", 3, 0.02), (3, "c", 5, 0.02)]


def test_only_null_and_nan_are_missing(spark):
    rows = [("", INF), ("NaN", NAN), (None, None)]
    counts_df = profile.missing_counts(
        create_small_df(spark, rows, "text string, number double")
    )
    assert collect_sorted_rows(counts_df) == [("number", 2, 3), ("text", 1, 3)]


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    rows = [
        {"ph_lab": step / 10, "so4_ueq_l": 7.0, "ca_ueq_l": NAN} for step in range(31)
    ]
    actual = collect_sorted_rows(
        histograms.measure_histograms(records(spark, *rows, {"ph_lab": INF}))
    )
    ph_bins, constant_bins = actual[:30], actual[30:]
    assert [row[-1] for row in ph_bins] == [1] * 29 + [2]
    assert [row[-1] for row in constant_bins] == [0] * 15 + [31] + [0] * 14
    assert (constant_bins[0][2], constant_bins[-1][3]) == pytest.approx((6.5, 7.5))


def test_box_statistics_and_outliers_match_numpy(spark, either_join):
    rng = random.Random(4)
    groups = {
        "distinct": [rng.gauss(0, 1) ** 3 for _ in range(700)],
        "tied": [float(rng.choice([1, 2, 2, 2, 3, 40])) for _ in range(102)],
        "lone": [5.0],
        "far_apart": [0.0, 100.0, 100.0, 100.0],
    }
    rows = [
        {"waterbody_type": group, "ph_lab": ph}
        for group, ph_values in groups.items()
        for ph in ph_values
    ]
    df = records(
        spark, *rows, {"waterbody_type": "tied", "ph_lab": NAN}, {"ph_lab": 1.0}
    )
    expected_stats, expected_outliers = [], []
    for group, values in sorted(groups.items()):
        q1, q2, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        lower_fence, upper_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inliers = [value for value in values if lower_fence <= value <= upper_fence]
        box_stats = [min(*inliers, q1), q1, q2, q3, max(*inliers, q3)]
        expected_stats.append(
            (group, "ph_lab", len(values), *box_stats, len(values) - len(inliers))
        )
        expected_outliers += [
            (group, v, "low" if v < lower_fence else "high")
            for v in values
            if v not in inliers
        ]
    assert collect_sorted_rows(boxplots.box_statistics(df)) == [
        pytest.approx(row) for row in expected_stats
    ]
    actual_outliers = collect_sorted_rows(
        boxplots.find_iqr_outliers(df), "waterbody_type", "measure_value", "side"
    )
    assert actual_outliers == sorted(expected_outliers)


def test_approximate_quartiles_are_observed_values_within_rank_tolerance(
    spark, medium_data
):
    values_pdf = run_duckdb_sql(medium_data, MEASURE_VALUES_SQL).to_pandas()
    groups = values_pdf.groupby(["waterbody_type", "measure_name"])["measure_value"]
    actual = exploration.approx_box_quartiles(spark, medium_data).collect()
    assert len(actual) == groups.ngroups
    for waterbody_type, measure, count, min_value, *quartiles, max_value in actual:
        group = groups.get_group((waterbody_type, measure))
        assert (count, min_value, max_value) == (len(group), group.min(), group.max())
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (group == estimate).any()
            assert (group < estimate).sum() <= (probability + 0.002) * count + 1
            assert (group <= estimate).sum() >= (probability - 0.002) * count - 1


def test_correlations_match_pandas(spark, either_join):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        signal = rng.gauss(0, 1)
        noisy_signal = round(signal + rng.random(), 1)
        values = (noisy_signal, 10**signal, 0.1, rng.choice([0.0, -0.0, 2.0]))
        values_with_missing = [
            rng.choice([value] * 5 + [None, NAN, INF]) for value in values
        ]
        rows.append(dict(zip(MEASURE_COLUMNS, values_with_missing)))
    pdf = pd.DataFrame(rows).replace(INF, NAN)
    df = records(spark, *rows)
    for method, actual, pair_count in (
        ("pearson", correlations.correlation_matrix(df).collect(), 16),
        ("spearman", correlations.rank_correlations(df).collect(), 6),
    ):
        assert len(actual) == pair_count
        for a, b, count, value in actual:
            assert count == (pdf[a].notna() & pdf[b].notna()).sum()
            has_constant_column = "ca_ueq_l" in (a, b)
            assert value == (
                None
                if has_constant_column
                else pytest.approx(pdf.corr(method).loc[a, b])
            )


def test_sampling_is_uniform_over_occurrences_without_replacement(spark):
    rows = [
        (group, item, n)
        for group in range(2000)
        for item, n in (("a", 1), ("b", 2), ("c", 7))
    ]
    items_df = create_small_df(spark, rows, "lot int, item string, copies bigint")
    sample_counts = Counter(
        collect_sorted_rows(
            sample_per_group(items_df, "lot", "copies", 4, seed=1), "lot", "item"
        )
    )
    assert max(n for (_, item), n in sample_counts.items() if item == "a") == 1
    assert max(n for (_, item), n in sample_counts.items() if item == "b") == 2
    fractions = [
        sum(n for key, n in sample_counts.items() if key[1] == item) / 8000
        for item in "abc"
    ]
    assert fractions == pytest.approx([0.1, 0.2, 0.7], abs=0.015)
    sampled_twice_rate = (
        sum(n == 2 for (_, item), n in sample_counts.items() if item == "b") / 2000
    )
    assert sampled_twice_rate == pytest.approx(4 / 10 * 3 / 9, abs=0.03)


@pytest.mark.parametrize("size", [50, 1500])
def test_sampling_is_deterministic_per_seed_and_handles_large_weights(spark, size):
    rows = [(None, item, 10**9) for item in range(2000)] + [
        (None, -1, 10**12),
        ("few", 1, 2),
    ]
    items_df = create_small_df(spark, rows, "lot string, item int, copies bigint")

    def collect_sample(df, seed):
        return collect_sorted_rows(sample_per_group(df, "lot", "copies", size, seed))

    sampled_rows = collect_sample(items_df, 1)
    assert [row[:3] for row in sampled_rows] == [
        *((None, draw_no, 3 * 10**12) for draw_no in range(1, size + 1)),
        ("few", 1, 2),
        ("few", 2, 2),
    ]
    assert (
        collect_sample(items_df.repartition(5), 1)
        == sampled_rows
        != collect_sample(items_df, 2)
    )


def test_scatter_sample_matches_population_distribution(spark, medium_data):
    population_sql = """
    SELECT coalesce(waterbody_type, '-') AS waterbody_type, site_id, site_elev, ph_lab
    FROM raw_samples JOIN site_info USING (site_id) WHERE isfinite(site_elev) AND isfinite(ph_lab)
    """
    sample_df = exploration.scatter_point_sample(spark, medium_data)
    assert "WindowGroupLimit" in get_physical_plan(sample_df)
    sample_groups = sample_df.fillna("-").toPandas().groupby("waterbody_type")
    for waterbody_type, population_pdf in (
        run_duckdb_sql(medium_data, population_sql)
        .to_pandas()
        .groupby("waterbody_type")
    ):
        sample_pdf = sample_groups.get_group(waterbody_type)
        assert sorted(sample_pdf["draw_no"]) == list(
            range(1, min(1000, len(population_pdf)) + 1)
        )
        assert (sample_pdf["group_size"] == len(population_pdf)).all()
        row_counts = [
            Counter(pdf[population_pdf.columns].itertuples(index=False))
            for pdf in (sample_pdf, population_pdf)
        ]
        assert row_counts[0] <= row_counts[1]
        for axis in ("site_elev", "ph_lab"):
            for threshold in population_pdf[axis].quantile(np.linspace(0, 1, 21)):
                cdf_values = [
                    (pdf[axis] <= threshold).mean()
                    for pdf in (sample_pdf, population_pdf)
                ]
                assert cdf_values[0] == pytest.approx(cdf_values[1], abs=0.07)
