import random
import statistics
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tarnflow.operators import comparisons, partitioning, site_series, trends
from tarnflow.operators.clipping import compute_clipped_baselines
from tarnflow.queries.shared_sql import MEASURE_VALUES_SQL
from tarnflow.queries.sites import clipped_site_baselines
from tests.building import NAN, at, records, collect_sorted_rows, sites
from tests.comparing import approx_rows, run_duckdb_sql


def day(offset: int) -> date:
    return at(0).date() + timedelta(days=offset)


def make_site_samples(spark, measure, *readings):
    rows = [
        {"site_id": "a", "date_smp": at(24 * days), measure: value}
        for days, value in readings
    ]
    return records(spark, *rows, {"site_id": "a", measure: -1.0}, {"date_smp": at(0)})


def test_coverage_counts_distinct_days_and_years(spark):
    samples_df = make_site_samples(
        spark, "ph_lab", (0, None), (0.9, None), (10, None), (1200, None)
    )
    coverage_df = site_series.sampling_coverage(samples_df)
    assert collect_sorted_rows(coverage_df) == [("a", day(0), day(1200), 3, 2, 2, 1190)]


def test_acidic_episode_ends_at_next_visit_with_positive_anc(spark):
    readings = [
        (0, 5.0),
        (0.5, 0.0),
        (2, NAN),
        (900, -7.0),
        (901, 0.1),
        (902, 3.0),
        (903, -1.0),
    ]
    assert collect_sorted_rows(
        site_series.find_acidic_episodes(
            make_site_samples(spark, "anc_ueq_l", *readings)
        )
    ) == [
        ("a", day(0), day(900), 2, -7.0, day(901)),
        ("a", day(903), day(903), 1, -1.0, None),
    ]


def test_stuck_run_skips_missing_values_and_ends_on_value_change(spark):
    readings = [
        (0, 6.0),
        (0.5, 6.0),
        (1, NAN),
        (2, 6.0),
        (3, 6.0),
        (4, 6.0),
        (4.5, 6.1),
    ]
    samples_df = make_site_samples(spark, "ph_lab", *readings, (5, 6.0), (6, 6.0))
    runs_df = site_series.find_stuck_runs(samples_df, least_visits=3)
    assert collect_sorted_rows(runs_df) == [("a", "ph_lab", day(0), day(3), 3, 6.0)]


def test_stuck_run_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 5)
    for site_count in (2 * spark.sparkContext.defaultParallelism * n for n in (1, 2)):
        site_ids = sorted(map(str, range(site_count)))
        rows = [
            {
                "site_id": site,
                "date_smp": at(24 * n),
                "ph_lab": 6.0,
                "ca_ueq_l": float(n),
            }
            for site in site_ids
            for n in range(5)
        ]
        runs_df = site_series.find_stuck_runs(records(spark, *rows))
        assert runs_df.rdd.getNumPartitions() == site_count
        assert collect_sorted_rows(runs_df) == [
            (site, "ph_lab", day(0), day(4), 5, 6.0) for site in site_ids
        ]


def test_stuck_runs_exclude_visits_with_conflicting_samples(spark):
    readings = [(days, ph) for ph in (6.0, 7.0) for days in range(3)]
    samples_df = make_site_samples(spark, "ph_lab", *readings, (3, 7.0), (4, 7.0))
    for num_partitions in (1, 3):
        runs_df = site_series.find_stuck_runs(
            samples_df.repartition(num_partitions), least_visits=1
        )
        assert collect_sorted_rows(runs_df) == [("a", "ph_lab", day(3), day(4), 2, 7.0)]


def test_acidity_class_lower_bounds_are_inclusive(spark):
    readings = [
        ("a", -0.1),
        ("b", -0.1),
        ("b", -0.2),
        ("b", 0.3),
        ("c", 49.0),
        ("d", 100.0),
    ]
    rows = [
        {"site_id": site, "date_smp": at(0), "anc_ueq_l": anc} for site, anc in readings
    ]
    samples_df = records(
        spark, *rows, {"site_id": "e", "date_smp": at(0), "anc_ueq_l": NAN}
    )
    assert collect_sorted_rows(
        comparisons.count_sites_by_acidity_class(samples_df)
    ) == [
        (2025, "acute", 1, 0.25),
        (2025, "elevated", 2, 0.5),
        (2025, "low", 1, 0.25),
    ]


def test_rolling_mean_weights_rows_equally_over_365_day_window(spark):
    samples_df = make_site_samples(
        spark, "ph_lab", (0, 1.0), (0.5, 1.0), (364, 4.0), (365, NAN)
    )
    actual = collect_sorted_rows(
        site_series.rolling_means(samples_df), "sample_day", "sample_count", "avg_ph"
    )
    assert actual == [(day(0), 2, 1.0), (day(364), 3, 2.0), (day(365), 2, 4.0)]


def test_trend_is_robust_to_outlier_year_and_rounding_error(spark):
    rows = [
        {
            "site_id": "a",
            "date_smp": datetime(2000 + year_offset, 1, 1),
            "so4_ueq_l": 900.0 if year_offset == 5 else 100.0 - 2 * year_offset,
            "ph_lab": 6.0 + year_offset * 1e-12,
            "ca_ueq_l": 1.0 if year_offset < 4 else NAN,
        }
        for year_offset in range(6)
    ]
    assert collect_sorted_rows(trends.site_trends(records(spark, *rows))) == [
        ("a", "ph_lab", 6, 2000, 2005, 0.0, 0),
        ("a", "so4_ueq_l", 6, 2000, 2005, -2.0, -5),
    ]


def test_regional_trends_deduplicate_sites_and_count_only_significant_trends(spark):
    ph_by_site = {
        "falls": (9, 7, 5, 3, 1),
        "rises": (1, 2, 3, 4, 5),
        "wavers": (1, 3, 2, 4, 5),
    }
    rows = [
        {"site_id": site, "date_smp": datetime(year, 1, 1), "ph_lab": float(ph)}
        for site, series in ph_by_site.items()
        for year, ph in enumerate(series, start=2000)
    ]
    sites_df = sites(
        spark, *({"site_id": s, "ecoregion_iii": "x"} for s in [*ph_by_site, "falls"])
    )
    trends_df = trends.regional_trends(records(spark, *rows), sites_df)
    assert collect_sorted_rows(trends_df) == [("x", "ph_lab", 3, 1.0, 1, 1)]


def reference_sigma_clip(values: list[float]) -> tuple:
    inliers, iterations = np.array(values), 0
    while iterations < 10 and len(inliers) > 1:
        inlier_mask = abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1) + 1e-9
        if inlier_mask.all():
            break
        inliers = inliers[inlier_mask]
        iterations = iterations + 1
    stddev = statistics.stdev(inliers.tolist()) if len(inliers) > 1 else None
    return len(values), len(inliers), iterations, inliers.mean(), stddev


@pytest.mark.parametrize(
    "crowded_rows",
    [0, 15, 45, 1000],
    ids=["distributed", "mixed", "reduced", "gathered"],
)
def test_clipping_matches_reference_regardless_of_skew_threshold(spark, crowded_rows):
    rng = random.Random(6)
    ph_by_site = {
        "constant": [6.1] * 70,
        "heavy_tails": [round(rng.gauss(0, 1) ** 3, 1) for _ in range(60)],
        "lone": [4.0],
        "never_settles": [1.0, 2.0] * 15 + [10.0**power for power in range(2, 14)],
    }
    rows = [
        {"site_id": site, "ph_lab": ph}
        for site, values in ph_by_site.items()
        for ph in values
    ]
    samples_df = records(
        spark, *rows, {"site_id": "lone", "ph_lab": NAN}, {"ph_lab": 1.0}
    )
    expected = [
        (site, "ph_lab", *reference_sigma_clip(values))
        for site, values in ph_by_site.items()
    ]
    assert expected[-1][4] == 10
    actual = collect_sorted_rows(
        compute_clipped_baselines(samples_df, crowded_rows=crowded_rows)
    )
    assert actual == approx_rows(expected)


def test_clipped_baselines_match_reference_on_sample_data(spark, small_data):
    values_pdf = run_duckdb_sql(small_data, MEASURE_VALUES_SQL).to_pandas()
    groups = values_pdf.groupby(["site_id", "measure_name"])["measure_value"]
    expected = [(*key, *reference_sigma_clip(list(group))) for key, group in groups]
    actual = collect_sorted_rows(clipped_site_baselines(spark, small_data))
    assert actual == approx_rows(expected)


def test_ecoregion_means_weight_each_site_once_per_region(spark):
    readings = [("busy", 4.0)] * 5 + [("quiet", 8.0), ("bare", None), ("unlisted", 1.0)]
    samples_df = records(
        spark, *({"site_id": s, "date_smp": at(0), "ph_lab": ph} for s, ph in readings)
    )
    site_regions = [
        ("busy", "x"),
        ("busy", "x"),
        ("busy", "y"),
        ("busy", None),
        ("quiet", "x"),
    ]
    sites_df = sites(
        spark, *({"site_id": s, "ecoregion_iii": region} for s, region in site_regions)
    )
    means_df = comparisons.ecoregion_annual_means(samples_df, sites_df)
    actual = collect_sorted_rows(means_df, "ecoregion_iii", "site_count", "avg_ph")
    assert actual == [(None, 2, 1.0), ("x", 2, 6.0), ("y", 1, 4.0)]


def test_zero_variance_waterbody_pair_has_mean_diff_but_no_test_statistic(spark):
    ph_by_type = {"Z": [0.1] * 7, "a": [0.3] * 3, "b": [1.0, 3.0], "lone": [9.0]}
    rows = [
        {"waterbody_type": kind, "ph_lab": ph}
        for kind, values in ph_by_type.items()
        for ph in values
    ]
    comparison_df = comparisons.compare_waterbody_types(records(spark, *rows))
    assert collect_sorted_rows(
        comparison_df, "type_a", "type_b", "mean_diff", "welch_t", "effect_size"
    ) == [
        pytest.approx(("Z", "a", -0.2, None, None)),
        pytest.approx(("Z", "b", -1.9, -1.9, -1.9)),
        pytest.approx(("a", "b", -1.7, -1.7, -1.7)),
    ]
