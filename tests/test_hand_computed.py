"""Test summary statistics on small DataFrames against hand-computed values."""

from datetime import date, datetime, timedelta

from tarnflow.operators.comparisons import seasonal_cycle
from tarnflow.operators.delivery_audits import daily_volume
from tarnflow.operators.elevation import elevation_histogram
from tarnflow.operators.enrichment import method_fanout
from tarnflow.operators.flow import (
    discharge_slopes,
    flow_weighted_means,
    with_discharge,
)
from tarnflow.operators.monthly_series import fill_monthly_gaps
from tarnflow.operators.profile import annual_summary, column_profile, distinct_summary
from tarnflow.operators.quality_control import distribution_drift, duplicate_precision
from tarnflow.schemas import DISCHARGE_SCHEMA
from tarnflow.sources.tables import create_small_df
from tests.building import NAN, at, methods, records, collect_sorted_rows, sites
from tests.comparing import approx_rows


def readings(spark, *flows):
    rows = [
        (reading_id, "a", at(hour), flow)
        for reading_id, (hour, flow) in enumerate(flows)
    ]
    return create_small_df(spark, rows, DISCHARGE_SCHEMA.toDDL())


def test_flow_weighted_means_use_nearest_valid_reading(spark):
    discharge_df = readings(
        spark, (0, 9.0), (0, 1.0), (0, -9999.0), (10, 3.0), (12, NAN), (100, 0.0)
    )
    calcium_by_hour = {5: 10.0, 12: 20.0, 34: 20.0, 34.001: 99.0, 100: 50.0}
    base_row = {"site_id": "a", "ph_lab": 6.0}
    rows = [
        {**base_row, "date_smp": at(hour), "ca_ueq_l": value}
        for hour, value in calcium_by_hour.items()
    ]
    samples_df = records(spark, *rows, {**rows[0], "site_id": "ungauged"})
    expected = [("a", 2025, "ca_ueq_l", 5, 4, 25.0, (10 + 3 * 20 + 3 * 20) / 7)]
    assert collect_sorted_rows(
        flow_weighted_means(samples_df, discharge_df)
    ) == approx_rows(expected)


def test_discharge_join_matches_across_time_bucket_boundaries(spark):
    discharge_df = readings(spark, *((hour, float(hour)) for hour in range(0, 100, 3)))
    samples_df = records(
        spark, *({"site_id": "a", "date_smp": at(hour)} for hour in range(100))
    )
    actual = collect_sorted_rows(
        with_discharge(samples_df, discharge_df, timedelta(hours=1)),
        "date_smp",
        "discharge_m3s",
    )
    assert actual == [(at(hour), 3 * round(hour / 3)) for hour in range(100)]


def test_pure_dilution_has_a_slope_of_minus_one(spark):
    flows = [(100 * i, float(i)) for i in range(4)]
    base_row = {"site_id": "a", "so4_ueq_l": 5.0, "anc_ueq_l": -1.0}
    rows = [
        {**base_row, "date_smp": at(hour), "ca_ueq_l": 60 / (flow or 1)}
        for hour, flow in flows
    ]
    slopes_df = discharge_slopes(
        records(spark, *rows, *rows), readings(spark, *flows), least_visits=3
    )
    assert collect_sorted_rows(slopes_df) == approx_rows(
        [("a", "ca_ueq_l", 3, -1.0, 1.0)]
    )


def test_short_gaps_are_interpolated_independently_per_measure(spark):
    visits = [
        (2023, 11, 4.0, None),
        (2023, 12, NAN, 1.0),
        (2024, 2, 7.0, 2.0),
        (2024, 6, 5.0, NAN),
    ]
    rows = [
        {
            "site_id": "a",
            "date_smp": datetime(year, month, 1),
            "ph_lab": ph,
            "anc_ueq_l": anc,
        }
        for year, month, ph, anc in visits
    ]
    monthly_df = fill_monthly_gaps(records(spark, *rows, rows[0]), max_gap_months=3)
    assert collect_sorted_rows(
        monthly_df, "month_start", "sample_count", "ph", "anc", "filled_columns"
    ) == [
        (date(2023, 11, 1), 2, 4.0, None, None),
        (date(2023, 12, 1), 1, 5.0, 1.0, "ph"),
        (date(2024, 1, 1), 0, 6.0, 1.5, "ph,anc"),
        (date(2024, 2, 1), 1, 7.0, 2.0, None),
        *((date(2024, month, 1), 0, None, None, None) for month in (3, 4, 5)),
        (date(2024, 6, 1), 1, 5.0, None, None),
    ]


def test_precision_uses_only_visits_with_routine_and_duplicate_samples(spark):
    visits = [([5.0, 5.0, 7.0], [9.0]), ([6.0], [5.0, NAN]), ([6.0], []), ([], [6.0])]
    rows = [
        {"site_id": "a", "date_smp": at(hour), "sample_type": sample_type, "ph_lab": ph}
        for hour, values_by_type in enumerate(visits)
        for sample_type, values in zip((None, "Field duplicate"), values_by_type)
        for ph in values
    ]
    expected = [(None, "ph_lab", 2, 1.0, 2.0, (10 / 4) ** 0.5)]
    assert collect_sorted_rows(
        duplicate_precision(records(spark, *rows))
    ) == approx_rows(expected)


def test_distribution_drift_handles_tied_values(spark, either_join):
    old_df = records(
        spark, *({"ph_lab": x, "ca_ueq_l": x, "anc_ueq_l": 1.0} for x in (1.0, 2.0) * 4)
    )
    new_df = records(
        spark, *({"ph_lab": ph, "ca_ueq_l": 40 * ph} for ph in (1.0, 2.0, 2.0, 2.0) * 2)
    )
    assert collect_sorted_rows(distribution_drift(old_df, new_df)) == [
        (None, "anc_ueq_l", 8, 0, None, None, None),
        (None, "ca_ueq_l", 8, 8, 1.0, 0.679, True),
        (None, "ph_lab", 8, 8, 0.25, 0.679, False),
    ]


def test_seasonal_cycle_computes_deviation_from_site_mean(spark):
    visits = [("a", 1, 4.0), ("a", 7, 6.0), ("b", 1, 8.0), ("b", 7, NAN)]
    rows = [
        {"site_id": s, "date_smp": datetime(2020, m, 1), "ph_lab": ph}
        for s, m, ph in visits
    ]
    columns = ("sample_month", "value_count", "mean_value", "mean_departure")
    actual = collect_sorted_rows(seasonal_cycle(records(spark, *rows)), *columns)
    assert actual == [(1, 2, 6, -0.5), (7, 1, 6, 1)]


def test_join_fanout_changes_program_proportions(spark):
    samples_df = records(spark, {"program_id": "p"}, *[{"program_id": "q"}] * 2, {})
    methods_df = methods(
        spark, *[{"program_id": "p"}] * 5, {"program_id": "unused"}, {}
    )
    assert collect_sorted_rows(method_fanout(samples_df, methods_df)) == [
        (None, 1, 0, 1, 0.25, 0.125),
        ("p", 1, 5, 5, 0.25, 0.625),
        ("q", 2, 0, 2, 0.5, 0.25),
    ]


def test_elevation_histogram_counts_sample_once_per_matching_site_row(spark):
    site_elevations = [
        ("a", 0.0),
        ("a", 0.0),
        ("b", 300.0),
        ("c", NAN),
        ("unsampled", 900.0),
    ]
    sites_df = sites(
        spark,
        *(
            {"site_id": site, "site_elev": elevation}
            for site, elevation in site_elevations
        )
    )
    samples_df = records(spark, *({"site_id": site} for site in "aabc"))
    bins = collect_sorted_rows(elevation_histogram(samples_df, sites_df, bins=3))
    assert [row[1:] for row in bins] == [(0, 100, 4), (100, 200, 0), (200, 300, 1)]


def test_annual_summary_sorts_by_year_and_counts_rows_with_missing_values(spark):
    rows = [
        {"date_smp": datetime(year, 1, 1), "ph_lab": 6.0}
        for year in range(2020, 2000, -1)
    ]
    actual = annual_summary(
        records(spark, *rows, {**rows[-1], "ph_lab": NAN}, {})
    ).collect()
    assert actual == [
        (year, 2 if year == 2001 else 1, 6.0) for year in range(2001, 2021)
    ]


def test_distinct_summary_excludes_null_ids_but_includes_null_waterbody_type(spark):
    rows = [{"site_id": "a", "waterbody_type": "Lake"}] * 2 + [{"site_id": "A"}, {}]
    assert collect_sorted_rows(distinct_summary(records(spark, *rows))) == [
        ("programs", None, 0),
        ("sites", None, 2),
        ("waterbody_type", None, 2),
        ("waterbody_type", "Lake", 2),
    ]
    assert collect_sorted_rows(distinct_summary(records(spark))) == [
        ("programs", None, 0),
        ("sites", None, 0),
    ]


def test_column_profile_counts_distinct_values_using_native_types(spark):
    df = create_small_df(
        spark, [(0.0, "a"), (-0.0, "A"), (None, "a")], "level double, name string"
    )
    assert collect_sorted_rows(column_profile(df)) == [
        (1, "level", "double", 3, 1, 1),
        (2, "name", "string", 3, 0, 2),
    ]


def test_daily_volume_groups_by_utc_date(spark):
    df = records(
        spark, *({"ingestion_timestamp": at(hour)} for hour in (0, 23.9, 24)), {}
    )
    daily_counts = [row[:2] for row in collect_sorted_rows(daily_volume(df))]
    assert daily_counts == [(None, 1), (date(2025, 3, 3), 2), (date(2025, 3, 4), 1)]
