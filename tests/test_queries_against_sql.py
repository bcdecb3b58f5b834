"""Check each query that has a SQL equivalent against DuckDB's result on the sample tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest

from tarnflow.queries import (
    audits,
    curation,
    exploration,
    maps,
    messages,
    metrics,
    sites,
    streams,
    versions,
)
from tests.comparing import assert_same_table, in_order, run_duckdb_sql

EXACT_MATCH_CASES = [
    (metrics.hourly_metrics, metrics.HOURLY_METRICS_SQL),
    (metrics.waterbody_metrics, metrics.WATERBODY_METRICS_SQL),
    (metrics.rollup_hourly_metrics, metrics.ROLLUP_HOURLY_METRICS_SQL),
    (metrics.refresh_touched_hours, metrics.REFRESH_TOUCHED_HOURS_SQL),
    (metrics.withdraw_faulty_batches, metrics.WITHDRAW_FAULTY_BATCHES_SQL),
    (metrics.enrich_with_sites, metrics.ENRICH_WITH_SITES_SQL),
    (metrics.method_fanout_by_program, metrics.METHOD_FANOUT_BY_PROGRAM_SQL),
    (versions.reprocess_time_range, versions.REPROCESS_TIME_RANGE_SQL),
    (versions.reprocess_stage_counts, versions.REPROCESS_STAGE_COUNTS_SQL),
    (versions.reprocess_daily_version, versions.REPROCESS_DAILY_VERSION_SQL),
    (versions.sheet_to_versioned_metrics, versions.SHEET_TO_VERSIONED_METRICS_SQL),
    (versions.compare_metric_versions, versions.COMPARE_METRIC_VERSIONS_SQL),
    (versions.serve_merged_metrics, versions.SERVE_MERGED_METRICS_SQL),
    (messages.decode_messages, messages.DECODE_MESSAGES_SQL),
    (messages.topic_partition_audit, messages.TOPIC_PARTITION_AUDIT_SQL),
    (messages.message_lateness_profile, messages.MESSAGE_LATENESS_PROFILE_SQL),
    (messages.missing_batch_ranges, messages.MISSING_BATCH_RANGES_SQL),
    (streams.subscribe_from_newest, streams.SUBSCRIBE_FROM_NEWEST_SQL),
    (streams.stream_raw_archive, streams.STREAM_RAW_ARCHIVE_SQL),
    (streams.hold_back_wrong_clocks, streams.HOLD_BACK_WRONG_CLOCKS_SQL),
    (streams.find_inconsistent_hours, streams.FIND_INCONSISTENT_HOURS_SQL),
    (streams.repair_inconsistent_hours, streams.REPAIR_INCONSISTENT_HOURS_SQL),
    (streams.quarantine_bad_messages, streams.QUARANTINE_BAD_MESSAGES_SQL),
    (streams.stream_site_enrichment, streams.STREAM_SITE_ENRICHMENT_SQL),
    (streams.stream_baseline_alerts, streams.STREAM_BASELINE_ALERTS_SQL),
    (streams.stream_drop_resent_rows, streams.STREAM_DROP_RESENT_ROWS_SQL),
    (streams.stream_latest_by_site, streams.STREAM_LATEST_BY_SITE_SQL),
    (streams.stream_sliding_metrics, streams.STREAM_SLIDING_METRICS_SQL),
    (streams.stream_feed_sessions, streams.STREAM_FEED_SESSIONS_SQL),
    (curation.validate_samples, curation.VALIDATE_SAMPLES_SQL),
    (curation.deduplicate_replayed_samples, curation.DEDUPLICATE_REPLAYED_SAMPLES_SQL),
    (curation.sample_revision_history, curation.SAMPLE_REVISION_HISTORY_SQL),
    (curation.release_clean_dataset, curation.RELEASE_CLEAN_DATASET_SQL),
    (curation.merge_sheet_edition, curation.MERGE_SHEET_EDITION_SQL),
    (curation.load_measurement_table, curation.LOAD_MEASUREMENT_TABLE_SQL),
    (audits.sheet_cell_errors, audits.SHEET_CELL_ERRORS_SQL),
    (audits.conflicting_samples, audits.CONFLICTING_SAMPLES_SQL),
    (audits.site_catalog_changes, audits.SITE_CATALOG_CHANGES_SQL),
    (audits.site_reference_audit, audits.SITE_REFERENCE_AUDIT_SQL),
    (audits.misspelled_site_ids, audits.MISSPELLED_SITE_IDS_SQL),
    (audits.method_coverage_by_year, audits.METHOD_COVERAGE_BY_YEAR_SQL),
    (audits.measure_stats_by_method, audits.MEASURE_STATS_BY_METHOD_SQL),
    (audits.field_duplicate_precision, audits.FIELD_DUPLICATE_PRECISION_SQL),
    (audits.incoming_distribution_drift, audits.INCOMING_DISTRIBUTION_DRIFT_SQL),
    (audits.method_change_shifts, audits.METHOD_CHANGE_SHIFTS_SQL),
    (exploration.table_shapes, exploration.TABLE_SHAPES_SQL),
    (exploration.missing_value_shares, exploration.MISSING_VALUE_SHARES_SQL),
    (exploration.distinct_value_summary, exploration.DISTINCT_VALUE_SUMMARY_SQL),
    (exploration.annual_samples_and_ph, exploration.ANNUAL_SAMPLES_AND_PH_SQL),
    (exploration.measure_histograms, exploration.MEASURE_HISTOGRAMS_SQL),
    (exploration.elevation_histogram, exploration.ELEVATION_HISTOGRAM_SQL),
    (exploration.elevation_ph_points, exploration.ELEVATION_PH_POINTS_SQL),
    (exploration.chemistry_correlations, exploration.CHEMISTRY_CORRELATIONS_SQL),
    (exploration.rank_correlations, exploration.RANK_CORRELATIONS_SQL),
    (exploration.waterbody_box_stats, exploration.WATERBODY_BOX_STATS_SQL),
    (exploration.waterbody_outliers, exploration.WATERBODY_OUTLIERS_SQL),
    (sites.site_sampling_coverage, sites.SITE_SAMPLING_COVERAGE_SQL),
    (sites.acidic_episodes, sites.ACIDIC_EPISODES_SQL),
    (sites.stuck_value_runs, sites.STUCK_VALUE_RUNS_SQL),
    (sites.rolling_site_means, sites.ROLLING_SITE_MEANS_SQL),
    (sites.site_trends, sites.SITE_TRENDS_SQL),
    (sites.ecoregion_trends, sites.ECOREGION_TRENDS_SQL),
    (sites.ecoregion_annual_means, sites.ECOREGION_ANNUAL_MEANS_SQL),
    (sites.annual_acidity_classes, sites.ANNUAL_ACIDITY_CLASSES_SQL),
    (sites.flow_weighted_means, sites.FLOW_WEIGHTED_MEANS_SQL),
    (sites.concentration_discharge_slopes, sites.CONCENTRATION_DISCHARGE_SLOPES_SQL),
    (sites.gap_filled_monthly_series, sites.GAP_FILLED_MONTHLY_SERIES_SQL),
    (sites.seasonal_cycle, sites.SEASONAL_CYCLE_SQL),
    (sites.compare_waterbody_types, sites.COMPARE_WATERBODY_TYPES_SQL),
    (maps.site_grid_map, maps.SITE_GRID_MAP_SQL),
    (maps.nearest_site_contrast, maps.NEAREST_SITE_CONTRAST_SQL),
    (maps.site_neighborhoods, maps.SITE_NEIGHBORHOODS_SQL),
]

APPROX_SITE_COUNT_CASES = [
    (streams.consume_sample_stream, streams.CLOSED_HOURS_SQL),
    (streams.stream_metrics_restart, streams.CLOSED_HOURS_OF_DAILY_RUNS_SQL),
    (streams.stream_live_metrics, streams.LIVE_VIEW_SQL),
    (streams.consume_live_topic, streams.LIVE_VIEW_AFTER_BACKLOG_SQL),
]


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        "query, sql", cases, ids=[query.__name__ for query, _ in cases]
    )


@pytest.fixture(scope="module")
def runs(request, spark, data_root) -> dict[tuple[Callable, str], Future]:
    """Run the selected queries concurrently, each in its own Spark session."""

    def run_query(query, dataset):
        return query(spark.newSession(), f"{data_root}/{dataset}").toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_query, *case) for case in selected_cases}


@parametrize_queries(EXACT_MATCH_CASES)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_query_matches_reference_sql(runs, data_root, query, sql, tables):
    if tables == "odd" and not Path(data_root, tables).is_dir():
        pytest.skip("the optional tables with nulls and repeated rows are not there")
    expected = run_duckdb_sql(f"{data_root}/{tables}", sql)
    assert expected.num_rows > 0
    assert_same_table(runs[query, tables].result(), expected)


@parametrize_queries(APPROX_SITE_COUNT_CASES)
@pytest.mark.parametrize("tables", ["sf0.01"])
def test_stream_metrics_match_reference_sql(runs, data_root, query, sql, tables):
    actual = in_order(runs[query, tables].result())
    expected = in_order(run_duckdb_sql(f"{data_root}/{tables}", sql))
    approx_col = "approx_unique_sites"
    assert_same_table(
        actual.drop_columns(approx_col), expected.drop_columns(approx_col)
    )
    approx_counts = actual[approx_col].to_numpy()
    exact_counts = expected[approx_col].to_numpy()
    assert (
        abs(approx_counts - exact_counts) <= np.maximum(0.2 * exact_counts, 3)
    ).all()
