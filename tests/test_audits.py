from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarnflow.operators import catalog_audits, delivery_audits, lab_methods
from tests.building import (
    NAN,
    at,
    messages,
    methods,
    records,
    collect_sorted_rows,
    sent,
    sites,
)


def test_finds_missing_batch_ranges_of_any_size(spark):
    batches = [
        (-1, 8),
        (0, 1),
        (0, 3),
        (2, 5),
        (2, 4),
        (3, None),
        (2**63 - 1, 9),
        (None, 2),
    ]
    df = records(
        spark,
        *({"batch_id": n, "ingestion_timestamp": h and at(h)} for n, h in batches),
    )
    assert collect_sorted_rows(delivery_audits.missing_batch_ranges(df)) == [
        (1, 1, 1, at(3), at(4)),
        (4, 2**63 - 2, 2**63 - 5, None, at(9)),
    ]


def test_only_identical_payloads_in_same_partition_count_as_resent(spark):
    partition_0 = messages(spark, "a", "a", "A", "", "", None).union(
        messages(spark, "a", first_offset=9)
    )
    partition_1 = messages(spark, "a").withColumn("partition_no", F.lit(1))
    audit_df = delivery_audits.partition_audit(partition_0.union(partition_1))
    columns = (
        "partition_no",
        "message_count",
        "missing_offsets",
        "byte_count",
        "resent_count",
    )
    assert collect_sorted_rows(audit_df, *columns) == [(0, 7, 3, 4, 2), (1, 1, 0, 1, 0)]


def test_lateness_is_measured_against_strictly_earlier_messages(spark):
    delivered_df = messages(
        spark, [sent(2), sent(0)], [sent(0.5), sent(1.5), {}], [sent(2)]
    )
    simultaneous_df = messages(spark, [sent(-9)]).withColumn("partition_no", F.lit(1))
    profile_df = delivery_audits.lateness_profile(
        delivered_df.union(simultaneous_df), [0, 60, 61]
    )
    assert collect_sorted_rows(profile_df) == [
        (0, 6, 2, 2 / 6),
        (60, 6, 1, 1 / 6),
        (61, 6, 0, 0.0),
    ]
    assert collect_sorted_rows(
        delivery_audits.lateness_profile(messages(spark), [0])
    ) == [(0, 0, 0, None)]


def test_catalog_diff_compares_distinct_values_per_site(spark):
    old_df = sites(
        spark,
        {"site_id": "gone"},
        {"site_id": "same", "program_id": "", "latdd": NAN, "londd": 1.0},
        {"site_id": "moved", "program_id": "p", "latdd": 1.0, "site_elev": 5.0},
        {"site_id": ""},
    )
    new_df = sites(
        spark,
        {"site_id": "fresh"},
        *[{"site_id": "same", "londd": 1.0}] * 2,
        {"site_id": "moved", "program_id": "p", "latdd": 1.0, "site_elev": 5.0},
        {"site_id": "moved", "program_id": "p", "latdd": 2.0},
        {},
    )
    assert collect_sorted_rows(catalog_audits.diff_catalogs(old_df, new_df)) == [
        ("fresh", "added", None, 0, 1),
        ("gone", "removed", None, 1, 0),
        ("moved", "changed", "latdd,site_elev", 1, 2),
    ]


def test_enrichment_audit_reports_first_finding_per_site(spark):
    def make_rows(*pairs):
        return [{"site_id": site, "program_id": program} for site, program in pairs]

    samples = make_rows(
        ("a", "p"), ("c", "q"), ("d", "q"), ("d", None), ("e", "p"), (None, "p")
    )
    catalog = make_rows(
        ("b", "p"), ("b", "p"), ("c", "p"), ("c", "q"), ("d", None), ("e", "p")
    )
    audit_df = catalog_audits.audit_site_enrichment(
        records(spark, *samples), sites(spark, *catalog)
    )
    assert collect_sorted_rows(audit_df) == [
        ("a", "not_in_catalog", 1, 0, 0),
        ("b", "never_sampled", 0, 2, 0),
        ("c", "listed_repeatedly", 1, 2, 0),
        ("d", "other_program", 2, 1, 1),
    ]


def test_measurement_counts_once_per_distinct_active_method(spark):
    readings = [("p", 1990, 4.0), ("p", 2000, 6.0), ("p", 2001, 8.0), (None, 2000, 7.0)]
    samples = records(
        spark,
        *(
            {"program_id": p, "date_smp": datetime(y, 1, 1), "ph_lab": ph}
            for p, y, ph in readings
        ),
    )
    base = {"program_id": "p", "parameter_name": "PH_LAB"}
    history = methods(
        spark,
        *[{**base, "end_year": 2000.0, "method_name": "old"}] * 2,
        {**base, "start_year": 2000, "end_year": NAN, "method_name": "new"},
        {**base, "start_year": 2002, "end_year": 1980.0, "method_name": "reversed"},
        {**base, "program_id": None, "method_name": "nobody's"},
        base,
    )
    issues = collect_sorted_rows(
        lab_methods.find_method_coverage_issues(samples, history)
    )
    assert issues == [(None, "ph_lab", 2000, 1, 0), ("p", "ph_lab", 2000, 1, 2)]
    assert collect_sorted_rows(lab_methods.statistics_by_method(samples, history)) == [
        (None, "ph_lab", None, 1, 7.0, None, 2000, 2000),
        ("p", "ph_lab", "new", 2, 7.0, pytest.approx(2**0.5), 2000, 2001),
        ("p", "ph_lab", "old", 2, 5.0, pytest.approx(2**0.5), 1990, 2000),
    ]


def test_fuzzy_matches_unknown_site_ids_to_catalog(spark):
    sampled_ids = ["AB-1", "ab-1", "ab-1", " AB-1", "77", "x", "AB-10", None]
    catalog_ids = ["AB-1", "AB-1", "0077", "077", None]
    matches_df = catalog_audits.fuzzy_match_sites(
        records(spark, *({"site_id": site} for site in sampled_ids)),
        sites(spark, *({"site_id": site} for site in catalog_ids)),
    )
    assert collect_sorted_rows(matches_df) == [
        (" AB-1", 1, "AB-1", 1),
        ("77", 1, "0077", 2),
        ("ab-1", 2, "AB-1", 1),
    ]


def test_method_change_shift_uses_only_sites_sampled_before_and_after(spark):
    readings = {
        "a": {1999: 1.0, 2000: 6.0, 2001: 7.0, 2002: 9.0},
        "b": {2000: 5.0, 2001: 8.0},
        "joined_later": {2001: 2.0},
        "paused": {1999: 3.0, 2001: 9.0},
    }
    rows = [
        {
            "site_id": site,
            "program_id": "p",
            "date_smp": datetime(year, 6, 1),
            "ph_lab": ph,
        }
        for site, by_year in readings.items()
        for year, ph in by_year.items()
    ]
    method = {"program_id": "p", "parameter_name": "PH_LAB"}
    history = methods(
        spark, *({**method, "start_year": y} for y in (2000, 2001, 2001, 2002, None))
    )
    assert collect_sorted_rows(
        lab_methods.method_change_shifts(records(spark, *rows), history)
    ) == [
        ("p", "ph_lab", 2001, 2, 2.0, pytest.approx(2.0)),
        ("p", "ph_lab", 2002, 1, 2.0, None),
    ]
