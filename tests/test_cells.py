from datetime import datetime

import pytest

from tarnflow.functions.names import archive_name, rename_columns, tidy_name
from tarnflow.operators.cells import (
    find_parse_errors,
    infer_types,
    parse_samples,
    cast_numerics_to_double,
)
from tarnflow.sources.tables import create_small_df
from tests.building import INF, NAN, collect_sorted_rows, sheet

# Synthetic cell values, many deliberately malformed, mapped to their expected parsed values.
NUMBER_CASES = {
    "6.35": 6.35,
    " +6.35 ": 6.35,
    "-120": -120.0,
    "1.2000E+02": 120.0,
    ".5": 0.5,
    "5.": 5.0,
    **dict.fromkeys(
        ["NaN", "inf", "Infinity", "1e999", "12d", "7f", "6,35", "<2.0", "0x10"]
    ),
    **dict.fromkeys(["1 2", "6.3\n", "\t6.3", "e5", ".", "٣"]),
}
DATE_CASES = {
    "2004-05-17": datetime(2004, 5, 17),
    " 2004-05-17 09:30:00 ": datetime(2004, 5, 17, 9, 30),
    "5/7/2004": datetime(2004, 5, 7),
    "02/29/2004": datetime(2004, 2, 29),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "1904-01-01": datetime(1904, 1, 1),
    **dict.fromkeys(
        ["2011-02-30", "31/12/2004", "2/29/2005", "36526", "2004", "2004-5-17"]
    ),
    **dict.fromkeys(
        ["2004-05-17T09:30:00", "2004-05-17 24:00:00", "2004-05-17 09:30:60"]
    ),
    **dict.fromkeys(["2004-05-17 09:30", "5/7/04", "0000-01-01", "spring 2004"]),
}


@pytest.mark.parametrize(
    "column, cases", [("ph_lab", NUMBER_CASES), ("date_smp", DATE_CASES)]
)
def test_parses_cells_strictly_and_reports_errors(spark, column, cases):
    raw_df = sheet(spark, *({column: text} for text in [*cases, None, "", "  "]))
    parsed = [
        value
        for _, value in collect_sorted_rows(parse_samples(raw_df), "row_no", column)
    ]
    assert parsed == [*cases.values(), None, None, None]
    expected_errors = sorted(
        (column, text) for text, value in cases.items() if value is None
    )
    assert (
        collect_sorted_rows(find_parse_errors(raw_df), "column_name", "cell_text")
        == expected_errors
    )


def test_text_cells_stay_unchanged_unless_empty(spark):
    raw_df = sheet(
        spark, {"site_id": "007", "waterbody_type": " Lake ", "sample_type": ""}
    )
    parsed = collect_sorted_rows(
        parse_samples(raw_df), "site_id", "waterbody_type", "sample_type"
    )
    assert parsed == [("007", " Lake ", None)]


def test_infers_first_type_compatible_with_all_values(spark):
    columns = {
        "whole": (["1", "-9223372036854775808"], "bigint"),
        "too_large": (["1", "9223372036854775808"], "double"),
        "whole_with_gap": (["1", ""], "double"),
        "nothing": ([None, ""], "double"),
        "flags": (["TRUE", "FALSE"], "boolean"),
        "flags_with_gap": (["TRUE", None], "string"),
        "days": (["1994-08-23 10:00:00", ""], "timestamp"),
        "bad_day": (["1994-08-23", "1994-02-30"], "string"),
        "padded": ([" 1", "2"], "string"),
    }
    rows = zip(*(values for values, _ in columns.values()))
    typed_df = infer_types(
        create_small_df(spark, rows, ", ".join(f"{name} string" for name in columns))
    )
    assert typed_df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert collect_sorted_rows(typed_df, "flags", "whole_with_gap") == [
        (False, None),
        (True, 1.0),
    ]


def test_casts_numerics_to_double_and_non_finite_values_to_null(spark):
    df = create_small_df(
        spark, [(1, 2, NAN), (2, 3, -INF)], "id bigint, depth int, ph double"
    )
    cast_df = cast_numerics_to_double(df, "id")
    assert cast_df.dtypes == [("id", "bigint"), ("depth", "double"), ("ph", "double")]
    assert collect_sorted_rows(cast_df) == [(1, 2.0, None), (2, 3.0, None)]


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = create_small_df(spark, [(1, 2)], "a int, b int")
    assert rename_columns(df.toDF(" Site id ", "a.b"), tidy_name).columns == [
        "Site_id",
        "a_b",
    ]
    assert rename_columns(df.toDF("site id", "ph"), archive_name).columns == [
        "SITE_ID",
        "PH",
    ]
    with pytest.raises(ValueError, match="collide"):
        rename_columns(df.toDF("site id", "SITE.ID"), tidy_name)


def test_infers_first_candidate_type_for_empty_table(spark):
    assert infer_types(create_small_df(spark, [], "name string")).dtypes == [
        ("name", "bigint")
    ]
