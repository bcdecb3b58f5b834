"""Exploratory data analysis of the three workbooks: builds the source tables for each chart."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.names import rename_columns, working_name
from tarnflow.operators import boxplots, correlations, elevation, histograms, profile
from tarnflow.operators.cells import infer_types, parse_samples, parse_site_positions
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.sheets import read_sample_sheet, read_sheet
from tarnflow.sources.storage import store, write_concurrently

Tables = Mapping[str, DataFrame]


def _materialize_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, then return them read back from storage."""

    def build_and_store(name: str) -> DataFrame:
        return store(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            write_concurrently(
                spark, (partial(build_and_store, name) for name in builders)
            ),
        )
    )


def _analysis_builders(
    typed_tables: Tables, sites: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    samples = typed_tables["sample_sheet"]
    return {
        "shapes": lambda: profile.table_shapes(typed_tables),
        "missing_counts": lambda: profile.missing_counts(samples),
        "distinct_values": lambda: profile.distinct_summary(samples),
        "years": lambda: profile.annual_summary(samples),
        "elevation_histogram": lambda: elevation.elevation_histogram(samples, sites),
        "elevation_ph_points": lambda: elevation.elevation_ph_points(samples, sites),
        "correlations": lambda: correlations.correlation_matrix(samples),
        "measure_histograms": lambda: histograms.measure_histograms(samples),
        "box_statistics": lambda: boxplots.box_statistics(samples),
    }


def _build_section(
    name: str, df: DataFrame, item_col: Column | str, value_col: Column | str
) -> DataFrame:
    entries = df.select(F.lit(name), item_col, value_col).toDF(
        "section", "item", "figure"
    )
    return entries.withColumns(
        {"item": F.col("item").cast("string"), "figure": F.col("figure").cast("double")}
    )


def summarize_report(report: Tables) -> DataFrame:
    """Return the report's key statistics as ``(section, item, figure)`` rows."""
    missing_counts = report["missing_counts"].filter(F.col("missing_count") > 0)
    missing_pct = 100 * F.col("missing_count") / F.col("row_count")

    distinct_values = report["distinct_values"]
    distinct_counts = distinct_values.agg(
        F.max(F.when(F.col("kind") == "sites", F.col("total"))).alias("site_id"),
        F.max(F.when(F.col("kind") == "programs", F.col("total"))).alias("program_id"),
        F.count("label").alias("waterbody_type"),
    ).unpivot([], None, "column_name", "total")

    position_a, position_b = (
        F.array_position(F.lit(list(MEASURE_COLUMNS)), F.col(f"measure_{suffix}"))
        for suffix in "ab"
    )
    pairs = report["correlations"].filter(position_a < position_b)

    waterbody_types = distinct_values.select(
        F.col("label").alias("waterbody_type")
    ).dropna()
    ph_box_stats = report["box_statistics"].filter(F.col("measure_name") == "ph_lab")
    medians = waterbody_types.join(ph_box_stats, "waterbody_type", "left")

    sections = [
        _build_section("rows", report["shapes"], "table_name", "row_count"),
        _build_section("columns", report["shapes"], "table_name", "column_count"),
        _build_section("missing", missing_counts, "column_name", missing_pct),
        _build_section("distinct", distinct_counts, "column_name", "total"),
        _build_section("year_rows", report["years"], "sample_year", "sample_count"),
        _build_section("year_ph", report["years"], "sample_year", "avg_ph"),
        _build_section(
            "correlation",
            pairs,
            F.concat_ws(",", "measure_a", "measure_b"),
            "correlation",
        ),
        _build_section("median_ph", medians, "waterbody_type", "q2"),
    ]
    return reduce(DataFrame.unionByName, sections)


def explore(
    spark: SparkSession,
    sample_source: str,
    site_source: str,
    method_source: str,
    target: str,
    file_format: str = "csv",
) -> DataFrame:
    """Write typed copies of the sheets to ``typed/`` and the analyses to ``report/``.

    Returns the output of ``summarize_report``. The analyses read the typed copy, so the sample
    sheet is parsed only once.
    """
    raw_samples = read_sample_sheet(spark, sample_source, file_format)
    raw_sites, raw_methods = (
        rename_columns(read_sheet(spark, source, file_format), working_name).drop(
            "row_no"
        )
        for source in (site_source, method_source)
    )
    typed_builders = {
        "sample_sheet": lambda: parse_samples(raw_samples).drop("row_no"),
        "site_sheet": lambda: infer_types(raw_sites),
        "method_sheet": lambda: infer_types(raw_methods),
    }
    typed_tables = _materialize_tables(spark, typed_builders, f"{target}/typed")
    # Parse the raw cells so IDs keep leading zeros and a malformed elevation affects only its row.
    sites = parse_site_positions(raw_sites)
    report = _materialize_tables(
        spark, _analysis_builders(typed_tables, sites), f"{target}/report"
    )
    store(
        profile.missing_shares(report["missing_counts"]),
        f"{target}/report/missing_shares",
    )
    return summarize_report(report)
