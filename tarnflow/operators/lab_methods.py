"""Analyze measurements by the lab methods that were active when they were sampled.

The active method depends only on program, measure and year. Values are pre-aggregated to that
grain, so individual samples are never joined to the method periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.measures import (
    finite,
    build_measure_structs,
    nullify_non_finite_measures,
)
from tarnflow.functions.moments import (
    pooled_squared_deviations,
    sample_stddev,
    squared_deviations,
)
from tarnflow.functions.times import utc_year
from tarnflow.operators.samples import has_sample_key
from tarnflow.schemas import MEASURE_COLUMNS

_PROGRAM_YEAR_KEY = ("program_id", "measure_name", "sample_year")

# Shifts with a standard deviation below this differ only by floating-point error.
_MIN_STDDEV = 1e-9


def _measure_name() -> Column:
    """Map a method's ``parameter_name`` to its measure name, or null if it has none."""
    parameter = F.col("parameter_name")
    return F.coalesce(
        *(F.when(parameter == measure.upper(), measure) for measure in MEASURE_COLUMNS)
    )


def _summarize_program_years(samples: DataFrame) -> DataFrame:
    summaries = build_measure_structs(
        value_count=F.count, value_sum=F.sum, deviations=squared_deviations
    )
    return (
        nullify_non_finite_measures(samples.filter(F.col("date_smp").isNotNull()))
        .groupBy("program_id", utc_year("date_smp").alias("sample_year"))
        .agg(summaries.alias("measures"))
        .select("program_id", "sample_year", F.inline("measures"))
        .filter(F.col("value_count") > 0)
    )


def _is_unbounded(bound_col: str) -> Column:
    return F.col(bound_col).isNull() | F.isnan(bound_col)


def _with_active_methods(samples: DataFrame, methods: DataFrame) -> DataFrame:
    """Return one row per program, measure, year and active method; the name is null if none."""
    periods = methods.filter(F.col("method_name").isNotNull()).select(
        F.col("program_id").alias("method_program"),
        _measure_name().alias("method_measure"),
        "start_year",
        "end_year",
        "method_name",
    )
    join_condition = (
        (F.col("program_id") == F.col("method_program"))
        & (F.col("measure_name") == F.col("method_measure"))
        & (_is_unbounded("start_year") | (F.col("start_year") <= F.col("sample_year")))
        & (_is_unbounded("end_year") | (F.col("sample_year") <= F.col("end_year")))
    )
    return (
        _summarize_program_years(samples)
        .join(periods, join_condition, "left")
        .groupBy(*_PROGRAM_YEAR_KEY, "method_name")
        .agg(
            *(
                F.first(name).alias(name)
                for name in ("value_count", "value_sum", "deviations")
            )
        )
    )


def find_method_coverage_issues(samples: DataFrame, methods: DataFrame) -> DataFrame:
    """Find the years in which a program's values have no documented method, or more than one."""
    return (
        _with_active_methods(samples, methods)
        .groupBy(*_PROGRAM_YEAR_KEY, "value_count")
        .agg(F.count("method_name").alias("method_count"))
        .filter(F.col("method_count") != 1)
    )


def statistics_by_method(samples: DataFrame, methods: DataFrame) -> DataFrame:
    """Return summary statistics per program, measure and active method."""
    count = F.sum("value_count")
    deviations = pooled_squared_deviations("value_count", "value_sum", "deviations")
    return (
        _with_active_methods(samples, methods)
        .groupBy("program_id", "measure_name", "method_name")
        .agg(
            count.alias("value_count"),
            (F.sum("value_sum") / count).alias("mean_value"),
            sample_stddev(deviations, count).alias("std_value"),
            F.min("sample_year").alias("first_year"),
            F.max("sample_year").alias("last_year"),
        )
    )


def _year_over_year_shifts(samples: DataFrame) -> DataFrame:
    """Summarize the year-over-year change in annual site means, per program and measure."""
    site_window = Window.partitionBy("program_id", "site_id").orderBy("sample_year")
    deltas = {
        name: F.col(name) - F.lag(name).over(site_window) for name in MEASURE_COLUMNS
    }
    deltas["years_apart"] = F.col("sample_year") - F.lag("sample_year").over(
        site_window
    )
    return (
        samples.filter(has_sample_key())
        .groupBy("program_id", "site_id", utc_year("date_smp").alias("sample_year"))
        .agg(*(F.avg(finite(measure)).alias(measure) for measure in MEASURE_COLUMNS))
        .withColumns(deltas)
        .filter(F.col("years_apart") == 1)
        .groupBy("program_id", F.col("sample_year").alias("change_year"))
        .agg(
            build_measure_structs(
                site_count=F.count, mean_shift=F.avg, spread=F.stddev
            ).alias("measures")
        )
        .select("program_id", "change_year", F.inline("measures"))
        .filter(F.col("site_count") > 0)
    )


def method_change_shifts(samples: DataFrame, methods: DataFrame) -> DataFrame:
    """Measure the shift in a program's values for each year in which it adopted a new method.

    Each site is paired with its own previous year, so a changing mix of sites cannot appear as a
    shift. A real change in water chemistry can, so a large ``paired_t`` is only a flag for review.
    """
    keys = ["program_id", "measure_name", "change_year"]
    first_year = F.min("change_year").over(
        Window.partitionBy("program_id", "measure_name")
    )
    method_changes = (
        methods.select("program_id", _measure_name(), "start_year")
        .toDF(*keys)
        .distinct()
        .withColumn("first_year", first_year)
        .filter(F.col("change_year") > F.col("first_year"))
    )
    std_error = F.when(
        F.col("spread") > _MIN_STDDEV, F.col("spread") / F.sqrt("site_count")
    )
    return (
        _year_over_year_shifts(samples)
        .join(method_changes, keys, "left_semi")
        .select(
            *keys,
            "site_count",
            "mean_shift",
            (F.col("mean_shift") / std_error).alias("paired_t")
        )
    )
