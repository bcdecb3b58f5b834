"""Per-site time series analyses.

Samples are aggregated to one row per site and day (or year) before any window or array is built.
The date range therefore bounds the work per site, even when the data is heavily skewed to one site.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite, is_finite, build_measure_structs
from tarnflow.functions.times import utc_date, utc_year
from tarnflow.operators.metrics import TOTALS, mean_columns, total_aggregates
from tarnflow.operators.partitioning import task_count
from tarnflow.operators.samples import has_sample_key
from tarnflow.schemas import MEASURE_COLUMNS

# Salt buckets that spread a skewed visit (heavily replayed samples) across tasks.
_VISIT_SALT_BUCKETS = 16


def _group_by_visit(samples: DataFrame) -> GroupedData:
    sample_day = utc_date("date_smp").alias("sample_day")
    return samples.filter(has_sample_key()).groupBy("site_id", sample_day)


def _visit_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy("sample_day")


def annual_site_means(samples: DataFrame) -> DataFrame:
    """Return the mean of each measure per site and ``sample_year``, keeping the column names."""
    return (
        samples.filter(has_sample_key())
        .groupBy("site_id", utc_year("date_smp").alias("sample_year"))
        .agg(*(F.avg(finite(measure)).alias(measure) for measure in MEASURE_COLUMNS))
    )


def sampling_coverage(samples: DataFrame) -> DataFrame:
    """Summarize each site's sampling period, visits and gaps. A visit is a day with samples."""
    visits = _group_by_visit(samples).count()
    gap_days = F.datediff("sample_day", F.lag("sample_day").over(_visit_window()))
    first_day = F.min("sample_day")
    last_day = F.max("sample_day")
    years_sampled = F.count_distinct(F.year("sample_day"))
    return (
        visits.withColumn("gap", gap_days)
        .groupBy("site_id")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            F.count("*").alias("visit_count"),
            years_sampled.alias("years_sampled"),
            (F.year(last_day) - F.year(first_day) + 1 - years_sampled).alias(
                "years_missed"
            ),
            F.max("gap").cast("bigint").alias("longest_gap_days"),
        )
    )


def find_acidic_episodes(samples: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive visits with acid neutralizing capacity (ANC) <= 0."""
    visits = _group_by_visit(samples.filter(is_finite("anc_ueq_l"))).agg(
        F.min("anc_ueq_l").alias("anc")
    )
    # Gaps and islands: the running count of non-acidic visits is constant within an episode.
    visits_with_episode = visits.withColumns(
        {
            "episode": F.count_if(F.col("anc") > 0).over(_visit_window()),
            "next_day": F.lead("sample_day").over(_visit_window()),
        }
    )
    return (
        visits_with_episode.filter(F.col("anc") <= 0)
        .groupBy("site_id", "episode")
        .agg(
            F.min("sample_day").alias("first_day"),
            F.max("sample_day").alias("last_day"),
            F.count("*").alias("visit_count"),
            F.min("anc").alias("lowest_anc"),
            F.max_by("next_day", "sample_day").alias("recovered_on"),
        )
        .drop("episode")
    )


def rolling_means(samples: DataFrame, days: int = 365) -> DataFrame:
    """Return each site's sample means over a trailing window of ``days`` ending on each visit."""
    site_window = Window.partitionBy("site_id").orderBy(F.unix_date("sample_day"))
    rolling_window = site_window.rangeBetween(1 - days, Window.currentRow)
    return (
        _group_by_visit(samples)
        .agg(*total_aggregates())
        .withColumns({name: F.sum(name).over(rolling_window) for name in TOTALS})
        .select("site_id", "sample_day", "sample_count", *mean_columns())
    )


def _unique_value(measure: str) -> Column:
    """Aggregate to the single distinct value, NaN if there are several, or null if there are none."""
    min_value = F.min(measure)
    return (
        F.when(min_value != F.max(measure), math.nan)
        .otherwise(min_value)
        .alias(measure)
    )


def _visit_values(samples: DataFrame) -> DataFrame:
    """Return each visit's unique value per measure, partitioned by site and sized by row count."""
    num_partitions = task_count(samples.sparkSession, samples.count())
    salted = samples.filter(has_sample_key()).select(
        "site_id",
        utc_date("date_smp").alias("sample_day"),
        (F.spark_partition_id() % _VISIT_SALT_BUCKETS).alias("salt"),
        *(finite(measure).alias(measure) for measure in MEASURE_COLUMNS),
    )
    return (
        salted.repartition(num_partitions, "site_id", "sample_day", "salt")
        .groupBy("site_id", "sample_day", "salt")
        .agg(*map(_unique_value, MEASURE_COLUMNS))
        .repartition(num_partitions, "site_id")
        .groupBy("site_id", "sample_day")
        .agg(*map(_unique_value, MEASURE_COLUMNS))
    )


def find_stuck_runs(samples: DataFrame, least_visits: int = 5) -> DataFrame:
    """Find each site's runs of consecutive visits with an identical value for a measure.

    Real measurements vary, so a long run indicates a stuck sensor or a spreadsheet fill-down.
    Visits missing the measure neither extend nor end a run. Visits are sorted once for all
    measures, and only those that repeat a value are grouped into runs.
    """
    preceding_window = _visit_window().rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = _visit_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day = F.col("sample_day")

    def mark_run_start(measure: str) -> Column:
        value = F.col(measure)
        previous = F.last(measure, ignorenulls=True).over(preceding_window)
        return F.when(
            value.isNotNull() & (F.isnan(value) | ~value.eqNullSafe(previous)), day
        )

    start_columns = {measure: f"{measure}_since" for measure in MEASURE_COLUMNS}
    runs = build_measure_structs(
        first_day=lambda measure: F.col(start_columns[measure]), measure_value=F.col
    )
    return (
        _visit_values(samples)
        .withColumns(
            {name: mark_run_start(measure) for measure, name in start_columns.items()}
        )
        .withColumns(
            {
                name: F.max(name).over(cumulative_window)
                for name in start_columns.values()
            }
        )
        .select("site_id", day, F.inline(runs))
        .filter(F.col("measure_value").isNotNull() & (day > F.col("first_day")))
        .groupBy("site_id", "measure_name", "first_day")
        .agg(
            F.max(day).alias("last_day"),
            (F.count("*") + 1).alias("visit_count"),
            F.min("measure_value").alias("measure_value"),
        )
        .filter(F.col("visit_count") >= least_visits)
    )
