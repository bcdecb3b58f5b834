"""Relate concentrations to stream discharge at the time of sampling."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.measures import (
    finite,
    is_finite,
    unpivot_measures,
    build_measure_structs,
)
from tarnflow.functions.moments import varies
from tarnflow.functions.times import to_micros, utc_year
from tarnflow.operators.metrics import total_aggregates
from tarnflow.operators.samples import has_sample_key
from tarnflow.schemas import MEASURE_COLUMNS

# Time bucket width as a multiple of the tolerance. Readings near a boundary go into both buckets.
_TOLERANCES_PER_BUCKET = 16


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    is_valid = is_finite("discharge_m3s") & (F.col("discharge_m3s") >= 0)
    return readings.filter(is_valid).dropna(subset=["site_id", "measured_at"])


def with_discharge(
    samples: DataFrame, readings: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``discharge_m3s`` by an as-of join to the site's nearest valid reading within tolerance.

    Ties go to the earlier reading, then to the highest ``reading_id``. Samples and readings are
    unioned and sorted within time buckets, which avoids a range join and spreads a high-volume
    station across many tasks.
    """
    tolerance_micros = to_micros(tolerance)
    time = F.col("time")
    bucket_micros = _TOLERANCES_PER_BUCKET * max(tolerance_micros, 1)
    buckets = F.sequence(
        F.floor((time - tolerance_micros) / bucket_micros),
        F.floor((time + tolerance_micros) / bucket_micros),
    )
    bucketed_readings = (
        _filter_valid_readings(readings)
        .groupBy("site_id", F.unix_micros("measured_at").alias("time"))
        .agg(F.max_by("discharge_m3s", "reading_id").alias("flow"))
        .withColumn("stretch", F.explode(buckets))
    )
    visits = samples.select("site_id", F.unix_micros("date_smp"), F.struct("*"))
    visits = visits.toDF("site_id", "time", "sample").withColumn(
        "stretch", F.floor(time / bucket_micros)
    )

    reading = F.when(F.col("flow").isNotNull(), F.struct("time", "flow"))
    candidates = []
    for sort_order in (time.asc(), time.desc()):
        running_window = Window.partitionBy("site_id", "stretch").orderBy(sort_order)
        last_reading = F.last(reading, ignorenulls=True).over(running_window)
        time_diff = F.abs(last_reading.time - time)
        candidates.append(
            F.when(
                time_diff <= tolerance_micros,
                F.struct(time_diff, last_reading.alias("reading")),
            )
        )
    return (
        visits.unionByName(bucketed_readings, allowMissingColumns=True)
        .withColumn("discharge_m3s", F.least(*candidates)["reading"]["flow"])
        .filter(F.col("sample").isNotNull())
        .select("sample.*", "discharge_m3s")
    )


def flow_weighted_means(
    samples: DataFrame, readings: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the unweighted and flow-weighted means per gauged site, year and concentration."""
    visits = (
        samples.filter(has_sample_key())
        .groupBy("site_id", "date_smp")
        .agg(*total_aggregates())
    )
    discharge = F.col("discharge_m3s")
    match_flag = discharge.isNotNull().cast("int")

    def weighted_mean(weight):
        return lambda m: F.try_divide(
            F.sum(weight * F.col(f"{m}_sum")), F.sum(weight * F.col(f"{m}_count"))
        )

    measure_stats = build_measure_structs(
        value_count=lambda m: F.sum(f"{m}_count"),
        matched_count=lambda m: F.sum(match_flag * F.col(f"{m}_count")),
        plain_mean=weighted_mean(match_flag),
        flow_weighted_mean=weighted_mean(discharge),
    )
    return (
        with_discharge(visits, readings, tolerance)
        .groupBy("site_id", utc_year("date_smp").alias("sample_year"))
        .agg(measure_stats.alias("figures"))
        .join(
            _filter_valid_readings(readings).select("site_id").distinct(),
            "site_id",
            "left_semi",
        )
        .select("site_id", "sample_year", F.inline("figures"))
        .filter((F.col("measure_name") != "ph_lab") & (F.col("value_count") > 0))
    )


def discharge_slopes(
    samples: DataFrame,
    readings: DataFrame,
    tolerance: timedelta = timedelta(hours=24),
    least_visits: int = 10,
) -> DataFrame:
    """Fit ``concentration = a * discharge ** slope`` per site and concentration.

    Each visit contributes its mean value as one observation, if both the mean and the discharge are
    positive. A fit requires at least ``least_visits`` observations and variation in both variables.
    """
    means = (F.avg(finite(measure)).alias(measure) for measure in MEASURE_COLUMNS)
    visits = samples.filter(has_sample_key()).groupBy("site_id", "date_smp").agg(*means)
    unpivoted = unpivot_measures(
        with_discharge(visits, readings, tolerance), "site_id", "discharge_m3s"
    )
    log_cols = F.log("measure_value"), F.log("discharge_m3s")
    return (
        unpivoted.filter(
            "measure_name != 'ph_lab' AND measure_value > 0 AND discharge_m3s > 0"
        )
        .groupBy("site_id", "measure_name")
        .agg(
            F.count("*").alias("visit_count"),
            F.regr_slope(*log_cols).alias("slope"),
            F.regr_r2(*log_cols).alias("r_squared"),
            (varies("measure_value") & varies("discharge_m3s")).alias("both_vary"),
        )
        .filter(F.col("both_vary") & (F.col("visit_count") >= least_visits))
        .drop("both_vary")
    )
