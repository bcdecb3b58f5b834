"""Water chemistry comparisons across regions, seasons and waterbody types."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.measures import (
    build_measure_structs,
    nullify_non_finite_measures,
)
from tarnflow.functions.moments import varies
from tarnflow.functions.times import utc_date
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.metrics import total_aggregates
from tarnflow.operators.samples import has_sample_key
from tarnflow.operators.site_series import annual_site_means
from tarnflow.schemas import AVG_COLUMN_NAMES, MEASURE_COLUMNS
from tarnflow.sources.scratch import materialize

# Standard acidification concern classes and their exclusive upper bounds on acid neutralizing
# capacity (ANC), in microequivalents per liter. Anything higher is of low concern.
CONCERN_THRESHOLDS = {"acute": 0.0, "elevated": 50.0, "moderate": 100.0}

# Treat a mean this close to a threshold as equal to it, so summation order cannot change its class.
_THRESHOLD_TOLERANCE = 1e-9


def get_site_ecoregions(sites: DataFrame) -> DataFrame:
    """Return the distinct non-null (site, ecoregion) pairs."""
    return sites.select("site_id", "ecoregion_iii").dropna().distinct()


def ecoregion_annual_means(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Average the annual site means per ecoregion, weighting every site equally.

    A site counts toward each of its catalog ecoregions, or the null ecoregion if it has none.
    """
    return (
        annual_site_means(samples)
        .join(get_site_ecoregions(sites), "site_id", "left")
        .groupBy("ecoregion_iii", "sample_year")
        .agg(
            F.count("*").alias("site_count"),
            *(F.avg(measure).alias(name) for measure, name in AVG_COLUMN_NAMES.items()),
        )
    )


def count_sites_by_acidity_class(samples: DataFrame) -> DataFrame:
    """Count the sites per year in each ``CONCERN_THRESHOLDS`` class, based on their mean ANC."""
    anc = F.col("anc_ueq_l") + _THRESHOLD_TOLERANCE
    classes = [
        F.when(anc < threshold, name) for name, threshold in CONCERN_THRESHOLDS.items()
    ]
    annual_site_count = F.sum("site_count").over(Window.partitionBy("sample_year"))
    return (
        annual_site_means(samples)
        .dropna(subset="anc_ueq_l")
        .groupBy("sample_year", F.coalesce(*classes, F.lit("low")).alias("concern"))
        .agg(F.count("*").alias("site_count"))
        .withColumn("site_share", F.col("site_count") / annual_site_count)
    )


def seasonal_cycle(samples: DataFrame) -> DataFrame:
    """Return the mean value and mean departure from site means per type, measure and month."""
    month = F.month(utc_date("date_smp")).alias("sample_month")
    monthly_totals = (
        samples.filter(has_sample_key())
        .groupBy("site_id", "waterbody_type", month)
        .agg(*total_aggregates())
    )
    site_window = Window.partitionBy("site_id")
    departures = {}
    for measure in MEASURE_COLUMNS:
        total = F.col(f"{measure}_sum")
        count = F.col(f"{measure}_count")
        site_mean = F.try_divide(
            F.sum(total).over(site_window), F.sum(count).over(site_window)
        )
        departures[f"{measure}_departure"] = total - count * site_mean
    summaries = build_measure_structs(
        value_count=lambda m: F.sum(f"{m}_count"),
        mean_value=lambda m: F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")),
        mean_departure=lambda m: F.try_divide(
            F.sum(f"{m}_departure"), F.sum(f"{m}_count")
        ),
    )
    return (
        monthly_totals.withColumns(departures)
        .groupBy("waterbody_type", "sample_month")
        .agg(summaries.alias("measures"))
        .select("waterbody_type", "sample_month", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .select(
            "waterbody_type",
            "measure_name",
            "sample_month",
            "value_count",
            "mean_value",
            "mean_departure",
        )
    )


def compare_waterbody_types(samples: DataFrame) -> DataFrame:
    """Compare waterbody types pairwise on each measure: mean difference, Welch's t and effect size.

    Samples are aggregated to one row per type and measure before the self-join.
    """
    summaries = build_measure_structs(
        count=F.count,
        mean=F.avg,
        variance=lambda measure: F.when(varies(measure), F.var_samp(measure)).otherwise(
            0.0
        ),
    )
    type_stats = materialize(
        nullify_non_finite_measures(samples.filter(F.col("waterbody_type").isNotNull()))
        .groupBy(F.col("waterbody_type").alias("type"))
        .agg(summaries.alias("measures"))
        .select("type", F.inline("measures"))
        .filter(F.col("count") > 1)
    )
    stats_a, stats_b = (
        type_stats.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("type", "count", "mean", "variance")}
        )
        for suffix in "ab"
    )
    mean_diff = F.col("mean_a") - F.col("mean_b")
    std_error = F.sqrt(
        F.col("variance_a") / F.col("count_a") + F.col("variance_b") / F.col("count_b")
    )
    pooled_stddev = F.sqrt((F.col("variance_a") + F.col("variance_b")) / 2)
    return (
        join_lookup(stats_a, stats_b, "measure_name", "inner")
        .filter(F.col("type_a") < F.col("type_b"))
        .select(
            "measure_name",
            "type_a",
            "type_b",
            "count_a",
            "count_b",
            mean_diff.alias("mean_diff"),
            F.try_divide(mean_diff, std_error).alias("welch_t"),
            F.try_divide(mean_diff, pooled_stddev).alias("effect_size"),
        )
    )
