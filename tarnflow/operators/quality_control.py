"""Quality checks on each program's measurements: duplicate precision and distribution drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import unpivot_measures
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.ordering import exact_quantiles, with_preceding_sums
from tarnflow.operators.samples import has_sample_key
from tarnflow.sources.scratch import materialize

# Critical value of the Kolmogorov-Smirnov test at the 5% significance level.
_KS_CRITICAL_VALUE = 1.358


def _series_values(samples: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot finite measures, keyed by a ``series`` struct so that null programs match in joins."""
    unpivoted_df = unpivot_measures(samples, "program_id", *extra_cols)
    series = F.struct("program_id", "measure_name").alias("series")
    return unpivoted_df.select(series, "measure_value", *extra_cols)


def duplicate_precision(
    samples: DataFrame, duplicate_type: str = "Field duplicate"
) -> DataFrame:
    """Summarize, per program and measure, how field duplicates differ from the regular samples.

    Each visit compares the means of its distinct duplicate and regular values, so redelivered
    records do not affect the result. Only the few visits that have a duplicate are shuffled.
    """
    flagged_df = samples.filter(has_sample_key()).withColumns(
        {
            "visit": F.struct("site_id", "date_smp"),
            "is_duplicate": F.col("sample_type").eqNullSafe(duplicate_type),
        }
    )
    duplicate_keys_df = materialize(
        flagged_df.filter("is_duplicate").select("visit").distinct()
    )
    visits_df = join_lookup(flagged_df, duplicate_keys_df, "visit", "left_semi")
    value, is_duplicate, difference = map(
        F.col, ("measure_value", "is_duplicate", "difference")
    )
    pair_difference = F.avg(F.when(is_duplicate, value)) - F.avg(
        F.when(~is_duplicate, value)
    )
    pairs_df = materialize(
        _series_values(visits_df, "visit", "is_duplicate")
        .distinct()
        .groupBy("series", "visit")
        .agg(pair_difference.alias("difference"))
        .filter(difference.isNotNull())
        .drop("visit")
    )
    abs_diff_counts_df = pairs_df.groupBy(
        "series", F.abs(difference).alias("size")
    ).count()
    medians_df = exact_quantiles(
        abs_diff_counts_df, ["series"], "size", "count", {"median_abs_difference": 0.5}
    )
    moments_df = pairs_df.groupBy("series").agg(
        F.count("*").alias("pair_count"),
        F.avg(difference).alias("mean_difference"),
        F.sqrt(F.avg(difference * difference) / 2).alias("precision_sd"),
    )
    return moments_df.join(medians_df, "series").select(
        "series.*",
        "pair_count",
        "mean_difference",
        "median_abs_difference",
        "precision_sd",
    )


def distribution_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare old and new values per program and measure by the Kolmogorov-Smirnov distance.

    Both inputs are aggregated to counts per distinct value, then cumulatively summed by range bucket.
    """
    combined_df = old_df.withColumn("is_new", F.lit(False))
    combined_df = combined_df.unionByName(new_df.withColumn("is_new", F.lit(True)))
    counts_df = materialize(
        _series_values(combined_df, "is_new")
        .groupBy("series", "measure_value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    totals_df = (
        counts_df.groupBy("series")
        .sum("old", "new")
        .toDF("series", "old_count", "new_count")
    )
    count_cols = {f"{side}_below": F.col(side) for side in ("old", "new")}
    cumulative_df = with_preceding_sums(
        counts_df, count_cols, ["measure_value"], ["series"]
    )
    old_cdf, new_cdf = (
        F.try_divide(F.col(f"{side}_below") + F.col(side), f"{side}_count")
        for side in ("old", "new")
    )
    inverse_count_sum = F.try_divide(F.lit(1), "old_count") + F.try_divide(
        F.lit(1), "new_count"
    )
    return (
        join_lookup(
            cumulative_df,
            materialize(totals_df),
            "series",
            "inner",
            same_keys=counts_df,
        )
        .groupBy("series", "old_count", "new_count")
        .agg(F.max(F.abs(old_cdf - new_cdf)).alias("ks_distance"))
        .select("series.*", "old_count", "new_count", "ks_distance")
        .withColumn("drift_limit", _KS_CRITICAL_VALUE * F.sqrt(inverse_count_sum))
        .withColumn("drifted", F.col("ks_distance") > F.col("drift_limit"))
    )
