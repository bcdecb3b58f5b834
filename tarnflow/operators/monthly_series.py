"""Resample each site's irregular samples to a continuous monthly time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.functions.times import utc_date
from tarnflow.operators.samples import has_sample_key
from tarnflow.schemas import SHORT_NAMES


def _sampled_months(samples: DataFrame) -> DataFrame:
    """Aggregate by site and month, adding each measure's latest and next non-null observations."""
    sample_date = utc_date("date_smp")
    monthly_means = (
        samples.filter(has_sample_key())
        .groupBy(
            "site_id",
            (12 * F.year(sample_date) + F.month(sample_date) - 1).alias("sampled"),
        )
        .agg(
            F.count("*").alias("sample_count"),
            *(
                F.avg(finite(measure)).alias(name)
                for measure, name in SHORT_NAMES.items()
            ),
        )
    )
    site_window = Window.partitionBy("site_id")
    running_window = site_window.orderBy("sampled")
    lookahead_window = site_window.orderBy(F.desc("sampled")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    neighbor_cols = {"next_sampled": F.min("sampled").over(lookahead_window)}
    for name in SHORT_NAMES.values():
        observation = F.when(
            F.col(name).isNotNull(), F.struct("sampled", F.col(name).alias("value"))
        )
        neighbor_cols[f"{name}_before"] = F.max(observation).over(running_window)
        neighbor_cols[f"{name}_after"] = F.min(observation).over(lookahead_window)
    return monthly_means.withColumns(neighbor_cols)


def fill_monthly_gaps(samples: DataFrame, max_gap_months: int = 12) -> DataFrame:
    """Return the mean of each measure for every month from a site's first sample to its last.

    Missing values are linearly interpolated if the surrounding observations are at most
    ``max_gap_months`` apart, and their columns are listed in ``filled_columns``. Only months with
    samples are shuffled; the rest are generated afterwards from the preceding sampled month.
    """
    month = F.col("month")
    sampled_month = F.col("sampled")
    value_cols, filled_names = [], []
    for name in SHORT_NAMES.values():
        prev_obs = F.col(f"{name}_before")
        next_obs = F.col(f"{name}_after")
        gap = next_obs.sampled - prev_obs.sampled
        is_observed = prev_obs.sampled == month
        interpolated = (
            prev_obs.value
            + (next_obs.value - prev_obs.value) * (month - prev_obs.sampled) / gap
        )
        should_fill = ~is_observed & (gap <= max_gap_months)
        value_cols.append(
            F.when(is_observed, prev_obs.value)
            .when(should_fill, interpolated)
            .alias(name)
        )
        filled_names.append(F.when(should_fill, name))
    month_range = F.sequence(
        sampled_month, F.coalesce(F.col("next_sampled") - 1, sampled_month)
    )
    return (
        _sampled_months(samples)
        .withColumn("month", F.explode(month_range))
        .select(
            "site_id",
            F.add_months(F.lit("2000-01-01"), month - 12 * 2000).alias("month_start"),
            F.when(month == sampled_month, F.col("sample_count"))
            .otherwise(0)
            .alias("sample_count"),
            *value_cols,
            F.nullif(F.concat_ws(",", *filled_names), F.lit("")).alias(
                "filled_columns"
            ),
        )
    )
