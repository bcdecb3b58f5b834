"""Forecast each site's annual mean sulfate.

Sulfate tracks acid deposition, which changes by a similar annual percentage at all sites. Each site
gets a log-linear trend fitted to its annual means, with the slope shrunk toward the network-wide
slope. Recent years get more weight, which also downweights samples misdated far in the past.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.site_series import annual_site_means
from tarnflow.sources.scratch import materialize

_HALF_LIFE_YEARS = 10.0
_MIN_WEIGHT = 1e-6

# Shrinkage weight of the network-wide slope, equivalent to about eight recent years of site data.
_NETWORK_WEIGHT = 30.0


def _compute_site_moments(
    annual_means: DataFrame, first_year: int, horizon: int
) -> DataFrame:
    """Return each site's weighted historical moments and its actual means in the forecast years."""
    year_offset = F.col("sample_year") - first_year
    weight = F.when(
        year_offset < 0, F.pow(2.0, year_offset / _HALF_LIFE_YEARS) + _MIN_WEIGHT
    )
    log_sulfate = F.log1p(F.greatest("so4_ueq_l", F.lit(0.0)))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def comoment(a: Column, b: Column) -> Column:
        return F.sum(weight * a * b) - F.sum(weight) * weighted_mean(a) * weighted_mean(
            b
        )

    actual = F.when(
        year_offset.between(0, horizon - 1), F.struct("sample_year", "so4_ueq_l")
    )
    return annual_means.groupBy("site_id").agg(
        F.count(weight).alias("history_years"),
        weighted_mean(year_offset).alias("center"),
        weighted_mean(log_sulfate).alias("level"),
        F.max(F.when(year_offset < 0, log_sulfate)).alias("peak"),
        comoment(year_offset, year_offset).alias("spread"),
        comoment(year_offset, log_sulfate).alias("drift"),
        F.map_from_entries(F.collect_list(actual)).alias("actuals"),
    )


def forecast_sulfate(
    samples: DataFrame, first_year: int, horizon: int = 5, min_years: int = 8
) -> DataFrame:
    """Return forecast and actual sulfate for ``horizon`` years starting at ``first_year``.

    Only earlier years are used for fitting, and a site needs at least ``min_years`` of them.
    """
    annual_means = annual_site_means(samples).filter(F.col("so4_ueq_l").isNotNull())
    sites = materialize(
        _compute_site_moments(annual_means, first_year, horizon).filter(
            F.col("history_years") >= min_years
        )
    )
    network_slope = (
        sites.agg(F.try_divide(F.sum("drift"), F.sum("spread"))).first()[0] or 0.0
    )
    slope = (F.col("drift") + _NETWORK_WEIGHT * network_slope) / (
        F.col("spread") + _NETWORK_WEIGHT
    )
    log_forecast = F.col("level") + slope * (
        F.col("forecast_year") - first_year - F.col("center")
    )
    # Cap the forecast so a steep trend in old data cannot extrapolate far above the site's maximum.
    forecast = F.greatest(F.expm1(F.least(log_forecast, F.col("peak") + 1)), F.lit(0.0))
    years = F.sequence(F.lit(first_year), F.lit(first_year + horizon - 1))
    return sites.withColumn("forecast_year", F.explode(years)).select(
        "site_id",
        "forecast_year",
        "history_years",
        F.try_element_at("actuals", "forecast_year").alias("actual_sulfate"),
        forecast.alias("forecast_sulfate"),
    )
