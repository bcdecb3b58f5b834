"""Quartiles, whiskers and outliers of each measure per waterbody type.

The data may be heavily skewed by type, so exact quartiles are computed from cumulative counts of
distinct values rather than by collecting each group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import (
    unpivot_measures,
    build_measure_structs,
    nullify_non_finite_measures,
)
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.ordering import exact_quantiles
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

_GROUP_KEYS = ("waterbody_type", "measure_name")
_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9

# One task merges all partial sketches of a type, so their number must not grow with the input.
_SKETCHES_PER_CORE = 2


def _filter_known_waterbody_type(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("waterbody_type").isNotNull())


def _value_counts(samples: DataFrame) -> DataFrame:
    values = unpivot_measures(_filter_known_waterbody_type(samples), "waterbody_type")
    return materialize(
        values.groupBy(*_GROUP_KEYS, "measure_value").agg(F.count("*").alias("copies"))
    )


def _compute_quartiles_and_fences(counts: DataFrame) -> DataFrame:
    """Return each group's value count, quartiles and Tukey fences."""
    quartiles = exact_quantiles(
        counts, _GROUP_KEYS, "measure_value", "copies", QUARTILES
    )
    margin = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    fences = {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}
    return materialize(quartiles.withColumns(fences))


def box_statistics(samples: DataFrame) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count per waterbody type and measure.

    The whiskers end at the farthest values within 1.5 interquartile ranges of the box.
    """
    counts = _value_counts(samples)
    is_inlier = F.col("measure_value").between(F.col("fence_low"), F.col("fence_high"))
    inlier_value = F.when(is_inlier, F.col("measure_value"))
    return (
        join_lookup(counts, _compute_quartiles_and_fences(counts), _GROUP_KEYS, "inner")
        .groupBy(*_GROUP_KEYS, "value_count", *QUARTILES)
        .agg(
            F.least(F.min(inlier_value), "q1").alias("whisker_low"),
            F.greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias(
                "outlier_count"
            ),
        )
        .select(
            *_GROUP_KEYS,
            "value_count",
            "whisker_low",
            *QUARTILES,
            "whisker_high",
            "outlier_count",
        )
    )


def find_iqr_outliers(samples: DataFrame) -> DataFrame:
    """Return every value beyond the ``box_statistics`` whiskers, with its sample key and side."""
    fences = (
        _compute_quartiles_and_fences(_value_counts(samples))
        .groupBy("waterbody_type")
        .pivot("measure_name", list(MEASURE_COLUMNS))
        .agg(F.first("fence_low").alias("low"), F.first("fence_high").alias("high"))
    )
    id_cols = ("site_id", "date_smp", "waterbody_type")
    cleaned = nullify_non_finite_measures(_filter_known_waterbody_type(samples)).select(
        *id_cols, *MEASURE_COLUMNS
    )

    def get_outlier_side(measure: str) -> Column:
        is_low = F.col(measure) < F.col(f"{measure}_low")
        return F.when(is_low, "low").when(
            F.col(measure) > F.col(f"{measure}_high"), "high"
        )

    return (
        join_lookup(cleaned, fences, "waterbody_type", "inner")
        .filter(F.coalesce(*map(get_outlier_side, MEASURE_COLUMNS)).isNotNull())
        .select(
            *id_cols,
            F.inline(build_measure_structs(measure_value=F.col, side=get_outlier_side)),
        )
        .filter(F.col("side").isNotNull())
    )


def approximate_quartiles(
    samples: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles in one pass, with a relative rank error up to ``relative_error``."""
    probabilities = list(QUARTILES.values())
    accuracy = round(1 / relative_error)
    summaries = build_measure_structs(
        value_count=F.count,
        least_value=F.min,
        quartiles=lambda measure: F.percentile_approx(measure, probabilities, accuracy),
        greatest_value=F.max,
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        nullify_non_finite_measures(_filter_known_waterbody_type(samples))
        .coalesce(
            _SKETCHES_PER_CORE * samples.sparkSession.sparkContext.defaultParallelism
        )
        .groupBy("waterbody_type")
        .agg(summaries.alias("measures"))
        .select("waterbody_type", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .select(
            *_GROUP_KEYS, "value_count", "least_value", *quartiles, "greatest_value"
        )
    )
