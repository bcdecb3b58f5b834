"""Predict the waterbody type from water chemistry using linear discriminant analysis."""

from collections.abc import Iterable
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import all_finite
from tarnflow.functions.parsing import text_or_null
from tarnflow.functions.times import timestamp_lit, utc_year
from tarnflow.models.covariance import moment_aggregates, solve_weights
from tarnflow.operators.joins import estimate_table_bytes
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.scratch import materialize

# Bytes of the label table that a task holds in memory at once: roughly 10,000 labels.
LABEL_BLOCK_BYTES = 2**20


def _build_features() -> dict[str, Column]:
    """Return the feature expressions by name.

    Concentrations vary multiplicatively, so they are log-scaled. The year captures long-term drift.
    """
    return {
        "natural_ph": F.least(F.greatest("ph_lab", F.lit(3.0)), F.lit(9.0)),
        "log_sulfate": F.asinh(F.col("so4_ueq_l") / 10),
        "log_calcium": F.asinh(F.col("ca_ueq_l") / 10),
        "log_anc": F.asinh(F.col("anc_ueq_l") / 50),
        "sample_year": utc_year("date_smp").cast("double"),
    }


def _dot(array: Column, factors: Iterable[Column | float]) -> Column:
    return sum(array[i] * factor for i, factor in enumerate(factors))


def _fit_discriminants(train_samples: DataFrame) -> DataFrame:
    """Return each label's ``weights`` and ``intercept``, collecting only the pooled covariance."""
    num_features = len(_build_features())
    count = F.col("count")
    means = F.col("means")
    moments = materialize(
        train_samples.groupBy("known_type").agg(
            *moment_aggregates(list(_build_features()))
        )
    )
    entries = (
        F.col("covariance")[row][column]
        for row, column in np.ndindex(num_features, num_features)
    )
    pooled = moments.agg(
        *(F.sum(count * entry) / F.sum(count) for entry in entries)
    ).first()
    covariance = np.nan_to_num(np.array(pooled, float)).reshape(
        num_features, num_features
    )
    weights = [
        _dot(means, solve_weights(covariance, unit_vector).tolist())
        for unit_vector in np.eye(num_features)
    ]
    intercept = F.log(count) - _dot(means, weights) / 2
    discriminants = moments.select("known_type", F.array(*weights), intercept)
    return discriminants.toDF("known_type", "weights", "intercept")


def _with_best_label(
    samples: DataFrame, discriminants: DataFrame, block_bytes: int
) -> DataFrame:
    """Add the top score and its label as ``best``, scoring labels in blocks of about ``block_bytes``."""

    def score_label(label: Column) -> Column:
        score = label.intercept + _dot(label.weights, map(F.col, _build_features()))
        return F.struct(score.alias("score"), label.known_type.alias("label"))

    num_blocks = estimate_table_bytes(discriminants) // block_bytes + 1
    samples = samples.withColumn(
        "best", F.lit(None).cast("struct<score: double, label: string>")
    )
    for block in range(num_blocks):
        labels = discriminants.filter(
            F.pmod(F.xxhash64("known_type"), F.lit(num_blocks)) == block
        )
        samples = (
            (materialize(samples) if block else samples)
            .withColumn("labels", labels.agg(F.collect_list(F.struct("*"))).scalar())
            .withColumn(
                "best",
                F.greatest("best", F.array_max(F.transform("labels", score_label))),
            )
            .drop("labels")
        )
    return samples


def classify_waterbody(
    samples: DataFrame, train_before: datetime, block_bytes: int = LABEL_BLOCK_BYTES
) -> DataFrame:
    """Train on labeled samples before ``train_before``, and add ``predicted_type`` to all others.

    Samples need a date and all four measures. ``known_type`` is the recorded type, trimmed and
    lowercased. Training takes one pass and fits every label, however rare.
    """
    valid_samples = samples.filter(
        F.col("date_smp").isNotNull() & all_finite()
    ).withColumns(
        {
            "known_type": text_or_null(F.lower(F.trim("waterbody_type"))),
            **_build_features(),
        }
    )
    is_train = (F.col("date_smp") < timestamp_lit(train_before)) & F.col(
        "known_type"
    ).isNotNull()
    discriminants = _fit_discriminants(valid_samples.filter(is_train))
    scored = _with_best_label(
        valid_samples.filter(~is_train), discriminants, block_bytes
    )
    return scored.select(
        "site_id",
        "date_smp",
        *MEASURE_COLUMNS,
        "known_type",
        F.col("best.label").alias("predicted_type")
    )
