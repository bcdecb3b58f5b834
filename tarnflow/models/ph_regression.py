"""Predict pH by regression on sulfate, calcium and acid neutralizing capacity (ANC)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import all_finite
from tarnflow.functions.times import timestamp_lit
from tarnflow.models.covariance import (
    Moments,
    linear_predictor,
    moment_aggregates,
    solve_weights,
)
from tarnflow.operators.validation import PH_RANGE
from tarnflow.schemas import MEASURE_COLUMNS

_INPUT_COLUMNS = ("so4_ueq_l", "ca_ueq_l", "anc_ueq_l")
_FEATURES = (*_INPUT_COLUMNS, "buffering")

# In carbonate-buffered water, pH follows asinh(ANC / scale). This is the approximate scale, in
# microequivalents per liter.
_BUFFER_SCALE = 10.0

# Ridge penalty on the nonlinear term, as a number of pseudo-observations showing no effect.
_CURVE_PENALTY_ROWS = 5


def _fit_ph_model(train_samples: DataFrame) -> Column:
    moments = Moments.from_row(
        train_samples.agg(*moment_aggregates([*_FEATURES, "ph_lab"])).first()
    )
    if moments.count == 0:
        return F.lit(None).cast("double")
    covariance = moments.covariance[:-1, :-1].copy()
    covariance[-1, -1] *= 1 + _CURVE_PENALTY_ROWS / moments.count
    weights = solve_weights(covariance, moments.covariance[:-1, -1])
    prediction = linear_predictor(
        _FEATURES, weights, moments.means[-1] - weights @ moments.means[:-1]
    )
    min_ph, max_ph = map(F.lit, PH_RANGE)
    return F.least(F.greatest(prediction, min_ph), max_ph)


def predict_ph(samples: DataFrame, train_before: datetime) -> DataFrame:
    """Fit pH by least squares before ``train_before``, and add ``predicted_ph`` from then on.

    Training takes one pass and uses only pH values within ``PH_RANGE``. Prediction requires the
    three inputs but no measured pH, and is null only if the training set was empty.
    """
    valid_samples = samples.filter(all_finite(_INPUT_COLUMNS)).withColumn(
        "buffering", F.asinh(F.col("anc_ueq_l") / _BUFFER_SCALE)
    )
    before_cutoff = F.col("date_smp") < timestamp_lit(train_before)
    prediction = _fit_ph_model(
        valid_samples.filter(before_cutoff & F.col("ph_lab").between(*PH_RANGE))
    )
    return valid_samples.filter(~before_cutoff).select(
        "site_id", "date_smp", *MEASURE_COLUMNS, prediction.alias("predicted_ph")
    )
