import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarnflow.models.multivariate import detect_anomalies, principal_components
from tarnflow.models.ph_regression import predict_ph
from tarnflow.models.site_clusters import cluster_sites
from tarnflow.models.sulfate_forecast import forecast_sulfate
from tarnflow.models.waterbody_classifier import classify_waterbody
from tarnflow.models.year_levels import adjusted_annual_ph
from tarnflow.queries import models
from tarnflow.queries.shared_sql import FINITE_SAMPLES_SQL
from tarnflow.schemas import AVG_COLUMN_NAMES, MEASURE_COLUMNS
from tarnflow.sources.tables import read_table
from tests.building import NAN, records, collect_sorted_rows
from tests.comparing import assert_same_table, approx_rows, run_duckdb_sql

TRAIN_CUTOFF = models.TRAIN_BEFORE
EARLIER = datetime(2017, 12, 31, 23)
LATER = TRAIN_CUTOFF
ALL = list(MEASURE_COLUMNS)
INPUTS = list(MEASURE_COLUMNS[1:])


@pytest.fixture(scope="module")
def samples(medium_data) -> pd.DataFrame:
    return run_duckdb_sql(medium_data, FINITE_SAMPLES_SQL).to_pandas()


def overwrite_holdout_values(df, column, value, cutoff=TRAIN_CUTOFF):
    """Set `column` to `value` in holdout rows (sampled at or after `cutoff`)."""
    return df.withColumn(
        column, F.when(df.date_smp >= cutoff, value).otherwise(df[column])
    )


def test_ph_model_beats_linear_baseline_on_holdout(spark, medium_data, samples):
    complete_rows = samples.dropna(subset=["date_smp", *INPUTS])
    train = complete_rows[
        (complete_rows.date_smp < TRAIN_CUTOFF) & complete_rows.ph_lab.between(0, 14)
    ]
    weights = np.linalg.lstsq(train[INPUTS].assign(one=1), train.ph_lab)[0]
    predictions = models.predict_ph(spark, medium_data).toPandas()
    assert len(predictions) == (complete_rows.date_smp >= TRAIN_CUTOFF).sum()
    assert predictions.predicted_ph.between(0, 14).all()
    holdout = predictions[predictions.ph_lab.between(0, 14)]
    baseline_error = np.linalg.norm(
        holdout[INPUTS].assign(one=1) @ weights - holdout.ph_lab
    )
    assert np.linalg.norm(holdout.predicted_ph - holdout.ph_lab) < 0.8 * baseline_error


def test_classifier_beats_majority_class_baseline_on_holdout(
    spark, medium_data, samples
):
    complete_rows = samples.dropna(subset=["date_smp", *ALL])
    labels = complete_rows.waterbody_type.str.strip().str.lower().replace("", None)
    train_mask = (complete_rows.date_smp < TRAIN_CUTOFF) & labels.notna()
    predictions = models.classify_waterbody(spark, medium_data).toPandas()
    assert len(predictions) == (~train_mask).sum()
    assert set(predictions.predicted_type) <= set(labels[train_mask])
    holdout = predictions.dropna(subset="known_type")
    baseline_accuracy = (holdout.known_type == labels[train_mask].mode()[0]).mean()
    assert (
        holdout.known_type == holdout.predicted_type
    ).mean() > baseline_accuracy + 0.15


@pytest.mark.parametrize("block_bytes", [2**20, 60], ids=["one block", "several"])
def test_classifier_learns_minority_class_from_imbalanced_data(spark, block_bytes):
    is_bog = F.col("id") < 60
    is_holdout = F.col("id") % 6 == 0
    df = spark.range(36_060).select(
        F.lit("a").alias("site_id"),
        F.when(is_holdout, datetime(2020, 6, 1))
        .otherwise(datetime(2010, 6, 1))
        .alias("date_smp"),
        F.when(is_bog, "Bog").otherwise("Lake").alias("waterbody_type"),
        *(
            (F.when(is_bog, 4).otherwise(7) + F.rand(n)).alias(m)
            for n, m in enumerate(MEASURE_COLUMNS)
        ),
    )
    grouped = classify_waterbody(df, TRAIN_CUTOFF, block_bytes).groupBy(
        "known_type", "predicted_type"
    )
    assert collect_sorted_rows(grouped.count()) == [
        ("bog", "bog", 10),
        ("lake", "lake", 6000),
    ]


@pytest.mark.parametrize("count", [40, 99, 100])
def test_predicted_ph_follows_buffering_curve_across_training_sizes(spark, count):
    def make_sample(year, anc):
        ph = 5.5 + math.asinh(anc / 10) / 2
        return {
            "date_smp": datetime(year, 6, 1),
            **dict(zip(MEASURE_COLUMNS, (ph, 1.0, 1.0, anc))),
        }

    train_rows = [make_sample(2010, anc) for anc in np.linspace(-100.0, 300.0, count)]
    df = records(
        spark, *train_rows, *(make_sample(2020, anc) for anc in (-50.0, 50.0, 150.0))
    )
    low, middle, high = (
        ph
        for (ph,) in collect_sorted_rows(predict_ph(df, TRAIN_CUTOFF), "predicted_ph")
    )
    assert middle - low > 2 * (high - middle)


def test_holdout_labels_do_not_leak_into_training(spark, small_data):
    samples_df = read_table(spark, small_data, "raw_samples")
    for model, label_col, wrong_label, prediction_col in (
        (lambda df: predict_ph(df, TRAIN_CUTOFF), "ph_lab", 1.0, "predicted_ph"),
        (
            lambda df: classify_waterbody(df, TRAIN_CUTOFF),
            "waterbody_type",
            "bog",
            "predicted_type",
        ),
        (
            lambda df: forecast_sulfate(df, TRAIN_CUTOFF.year),
            "so4_ueq_l",
            1e4,
            "forecast_sulfate",
        ),
    ):
        actual_df = model(overwrite_holdout_values(samples_df, label_col, wrong_label))
        columns = ["site_id", prediction_col]
        assert_same_table(actual_df.select(columns), model(samples_df).select(columns))


@pytest.mark.parametrize(
    "copies, ph, kind", [(0, None, None), (1, 6.5, "bog"), (200, 6.5, "bog")]
)
def test_models_handle_empty_or_constant_training_data(spark, copies, ph, kind):
    train_row = {
        **dict.fromkeys(MEASURE_COLUMNS, 6.5),
        "date_smp": EARLIER,
        "waterbody_type": " Bog ",
    }
    holdout_row = {**dict.fromkeys(MEASURE_COLUMNS, 1e9), "date_smp": LATER}
    df = records(
        spark, *[train_row] * copies, holdout_row, {**holdout_row, "ca_ueq_l": NAN}, {}
    )
    assert collect_sorted_rows(predict_ph(df, TRAIN_CUTOFF), "predicted_ph") == [(ph,)]
    assert collect_sorted_rows(
        classify_waterbody(df, TRAIN_CUTOFF), "predicted_type"
    ) == [(kind,)]


def test_clusters_converge_and_beat_anc_quantile_baseline(spark, medium_data, samples):
    actual = models.cluster_sites_by_chemistry(spark, medium_data).toPandas()
    actual = actual.sort_values(["avg_anc", "site_id"], ignore_index=True)
    means = actual[list(AVG_COLUMN_NAMES.values())]
    expected = samples.groupby("site_id")[ALL].mean().dropna()
    np.testing.assert_allclose(means, expected.loc[actual.site_id])
    assert len(actual) == len(expected) and set(actual.cluster_no) == set(range(5))

    z_scores = (means - means.mean()) / means.std()
    centers = z_scores.groupby(actual.cluster_no).mean().to_numpy()
    nearest = ((z_scores.to_numpy()[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == actual.cluster_no).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(actual.cluster_no) <= compute_inertia(
        actual.index * 5 // len(actual)
    )


@pytest.mark.parametrize(
    "levels",
    [[], [1], [0.1] * 7 + [0.7] * 6, [1] * 30 + [2, 3, 4, 5]],
    ids=lambda levels: len(levels),
)
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, levels):
    base_row = dict.fromkeys(MEASURE_COLUMNS, 0.1)
    rows = [
        {**base_row, "site_id": f"s{n}", "ph_lab": float(ph)}
        for n, ph in enumerate(levels)
    ]
    assignments = set(
        collect_sorted_rows(
            cluster_sites(records(spark, *rows, base_row)), "avg_ph", "cluster_no"
        )
    )
    assert sorted(cluster for _, cluster in assignments) == list(
        range(len(set(levels)))
    )


def test_principal_components_are_sign_normalized_eigenvectors(
    spark, medium_data, samples
):
    complete_rows = samples[ALL].dropna()
    components = models.chemistry_components(spark, medium_data).toPandas()
    assert len(components) == 16 and (components.row_count == len(complete_rows)).all()
    loadings = components.pivot(
        index="measure_name", columns="component_no", values="loading"
    ).loc[ALL]
    eigenvalues = components.groupby("component_no").eigenvalue.first()
    np.testing.assert_allclose(
        complete_rows.corr() @ loadings, loadings * eigenvalues, atol=1e-9
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(4), atol=1e-9)
    assert (
        eigenvalues.is_monotonic_decreasing
        and (loadings.max() == loadings.abs().max()).all()
    )


@pytest.mark.parametrize("count", [0, 1, 9])
def test_constant_measure_yields_no_principal_components(spark, count):
    rows = [
        {**dict.fromkeys(MEASURE_COLUMNS, float(n)), "ph_lab": 0.1}
        for n in range(count)
    ]
    assert principal_components(records(spark, *rows)).collect() == []


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, medium_data, samples):
    expected = []
    for waterbody_type, group in samples.dropna(subset=ALL).groupby("waterbody_type")[
        ALL
    ]:
        if len(group) >= 30:
            centered = (group - group.mean()).to_numpy()
            scores = (centered @ np.linalg.inv(group.cov()) * centered).sum(axis=1)
            expected += [
                (waterbody_type, score) for score in sorted(scores[scores > 18.467])
            ]
    anomalies_df = models.chemistry_anomalies(spark, medium_data)
    actual = collect_sorted_rows(anomalies_df, "waterbody_type", "anomaly_score")
    assert actual == approx_rows(expected)


def test_anomaly_detection_skips_small_constant_and_collinear_groups(
    spark, either_join
):
    rng = random.Random(9)
    points = [{measure: rng.random() for measure in MEASURE_COLUMNS} for _ in range(40)]
    points[0]["ph_lab"] = 500.0
    groups = {
        "sound": points,
        "small": points[:29],
        "constant": [{**point, "ca_ueq_l": 0.1} for point in points],
        "collinear": [
            {**point, "ca_ueq_l": 3 * point["so4_ueq_l"]} for point in points
        ],
    }
    rows = [
        {**point, "waterbody_type": name}
        for name, group in groups.items()
        for point in group
    ]
    actual = collect_sorted_rows(
        detect_anomalies(records(spark, *rows)), "waterbody_type", "ph_lab"
    )
    assert actual == [("sound", 500.0)]


def test_adjusted_ph_matches_full_least_squares_solution(spark, medium_data, samples):
    by_site_year = samples.groupby(["site_id", samples.date_smp.dt.year.rename("year")])
    annual_means = by_site_year.ph_lab.mean().dropna().reset_index()
    year_dummies, site_dummies = (
        pd.get_dummies(annual_means[name], dtype=float) for name in ("year", "site_id")
    )
    sum_to_zero_constraint = np.concatenate(
        [np.zeros(year_dummies.shape[1]), site_dummies.sum()]
    )
    design = np.vstack(
        [np.hstack([year_dummies, site_dummies]), sum_to_zero_constraint]
    )
    effects = np.linalg.lstsq(design, np.append(annual_means.ph_lab, 0))[0]
    unadjusted = annual_means.groupby("year").ph_lab.agg(["size", "mean"]).itertuples()
    expected = [
        pytest.approx((*row, effect), rel=1e-9)
        for row, effect in zip(unadjusted, effects)
    ]
    assert (
        collect_sorted_rows(models.site_adjusted_annual_ph(spark, medium_data))
        == expected
    )


def test_disconnected_years_are_adjusted_independently(spark):
    observations = [
        ("a", 1, 5.0),
        ("a", 2, 5.0),
        ("b", 2, 7.0),
        ("b", 3, 7.0),
        ("c", 9, 4.0),
    ]
    rows = [
        {"site_id": s, "date_smp": datetime(2000 + y, 1, 1), "ph_lab": v}
        for s, y, v in observations
    ]
    assert collect_sorted_rows(adjusted_annual_ph(records(spark, *rows, {}))) == [
        pytest.approx((2001, 1, 5.0, 6.0)),
        pytest.approx((2002, 2, 6.0, 6.0)),
        pytest.approx((2003, 1, 7.0, 6.0)),
        pytest.approx((2009, 1, 4.0, 4.0)),
    ]
    assert adjusted_annual_ph(records(spark, {})).collect() == []


def test_forecasts_beat_historical_mean_on_holdout(spark, medium_data, samples):
    by_site_year = samples.groupby(["site_id", samples.date_smp.dt.year.rename("year")])
    annual_means = by_site_year.so4_ueq_l.mean().dropna()
    history = annual_means[annual_means.index.get_level_values("year") < 2020].groupby(
        "site_id"
    )
    forecasts = models.forecast_site_sulfate(spark, medium_data).toPandas()
    assert len(forecasts) == 5 * (history.size() >= 8).sum()
    assert (forecasts.history_years == forecasts.site_id.map(history.size())).all()
    observed = annual_means.reindex(zip(forecasts.site_id, forecasts.forecast_year))
    np.testing.assert_allclose(forecasts.actual_sulfate, observed)
    baseline_mae = (
        (forecasts.site_id.map(history.mean()) - forecasts.actual_sulfate).abs().mean()
    )
    assert (
        forecasts.forecast_sulfate - forecasts.actual_sulfate
    ).abs().mean() < baseline_mae / 3


def test_forecasts_are_finite_and_non_negative_for_extreme_histories(spark):
    histories = {
        "ancient": (100, 1e30),
        "negative": (2000, -1.0),
        "steep": (2010, 1e30),
    }
    rows = [
        {
            "site_id": site,
            "date_smp": datetime(start_year + n, 1, 1),
            "so4_ueq_l": base**n,
        }
        for site, (start_year, base) in histories.items()
        for n in range(8)
    ]
    forecasts = (
        forecast_sulfate(records(spark, *rows), 2020).toPandas().forecast_sulfate
    )
    assert (
        len(forecasts) == 15 and np.isfinite(forecasts).all() and (forecasts >= 0).all()
    )
