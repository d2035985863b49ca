"""Test ML models against brute-force references and held-out data."""

import itertools
import statistics
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.functions.utc import DAY, HOUR
from gaugehouse.learning import anomaly, baseline, clustering, forecast, latency_fit
from gaugehouse.operators.messages import decode, valid
from gaugehouse.plans.learning import queries
from gaugehouse.sources.datasets import load
from tests.builders import (
    NOW,
    make_event,
    events,
    frame,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.comparison import get_dataset_path

POINT_SCHEMA = ", ".join(f"{feature} double" for feature in clustering.FEATURE_FIELDS)


def clip_outliers(values):
    """Apply 3-sigma clipping; return how many rounds removed outliers and the remaining values."""
    for rounds in range(20):
        mean, stddev = statistics.mean(values), statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        if inliers == values:
            return rounds, values
        values = inliers
    return 20, values


def test_sigma_clipping_matches_brute_force():
    latencies = {
        "constant": [7] * 10,
        "exactly three deviations": [0] * 9 + [10],
        "tails": [*range(1000, 1100), 0, 1500, 10**4, 10**6],
    }
    event_rows = [
        make_event(model_name=model, latency_ms=value)
        for model, values in latencies.items()
        for value in (*values, -1, None)
    ]
    event_rows += [make_event(model_name="rare")] * 9
    baseline_df = baseline.compute_sigma_clipped_baseline(events(*event_rows))

    for row, (model, values) in zip(
        collect_sorted_rows(baseline_df), latencies.items(), strict=True
    ):
        rounds, inliers = clip_outliers(values)
        expected_stats = (
            statistics.mean(inliers),
            statistics.pstdev(inliers),
            max(inliers),
        )
        assert row == pytest.approx(
            (model, len(values), rounds, len(inliers), *expected_stats)
        )


def test_sigma_clipping_stops_at_max_rounds():
    values = [0] * 30 + [4**power for power in range(25)]
    result = baseline.compute_sigma_clipped_baseline(
        events(*[make_event(latency_ms=v) for v in values])
    ).first()

    rounds, inliers = clip_outliers(values)
    assert (result["rounds"], result.kept_count, result.max_kept_ms) == (
        20,
        len(inliers),
        max(inliers),
    )
    assert rounds == 20


def test_latency_fit_matches_numpy_and_is_null_for_collinear_features():
    rng = Random(5)
    tokens = [(10**6 + rng.randrange(500), rng.randrange(900)) for _ in range(60)]
    latencies = [x // 3 + 2 * y + rng.randrange(40) for x, y in tokens]
    calls = [("fit", x, y, z) for (x, y), z in zip(tokens, latencies, strict=True)]
    calls += [("line", 7 * n, 10**9 - 3 * n, n * n) for n in range(20)]
    calls += [("fit", -1, 5, 5), ("fit", 5, None, 5)]
    event_rows = [
        make_event(model_name=model, prompt_tokens=x, completion_tokens=y, latency_ms=z)
        for model, x, y, z in calls
    ]
    full_rank_fit, collinear_fit = collect_sorted_rows(
        latency_fit.fit_latency_to_tokens(events(*event_rows))
    )

    design_matrix = np.array([(1, *pair) for pair in tokens], float)
    coefficients, *_ = np.linalg.lstsq(design_matrix, latencies)
    rmse = np.sqrt(np.mean((design_matrix @ coefficients - latencies) ** 2))
    assert full_rank_fit == pytest.approx(("fit", 60, *coefficients, rmse))
    assert collinear_fit == ("line", 20, None, None, None, None)


def test_rmse_is_numerically_stable_for_near_perfect_fit():
    event_rows = [
        make_event(prompt_tokens=x, completion_tokens=y, latency_ms=latency + residual)
        for x, y, latency in ((3, 7, 10**9 + 7), (110, 13, 31), (17, 190, 3 * 10**8))
        for residual in (-1, -1, 1, 1)
    ]
    assert latency_fit.fit_latency_to_tokens(
        events(*event_rows)
    ).first().rmse_ms == pytest.approx(1)


def test_extreme_token_counts_in_one_model_do_not_affect_other_fits():
    normal_events = [
        make_event(prompt_tokens=n, completion_tokens=n * n) for n in range(10)
    ]
    extreme_events = [make_event(model_name="absurd", prompt_tokens=2**63 - 1)] * 10
    single_outlier_events = [
        make_event(model_name="once", prompt_tokens=n) for n in (2**63 - 1, *range(9))
    ]

    fits_df = latency_fit.fit_latency_to_tokens(
        events(*normal_events, *extreme_events, *single_outlier_events)
    )
    assert dict(collect_sorted_rows(fits_df, "model", "base_ms")) == {
        "absurd": None,
        "once": None,
        "small": 100,
    }


def test_latency_fit_finds_unique_solution_with_extreme_token_counts():
    tokens = [(2**62, 2**61)] * 30 + [(n, n * n) for n in range(9)]
    event_rows = [
        make_event(prompt_tokens=x, completion_tokens=y, latency_ms=7 + x + y)
        for x, y in tokens
    ]
    fits_df = latency_fit.fit_latency_to_tokens(events(*event_rows))
    assert collect_sorted_rows(fits_df) == [("small", 39, 7, 1, 1, 0)]


def spread(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_clustering_cost_is_close_to_brute_force_optimum():
    points = np.random.default_rng(6).random((8, 3))
    result = np.array(
        collect_sorted_rows(
            clustering.cluster_profiles(frame(map(tuple, points), POINT_SCHEMA), 3)
        )
    )

    optimal_cost = min(
        spread(points, np.array(labels))
        for labels in itertools.product(range(3), repeat=8)
    )
    assert set(result[:, 3]) == {1, 2, 3}
    assert (result[:, 4] ** 2).sum() == pytest.approx(
        spread(result[:, :3], result[:, 3])
    )
    assert (result[:, 4] ** 2).sum() <= 1.25 * optimal_cost


def test_recovers_synthetic_clusters_regardless_of_row_order():
    noise = np.random.default_rng(7).normal(0, 0.1, (500, 3))
    points = [tuple(offset + 3 * (n % 5)) for n, offset in enumerate(noise)]

    for ordered_points in (points, points[::-1]):
        clusters_df = clustering.cluster_profiles(frame(ordered_points, POINT_SCHEMA))
        assert all(
            cluster == round(x / 3) + 1
            for x, _, _, cluster, _ in collect_sorted_rows(clusters_df)
        )


def test_clustering_is_robust_to_distant_outliers():
    labels = np.array([n % 3 for n in range(3000)] + [3, 4])
    centroids = np.array([0, 0.1, 0.2, 40, -40])
    points = centroids[labels, None] + np.random.default_rng(8).normal(
        0, 0.005, (len(labels), 3)
    )
    clusters_df = clustering.cluster_profiles(frame(map(tuple, points), POINT_SCHEMA))
    assert sum(
        d**2 for d in collect_sorted_values(clusters_df, "distance")
    ) <= 1.25 * spread(points, labels)


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_does_not_exceed_distinct_points(distinct):
    points = [(1.0, 2.0, 3 + n * 1e-9) for n in range(distinct)] * 2
    clusters_df = clustering.cluster_profiles(frame(points, POINT_SCHEMA))
    assert collect_sorted_values(clusters_df, "cluster_no") == sorted(
        [*range(1, distinct + 1)] * 2
    )


def test_forecast_learns_daily_seasonality_without_data_leakage():
    history = [
        make_event(
            at=NOW - day * DAY + hour * HOUR,
            prompt_tokens=10 * hour,
            completion_tokens=-1,
        )
        for day in range(1, 10)
        for hour in (8, 12)
    ]
    forecast_day_events = [
        make_event(prompt_tokens=10**9),
        *[make_event(provider="new")] * 10,
    ]
    forecast_df = forecast.forecast_demand(
        events(*history, *forecast_day_events), NOW.date()
    )

    expected = [10 * hour if hour in (8, 12) else 0 for hour in range(24)]
    hourly_forecasts = collect_sorted_rows(forecast_df, "hour_start", "forecast_tokens")
    assert [tokens for _, tokens in hourly_forecasts] == pytest.approx(expected)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_previous_day_baseline(spark, size):
    errors = forecast.compute_forecast_errors(
        queries.forecast_token_demand(spark, get_dataset_path(size))
    ).first()
    assert errors.forecast_error < errors.previous_day_error


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_classifier_f1_is_comparable_to_threshold_baseline_on_unseen_messages(
    spark, size
):
    baseline_df = valid(
        decode(load(spark, get_dataset_path(size), "telemetry_messages"))
    ).select(
        F.col(fields.ANOMALY).alias("label"),
        (fields.zero_if_null(fields.LATENCY) >= 2500).alias("predicted"),
    )
    predictions_df = queries.learn_anomaly_classifier(spark, get_dataset_path(size))

    assert (
        anomaly.compute_classification_metrics(predictions_df).first().f1
        >= anomaly.compute_classification_metrics(baseline_df).first().f1 - 0.02
    )
    assert predictions_df.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([None, False], 0), ([True, None], 1)]
)
def test_model_predicts_base_rate_when_training_data_lacks_a_class(
    spark, tmp_path, labels, score
):
    training_df = events(*[make_event(is_anomaly_simulated=label) for label in labels])
    anomaly.AnomalyModel.train(training_df).save(spark, str(tmp_path / "model"))
    model = anomaly.AnomalyModel.load(spark, str(tmp_path / "model"))

    scored_df = model.score(events(make_event(model_metadata=None)))
    assert collect_sorted_rows(scored_df, "score", "predicted") == [
        (score, bool(score))
    ]
