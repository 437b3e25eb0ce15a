from __future__ import annotations

from statistics import fmean

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import flat
from tests.support import assert_rows_equal
from trackweave.plans import learned

LIMITS = dict(px=0.75, py=0.75, rho=1.5, phi=0.15, rho_dot=1.5)


def test_learned_forecast_outperforms_baseline_on_held_out_tracks(result_of, filtered):
    result = result_of(learned.learn_forecast)
    expected = [
        case | dict(baseline_error=case["error_m"], held_out=track_id % 5 == 0)
        for track_id, rows in filtered.items()
        for case in brute_force.backtest(rows)
    ]
    assert_rows_equal(
        result,
        expected,
        "track_id seq",
        columns=["target_seq", "held_out", "baseline_error"],
    )
    readings = {(row["track_id"], row["seq"]): row for row in flat(filtered)}
    for row in result:
        target = readings[row["track_id"], row["target_seq"]]
        assert row["error_m"] == pytest.approx(brute_force.position_error(target | row))
    held_out = [row for row in result if row["held_out"]]
    assert sum(r["error_m"] for r in held_out) <= 0.95 * sum(
        r["baseline_error"] for r in held_out
    )


def test_bad_readings_score_higher_on_held_out_tracks(result_of, filtered):
    def is_bad(row):
        errors = brute_force.sensor_errors(row)
        if None in errors.values():
            return None
        return any(abs(error) > LIMITS[name] for name, error in errors.items())

    result = result_of(learned.detect_bad_readings)
    expected = [
        dict(r, is_bad=is_bad(r), held_out=r["track_id"] % 5 == 0)
        for r in flat(filtered)
    ]
    assert_rows_equal(result, expected, "track_id seq", columns=["held_out", "is_bad"])
    assert all(0 <= row["score"] <= 1 for row in result)
    good_scores, bad_scores = (
        np.sort(
            [
                row["score"]
                for row in result
                if row["held_out"] and row["is_bad"] is label
            ]
        )
        for label in (False, True)
    )
    assert np.searchsorted(good_scores, bad_scores).mean() / len(good_scores) >= 0.95


def test_classifier_meets_accuracy_threshold_on_held_out_tracks(
    result_of, tables, filtered
):
    labels = {row["track_id"]: row["object_class"] for row in tables["tracks"]}
    result = result_of(learned.classify_objects)
    expected = [
        dict(track_id=k, held_out=k % 5 == 0, object_class=labels.get(k))
        for k in filtered
    ]
    assert_rows_equal(
        result, expected, "track_id", columns=["held_out", "object_class"]
    )
    training_labels = {row["object_class"] for row in result if not row["held_out"]} - {
        None
    }
    assert {row["predicted_class"] for row in result} <= training_labels
    held_out = [row for row in result if row["held_out"] and row["object_class"]]
    assert (
        fmean(row["predicted_class"] == row["object_class"] for row in held_out) >= 0.65
    )


def k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(200):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[nearest == k].mean(axis=0) for k in np.unique(nearest)]
        )
    return squared_distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_best_k_means_restart(result_of, filtered):
    result = result_of(learned.cluster_motion_patterns)
    eligible_track_ids = sorted(
        key for key, rows in filtered.items() if len(rows) >= 10
    )
    assert sorted(row["track_id"] for row in result) == eligible_track_ids
    states = [
        np.abs([estimate["x"] for estimate in filtered[row["track_id"]]])
        for row in result
    ]
    features = np.array(
        [(x[:, 2].mean(), x[:, 2].max(), x[:, 4].mean()) for x in states]
    )
    points = np.array(
        [(row["f_speed"], row["f_peak"], row["f_turn"]) for row in result]
    )
    assert points == pytest.approx(
        (features - features.mean(axis=0)) / features.std(axis=0), abs=1e-6
    )

    clusters = np.array([row["cluster_id"] for row in result])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array([points[clusters == k].mean(axis=0) for k in range(4)])
    distances = np.linalg.norm(points - centroids[clusters], axis=1)
    assert [row["centre_distance"] for row in result] == pytest.approx(distances)
    assert (distances**2).sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(20)
    )
