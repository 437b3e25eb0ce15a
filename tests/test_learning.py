"""Model tests on synthetic tracks, covering data leakage and insufficient training data."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, simulate_readings, create_df, collect_rows
from trackweave.operators import learning
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TRUTH_COLUMNS


@pytest.fixture(scope="module")
def rows():
    """Simulate ten tracks with one outlier each. Even IDs move faster; 5 and 10 are held out."""
    tracks = [
        simulate_readings(key, 40, (40, 0, 1 if key % 2 else 6, 0, 0.1))
        for key in range(1, 11)
    ]
    for track in tracks:
        track[20]["z"][0] += 3
    return [row for track in tracks for row in track]


@pytest.mark.parametrize(
    ("learn", "outputs"),
    [
        (learning.learn_forecast, ["px", "py"]),
        (learning.detect_bad_readings, ["score"]),
    ],
)
def test_held_out_ground_truth_does_not_leak_into_predictions(
    spark, rows, learn, outputs
):
    altered = [
        row | dict.fromkeys(TRUTH_COLUMNS, 7.0) if row["track_id"] % 5 == 0 else row
        for row in rows
    ]
    results = (
        collect_rows(learn(create_df(spark, dataset))) for dataset in (rows, altered)
    )
    assert_rows_equal(*results, "track_id seq", columns=outputs)


def test_detects_outliers_without_ground_truth(spark, rows):
    unlabelled_df = create_df(
        spark, [row | dict.fromkeys(TRUTH_COLUMNS) for row in rows]
    )
    result = collect_rows(learning.detect_bad_readings(unlabelled_df))
    assert {row["is_bad"] for row in result} == {None}
    assert {row["seq"] for row in result if row["score"] > 0.9} == {20}


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [({5: "secret"}, {None}), ({1: "slow", 5: "secret"}, {"slow"})],
)
def test_only_training_labels_are_predicted(spark, rows, labels, predicted):
    tracks_df = create_df(
        spark, [(key, 1, label) for key, label in labels.items()], "tracks"
    )
    result = collect_rows(learning.classify_objects(create_df(spark, rows), tracks_df))
    assert len(result) == 10
    assert {row["predicted_class"] for row in result} == predicted


def test_identical_tracks_form_one_cluster(spark):
    replicated_rows = [
        row | dict(track_id=key) for key in range(6) for row in simulate_readings(1, 12)
    ]
    result = collect_rows(
        learning.cluster_motion_patterns(
            Tracker().estimates(create_df(spark, replicated_rows))
        )
    )
    assert len(result) == 6
    assert {(r["f_speed"], r["cluster_id"], r["centre_distance"]) for r in result} == {
        (0, 0, 0)
    }
