"""Test data association and multi-object tracking on synthetic scenes."""

from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import group_rows
from tests.support import (
    START_US,
    assert_rows_equal,
    simulate_readings,
    create_df,
    collect_rows,
    make_state,
)
from trackweave.operators import association, graph, unlabelled
from trackweave.operators.unlabelled import (
    NEW_TRACK_VARIANCES,
    track_unlabelled_detections,
)

GATE_THRESHOLDS = {"L": 9.21, "R": 11.345}


def create_single_station_dfs(spark, states: list[dict]):
    tracks = [(row["track_id"], 1, None) for row in states]
    return create_df(spark, states, "track_states"), create_df(spark, tracks, "tracks")


def test_gated_pairs_include_detections_just_inside_gate_boundary(spark):
    rng = np.random.default_rng(1)
    states = []
    detections = []
    expected = []
    for track_id in range(300):
        cov_factor = rng.normal(size=(5, 5)) * 10 ** rng.uniform(-3, 0.7, size=(5, 1))
        x = rng.normal(size=5) * [20, 20, 8, 5, 1] * rng.choice([0.02, 1, 1], size=5)
        states.append(
            make_state(track_id, x)
            | dict(cov=(cov_factor @ cov_factor.T).ravel().tolist())
        )
        for after_us in (0, int(rng.integers(10**6)), 10**6):
            prior = brute_force.predict(x, states[-1]["cov"], after_us / 1e6)
            for sensor, axis in [("L", 0), ("L", 1), ("R", 0), ("R", 1)]:
                gate = brute_force.predict_measurement(prior, sensor)
                offset = gate.s[axis] * np.sqrt(
                    0.999 * GATE_THRESHOLDS[sensor] / gate.s[axis, axis]
                )
                z = (gate.z + rng.choice([-1, 1]) * offset).tolist()
                expected.append((len(detections), track_id))
                detections.append(
                    (len(detections), track_id, START_US + after_us, sensor, z)
                )
    pairs = association.gated_pairs(
        create_df(spark, detections, "detections"),
        create_df(spark, states, "track_states"),
        create_df(
            spark, [(track_id, track_id, None) for track_id in range(300)], "tracks"
        ),
    )
    assert (
        sorted(map(tuple, pairs.select("detection_id", "track_id").collect()))
        == expected
    )


def test_assignment_stays_optimal_when_dense_sweep_is_split(spark):
    rng = np.random.default_rng(2)
    positions = [(40.0 * (i // 5) + rng.normal(), rng.normal()) for i in range(40)]
    states = [
        make_state(i, [*pos, 0, 0, 0], [0.3] * 5) for i, pos in enumerate(positions)
    ]
    detection_rows = [
        (i, 1, START_US, "L", rng.normal(pos, 0.7).tolist())
        for i, pos in enumerate(positions)
    ]
    detections = create_df(spark, detection_rows, "detections")
    pairs = association.gated_pairs(
        detections, *create_single_station_dfs(spark, states)
    )

    candidates = group_rows(collect_rows(pairs), "detection_id")
    scores = [
        {p["track_id"]: GATE_THRESHOLDS["L"] - p["nis"] for p in candidates[i]}
        for i in range(40)
    ]
    optimal_score = sum(
        brute_force.max_matching_score(scores[i : i + 5]) for i in range(0, 40, 5)
    )
    result = collect_rows(
        association.assign_detections(detections, pairs, task_rows=20)
    )
    assigned_track_ids = [
        row["track_id"] for row in result if row["track_id"] is not None
    ]
    assert len(result) == 40 and len(set(assigned_track_ids)) == len(assigned_track_ids)
    assert [row["sweep_score"] for row in result] == pytest.approx([optimal_score] * 40)


def test_oversized_component_is_not_solved_in_single_task(spark, monkeypatch):
    in_task_pair_counts = []
    original_choose = association._choose_in_tasks

    def choose_spy(pairs):
        in_task_pair_counts.append(pairs.count())
        return original_choose(pairs)

    # Adjacent detections share a candidate track, so the first two sweeps each form one large component.
    rng = np.random.default_rng(3)
    sweep_sizes = [24, 24, 2]
    detection_rows = [
        (100 * t + i, 1, START_US + t, "L")
        for t, n in enumerate(sweep_sizes)
        for i in range(n)
    ]
    pair_rows = [
        (*row, row[0] % 100 + offset, rng.uniform(0, 9))
        for row in detection_rows
        for offset in (0, 1)
    ]
    base_schema = "detection_id LONG, station_id LONG, ts_us LONG, sensor_type STRING, track_id LONG"
    pairs = create_df(spark, pair_rows, f"{base_schema}, nis DOUBLE")
    detections = create_df(
        spark, [(*row, [0.0, 0.0]) for row in detection_rows], "detections"
    )

    expected = collect_rows(association.assign_detections(detections, pairs))
    monkeypatch.setattr(association, "_choose_in_tasks", choose_spy)
    result = collect_rows(
        association.assign_detections(detections, pairs, task_rows=10)
    )
    assert_rows_equal(result, expected, "detection_id")
    assert in_task_pair_counts == [4]


def test_track_identity_is_preserved_in_clutter(spark):
    initial_states = {
        track_id: (30 + 8 * track_id, -10, 1.5, 0.5 * track_id, 0.05)
        for track_id in (1, 2, 3)
    }
    rows = [
        row
        for track_id, x in initial_states.items()
        for row in simulate_readings(track_id, 200 if track_id < 3 else 60, x)
    ]
    rows += [
        dict(rows[2 * i], track_id=None, z=[-50.0 - 9 * i, 70.0]) for i in range(50)
    ]
    rows = [dict(row, detection_id=i, station_id=1) for i, row in enumerate(rows)]
    inputs = create_df(spark, rows, "detections"), *create_single_station_dfs(
        spark, [make_state(1, initial_states[1], [0.1] * 5)]
    )

    result = collect_rows(track_unlabelled_detections(*inputs))
    by_true_track = group_rows(
        result, lambda row: rows[row["detection_id"]]["track_id"]
    )
    assert not any(row["confirmed"] for row in by_true_track.pop(None))
    for track_id, track_rows in by_true_track.items():
        longest_track = max(
            group_rows(track_rows, "first_detection_id").values(), key=len
        )
        assert len(longest_track) >= 0.95 * len(track_rows)
        assert {row["track_id"] for row in longest_track} == {
            1 if track_id == 1 else None
        }
        assert sum(row["ended"] for row in longest_track) == 1
        errors = (
            brute_force.position_error(rows[row["detection_id"]] | row)
            for row in longest_track
        )
        assert brute_force.rms(errors) < 0.3


def test_tracks_small_input_with_duplicates_and_nulls_without_grid_join_or_wide_rows(
    spark, monkeypatch
):
    original_materialize = graph.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    for module in (graph, unlabelled):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    rows = [
        (i, 1, START_US + 100_000 * i, "L", [30 + i / 10, 5.0]) for i in (0, 1, 1, 2, 3)
    ]
    rows += [(i, 1, START_US + 10_000 * i, "L", [60.0, 5.0]) for i in (4, 4, 5)]
    rows += [(6, None, START_US, "L", [30.0, 5.0]), (7, 1, None, "L", [30.0, 5.0])]
    rows += [(8, 1, START_US, None, [30.0, 5.0]), (9, 1, START_US, "L", None)]
    station_dfs = create_single_station_dfs(spark, [make_state(7, (60, 5, 0, 0, 0))])
    result = track_unlabelled_detections(
        create_df(spark, rows, "detections"), *station_dfs
    )
    columns = (
        "detection_id",
        "first_detection_id",
        "track_id",
        "started",
        "confirmed",
        "ended",
    )
    assert sorted(map(tuple, result.select(*columns).collect())) == [
        (0, 0, None, True, False, False),
        *[(1, 0, None, False, False, False)] * 2,
        (2, 0, None, False, True, False),
        (3, 0, None, False, True, True),
        *[(4, 4, 7, False, True, False)] * 2,
        (5, 4, 7, False, True, True),
        (6, 6, None, True, False, True),
    ]
    assert not any(
        "_cell_u" in df._jdf.queryExecution().toString() for df in materialized_dfs
    )
    assert not {"z0", "p1", "offer"} & {
        name for df in materialized_dfs for name in df.columns
    }


def test_states_match_labelled_tracking_for_dense_station_and_long_track(spark):
    positions = [
        (10 + 8 * (track_id % 20), -60 + 8 * (track_id // 20))
        for track_id in range(400)
    ]
    rows = [
        row
        for track_id, pos in enumerate(positions)
        for row in simulate_readings(track_id, 12, (*pos, 1, 0, 0))[::2]
    ]
    rows += simulate_readings(-1, 400, x=(-40, -80, 2, 0, 0.15), period_us=450_000)[::2]
    rows = [dict(row, detection_id=i, station_id=1) for i, row in enumerate(rows)]
    detections = create_df(spark, rows, "detections")
    result = track_unlabelled_detections(
        detections, *create_single_station_dfs(spark, [])
    )
    expected = []
    for track_id, track in group_rows(rows, "track_id").items():
        initial_rows = [row for row in track if row["ts_us"] <= START_US + 10**6]
        elapsed_s = [(row["ts_us"] - START_US) / 1e6 for row in initial_rows]
        (vx, vy), _ = np.polyfit(
            elapsed_s, [brute_force.measured_position(row) for row in initial_rows], 1
        )
        x = [*track[0]["z"], np.hypot(vx, vy), np.arctan2(vy, vx), 0]
        initial_state = make_state(track_id, x, NEW_TRACK_VARIANCES)
        filtered = brute_force.run(track, state=initial_state, proper_angles=True)
        expected += [
            dict(row, first_detection_id=track[0]["detection_id"]) for row in filtered
        ]
    columns = ["first_detection_id", *brute_force.STATE_COLUMNS]
    assert_rows_equal(collect_rows(result), expected, "detection_id", columns=columns)
