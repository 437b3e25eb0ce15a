from __future__ import annotations

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import STATE_COLUMNS, state_to_dict, upper_triangle
from tests.support import assert_rows_equal
from trackweave.plans import fleet


@pytest.fixture(scope="module")
def sound(tables):
    return [
        state for state in tables["track_states"] if brute_force.is_valid_state(state)
    ]


def spread(row: dict) -> dict:
    return (
        row | state_to_dict(row["x"]) | upper_triangle(np.reshape(row["cov"], (5, 5)))
    )


@pytest.mark.parametrize(
    ("query", "sensor"), [(fleet.init_from_lidar, "L"), (fleet.init_from_radar, "R")]
)
def test_initializes_state_from_first_reading(query, sensor, result_of, filtered):
    expected = [
        spread(rows[0])
        for rows in filtered.values()
        if rows[0]["sensor_type"] == sensor
    ]
    assert_rows_equal(result_of(query), expected, "track_id")


def test_validate_states_assigns_first_matching_reject_reason(result_of, tables):
    def validate_state(state):
        if brute_force.is_valid_state(state):
            return dict(reject_reason=None) | state_to_dict(state["x"])
        x = state["x"] or []
        cov = state["cov"] or []
        reason = "not_positive_definite"
        if state["ts_us"] is None:
            reason = "bad_timestamp"
        elif (len(x), len(cov)) != (5, 25):
            reason = "bad_dimension"
        elif not brute_force.is_finite(*x, *cov):
            reason = "bad_number"
        elif np.abs(np.reshape(cov, (5, 5)) - np.reshape(cov, (5, 5)).T).max() > 1e-9:
            reason = "asymmetric"
        return dict(reject_reason=reason) | dict.fromkeys(STATE_COLUMNS)

    expected = [state | validate_state(state) for state in tables["track_states"]]
    assert_rows_equal(
        result_of(fleet.validate_states), expected, "track_id", tolerance=0
    )


def test_flattens_valid_states_into_columns(result_of, sound):
    assert_rows_equal(
        result_of(fleet.flatten_state), map(spread, sound), "track_id", tolerance=0
    )


def test_project_motion_matches_motion_model(result_of, sound):
    expected = [
        state
        | state_to_dict(brute_force.move(state["x"], 1.5, *accel))
        | dict(scenario=scenario)
        for state in sound
        for scenario, accel in [("coast", (0, 0)), ("push", (0.45, 0.55))]
    ]
    assert_rows_equal(result_of(fleet.project_motion), expected, "track_id scenario")


def test_converts_states_to_radar_frame(result_of, sound):
    names = ("rho", "phi", "rho_dot")
    expected = [
        state | dict(zip(names, brute_force.state_to_radar(state["x"])))
        for state in sound
    ]
    assert_rows_equal(result_of(fleet.to_radar_frame), expected, "track_id")


def expected_prediction(state: dict, horizon_ms: int) -> dict:
    prior = brute_force.predict(state["x"], state["cov"], horizon_ms / 1000)
    minor, major = np.sqrt(5.991 * np.linalg.eigvalsh(prior.cov[:2, :2]))
    predicted = dict(
        x=prior.mean, cov=prior.cov, ts_us=state["ts_us"] + 1000 * horizon_ms
    )
    return spread(state | predicted) | dict(
        horizon_ms=horizon_ms, semi_major=major, semi_minor=minor
    )


def test_predict_states_matches_reference(result_of, sound):
    expected = [expected_prediction(state, 2000) for state in sound]
    assert_rows_equal(result_of(fleet.predict_states), expected, "track_id")


def test_forecasts_at_multiple_horizons(result_of, sound):
    expected = [
        expected_prediction(state, ms)
        for state in sound
        for ms in (500, 1000, 2000, 5000)
    ]
    assert_rows_equal(result_of(fleet.forecast_fleet), expected, "track_id horizon_ms")


def test_predicts_measurement_for_each_sensor(result_of, sound):
    expected = []
    for state in sound:
        for sensor in "LR":
            reading = brute_force.predict_measurement(
                brute_force.predict(state["x"], state["cov"], 0.5), sensor
            )
            expected.append(
                dict(state, sensor_type=sensor, z2=None, s02=None, s12=None, s22=None)
                | {f"z{i}": value for i, value in enumerate(reading.z)}
                | {f"s{i}{j}": value for (i, j), value in np.ndenumerate(reading.s)}
            )
    assert_rows_equal(
        result_of(fleet.expected_reading), expected, "track_id sensor_type"
    )


@pytest.mark.parametrize(
    ("query", "sensor"),
    [(fleet.update_with_lidar, "L"), (fleet.update_with_radar, "R")],
)
def test_updates_state_with_next_scan(query, sensor, result_of, sound, tables):
    scans = brute_force.group_valid_readings(
        s for s in tables["scans"] if s["sensor_type"] == sensor
    )
    expected = []
    for state in sound:
        new_scans = [
            scan for scan in scans[state["track_id"]] if scan["seq"] > state["seq"]
        ]
        expected += map(spread, brute_force.run(new_scans[:1], state=state))
    assert_rows_equal(result_of(query), expected, "track_id")


def test_merge_upserts_scanned_tracks_and_preserves_others(result_of, sound, tables):
    expected = {
        s["track_id"]: spread(s) | dict(outcome="kept", n_applied=0) for s in sound
    }
    for track_id, rows in brute_force.resume_tracks(
        tables["track_states"], tables["scans"]
    ).items():
        outcome = "updated" if track_id in expected else "inserted"
        expected[track_id] = spread(rows[-1]) | dict(
            outcome=outcome, n_applied=len(rows)
        )
    assert_rows_equal(
        result_of(fleet.merge_scans_into_states), expected.values(), "track_id"
    )


def test_incremental_loads_match_final_batch_state(result_of, filtered):
    expected = [
        spread(rows[-1]) | dict(n_readings=len(rows)) for rows in filtered.values()
    ]
    assert_rows_equal(result_of(fleet.incremental_state_table), expected, "track_id")
