"""Tests for state table operators, using synthetic states and hand-computed expected values."""

from __future__ import annotations

import math

import pytest

from tests import brute_force
from tests.support import START_US, create_df, make_reading, collect_rows, make_state
from trackweave.config import FilterConfig
from trackweave.operators import states


def table(spark, *rows):
    return create_df(spark, list(rows), "track_states")


def test_prediction_from_rest(spark):
    [row] = collect_rows(
        states.predict_states(table(spark, make_state(1, [0] * 5)), dt=1)
    )
    assert row["ts_us"] == START_US + 1_000_000
    assert row["x"] == pytest.approx([0] * 5)
    assert row["cov"][::6] == pytest.approx([2.050625, 1, 1.2025, 2.075625, 1.3025])
    assert (row["cov"][2], row["cov"][19]) == pytest.approx((1.10125, 1.15125))


def test_large_y_variance_wraps_lidar_residual_and_moves_estimate_away(spark):
    states_df = table(spark, make_state(1, [0] * 5, variances=(1, 4, 1, 1, 1)))
    readings_df = create_df(spark, [make_reading(1, 1, START_US, "L", [0, 1])])
    [row] = collect_rows(states.update_states(states_df, readings_df))
    assert row["x"][1] == pytest.approx(-1.218455, abs=1e-6)


def test_yaw_rate_threshold_is_exclusive(spark):
    states_df = table(
        spark,
        make_state(1, [0, 0, 1, 0, math.pi / 2]),
        make_state(2, [0, 0, 1, 0, 0.001]),
    )
    turning, straight = (
        states.project_motion(states_df, dt=1)
        .orderBy("track_id")
        .select("px", "py")
        .collect()
    )
    assert tuple(turning) == pytest.approx((2 / math.pi, 2 / math.pi))
    assert tuple(straight) == (1, 0)


def test_radar_coordinates_are_zero_only_at_origin(spark):
    states_df = table(
        spark, make_state(1, [3, 4, 2, 0, 0]), make_state(2, [-0.0, 0, 2, 0, 0])
    )
    radar_df = (
        states.to_radar_frame(states_df)
        .orderBy("track_id")
        .select("rho", "phi", "rho_dot")
    )
    off_origin, at_origin = radar_df.collect()
    assert tuple(off_origin) == pytest.approx((5, 0.927295, 1.2), abs=1e-6)
    assert tuple(at_origin) == (0, 0, 0)


def test_prediction_supports_per_row_time_step_and_noise(spark):
    state_rows = [make_state(key, [5, 5, 2, 1, 0.3]) for key in (1, 2)]
    config = FilterConfig(std_a="track_id / 4")
    for row in collect_rows(
        states.predict_states(table(spark, *state_rows), "-track_id", config)
    ):
        settings = brute_force.DEFAULT_SETTINGS | dict(std_a=row["track_id"] / 4)
        prior = brute_force.predict(
            state_rows[0]["x"], state_rows[0]["cov"], -row["track_id"], settings
        )
        assert row["cov"] == pytest.approx(prior.cov.ravel())
