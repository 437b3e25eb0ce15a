"""Batch tracker tests on synthetic data: hand-computed cases, keys, divergence and long tracks."""

from __future__ import annotations

import math
import random
from dataclasses import asdict

import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.brute_force import STATE_COLUMNS, flat, upper_triangle
from tests.support import (
    START_US,
    assert_rows_equal,
    simulate_readings,
    create_df,
    make_reading,
    collect_rows,
    make_state,
)
from trackweave.config import FilterConfig
from trackweave.kernel.models import GatedModel, StandardModel, IMMModel
from trackweave.operators import states, switching
from trackweave.operators.smoothing import smooth_tracks
from trackweave.operators.tracking import Tracker
from trackweave.plans import history
from trackweave.schemas import COVARIANCE_COLUMNS, TIME_ORDER
from trackweave.session import temporary_settings

READING_KEY = "track_id seq"


def numbered(tracks: dict) -> list[dict]:
    return [
        row | upper_triangle(row["cov"]) | dict(step=step)
        for rows in tracks.values()
        for step, row in enumerate(rows)
    ]


def inject_overflow(rows: list[dict], seq: int) -> list[dict]:
    """Mutate ``rows`` to overflow at ``seq`` with a huge lidar position, then a radar reading."""
    rows[seq - 1].update(sensor_type="L", z=[1e200, 0.0])
    rows[seq].update(sensor_type="R", z=[1.0, 0.0, 0.0])
    return rows


@pytest.fixture(scope="module")
def long_rows():
    """Two long counter-rotating tracks with an outlier and duplicates, plus a short track."""
    rows = simulate_readings(1, 2400, period_us=125_000)
    rows += simulate_readings(None, 900, (30, 5, -1.5, 1, -0.2), period_us=150_000)
    rows[1300]["z"][0] += 6
    return rows + simulate_readings(3, 30) + rows[500:520]


def test_final_states_match_hand_computed_values(spark):
    cases = {
        1: ([(0, "L", [1, 2])], [1, 2, 0, 0, 0], dict(c00=1, c01=0)),
        2: ([(0, "R", [5, math.atan2(4, 3), 2])], [3, 4, 2, 0.927295, 0], dict(c44=1)),
        3: (
            [(0, "L", [1, 2]), (0, "L", [2, 4])],
            [1.977995, 3.955990, 0, 0, 0],
            dict(c11=0.022005),
        ),
        4: (
            [(0, "L", [0, 0]), (10**6, "L", [1, 1])],
            [0.989147, 0.977995, 0.531203, 0, 0],
            {},
        ),
        5: (
            [(0, "L", [0, 0]), (0, "R", [0, 0, 0])],
            [-0.447882, -0.447882, 0, 0, 0],
            dict(c00=0.603588, c01=-0.396412),
        ),
    }
    rows = [
        make_reading(key, seq, *r)
        for key, case in cases.items()
        for seq, r in enumerate(case[0])
    ]
    final_states = (
        Tracker()
        .final_states(create_df(spark, rows))
        .transform(states.flatten_covariance)
    )
    result = {row["track_id"]: row for row in collect_rows(final_states)}
    for key, (_, x, cov) in cases.items():
        assert result[key]["x"] == pytest.approx(x, abs=1e-6)
        assert {name: result[key][name] for name in cov} == pytest.approx(cov, abs=1e-6)


def test_supports_custom_key_columns(spark):
    rows = (
        simulate_readings(1, 20) + simulate_readings(2, 20) + simulate_readings(3, 20)
    )
    expected = brute_force.run_all_tracks(rows)
    key_exprs = ["nullif(string(track_id div 2), '1') AS site", "track_id % 2 AS `a b`"]
    readings = create_df(spark, rows).selectExpr("*", *key_exprs)
    composite_key_df = Tracker(["site", "a b"]).estimates(readings, carry=["track_id"])
    assert_rows_equal(
        collect_rows(composite_key_df),
        flat(expected),
        READING_KEY,
        columns=STATE_COLUMNS,
    )
    unkeyed_df = Tracker([]).estimates(readings.filter("track_id = 2").drop("track_id"))
    assert unkeyed_df.columns == ["seq", "ts_us", *STATE_COLUMNS]
    assert_rows_equal(collect_rows(unkeyed_df), expected[2], "seq")


def test_results_are_independent_of_arrow_batch_size(spark):
    rows = [row for key in range(40) for row in simulate_readings(key, 1 + key % 13)]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        result = collect_rows(
            Tracker(task_rows=30).estimates(create_df(spark, rows[::-1] + rows))
        )
    assert_rows_equal(result, flat(brute_force.run_all_tracks(rows)), READING_KEY)


def test_divergence_stops_only_affected_track_and_is_reported(spark):
    readings = create_df(
        spark,
        inject_overflow(simulate_readings(1, 12), seq=7) + simulate_readings(2, 12),
    )
    result = collect_rows(Tracker().estimates(readings))
    assert sorted(row["seq"] for row in result if row["track_id"] == 1) == list(
        range(7)
    )
    assert_rows_equal(
        [r for r in result if r["track_id"] == 2],
        brute_force.run(simulate_readings(2, 12)),
        READING_KEY,
    )
    assert [
        (r["track_id"], r["seq"]) for r in collect_rows(Tracker().breakdowns(readings))
    ] == [(1, 7)]
    with pytest.raises(PythonException, match="broke down at track_id=1, seq=7"):
        Tracker(strict=True).estimates(readings).collect()


def test_diverged_track_stays_stopped_when_resumed(spark):
    readings = create_df(spark, inject_overflow(simulate_readings(1, 12), seq=7))
    saved_states = Tracker().final_states(readings.filter("seq < 9"))
    advance_result = Tracker().advance(readings.filter("seq >= 9"), saved_states)
    assert advance_result.estimates.isEmpty()
    [final_state] = collect_rows(advance_result.states)
    assert (
        final_state["seq"],
        final_state["n_readings"],
        final_state["broken_seq"],
    ) == (6, 7, 7)


@pytest.mark.parametrize("task_rows", [500_000, 800])
def test_long_tracks_match_sequential_filter(spark, long_rows, task_rows):
    tracker = Tracker(model=GatedModel(), task_rows=task_rows)
    outputs = [*STATE_COLUMNS, *COVARIANCE_COLUMNS, "step", "nis", "gated"]
    result = collect_rows(
        tracker.estimates(create_df(spark, long_rows), outputs, carry=["px_gt"])
    )
    assert_rows_equal(
        result,
        numbered(brute_force.run_all_tracks(long_rows, gate=30)),
        READING_KEY,
        1e-8,
    )


def test_segments_too_short_to_converge_are_still_exact(spark):
    rows = simulate_readings(1, 60, seqs=range(60, 0, -1))
    result = Tracker(order=TIME_ORDER, task_rows=30).estimates(
        create_df(spark, rows), [*STATE_COLUMNS, "step"]
    )
    assert_rows_equal(
        collect_rows(result), numbered({1: brute_force.run(rows)}), READING_KEY, 1e-8
    )


def test_long_tracks_resume_from_saved_states_and_handle_divergence(spark):
    saved_state = make_state(
        1, [40, -10, 2, 20 * math.pi, 0.15], ts_us=START_US + 500_000, seq=5
    )
    rows = simulate_readings(1, 2000, period_us=150_000)
    diverging_rows = inject_overflow(
        simulate_readings(2, 2000, period_us=150_000), seq=1411
    )
    advance_result = Tracker(task_rows=600).advance(
        create_df(spark, rows + diverging_rows),
        create_df(spark, [saved_state], "track_states"),
    )
    expected = brute_force.run(rows[6:], state=saved_state)
    result = [
        row
        for row in collect_rows(advance_result.estimates)
        if (row["track_id"], row["seq"]) != (2, 1410)
    ]
    assert_rows_equal(
        result, expected + brute_force.run(diverging_rows[:1410]), READING_KEY, 1e-8
    )
    resumed, diverged = collect_rows(advance_result.states.orderBy("track_id"))
    assert (resumed["seq"], resumed["n_readings"], resumed["broken_seq"]) == (
        1999,
        1994,
        None,
    )
    assert resumed["cov"] == pytest.approx(expected[-1]["cov"].ravel(), abs=1e-8)
    assert (diverged["seq"], diverged["n_readings"], diverged["broken_seq"]) == (
        1410,
        1411,
        1411,
    )


def test_heavily_duplicated_reading_is_applied_once(spark):
    rows = simulate_readings(1, 5)
    result = Tracker(task_rows=100).estimates(create_df(spark, rows + [rows[2]] * 500))
    assert_rows_equal(collect_rows(result), brute_force.run(rows), READING_KEY)


def test_multi_config_run_matches_separate_runs(spark, long_rows):
    configs = (FilterConfig(), FilterConfig(std_a=1.5, std_radr=0.5, init_var=0.5))
    tracker = Tracker(config=configs, task_rows=1600)
    result = collect_rows(
        tracker.estimates(create_df(spark, long_rows), [*STATE_COLUMNS, "nis"])
    )
    for i, config in enumerate(configs):
        config_result = [
            row | {name: row[name][i] for name in (*STATE_COLUMNS, "nis")}
            for row in result
        ]
        assert_rows_equal(
            config_result,
            flat(brute_force.run_all_tracks(long_rows, settings=asdict(config))),
            READING_KEY,
            1e-8,
        )


def test_long_tracks_are_smoothed_across_segments(spark, long_rows):
    result = collect_rows(
        smooth_tracks(create_df(spark, long_rows), Tracker(task_rows=800))
    )
    expected = [
        r
        for rows in brute_force.run_all_tracks(long_rows).values()
        for r in brute_force.smooth(rows)
    ]
    assert_rows_equal(result, expected, READING_KEY, 1e-8)


def test_proper_angles_wraps_bearing_modulo_two_pi(spark):
    rows = simulate_readings(1, 40, x=(-20, 3, 2, -math.pi / 2, 0))
    unwrapped_df = create_df(spark, rows).selectExpr(
        "* EXCEPT (z)",
        "if(sensor_type = 'R', array(z[0], z[1] + 2 * pi() * seq, z[2]), z) AS z",
    )
    result = Tracker(model=StandardModel(proper_angles=True)).estimates(unwrapped_df)
    assert_rows_equal(
        collect_rows(result), brute_force.run(rows, proper_angles=True), READING_KEY
    )


def test_switching_matches_reference_imm(spark):
    rows = simulate_readings(1, 40) + simulate_readings(2, 1600, period_us=150_000)
    configs = {7: FilterConfig(0.2, 0.1), 8: FilterConfig(2.0, 1.0, std_laspx=0.4)}
    tracker = Tracker(model=IMMModel(proper_angles=True, dwell_seconds=4))
    result = collect_rows(
        switching.track_switching(create_df(spark, rows), configs, tracker)
    )
    settings = {key: asdict(config) for key, config in configs.items()}
    tracks = brute_force.group_valid_readings(rows).values()
    assert_rows_equal(
        result,
        [r for t in tracks for r in brute_force.run_imm(t, settings, 4)],
        READING_KEY,
    )


def simulate_stop_and_go(track_id: int, count: int) -> list[dict]:
    """Simulate 10 Hz readings of a vehicle that is stationary for 40 s of every 120 s."""
    add_noise = random.Random(track_id).gauss
    rows = []
    x = [40, -10, 2, 0, 0.15]
    for seq in range(count):
        is_moving = seq % 1200 < 800
        x = brute_force.move([*x[:2], 2 * is_moving, x[3], 0.15 * is_moving], 0.1)
        means_and_stds = (
            (brute_force.state_to_radar(x), (0.3, 0.03, 0.3))
            if seq % 2
            else (x, (0.15, 0.15))
        )
        z = list(map(add_noise, *means_and_stds))
        rows.append(
            make_reading(track_id, seq, START_US + seq * 100_000, "LR"[seq % 2], z)
        )
    return rows


def test_approximate_tracking_matches_exact_rows_within_tolerance(spark, tmp_path):
    high_rate_rows = simulate_readings(
        0, 6000, period_us=20_000, seqs=[i * i for i in range(6000)]
    )
    rows = [*high_rate_rows, *inject_overflow(simulate_readings(9, 8000), seq=2000)]
    rows += [row for key in range(1, 7) for row in simulate_stop_and_go(key, 8000)]
    create_df(spark, rows).write.parquet(f"{tmp_path}/readings.parquet")
    result = collect_rows(history.track_long_approx(spark, str(tmp_path)))
    exact = history.track_batch(spark, str(tmp_path))
    exact = collect_rows(
        exact.selectExpr("*", "vel * cos(yaw) AS vx", "vel * sin(yaw) AS vy")
    )
    assert_rows_equal(result, exact, READING_KEY, 1e-4, columns=["ts_us", "px", "py"])
    # Exclude the reading before the overflow: its yaw is so large that rounding sets the heading.
    filtered_results = (
        [row for row in estimates if abs(row["px"]) < 1e100]
        for estimates in (result, exact)
    )
    assert_rows_equal(*filtered_results, READING_KEY, 1e-4)
    high_rate_result = [row for row in result if row["track_id"] == 0]
    assert_rows_equal(
        high_rate_result,
        brute_force.run(high_rate_rows),
        READING_KEY,
        1e-4,
        columns=["px", "py"],
    )


def test_estimates_are_bitwise_identical_with_and_without_other_tracks(spark):
    stationary_rows = simulate_readings(0, 400, x=(30, 5, 0, 0, 0))
    other_rows = [
        row for key in range(1, 701) for row in simulate_readings(key, 2 + key % 40)
    ]
    isolated_result = collect_rows(
        Tracker().estimates(create_df(spark, stationary_rows))
    )
    combined_result = collect_rows(
        Tracker()
        .estimates(create_df(spark, stationary_rows + other_rows))
        .filter("track_id = 0")
    )
    assert_rows_equal(combined_result, isolated_result, READING_KEY, tolerance=0)


def test_stationary_track_converges_in_at_most_four_passes(spark, as_if_large):
    readings = create_df(spark, simulate_readings(1, 6000, x=(30, 5, 0, 0, 0)))
    tracker = Tracker(task_rows=500)
    outputs = ["px", "py", "step"]
    long_tracks = tracker.workload(readings, outputs=outputs).long
    assert 2 < len(long_tracks._passes) <= 4
    segmented = collect_rows(long_tracks.estimates(["seq"]))
    expected = collect_rows(
        Tracker().estimates(readings, outputs).filter(f"seq < {len(segmented)}")
    )
    assert len(segmented) > 5000
    assert_rows_equal(segmented, expected, "seq")


@pytest.mark.parametrize("value", [0, -1.0, math.nan, math.inf])
def test_settings_must_be_positive_and_finite(value):
    with pytest.raises(ValueError, match="std_radr"):
        FilterConfig(std_radr=value)
