from __future__ import annotations

import math
from itertools import groupby, product
from statistics import fmean, median

import numpy as np
import pytest

from tests import brute_force, brute_lines
from tests.brute_force import is_finite, flat, group_rows, position_error, rms
from tests.brute_lines import GROUND_TRUTH_COLUMNS
from tests.support import (
    assert_rows_equal,
    simulate_readings,
    create_df,
    datetime_to_micros,
    collect_rows,
)
from trackweave.config import FilterConfig
from trackweave.operators.calibration import learn_noise_without_truth
from trackweave.operators.tracking import Tracker
from trackweave.plans import quality
from trackweave.sources.tables import read_tables


def with_position_error(rows) -> list[dict]:
    return [
        row | dict(error=position_error(row))
        for row in rows
        if position_error(row) is not None
    ]


def with_error_and_velocity(rows) -> list[dict]:
    return [
        row
        | dict(
            vx=row["vel"] * math.cos(row["yaw"]), vy=row["vel"] * math.sin(row["yaw"])
        )
        for row in with_position_error(rows)
        if is_finite(*(row[name] for name in GROUND_TRUTH_COLUMNS))
    ]


def assert_quantile(value, population, probability, slack):
    assert min(abs(value - x) for x in population) <= 1e-6
    assert sum(x < value - 1e-6 for x in population) <= (probability + slack) * len(
        population
    )
    assert sum(x <= value + 1e-6 for x in population) >= (probability - slack) * len(
        population
    )


def test_rmse_of_estimates_and_raw_readings(result_of, filtered):
    expected = []
    for track_id, rows in filtered.items():
        scored = with_error_and_velocity(rows)
        summary = dict(track_id=track_id, n_estimates=len(rows), n_scored=len(scored))
        for name in ("px", "py", "vx", "vy"):
            summary[f"rmse_{name}"] = rms(
                row[name] - row[f"{name}_gt"] for row in scored
            )
        for axis, name in enumerate(("px", "py")):
            errors = (
                brute_force.measured_position(row)[axis] - row[f"{name}_gt"]
                for row in scored
            )
            summary[f"raw_rmse_{name}"] = rms(errors)
        expected.append(summary)
    assert_rows_equal(result_of(quality.track_rmse), expected, "track_id")


def test_worst_tracks_returns_top_five_by_rmse_per_station(
    result_of, filtered, station_of
):
    summaries = [
        dict(
            track_id=key,
            n_scored=len(errors),
            position_rmse=rms(errors),
            max_error=max(errors),
        )
        for key, rows in filtered.items()
        if len(errors := [row["error"] for row in with_position_error(rows)]) >= 10
    ]
    summaries.sort(key=lambda row: (-row["position_rmse"], row["track_id"]))
    expected = [
        row | dict(station_id=station_id, place=rank)
        for station_id, rows in group_rows(
            summaries, lambda r: station_of(r["track_id"])
        ).items()
        for rank, row in enumerate(rows[:5], 1)
    ]
    assert_rows_equal(result_of(quality.worst_tracks), expected, "track_id")


def test_convergence_by_step_and_first_sensor(result_of, filtered):
    numbered = [
        row | dict(group=(rows[0]["sensor_type"], min(step, 50)))
        for rows in filtered.values()
        for step, row in enumerate(rows)
    ]
    expected = [
        dict(
            first_sensor=sensor,
            step_no=step,
            n_scored=len(rows),
            position_rmse=rms(r["error"] for r in rows),
            velocity_rmse=rms(
                math.hypot(r["vx"] - r["vx_gt"], r["vy"] - r["vy_gt"]) for r in rows
            ),
        )
        for (sensor, step), rows in group_rows(
            with_error_and_velocity(numbered), "group"
        ).items()
    ]
    assert_rows_equal(
        result_of(quality.convergence_curve), expected, "first_sensor step_no"
    )


def test_fusion_gain_compares_fused_and_single_sensor_rmse(result_of, tables):
    expected, unstable_keys = [], set()
    for sensors, tags in dict(both=("L", "R"), lidar=("L",), radar=("R",)).items():
        tracks = brute_force.group_valid_readings(
            r for r in tables["readings"] if r["sensor_type"] in tags
        )
        for track_id, readings in tracks.items():
            rows = brute_force.run(readings)
            rmse = rms(map(position_error, rows))
            counts = dict(
                n_estimates=len(rows), n_scored=len(with_position_error(rows))
            )
            expected.append(
                dict(counts, track_id=track_id, sensors=sensors, position_rmse=rmse)
            )
            # Sparse readings can make the filter unstable: a 1-ULP input change alters the result.
            if sensors != "both" and rmse:
                perturbed = brute_force.run(
                    [r | dict(z=np.nextafter(r["z"], 0)) for r in readings]
                )
                if abs(rms(map(position_error, perturbed)) - rmse) > 1e-6:
                    unstable_keys.add((track_id, sensors))

    def filter_stable(rows):
        return [
            row
            for row in rows
            if (row["track_id"], row["sensors"]) not in unstable_keys
        ]

    result = result_of(quality.fusion_gain)
    assert len(unstable_keys) <= 0.01 * len(expected)
    assert_rows_equal(
        result, expected, "track_id sensors", columns=["n_estimates", "n_scored"]
    )
    assert_rows_equal(
        filter_stable(result), filter_stable(expected), "track_id sensors"
    )


def test_nis_at_station_and_fleet_grain(result_of, filtered, station_of):
    steps = [
        row | dict(group=(grain, station_id, row["sensor_type"]))
        for track_id, rows in filtered.items()
        for row in rows[1:]
        for grain, station_id in [("station", station_of(track_id)), ("fleet", None)]
    ]
    expected = [
        dict(
            zip(("grain", "station_id", "sensor_type"), group),
            n_steps=len(rows),
            n_over=sum(map(brute_force.is_suspect, rows)),
            mean_nis=fmean(row["nis"] for row in rows),
            share_over=fmean(map(brute_force.is_suspect, rows)),
        )
        for group, rows in group_rows(steps, "group").items()
    ]
    assert_rows_equal(
        result_of(quality.nis_consistency), expected, "grain station_id sensor_type"
    )


def test_position_nees_and_coverage_per_track(result_of, filtered):
    def compute_nees(row):
        error = np.array([row["px"] - row["px_gt"], row["py"] - row["py_gt"]])
        return error @ np.linalg.solve(row["cov"][:2, :2], error)

    expected = []
    for track_id, rows in group_rows(
        with_position_error(flat(filtered)), "track_id"
    ).items():
        nees = np.array([compute_nees(row) for row in rows])
        inside_ellipse = nees <= 5.991
        counts = dict(
            track_id=track_id, n_scored=len(rows), n_inside=inside_ellipse.sum()
        )
        expected.append(
            counts | dict(mean_nees=nees.mean(), coverage=inside_ellipse.mean())
        )
    assert_rows_equal(result_of(quality.position_nees), expected, "track_id")


def test_error_quantiles_are_within_rank_tolerance(result_of, filtered, station_of):
    groups = group_rows(
        with_position_error(flat(filtered)),
        lambda r: (station_of(r["track_id"]), r["sensor_type"]),
    )
    result = result_of(quality.error_quantiles)
    assert len(result) == len(groups)
    for row in result:
        errors = [
            estimate["error"]
            for estimate in groups[row["station_id"], row["sensor_type"]]
        ]
        assert row["n_scored"] == len(errors)
        for name, probability in dict(p50=0.5, p90=0.9, p99=0.99).items():
            assert_quantile(row[name], errors, probability, slack=0.002)


def test_delay_quantiles_are_within_rank_tolerance(result_of, tables):
    def get_group_key(row):
        return (
            row["broker_ts"].replace(minute=0, second=0, microsecond=0),
            row["sensor_type"],
        )

    parsed = brute_lines.parse_messages(tables["sensor_messages"])
    groups = group_rows(brute_lines.filter_accepted(parsed), get_group_key)
    result = result_of(quality.delay_quantiles)
    assert len(result) == len(groups)
    for row in result:
        messages = groups[row["hour_start"], row["sensor_type"]]
        delays = [
            datetime_to_micros(message["broker_ts"]) - message["ts_us"]
            for message in messages
        ]
        assert (row["n_messages"], row["max_us"]) == (len(delays), max(delays))
        for name, probability in dict(p50_us=0.5, p99_us=0.99, p999_us=0.999).items():
            assert_quantile(row[name], delays, probability, slack=0.0005)


def test_divergence_episodes(result_of, filtered):
    expected = []
    for track_id, rows in group_rows(
        with_position_error(flat(filtered)), "track_id"
    ).items():
        for is_diverged, group in groupby(rows, lambda row: row["error"] > 0.5):
            if is_diverged and len(run := list(group)) >= 3:
                bounds = dict(
                    track_id=track_id, first_seq=run[0]["seq"], last_seq=run[-1]["seq"]
                )
                max_error = max(row["error"] for row in run)
                recovered = run[-1] is not rows[-1]
                expected.append(
                    dict(
                        bounds,
                        n_estimates=len(run),
                        max_error=max_error,
                        recovered=recovered,
                    )
                )
    assert_rows_equal(
        result_of(quality.divergence_episodes), expected, "track_id first_seq"
    )


def test_backtest_uses_first_ground_truth_after_one_second(result_of, filtered):
    expected = [
        case for rows in filtered.values() for case in brute_force.backtest(rows)
    ]
    assert_rows_equal(result_of(quality.forecast_backtest), expected, "track_id seq")


def test_configs_are_ranked_by_mean_error(result_of, tables):
    expected = []
    for config in tables["filter_configs"]:
        rows = flat(
            brute_force.run_all_tracks(
                tables["readings"], settings=brute_force.resolve_settings(config)
            )
        )
        errors = [row["error"] for row in with_position_error(rows)]
        share_over = fmean(
            brute_force.is_suspect(row) for row in rows if row["nis"] is not None
        )
        expected.append(
            dict(
                config,
                n_scored=len(errors),
                mean_error=fmean(errors),
                share_over=share_over,
            )
        )
    expected.sort(key=lambda row: (row["mean_error"], row["config_id"]))
    ranked = [row | dict(place=rank) for rank, row in enumerate(expected, 1)]
    assert_rows_equal(result_of(quality.noise_config_sweep), ranked, "config_id")


def test_tuned_noise_is_no_worse_than_grid_or_neighbours(
    spark, data_dir, filtered, station_of
):
    def compute_cost(steps):
        return fmean(min(nis, 25) + log_det_s for nis, log_det_s in steps)

    tuned_df = quality.tune_process_noise(spark, data_dir)
    neighbours = [
        (
            f"least(greatest(std_a * {a}D, 0.1D), 3D)",
            f"least(greatest(std_yawdd * {b}D, 0.1D), 3D)",
        )
        for a, b in [(1, 1), (1.25, 1), (0.8, 1), (1, 1.25), (1, 0.8)]
    ]
    candidates = [*neighbours, *product([0.2, 0.45, 0.9, 1.8], [0.15, 0.3, 0.55])]
    readings_df, tracks_df = read_tables(spark, data_dir, "readings", "tracks")
    estimates_df = Tracker(
        config=tuple(FilterConfig(*params) for params in candidates)
    ).estimates(
        readings_df.join(tracks_df, "track_id").join(tuned_df, "station_id"),
        ["nis", "log_det_s", "step"],
        carry=["station_id"],
    )
    candidate_steps = group_rows(
        collect_rows(estimates_df.filter("step > 0")), "station_id"
    )
    steps = (row for rows in filtered.values() for row in rows[1:])
    default_steps = group_rows(steps, lambda row: station_of(row["track_id"]))

    result = collect_rows(tuned_df)
    assert sorted(row["station_id"] for row in result) == sorted(
        default_steps.keys() - {None}
    )
    for row in result:
        default_rows, candidate_rows = (
            default_steps[row["station_id"]],
            candidate_steps[row["station_id"]],
        )
        costs = [
            compute_cost((r["nis"][i], r["log_det_s"][i]) for r in candidate_rows)
            for i in range(len(candidates))
        ]
        assert row["n_steps"] == len(default_rows)
        assert row["default_cost"] == pytest.approx(
            compute_cost((r["nis"], r["log_det_s"]) for r in default_rows)
        )
        assert row["cost"] == pytest.approx(costs[0])
        assert row["cost"] <= min(row["default_cost"], min(costs) + 0.01)
        assert 0.1 <= row["std_a"] <= 3 and 0.1 <= row["std_yawdd"] <= 3


def test_noise_learned_without_ground_truth_matches_actual_noise(
    result_of, filtered, station_of
):
    counts, errors = {}, {}
    for row in flat(filtered):
        if (station_id := station_of(row["track_id"])) is not None:
            for component, error in brute_force.sensor_errors(row).items():
                counts[station_id, component] = (
                    counts.get((station_id, component), 0) + 1
                )
                errors.setdefault((station_id, component), []).extend(
                    [error] * (error is not None)
                )
    result = {
        (r["station_id"], r["component"]): r
        for r in result_of(quality.learn_noise_without_truth)
    }
    assert {key: row["n_readings"] for key, row in result.items()} == counts
    eligible_keys = {
        (station_of(key), component)
        for key, rows in filtered.items()
        for sensor_rows in group_rows(rows, "sensor_type").values()
        if len({row["ts_us"] for row in sensor_rows}) >= 4
        for component in brute_force.sensor_errors(sensor_rows[0])
    }
    for key, row in result.items():
        assert (
            0 < row["deviation"] < math.inf
            if key in eligible_keys
            else row["deviation"] is None
        )
    ratios = [
        result[key]["deviation"]
        / (1.4826 * np.median(np.abs(np.subtract(samples, median(samples)))))
        for key, samples in errors.items()
        if len(samples) >= 500
    ]
    assert sum(abs(ratio - 1) <= 0.25 for ratio in ratios) >= 0.9 * len(ratios)


def test_noise_is_learned_at_one_minute_sampling_interval(spark):
    rows = simulate_readings(
        1, 600, x=(30, 5, 0, 0, 0), period_us=30_000_000
    ) + simulate_readings(2, 6)
    tracks_df = create_df(spark, [(1, 1, None), (2, 2, None)], "tracks")
    result = collect_rows(learn_noise_without_truth(create_df(spark, rows), tracks_df))
    estimated_std = {
        (row["station_id"], row["component"]): row["deviation"] for row in result
    }
    for component, true_std in dict(
        px=0.15, py=0.15, rho=0.3, phi=0.03, rho_dot=0.3
    ).items():
        assert estimated_std[1, component] == pytest.approx(true_std, rel=0.25)
        assert estimated_std[2, component] is None
