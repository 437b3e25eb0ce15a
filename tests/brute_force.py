"""Naive reference implementations of the filter and related algorithms, to verify the library."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate, combinations
from types import SimpleNamespace

import numpy as np

STATE_COLUMNS = ("px", "py", "vel", "yaw", "yaw_rate")
DEFAULT_SETTINGS = dict(
    std_a=0.45,
    std_yawdd=0.55,
    std_laspx=0.15,
    std_laspy=0.15,
    std_radr=0.3,
    std_radphi=0.03,
    std_radrd=0.3,
    init_var=1.0,
)


def is_finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def wrap_angle(angle):
    return angle - 2 * np.pi * np.floor((angle + np.pi) / (2 * np.pi))


def is_valid(row: dict) -> bool:
    expected_size = {"L": 2, "R": 3}.get(row["sensor_type"])
    z = row["z"]
    return (
        row["ts_us"] is not None
        and z is not None
        and len(z) == expected_size
        and is_finite(*z)
    )


def is_valid_state(state: dict) -> bool:
    x, cov = state["x"] or [], state["cov"] or []
    if (
        state["ts_us"] is None
        or len(x) != 5
        or len(cov) != 25
        or not is_finite(*x, *cov)
    ):
        return False
    cov = np.reshape(cov, (5, 5))
    return np.abs(cov - cov.T).max() <= 1e-9 and np.linalg.eigvalsh(cov).min() > 1e-14


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def by_arrival(row: dict):
    return row["seq"]


def by_time(row: dict):
    return row["ts_us"], row["sensor_type"], row["seq"]


def group_valid_readings(rows, sort_key=by_arrival) -> dict[int, list[dict]]:
    """Return the deduplicated valid readings for each track, ordered by ``sort_key``."""
    deduplicated = {(row["track_id"], row["seq"]): row for row in rows if is_valid(row)}
    return group_rows(sorted(deduplicated.values(), key=sort_key), "track_id")


def resolve_settings(config: dict | None) -> dict:
    config = config or {}
    return {
        name: (
            config[name]
            if is_finite(config.get(name)) and config[name] > 0
            else default
        )
        for name, default in DEFAULT_SETTINGS.items()
    }


def state_to_dict(x) -> dict:
    return dict(zip(STATE_COLUMNS, map(float, x)))


def upper_triangle(cov) -> dict:
    return {f"c{i}{j}": float(cov[i][j]) for i in range(5) for j in range(i, 5)}


def measured_position(row: dict) -> tuple[float, float]:
    z = row["z"]
    if row["sensor_type"] == "L":
        return z[0], z[1]
    return z[0] * math.cos(z[1]), z[0] * math.sin(z[1])


def move(x, dt, accel=0.0, yaw_accel=0.0) -> list[float]:
    px, py, vel, yaw, yaw_rate = map(float, x)
    if abs(yaw_rate) > 0.001:
        dx = vel / yaw_rate * (math.sin(yaw + yaw_rate * dt) - math.sin(yaw))
        dy = vel / yaw_rate * (math.cos(yaw) - math.cos(yaw + yaw_rate * dt))
    else:
        dx = vel * dt * math.cos(yaw)
        dy = vel * dt * math.sin(yaw)
    accel_displacement = accel * dt * dt / 2
    return [
        px + dx + accel_displacement * math.cos(yaw),
        py + dy + accel_displacement * math.sin(yaw),
        vel + accel * dt,
        yaw + yaw_rate * dt + yaw_accel * dt * dt / 2,
        yaw_rate + yaw_accel * dt,
    ]


def state_to_radar(x) -> list[float]:
    px, py, vel, yaw, _ = map(float, x)
    rho = math.sqrt(px * px + py * py)
    if rho == 0:
        return [0.0, 0.0, 0.0]
    return [
        rho,
        math.atan2(py, px),
        vel * (px * math.cos(yaw) + py * math.sin(yaw)) / rho,
    ]


def _sigma_point_mean(points: np.ndarray) -> np.ndarray:
    return (
        points[0]
        + np.array([math.fsum(column) for column in (points - points[0]).T]) / 6
    )


def predict(x, cov, dt, settings=DEFAULT_SETTINGS) -> SimpleNamespace:
    augmented_cov = np.diag(
        [0, 0, 0, 0, 0, settings["std_a"] ** 2, settings["std_yawdd"] ** 2]
    )
    augmented_cov[:5, :5] = np.reshape(cov, (5, 5))
    scaled_sqrt_cov = math.sqrt(3) * np.linalg.cholesky(augmented_cov).T
    offsets = np.vstack([np.zeros(7), scaled_sqrt_cov, -scaled_sqrt_cov])
    points = np.array(
        [move(p[:5], dt, p[5], p[6]) for p in (offsets + [*x, 0, 0]).tolist()]
    )
    d = points - points[0]
    d[:, 3] = wrap_angle(d[:, 3])
    return SimpleNamespace(
        points=points,
        d=d,
        mean=_sigma_point_mean(points),
        cov=d.T @ d / 6,
        cross=offsets[:, :5].T @ d / 6,
    )


def predict_measurement(
    prior, sensor, settings=DEFAULT_SETTINGS, proper_angles=False
) -> SimpleNamespace:
    if sensor == "L":
        points, noise_keys = prior.points[:, :2], ["std_laspx", "std_laspy"]
    else:
        points = np.array([state_to_radar(point) for point in prior.points.tolist()])
        noise_keys = ["std_radr", "std_radphi", "std_radrd"]
    mean = _sigma_point_mean(points)
    e = points - points[0]
    if sensor == "R" or not proper_angles:
        e[:, 1] = wrap_angle(e[:, 1])
    if sensor == "R" and proper_angles:
        mean[1] = points[0, 1] + math.fsum(e[:, 1]) / 6
    return SimpleNamespace(
        z=mean, e=e, s=e.T @ e / 6 + np.diag([settings[k] ** 2 for k in noise_keys])
    )


def step(
    state: dict, row: dict, settings=DEFAULT_SETTINGS, proper_angles=False
) -> dict:
    prior = predict(
        state["x"], state["cov"], (row["ts_us"] - state["ts_us"]) / 1e6, settings
    )
    predicted = predict_measurement(prior, row["sensor_type"], settings, proper_angles)
    residual = np.array(row["z"]) - predicted.z
    if proper_angles and row["sensor_type"] == "R":
        residual[1] = wrap_angle(residual[1])
    s_inv = np.linalg.inv(predicted.s)
    gain = prior.d.T @ predicted.e / 6 @ s_inv
    return dict(
        x=prior.mean + gain @ residual,
        cov=prior.cov - gain @ predicted.s @ gain.T,
        prior=prior,
        residual=residual,
        nis=float(residual @ s_inv @ residual),
        log_det_s=float(np.linalg.slogdet(predicted.s)[1]),
    )


def start(row: dict, settings=DEFAULT_SETTINGS) -> dict:
    vel_and_yaw = [row["z"][2], row["z"][1]] if row["sensor_type"] == "R" else [0, 0]
    x = np.array([*measured_position(row), *vel_and_yaw, 0.0])
    return dict(x=x, cov=settings["init_var"] * np.eye(5), nis=None)


def run(
    rows, settings=DEFAULT_SETTINGS, state=None, proper_angles=False, gate=None
) -> list[dict]:
    """Run the filter over one track and return each row with its posterior estimate."""
    estimates = []
    for row in rows:
        posterior = (
            start(row, settings)
            if state is None
            else step(state, row, settings, proper_angles)
        )
        gated = (
            bool(gate)
            and len(estimates) >= 10
            and posterior["nis"] > gate >= state["nis"]
        )
        if gated:
            posterior.update(x=posterior["prior"].mean, cov=posterior["prior"].cov)
        state = {**row, **posterior, **state_to_dict(posterior["x"]), "gated": gated}
        estimates.append(state)
    return estimates


def run_all_tracks(rows, sort_key=by_arrival, **options) -> dict[int, list[dict]]:
    return {
        track_id: run(track, **options)
        for track_id, track in group_valid_readings(rows, sort_key).items()
    }


def run_imm(
    rows: list[dict], settings: dict[int, dict], dwell_seconds: float
) -> list[dict]:
    """Run an interacting multiple model filter on one track, with an explicit transition matrix."""
    n_models, estimates = len(settings), []
    model_states = [
        rows[0] | start(rows[0], model_settings) for model_settings in settings.values()
    ]
    weights = np.full(n_models, 1 / n_models)
    for row in rows:
        if estimates:
            resample_prob = 1 - math.exp(
                -abs(row["ts_us"] - model_states[0]["ts_us"]) / 1e6 / dwell_seconds
            )
            joint_probs = (
                (1 - resample_prob) * np.eye(n_models) + resample_prob / n_models
            ) * weights
            model_states = [
                row
                | step(
                    _mix_states(model_states, probs / probs.sum()),
                    row,
                    model_settings,
                    proper_angles=True,
                )
                for probs, model_settings in zip(joint_probs, settings.values())
            ]
            weights = joint_probs.sum(axis=1) * [
                math.exp(-(s["nis"] + s["log_det_s"]) / 2) for s in model_states
            ]
            weights /= weights.sum()
        combined = state_to_dict(_mix_states(model_states, weights)["x"])
        best_model = dict(
            config_id=list(settings)[weights.argmax()], config_weight=weights.max()
        )
        estimates.append(
            row | combined | best_model | dict(yaw=wrap_angle(combined["yaw"]))
        )
    return estimates


def _mix_states(model_states: list[dict], weights) -> dict:
    x = sum(
        weight * model_state["x"] for weight, model_state in zip(weights, model_states)
    )
    cov = sum(
        w * (s["cov"] + np.outer(s["x"] - x, s["x"] - x))
        for w, s in zip(weights, model_states)
    )
    return dict(x=x, cov=cov, ts_us=model_states[0]["ts_us"])


def run_reordered(rows: list[dict]) -> list[dict]:
    """Run the filter on one track in event-time order, skipping readings more than 0.5 s late."""
    running_max_ts = accumulate((row["ts_us"] for row in rows), max)
    flagged = [
        dict(row, too_late=max_ts - row["ts_us"] > 500_000)
        for row, max_ts in zip(rows, running_max_ts)
    ]
    on_time = sorted((row for row in flagged if not row["too_late"]), key=by_time)
    return run(on_time) + [
        row | dict.fromkeys(STATE_COLUMNS) for row in flagged if row["too_late"]
    ]


def resume_tracks(states, scans) -> dict[int, list[dict]]:
    """Return estimates for each track with new scans, resuming from a valid stored state if any."""
    valid_states = {
        state["track_id"]: state for state in states if is_valid_state(state)
    }
    estimates = {}
    for track_id, rows in group_valid_readings(scans).items():
        state = valid_states.get(track_id)
        if new_scans := [
            row for row in rows if state is None or row["seq"] > state["seq"]
        ]:
            estimates[track_id] = [
                row | dict(resumed=track_id in valid_states)
                for row in run(new_scans, state=state)
            ]
    return estimates


def smooth(estimates: list[dict]) -> list[dict]:
    x, smoothed = estimates[-1]["x"], [estimates[-1]]
    for row, next_row in zip(estimates[-2::-1], estimates[:0:-1]):
        prior = next_row["prior"]
        x = row["x"] + prior.cross @ np.linalg.solve(prior.cov, x - prior.mean)
        smoothed.append({**row, **state_to_dict(x)})
    return smoothed[::-1]


def flat(groups: dict) -> list[dict]:
    return [row for rows in groups.values() for row in rows]


def position_error(row: dict) -> float | None:
    if not is_finite(row["px_gt"], row["py_gt"]):
        return None
    return math.hypot(row["px"] - row["px_gt"], row["py"] - row["py_gt"])


def rms(values) -> float | None:
    values = [value for value in values if value is not None]
    return (
        math.sqrt(sum(value * value for value in values) / len(values))
        if values
        else None
    )


def is_suspect(row: dict) -> bool:
    return (
        row["nis"] is not None
        and row["nis"] > {"L": 5.991, "R": 7.815}[row["sensor_type"]]
    )


def sensor_errors(row: dict) -> dict[str, float | None]:
    """Return the error in each measured component. Errors are None without valid ground truth."""
    components = (
        ("px", "py") if row["sensor_type"] == "L" else ("rho", "phi", "rho_dot")
    )
    px, py, vx, vy = (row[f"{name}_gt"] for name in ("px", "py", "vx", "vy"))
    if not is_finite(px, py, vx, vy) or not (rho := math.hypot(px, py)):
        return dict.fromkeys(components)
    z = row["z"]
    if row["sensor_type"] == "L":
        return dict(px=z[0] - px, py=z[1] - py)
    bearing_error = float(wrap_angle(z[1] - math.atan2(py, px)))
    return dict(
        rho=z[0] - rho, phi=bearing_error, rho_dot=z[2] - (px * vx + py * vy) / rho
    )


def backtest(estimates: list[dict]) -> list[dict]:
    """Extrapolate each estimate of a track to the first ground-truth position 1 to 1.5 s later."""
    truth_rows = [row for row in estimates if is_finite(row["px_gt"], row["py_gt"])]
    truth_rows.sort(key=lambda row: (row["ts_us"], row["seq"]))
    forecasts = []
    for row in estimates:
        idx = bisect_left(
            truth_rows, row["ts_us"] + 1_000_000, key=lambda other: other["ts_us"]
        )
        if (
            idx < len(truth_rows)
            and (dt := (truth_rows[idx]["ts_us"] - row["ts_us"]) / 1e6) <= 1.5
        ):
            predicted = state_to_dict(move(row["x"], dt))
            outcome = dict(
                target_seq=truth_rows[idx]["seq"],
                error_m=position_error(truth_rows[idx] | predicted),
            )
            forecasts.append(row | predicted | outcome | dict(dt=dt))
    return forecasts


def close_pairs(ticks: list[dict], get_station_id) -> list[dict]:
    """Return all pairs of positions within two metres at the same station and tick."""
    ticks = sorted(ticks, key=lambda row: row["track_id"])
    by_station_tick = group_rows(
        ticks, lambda row: (get_station_id(row["track_id"]), row["tick_us"])
    )
    return [
        dict(
            track_a=a["track_id"],
            track_b=b["track_id"],
            station_id=station_id,
            tick_us=tick_us,
            distance_m=distance,
        )
        for (station_id, tick_us), rows in by_station_tick.items()
        if station_id is not None
        for a, b in combinations(rows, 2)
        if (distance := math.hypot(a["px"] - b["px"], a["py"] - b["py"])) <= 2
    ]


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if start == end else min(max(((point - start) / (end - start)).real, 0), 1)
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker(points: list[complex], tolerance: float) -> set[int]:
    retained_indices = {0, len(points) - 1}
    spans = [(0, len(points) - 1)]
    while spans:
        a, b = spans.pop()
        deviations = (
            (distance_to_segment(points[i], points[a], points[b]), i)
            for i in range(a + 1, b)
        )
        distance, farthest_idx = max(deviations, default=(0, a))
        if distance > tolerance:
            retained_indices.add(farthest_idx)
            spans += [(a, farthest_idx), (farthest_idx, b)]
    return retained_indices


def max_matching_score(scores: list[dict]) -> float:
    """Return the total score of a maximum-weight bipartite matching of entries to their keys."""
    totals = {frozenset(): 0.0}
    for candidates in scores:
        for matched, total in list(totals.items()):
            for key in candidates.keys() - matched:
                totals[matched | {key}] = max(
                    totals.get(matched | {key}, 0), total + candidates[key]
                )
    return max(totals.values())
