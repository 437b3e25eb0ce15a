"""Geometry and motion in the station frame: sensors at the origin, bearings from the x axis."""

from __future__ import annotations

from collections.abc import Mapping

from trackweave.config import STRAIGHT_YAW_RATE_THRESHOLD
from trackweave.functions.numbers import double
from trackweave.schemas import STATE_COLUMNS


def wrap_angle(angle: str) -> str:
    """Normalize an angle to [-pi, pi)."""
    return f"(({angle}) - 2 * pi() * floor((({angle}) + pi()) / (2 * pi())))"


def norm(x: str, y: str) -> str:
    return f"sqrt(pow({x}, 2) + pow({y}, 2))"


def bearing(x: str, y: str) -> str:
    """Return the angle of a point from the x axis, or 0 at the origin."""
    return f"if({x} = 0 AND {y} = 0, 0D, atan2({y}, {x}))"


def by_sensor(values: Mapping[str, float | str]) -> str:
    """Select the lidar or radar value based on ``sensor_type``."""
    return f"if(sensor_type = 'R', {double(values['R'])}, {double(values['L'])})"


# Cartesian position computed from the measurement components z0 and z1.
MEASURED_POSITION = {
    "p1": by_sensor({"L": "z0", "R": "z0 * cos(z1)"}),
    "p2": by_sensor({"L": "z1", "R": "z0 * sin(z1)"}),
}

VELOCITY = {"vx": "vel * cos(yaw)", "vy": "vel * sin(yaw)"}

# Euclidean distance between the estimate and ground truth; null if ground truth is missing.
POSITION_ERROR = norm("px - px_gt", "py - py_gt")


def propagate_state(
    dt: float | str, accel: float | str = 0, yaw_accel: float | str = 0, of: str = ""
) -> dict[str, str]:
    """Propagate the five state components by ``dt`` seconds along an arc or a straight line.

    Reads the state from ``STATE_COLUMNS``, or from the fields of the struct ``of`` if given.
    """
    px, py, vel, yaw, yaw_rate = (
        f"{of}.{name}" if of else name for name in STATE_COLUMNS
    )
    dt = double(dt)
    is_turning = f"abs({yaw_rate}) > {double(STRAIGHT_YAW_RATE_THRESHOLD)}"
    new_yaw = f"{yaw} + {yaw_rate} * {dt}"
    radius = f"{vel} / {yaw_rate}"
    distance = f"{vel} * {dt}"
    state = {
        "px": f"{px} + if({is_turning}, {radius} * (sin({new_yaw}) - sin({yaw})), {distance} * cos({yaw}))",
        "py": f"{py} + if({is_turning}, {radius} * (cos({yaw}) - cos({new_yaw})), {distance} * sin({yaw}))",
        "vel": vel,
        "yaw": new_yaw,
        "yaw_rate": yaw_rate,
    }
    if accel:
        delta = f"{double(accel)} * {dt}"
        state["px"] += f" + {delta} * {dt} / 2 * cos({yaw})"
        state["py"] += f" + {delta} * {dt} / 2 * sin({yaw})"
        state["vel"] += f" + {delta}"
    if yaw_accel:
        delta = f"{double(yaw_accel)} * {dt}"
        state["yaw"] += f" + {delta} * {dt} / 2"
        state["yaw_rate"] += f" + {delta}"
    return {name: f"({sql})" for name, sql in state.items()}


def extrapolate_position(dt: float | str, of: str = "") -> dict[str, str]:
    """Extrapolate ``px`` and ``py`` by ``dt`` seconds, assuming no acceleration."""
    state = propagate_state(dt, of=of)
    return {"px": state["px"], "py": state["py"]}
