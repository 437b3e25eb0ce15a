"""Tables of filter states: one row for each track, with ``ts_us``, the mean ``x`` and ``cov``.

Apart from the checks, everything here expects sound states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.config import CHI2_95, DEFAULT_CONFIG, SECOND_US, FilterConfig
from trackweave.functions.geometry import (
    MEASURED_POSITION,
    bearing,
    by_sensor,
    propagate_state,
    norm,
)
from trackweave.functions.numbers import all_finite, double, seconds_between
from trackweave.kernel import stored
from trackweave.kernel.arrays import with_columns
from trackweave.kernel.tracks import setting_columns
from trackweave.operators.frames import (
    derive,
    with_pushdown_barrier,
    to_named_columns,
    null_safe_join,
    build_schema,
)
from trackweave.operators.readings import valid_readings
from trackweave.schemas import (
    COVARIANCE_COLUMNS,
    MEASUREMENT_COLUMNS,
    STATE_COLUMNS,
    TRACK_KEY,
)

_MAX_ASYMMETRY = 1e-9

# A pivot below this share of its diagonal entry is rounding noise, and the matrix is singular.
_MIN_PIVOT = 1e-14

_STATE_ARRAYS = {"x": "array<double>", "cov": "array<double>"}
_SLICE_ROWS = 1024


def validate_states(states: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for a sound state."""
    # Unrolled, this test would make the generated code too long for the JVM to compile well.
    upper = ", ".join(str(5 * i + j) for i, j in combinations(range(5), 2))
    asymmetry = f"array_max(transform(array({upper}), k -> abs(cov[k] - cov[k % 5 * 5 + k div 5])))"
    positive = " AND ".join(
        f"_a{i}{i} > abs(cov[{6 * i}]) * {double(_MIN_PIVOT)}" for i in range(5)
    )
    judged = derive(
        _with_pivots(states),
        reject_reason=f"""CASE
            WHEN ts_us IS NULL THEN 'bad_timestamp'
            WHEN (array_size(x) = 5 AND array_size(cov) = 25) IS NOT TRUE THEN 'bad_dimension'
            WHEN NOT ({all_finite("x")} AND {all_finite("cov")}) THEN 'bad_number'
            WHEN {asymmetry} > {double(_MAX_ASYMMETRY)} THEN 'asymmetric'
            WHEN ({positive}) IS NOT TRUE THEN 'not_positive_definite'
        END""",
    )
    return with_pushdown_barrier(
        judged.select(*states.columns, "reject_reason"), "reject_reason"
    )


def valid_states(states: DataFrame) -> DataFrame:
    return validate_states(states).filter("reject_reason IS NULL").drop("reject_reason")


def invalid_states(states: DataFrame) -> DataFrame:
    """Keep unsound states, whole, with their ``reject_reason``."""
    return validate_states(states).filter("reject_reason IS NOT NULL")


def flatten_state(states: DataFrame) -> DataFrame:
    """Spread ``x`` into px, py, vel, yaw and yaw_rate."""
    return derive(
        states, **{name: f"get(x, {i})" for i, name in enumerate(STATE_COLUMNS)}
    )


def flatten_covariance(states: DataFrame) -> DataFrame:
    """Spread the upper triangle of ``cov`` into c00 to c44."""
    return derive(
        states,
        **{
            name: f"get(cov, {5 * i + j})"
            for name, (i, j) in COVARIANCE_COLUMNS.items()
        },
    )


def initial_states(
    readings: DataFrame,
    keys: Sequence[str] = TRACK_KEY,
    config: FilterConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The state that each track starts in, with the ``sensor_type`` of its first valid reading.

    Lidar gives a position at rest. Radar also lends its range rate as speed and its bearing as yaw.
    """
    vel = by_sensor({"L": 0, "R": "z2"})
    yaw = by_sensor({"L": 0, "R": "z1"})
    identity = ", ".join(double(0 if i % 6 else config.init_var) for i in range(25))
    return derive(
        _first_readings(valid_readings(readings), keys),
        x=f"array({', '.join(MEASURED_POSITION.values())}, {vel}, {yaw}, 0D)",
        cov=f"array({identity})",
    ).drop(*MEASUREMENT_COLUMNS)


def project_motion(
    states: DataFrame,
    dt: float | str,
    accel: float | str = 0,
    yaw_accel: float | str = 0,
) -> DataFrame:
    """Add px to yaw_rate as they will be after ``dt`` seconds under the given accelerations."""
    return derive(flatten_state(states), **propagate_state(dt, accel, yaw_accel))


def to_radar_frame(states: DataFrame) -> DataFrame:
    """Add the ``rho``, ``phi`` and ``rho_dot`` that a radar at the origin would see."""
    return derive(
        derive(flatten_state(states), rho=norm("px", "py")),
        phi=f"if(rho = 0, 0D, {bearing('px', 'py')})",
        rho_dot="if(rho = 0, 0D, vel * (px * cos(yaw) + py * sin(yaw)) / rho)",
    )


def predict_states(
    states: DataFrame, dt: float | str, config: FilterConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Move ``ts_us``, ``x`` and ``cov`` on by ``dt`` seconds, without a shuffle."""
    states = states.drop("root")  # It would be that of the old covariance.
    later = derive(
        states, ts_us=f"try_add(ts_us, bigint(rint({double(dt)} * {SECOND_US})))"
    )
    kept = [name for name in states.columns if name not in _STATE_ARRAYS]
    predicted = _map_states(later, dt, config, stored.predicted, kept, _STATE_ARRAYS)
    return predicted.select(states.columns)


def uncertainty_ellipse(states: DataFrame) -> DataFrame:
    """Add the ``semi_major`` and ``semi_minor`` axes of each position's 95 % ellipse."""
    centre = "(cov[0] + cov[6]) / 2"
    radius = norm("(cov[0] - cov[6]) / 2", "cov[1]")
    scale = double(CHI2_95["L"])
    return derive(
        states,
        semi_major=f"sqrt({scale} * ({centre} + {radius}))",
        semi_minor=f"sqrt({scale} * greatest({centre} - {radius}, 0D))",
    )


def expected_reading(
    states: DataFrame, dt: float | str, config: FilterConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Replace each state by the reading that its row's ``sensor_type`` should give after ``dt``.

    That is z0 to z2 with the covariance s00 to s22; a lidar's third component is null.
    """
    kept = [name for name in states.columns if name not in _STATE_ARRAYS]
    outputs = dict.fromkeys(
        [*MEASUREMENT_COLUMNS, *stored.READING_COVARIANCE], "double"
    )
    return _map_states(states, dt, config, stored.expected, kept, outputs)


def update_states(
    states: DataFrame,
    scans: DataFrame,
    keys: Sequence[str] = TRACK_KEY,
    config: FilterConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Advance each state to its track's next valid scan and correct it. Others give no row."""
    before = derive(states, state_seq="seq", state_us="ts_us")
    marks = before.select(*keys, "state_seq")
    unseen = null_safe_join(valid_readings(scans), marks, keys, "inner").filter(
        "seq > state_seq"
    )
    pairs = null_safe_join(
        _first_readings(unseen, keys),
        before.select(*keys, "state_us", "x", "cov"),
        keys,
        "inner",
    )
    dt = seconds_between("state_us", "ts_us")
    kept = [*keys, "seq", "ts_us"]
    return _map_states(pairs, dt, config, stored.corrected, kept, _STATE_ARRAYS)


def _first_readings(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Fixed-width values keep this a hash aggregation, which needs no sort.
    firsts = {name: f"min_by({name}, seq)" for name in ("ts_us", *MEASUREMENT_COLUMNS)}
    grouped = valid.groupBy(*keys).agg(
        *to_named_columns(
            seq="min(seq)", **firsts, sensor_type="min_by(sensor_type = 'R', seq)"
        )
    )
    return derive(grouped, sensor_type="if(sensor_type, 'R', 'L')").filter(
        "seq IS NOT NULL"
    )


def _with_pivots(states: DataFrame) -> DataFrame:
    """Eliminate along the lower triangle of ``cov``, leaving its pivots in _a00 to _a44."""
    lower = [(i, j) for i in range(5) for j in range(i + 1)]
    states = derive(states, **{f"_a{i}{j}": f"get(cov, {5 * i + j})" for i, j in lower})
    for k in range(4):
        remainder = {
            f"_a{i}{j}": f"_a{i}{j} - _a{i}{k} * try_divide(_a{j}{k}, _a{k}{k})"
            for i, j in lower
            if j > k
        }
        states = derive(states, **remainder)
    return states


def _map_states(
    rows: DataFrame,
    dt: float | str,
    config: FilterConfig,
    stage: Callable[[pa.Table, FilterConfig], dict[str, np.ndarray]],
    kept: Sequence[str],
    outputs: Mapping[str, str],
) -> DataFrame:
    """The ``kept`` columns of each row and the ``outputs`` of a filter stage on it."""
    blank_reading = {"sensor_type": "'L'"} | dict.fromkeys(MEASUREMENT_COLUMNS, "0D")
    added = {
        "dt": double(dt),
        **{
            name: sql for name, sql in blank_reading.items() if name not in rows.columns
        },
        **{name: double(sql) for sql, name in setting_columns([config]).items()},
    }
    inputs = derive(rows, **added).select(
        *dict.fromkeys([*kept, *_STATE_ARRAYS, *blank_reading, *added])
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _SLICE_ROWS):
                part = pa.Table.from_batches([batch.slice(offset, _SLICE_ROWS)])
                with np.errstate(all="ignore"):
                    results = stage(part, config)
                wanted = {name: results[name] for name in outputs}
                yield from with_columns(part.select(kept), **wanted).to_batches()

    return inputs.mapInArrow(apply, build_schema(inputs, kept, outputs))
