"""Run the filter over an Arrow table of complete tracks. Shared by batch and streaming jobs.

The table holds readings (``seq``, ``ts_us``, ``sensor_type``, ``z0`` to ``z2``), sorted so that
each track's rows are contiguous and in order. A track may start with a state row instead, which
has the columns of ``STATE_FIELDS``; it then resumes from that state.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackweave.config import SECOND_US, FilterConfig
from trackweave.kernel import models
from trackweave.kernel.arrays import (
    Groups,
    group_start_mask,
    column_to_ndarray,
    sort,
    concat_tables,
    values,
    with_columns,
)
from trackweave.kernel.scan import BOUNDARY_TOLERANCE, scan
from trackweave.schemas import COVARIANCE_COLUMNS, MEASUREMENT_COLUMNS, STATE_COLUMNS

# State row columns, in addition to the keys, seq and ts_us of the last applied reading. A track
# with a broken_seq diverged at that reading and accepts no further ones. The covariance's Cholesky
# factor (root) is optional; with it, a resumed track is bit-identical to an uninterrupted run.
STATE_FIELDS = {
    "x": "array<double>",
    "cov": "array<double>",
    "root": "array<double>",
    "mode": "array<double>",
    "n_readings": "bigint",
    "broken_seq": "bigint",
}

# Maximum number of readings per chunk in advance(); each takes about 400 bytes of RAM.
_ADVANCE_ROWS = 2_000_000

_SLOTS = {
    **{name: models.MEAN.start + i for i, name in enumerate(STATE_COLUMNS)},
    **{f"r{i}": models.RESIDUAL.start + i for i in range(3)},
    "nis": models.NIS,
    "log_det_s": models.LOG_DET_S,
    "weight": models.MODE,
}


class TrackDivergenceError(ArithmeticError):
    """A track's covariance is no longer positive definite, or its state is no longer finite."""


@dataclass(frozen=True)
class TrackFilter:
    """Apply a model and its configurations to tracks grouped by ``keys``."""

    keys: tuple[str, ...]
    model: models.StandardModel
    config: FilterConfig | tuple[FilterConfig, ...]
    strict: bool = False
    seam_tolerance: float = BOUNDARY_TOLERANCE

    @property
    def side_by_side(self) -> bool:
        """Whether outputs are arrays with one element for each configuration."""
        return not isinstance(self.config, FilterConfig)

    @property
    def configs(self) -> tuple[FilterConfig, ...]:
        return tuple(self.config) if self.side_by_side else (self.config,)

    def output_type(self, name: str) -> str:
        """Return the Spark type of an output column."""
        if name == "step":
            return "bigint"
        if name not in (*_SLOTS, *COVARIANCE_COLUMNS, "gated"):
            raise ValueError(f"the tracker has no output named {name!r}")
        scalar_type = "boolean" if name == "gated" else "double"
        return f"array<{scalar_type}>" if self.side_by_side else scalar_type

    def run(self, rows: pa.Table) -> FilterResult:
        """Run the filter, skipping duplicates and readings already applied to the stored state."""
        rows = _unseen(rows, self.keys)
        tracks = Groups.by(rows, self.keys)
        is_state = values(rows["sensor_type"].is_null())
        readings = pack_readings(rows, self.configs)
        ts_us = values(rows["ts_us"])
        readings[..., models.DT] = seconds_between(np.roll(ts_us, 1), ts_us)[:, None]
        step = tracks.position
        with np.errstate(all="ignore"):
            initial_states = self.model.start(readings[tracks.firsts])
            if is_state.any():
                initial_states[is_state[tracks.firsts]] = self._stored_memory(
                    rows.filter(is_state)
                )
                step = (
                    step + (values(rows["n_readings"], null=1) - 1)[tracks.first_of_row]
                )
            packed_states = scan(
                self.model, readings, tracks, initial_states, self.seam_tolerance
            )
        return FilterResult(self, rows, tracks, is_state, step, readings, packed_states)

    def advance(
        self,
        states: pa.Table | None,
        readings: pa.Table,
        columns: Sequence[str],
        outputs: Sequence[str],
        inherited: Sequence[str] = (),
    ) -> tuple[pa.Table, pa.Table]:
        """Apply ordered readings to state rows and return the estimates and all updated states.

        Each ``inherited`` column takes its value from the first row of the track.
        """
        estimates = []
        for offset in range(0, max(len(readings), 1), _ADVANCE_ROWS):
            rows = sort(
                concat_tables(states, readings.slice(offset, _ADVANCE_ROWS)), self.keys
            )
            first_idx = Groups.by(rows, self.keys).first_of_row
            rows = with_columns(
                rows, **{name: rows[name].take(first_idx) for name in inherited}
            )
            result = self.run(rows).report_breakdowns(self.keys)
            estimates.append(result.estimates(columns, outputs))
            states = result.states([*self.keys, "seq", "ts_us", *inherited])
        return concat_tables(*estimates), states

    def _stored_memory(self, states: pa.Table) -> np.ndarray:
        n_members = len(self.configs)
        packed_states = models.pack_filter_state(
            column_to_ndarray(states["x"], [n_members, 5]),
            column_to_ndarray(states["cov"], [n_members, 5, 5]),
            column_to_ndarray(states["mode"], [n_members]),
        )
        has_root = values(pc.list_value_length(states["root"]), null=0) > 0
        packed_states[has_root, :, models.ROOT] = column_to_ndarray(
            states["root"].filter(has_root), [n_members, 25]
        )
        return packed_states


@dataclass(frozen=True)
class FilterResult:
    """Rows of complete tracks, with the packed filter state after each row."""

    filter: TrackFilter
    rows: pa.Table
    tracks: Groups
    is_state: np.ndarray
    step: np.ndarray
    readings: np.ndarray
    memory: np.ndarray

    @property
    def sound(self) -> np.ndarray:
        """A mask of valid rows, i.e. those before their track diverged."""
        return ~np.isnan(self.memory[..., 0]).all(axis=1)

    def estimates(self, columns: Sequence[str], outputs: Sequence[str]) -> pa.Table:
        """Return the given input columns and outputs for every applied reading."""
        output_columns = {name: self.output(name) for name in outputs}
        return with_columns(self.rows.select(columns), **output_columns).filter(
            self.sound & ~self.is_state
        )

    def states(self, columns: Sequence[str]) -> pa.Table:
        """Return one state row per track, with the given input columns from its last valid row."""
        n_valid = self.tracks.total(self.sound.astype(np.int64))
        last_valid_idx = (self.tracks.firsts + n_valid - 1)[n_valid > 0]
        all_valid = (n_valid == self.tracks.sizes)[n_valid > 0]
        broken_seq = self.rows["seq"].take(pa.array(last_valid_idx + 1, mask=all_valid))
        if "broken_seq" in self.rows.column_names:
            broken_seq = pc.coalesce(
                broken_seq, self.rows["broken_seq"].take(last_valid_idx)
            )
        return with_columns(
            self.rows.select(columns).take(last_valid_idx),
            **state_columns(self.memory[last_valid_idx]),
            n_readings=self.step[last_valid_idx] + 1,
            broken_seq=broken_seq,
        )

    def breakdowns(self, columns: Sequence[str]) -> pa.Table:
        """Return the given columns for each reading at which a track diverged."""
        is_valid = self.sound
        return self.rows.select(columns).filter(
            ~is_valid & np.roll(is_valid, 1) & ~self.tracks.opens
        )

    def report_breakdowns(self, keys: Sequence[str]) -> FilterResult:
        """Log the track keys and seq of each divergence, or raise on the first in strict mode."""
        for row in self.breakdowns([*keys, "seq"]).to_pylist():
            location = ", ".join(f"{name}={value!r}" for name, value in row.items())
            if self.filter.strict:
                raise TrackDivergenceError(f"the filter broke down at {location}")
            logging.getLogger("trackweave").warning(
                "the filter broke down at %s", location
            )
        return self

    def output(self, name: str) -> np.ndarray:
        """Return the named output for every row, with NaN where it is undefined."""
        if name == "step":
            return self.step
        if name in COVARIANCE_COLUMNS:
            i, j = COVARIANCE_COLUMNS[name]
            chol = self.memory[..., models.ROOT].reshape(*self.memory.shape[:2], 5, 5)
            output = np.einsum("nmk,nmk->nm", chol[:, :, i], chol[:, :, j])
        elif name == "gated":
            output = self.memory[..., models.GATED] > 0
        else:
            output = self.memory[..., _SLOTS[name]]
        if name == "r2":
            output = np.where(self.readings[..., models.RADAR], output, np.nan)
        return output if self.filter.side_by_side else output[:, 0]


def setting_columns(configs: Sequence[FilterConfig]) -> dict[str, str]:
    """Map each distinct SQL expression in the configurations to a generated column name."""
    expressions = {
        v for config in configs for v in astuple(config) if isinstance(v, str)
    }
    return {sql: f"_setting_{i}" for i, sql in enumerate(sorted(expressions))}


def pack_readings(
    rows: pa.Table | pa.RecordBatch, configs: Sequence[FilterConfig]
) -> np.ndarray:
    """Pack readings and their noise settings into the model input layout, leaving dt at zero."""
    columns = setting_columns(configs)
    is_radar = values(pc.equal(rows["sensor_type"], "R"), null=False)
    slots = np.zeros((models.READING_SLOTS, len(configs), rows.num_rows))
    slots[models.RADAR] = is_radar
    slots[models.Z] = np.array(
        [values(rows[name], null=0.0) for name in MEASUREMENT_COLUMNS]
    )[:, None]
    for member, config in zip(slots.swapaxes(0, 1), configs):
        std_a, std_yawdd, std_px, std_py, *radar_stds, member[models.INIT_VAR] = (
            (
                values(rows[columns[v]])
                if isinstance(v, str)
                else np.full(len(is_radar), v)
            )
            for v in astuple(config)
        )
        lidar_stds = [std_px, std_py, np.ones(len(is_radar))]
        member[models.PROCESS_STD] = std_a, std_yawdd
        member[models.VARIANCE] = np.where(is_radar, radar_stds, lidar_stds) ** 2
    return np.ascontiguousarray(slots.T)


def state_columns(packed_states: np.ndarray) -> dict[str, np.ndarray]:
    """Unpack filter states into the ``x``, ``cov``, ``root`` and ``mode`` state row columns."""
    return {
        "x": packed_states[..., models.MEAN],
        "cov": models.covariance(packed_states),
        "root": packed_states[..., models.ROOT],
        "mode": packed_states[..., models.MODE],
    }


def seconds_between(start_us: np.ndarray, end_us: np.ndarray | int) -> np.ndarray:
    """Return elapsed seconds, subtracting in 32-bit halves to avoid overflow and precision loss."""
    high = (end_us >> 32) - (start_us >> 32)
    low = (end_us & 0xFFFFFFFF) - (start_us & 0xFFFFFFFF)
    return (high * 2.0**32 + low) / SECOND_US


def _unseen(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Drop duplicate, already applied and post-divergence readings, plus any extra state rows."""
    tracks = Groups.by(rows, keys)
    keep = group_start_mask(rows, ["seq"])
    if rows["sensor_type"].null_count:
        first_rows = rows.select(["sensor_type", "seq", "broken_seq"]).take(
            tracks.first_of_row
        )
        is_applied = pc.and_(
            first_rows["sensor_type"].is_null(),
            pc.less_equal(rows["seq"], first_rows["seq"]),
        )
        keep &= ~values(is_applied, null=False) & values(
            first_rows["broken_seq"].is_null()
        )
        keep &= values(rows["sensor_type"].is_valid())
    return rows.filter(keep | tracks.opens)
