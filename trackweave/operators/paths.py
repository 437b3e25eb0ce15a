"""Resampling, summaries, turn detection, simplification and occupancy grids for estimated paths."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.config import SECOND_US
from trackweave.functions.geometry import propagate_state, norm
from trackweave.functions.numbers import double, alias_expressions, seconds_between
from trackweave.kernel.arrays import Groups, values, with_columns
from trackweave.operators.frames import (
    repartition_and_sort,
    derive,
    to_named_columns,
    map_groups,
    build_schema,
)
from trackweave.operators.ordered import (
    TIME_BLOCK,
    find_runs,
    with_preceding_aggregates,
    with_lag_lead,
)
from trackweave.operators.skew import PIECE_COLUMN, compute_key_stats
from trackweave.operators.stations import with_known_station
from trackweave.schemas import TRACK_KEY
from trackweave.sources.scratch import materialize

# Aggregate expressions that summarise an object's motion.
MOTION_SUMMARY = {
    "mean_speed": "avg(abs(vel))",
    "max_speed": "max(abs(vel))",
    "mean_turn": "avg(abs(yaw_rate))",
}

_PATH_ORDER = ("ts_us", "seq")
_MAX_MAPPED_M = 1e9


def resample_tracks(
    estimates: DataFrame, period_us: int = SECOND_US // 2, max_age_us: int = SECOND_US
) -> DataFrame:
    """Resample each track at the multiples of ``period_us`` between its first and last estimate.

    Each tick extrapolates from the latest estimate at or before it, and is skipped if that is older
    than ``max_age_us``. Each estimate generates only its own ticks, so gaps add no work.
    """
    intervals = with_lag_lead(
        estimates, TRACK_KEY, _PATH_ORDER, TIME_BLOCK, following={"next_us": "ts_us"}
    )
    age_bounds = derive(
        intervals,
        youngest=f"pmod(-(ts_us % {period_us}), {period_us})",
        oldest=f"if(next_us IS NULL, 0, least(try_subtract(next_us, ts_us) - 1, {max_age_us}))",
    )
    ticks = derive(
        age_bounds.filter("youngest <= oldest"),
        tick_us=f"explode(sequence(ts_us + youngest, ts_us + oldest, {period_us}))",
    )
    extrapolated_state = propagate_state(seconds_between("ts_us", "tick_us"))
    return ticks.selectExpr(
        "track_id",
        "tick_us",
        "seq AS anchor_seq",
        *alias_expressions(extrapolated_state),
    )


def track_summary(estimates: DataFrame) -> DataFrame:
    """Summarise each track's duration, path length, net distance, speed and turn rate."""
    lag_columns = {"from_x": "px", "from_y": "py"}
    segments = with_lag_lead(
        estimates, TRACK_KEY, _PATH_ORDER, TIME_BLOCK, previous=lag_columns
    )
    return (
        derive(segments, dx="coalesce(px - from_x, 0)", dy="coalesce(py - from_y, 0)")
        .groupBy("track_id")
        .agg(
            *to_named_columns(
                n_estimates="count(*)",
                start_us="min(ts_us)",
                end_us="max(ts_us)",
                path_m=f"sum({norm('dx', 'dy')})",
                net_m=norm("sum(dx)", "sum(dy)"),
                **MOTION_SUMMARY,
            )
        )
    )


def turn_episodes(
    estimates: DataFrame, min_rate: float = 0.2, min_seconds: float = 1.0
) -> DataFrame:
    """Find turns that exceed ``min_rate`` in one direction for at least ``min_seconds``."""
    direction = f"if(abs(yaw_rate) > {double(min_rate)}, if(yaw_rate > 0, 'left', 'right'), NULL)"
    runs = find_runs(
        derive(estimates, direction=direction),
        TRACK_KEY,
        _PATH_ORDER,
        TIME_BLOCK,
        "direction",
        total={"speeds": "abs(vel)"},
        greatest={"peak_rate": "abs(yaw_rate)"},
    )
    meets_min_duration = (
        f"{seconds_between('first.ts_us', 'last.ts_us')} >= {double(min_seconds)}"
    )
    return runs.filter(f"direction IS NOT NULL AND {meets_min_duration}").selectExpr(
        "track_id",
        "first.seq AS first_seq",
        "direction",
        "first.ts_us AS start_us",
        "last.ts_us AS end_us",
        "n_rows AS n_estimates",
        "peak_rate",
        "speeds / n_rows AS mean_speed",
    )


def occupancy_grid(
    estimates: DataFrame, tracks: DataFrame, cell_m: float = 10.0
) -> DataFrame:
    """Aggregate traffic counts and mean speed by station and square grid cell.

    Estimates are pre-aggregated to one row per track and cell. That shrinks the join with
    ``tracks`` and makes the number of tracks a plain count instead of an approximate distinct count.
    """
    cell_exprs = {f"cell_{axis}": f"floor(p{axis} / {double(cell_m)})" for axis in "xy"}
    track_cells = (
        estimates.filter(f"greatest(abs(px), abs(py)) <= {double(_MAX_MAPPED_M)}")
        .groupBy("track_id", *to_named_columns(**cell_exprs))
        .agg(*to_named_columns(n="count(*)", speeds="sum(abs(vel))"))
    )
    by_cell = with_known_station(track_cells, tracks).groupBy("station_id", *cell_exprs)
    return by_cell.agg(
        *to_named_columns(
            n_estimates="sum(n)", mean_speed="sum(speeds) / sum(n)", n_tracks="count(*)"
        )
    )


def simplify_tracks(
    estimates: DataFrame, tolerance_m: float = 0.5, task_rows: int = 100_000
) -> DataFrame:
    """Flag as ``kept`` the points that Douglas-Peucker needs to stay within ``tolerance_m``.

    Tracks longer than ``task_rows`` points are split into pieces of that size, and each piece keeps
    its endpoints. The result is therefore deterministic and independent of input partitioning.
    """
    points = materialize(estimates.select("track_id", "seq", "ts_us", "px", "py"))
    schema = build_schema(points, points.columns, {"kept": "boolean"})

    def simplify(sorted_rows: DataFrame, *keys: str) -> DataFrame:
        return map_groups(
            sorted_rows,
            keys,
            partial(_douglas_peucker, keys, points.columns, tolerance_m),
            schema,
        )

    n_tasks, hot_keys = compute_key_stats(points, TRACK_KEY, task_rows)
    short_tracks = hot_keys.excluded_from(points) if hot_keys else points
    simplified_short = simplify(
        repartition_and_sort(short_tracks, TRACK_KEY, _PATH_ORDER, n_tasks), "track_id"
    )
    if hot_keys is None:
        return simplified_short
    long_tracks = hot_keys.taken_from(points)
    keys = [*TRACK_KEY, PIECE_COLUMN]
    numbered = with_preceding_aggregates(
        long_tracks, TRACK_KEY, _PATH_ORDER, TIME_BLOCK, total={PIECE_COLUMN: "1"}
    )
    pieces = derive(numbered, **{PIECE_COLUMN: f"{PIECE_COLUMN} div {task_rows}"})
    return simplify(
        repartition_and_sort(pieces, keys, _PATH_ORDER, hot_keys.n_tasks), *keys
    ).union(simplified_short)


def _douglas_peucker(
    keys: Sequence[str], columns: Sequence[str], tolerance_m: float, rows: pa.Table
) -> pa.Table:
    """Run vectorised Douglas-Peucker, splitting the pending segments of all paths at once."""
    paths = Groups.by(rows, keys)
    points = values(rows["px"]) + 1j * values(rows["py"])
    keep_mask = paths.opens.copy()
    keep_mask[paths.lasts] = True
    pending_idx = np.flatnonzero(~keep_mask)
    left = paths.first_of_row[pending_idx]
    right = paths.lasts[paths.of_row[pending_idx]]
    while pending_idx.size:
        chord = points[right] - points[left]
        offset = points[pending_idx] - points[left]
        projection = np.clip(np.nan_to_num((offset / chord).real), 0, 1)
        distance = np.nan_to_num(np.abs(offset - projection * chord), nan=np.inf)

        segments = Groups(np.diff(left, prepend=-1) != 0)
        max_distance = segments.greatest(distance)[segments.of_row]
        split_idx = segments.greatest(pending_idx * (distance == max_distance))[
            segments.of_row
        ]
        keep_mask[split_idx[max_distance > tolerance_m]] = True

        left, right = np.where(
            pending_idx > split_idx, (split_idx, right), (left, split_idx)
        )
        is_pending = (max_distance > tolerance_m) & (pending_idx != split_idx)
        pending_idx = pending_idx[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return with_columns(rows.select(columns), kept=keep_mask)
