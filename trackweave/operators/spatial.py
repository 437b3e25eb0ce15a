"""Spatiotemporal proximity joins that avoid comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackweave.functions.geometry import norm
from trackweave.functions.numbers import double, floor_div, quote_columns
from trackweave.operators.frames import derive
from trackweave.operators.skew import compute_key_stats

# Testing a box against this many points costs about as much as shuffling it into several cells.
SMALL_GROUP_THRESHOLD = 256

_MAX_CROWDED_SLOTS = 100_000
_AXES = ("u", "v")
_PADDING = double(1.000001)


def bounding_box_join(
    origins: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    *,
    centre: Sequence[str],
    reach: float | Sequence[str],
    position: Sequence[str],
    after_us: tuple[int, int],
    origin_columns: Sequence[str] | None = None,
    few_points: int = 0,
) -> DataFrame:
    """Join each origin to the points that share its ``keys`` and lie within its bounding box.

    A point matches if its ``position`` is within ``reach`` of the origin's ``centre`` on both
    axes, and its ``ts_us`` minus the origin's lies in the inclusive range ``after_us``. The
    result has the keys and two structs: ``point``, and ``origin`` with the ``origin_columns``
    (all by default). Boxes are padded to allow for rounding error, so callers must apply their
    own exact filter afterwards.

    This is an equi-join on time slots and grid cells. When ``reach`` is given as expressions,
    each origin uses a grid whose cells are just larger than its box, so a box of any size overlaps
    at most four cells. Each point probes the few grids in use in its time slot.

    Setting ``few_points`` counts the points eagerly. Any (key, slot) group with at most that many
    skips the grid: its origins and points are shuffled only once and compared pairwise.
    """
    slot_us = max(2 * (after_us[1] - after_us[0]), 1)
    slot = floor_div("ts_us", slot_us)
    slot_offset = f"pmod(ts_us, {slot_us})"
    first_slot, last_slot = (
        f"{slot} + {floor_div(f'{slot_offset} + {shift}', slot_us)}"
        for shift in after_us
    )
    boxes = derive(
        origins,
        origin=f"struct({quote_columns(origin_columns or origins.columns)})",
        **_per_axis_columns("_mid", centre),
        _slot=f"explode(sequence({first_slot}, {last_slot}))",
    )
    probes = derive(
        points,
        point=f"struct({quote_columns(points.columns)})",
        **_per_axis_columns("_at", position),
        _slot=slot,
    )

    if reach_varies := isinstance(reach, Sequence):
        padded_reach = [
            f"nanvl({double(extent)} * {_PADDING}, double('inf'))" for extent in reach
        ]
    else:
        padded_reach = [f"{double(reach)} * {_PADDING}"] * 2
    boxes = derive(boxes, **_per_axis_columns("_reach", padded_reach))
    match_conditions = [
        f"point.ts_us - origin.ts_us BETWEEN {after_us[0]} AND {after_us[1]}",
        *(f"abs(_at_{a} - _mid_{a}) <= _reach_{a}" for a in _AXES),
    ]
    slot_keys = [*keys, "_slot"]

    def join_and_filter(
        boxes: DataFrame, probes: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return (
            boxes.select(
                *join_keys, "origin", "_mid_u", "_mid_v", "_reach_u", "_reach_v"
            )
            .join(probes.select(*join_keys, "point", "_at_u", "_at_v"), join_keys)
            .filter(" AND ".join(match_conditions))
            .select(*keys, "origin", "point")
        )

    def join_on_grid(boxes: DataFrame, probes: DataFrame) -> DataFrame:
        return join_and_filter(
            *_in_cells(boxes, probes, slot_keys, None if reach_varies else 4 * reach)
        )

    if not few_points:
        return join_on_grid(boxes, probes)
    hot_slots = compute_key_stats(probes, slot_keys, few_points).hot
    if hot_slots is None:
        return join_and_filter(boxes, probes, slot_keys)
    # Isolating more hot slots than can be broadcast would require an extra shuffle.
    if hot_slots.n_rows / few_points >= _MAX_CROWDED_SLOTS:
        return join_on_grid(boxes, probes)
    sparse_matches = join_and_filter(
        hot_slots.excluded_from(boxes), hot_slots.excluded_from(probes), slot_keys
    )
    return sparse_matches.union(
        join_on_grid(hot_slots.taken_from(boxes), hot_slots.taken_from(probes))
    )


def close_pairs(positions: DataFrame, max_distance_m: float) -> DataFrame:
    """Find track pairs within ``max_distance_m`` at the same ``station_id`` and ``tick_us``."""
    points = positions.selectExpr(
        "station_id", "tick_us AS ts_us", "track_id", "px", "py"
    )
    pairs = bounding_box_join(
        points,
        points,
        ["station_id"],
        centre=("px", "py"),
        reach=max_distance_m,
        position=("px", "py"),
        after_us=(0, 0),
    )
    return pairs.selectExpr(
        "origin.track_id AS track_a",
        "point.track_id AS track_b",
        "origin.ts_us AS tick_us",
        "station_id",
        f"{norm('origin.px - point.px', 'origin.py - point.py')} AS distance_m",
    ).filter(f"track_a < track_b AND distance_m <= {double(max_distance_m)}")


def _in_cells(
    boxes: DataFrame, probes: DataFrame, slot_keys: list[str], cell_size: float | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign boxes and probe points to grid cells, and return both with the cell join keys.

    If ``cell_size`` is None, cells are sized to fit each box.
    """
    grid_keys = [*slot_keys, "_size_u", "_size_v"]
    if cell_size is None:
        # At large coordinates, keep cells coarse enough for their indices to be exact.
        widths = [
            f"greatest(2 * _reach_{a}, abs(_mid_{a}) * 1e-12, 1e-12)" for a in _AXES
        ]
        boxes = derive(
            boxes,
            **_per_axis_columns(
                "_size", [f"pow(4, ceil(log(4, {w})))" for w in widths]
            ),
        )
        probes = probes.join(boxes.select(grid_keys).distinct(), slot_keys)
    else:
        sizes = _per_axis_columns("_size", [double(cell_size)] * 2)
        boxes = derive(boxes, **sizes)
        probes = derive(probes, **sizes)

    for a in _AXES:
        low, high = (
            f"floor(_mid_{a} / _size_{a} {sign} _reach_{a} / _size_{a})"
            for sign in "-+"
        )
        boxes = derive(boxes, **{f"_cell_{a}": f"explode(sequence({low}, {high}))"})
        probes = derive(probes, **{f"_cell_{a}": f"floor(_at_{a} / _size_{a})"})
    return boxes, probes, [*grid_keys, "_cell_u", "_cell_v"]


def _per_axis_columns(prefix: str, expressions: Sequence[str]) -> dict[str, str]:
    return {
        f"{prefix}_{axis}": sql for axis, sql in zip(_AXES, expressions, strict=True)
    }
