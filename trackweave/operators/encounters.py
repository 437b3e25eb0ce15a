"""Pairwise track analysis within a station: near misses, collision forecasts and stitching."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.config import SECOND_US
from trackweave.functions.geometry import extrapolate_position, norm
from trackweave.functions.numbers import double, seconds_between
from trackweave.operators.frames import (
    derive,
    with_pushdown_barrier,
    to_named_columns,
    null_safe_join,
)
from trackweave.operators.graph import connected_components
from trackweave.operators.spatial import close_pairs, bounding_box_join
from trackweave.operators.states import flatten_state
from trackweave.operators.stations import with_known_station
from trackweave.schemas import STATE_COLUMNS
from trackweave.sources.scratch import materialize


def close_approaches(
    resampled: DataFrame, tracks: DataFrame, threshold_m: float = 2.0
) -> DataFrame:
    """Find resampled track pairs that came within ``threshold_m``, with times and min distance."""
    positions = with_known_station(
        resampled.select("track_id", "tick_us", "px", "py"), tracks
    )
    return (
        close_pairs(materialize(positions), threshold_m)
        .groupBy("track_a", "track_b", "station_id")
        .agg(
            *to_named_columns(
                n_ticks="count(*)",
                first_us="min(tick_us)",
                last_us="max(tick_us)",
                min_distance="min(distance_m)",
            )
        )
    )


def collision_forecast(
    states: DataFrame,
    tracks: DataFrame,
    threshold_m: float = 2.0,
    horizon_ms: int = 3000,
    step_ms: int = 100,
    max_skew_us: int = SECOND_US // 2,
) -> DataFrame:
    """Find pairs of valid states predicted to come within ``threshold_m`` over the horizon.

    Only states at most ``max_skew_us`` apart are compared, starting from the later timestamp. Over
    the horizon an object stays in a circle around its trajectory's midpoint, so the faster object
    of a pair only needs to search for midpoints within twice its own radius, plus the threshold.
    """
    half_span = (horizon_ms * 1000 + max_skew_us) / SECOND_US / 2
    flat_states = materialize(_flatten_with_station(states, tracks))
    midpoint = list(extrapolate_position(half_span).values())
    candidates = bounding_box_join(
        flat_states,
        flat_states,
        ["station_id"],
        centre=midpoint,
        reach=[f"abs(vel) * {double(2 * half_span)} + {double(threshold_m)}"] * 2,
        position=midpoint,
        after_us=(-max_skew_us, max_skew_us),
    ).filter("(abs(origin.vel), origin.track_id) > (abs(point.vel), point.track_id)")

    time_steps = derive(
        derive(candidates, from_us="greatest(origin.ts_us, point.ts_us)"),
        lead_ms=f"explode(sequence(0, {horizon_ms}, {step_ms}))",
    )
    origin_pos, point_pos = (
        extrapolate_position(
            f"(from_us - {side}.ts_us + lead_ms * 1000L) / {SECOND_US}", of=side
        )
        for side in ("origin", "point")
    )
    return (
        derive(
            time_steps,
            distance=norm(
                *(f"{origin_pos[axis]} - {point_pos[axis]}" for axis in origin_pos)
            ),
        )
        .groupBy(
            *to_named_columns(
                track_a="least(origin.track_id, point.track_id)",
                track_b="greatest(origin.track_id, point.track_id)",
            ),
            "station_id",
            "from_us",
        )
        .agg(
            *to_named_columns(
                lead_ms=f"min(if(distance <= {double(threshold_m)}, lead_ms, NULL))",
                min_distance="min(distance)",
            )
        )
        .filter("lead_ms IS NOT NULL")
    )


def stitch_tracks(
    first_states: DataFrame,
    last_states: DataFrame,
    tracks: DataFrame,
    threshold_m: float = 2.0,
    max_gap_us: int = 2 * SECOND_US,
) -> DataFrame:
    """Link track fragments, returning each track's ``object_id`` and that object's track count.

    A track continues an earlier one at the same station if it starts at most ``max_gap_us`` after
    the earlier track ends, within ``threshold_m`` of that track's extrapolated position.
    """
    end_states = materialize(last_states.select("track_id", "ts_us", "x"))
    half_gap = max_gap_us / SECOND_US / 2
    candidates = bounding_box_join(
        _flatten_with_station(end_states, tracks),
        _flatten_with_station(first_states, tracks),
        ["station_id"],
        centre=list(extrapolate_position(half_gap).values()),
        reach=[f"abs(vel) * {double(half_gap)} + {double(threshold_m)}"] * 2,
        position=("px", "py"),
        after_us=(1, max_gap_us),
    )
    predicted = extrapolate_position(
        seconds_between("origin.ts_us", "point.ts_us"), of="origin"
    )
    distance = norm(*(f"{sql} - point.{axis}" for axis, sql in predicted.items()))
    edges = candidates.filter(f"{distance} <= {double(threshold_m)}").selectExpr(
        "origin.track_id AS earlier", "point.track_id AS later"
    )

    components = connected_components(materialize(edges)).toDF("track_id", "object_id")
    sizes = components.groupBy("object_id").agg(*to_named_columns(n_others="count(*)"))
    objects = derive(
        end_states.join(components, "track_id", "left"),
        object_id="coalesce(object_id, track_id)",
    )
    return null_safe_join(objects, sizes, ["object_id"], "left").selectExpr(
        "track_id", "object_id", "coalesce(n_others, 0) + 1 AS n_tracks"
    )


def _flatten_with_station(states: DataFrame, tracks: DataFrame) -> DataFrame:
    flat = with_pushdown_barrier(
        flatten_state(states).select("track_id", "ts_us", *STATE_COLUMNS),
        *STATE_COLUMNS,
    )
    return with_known_station(flat, tracks)
