"""Multi-object tracking from detections that have no object id.

Every step is a join or an aggregation over individual detections, so no task has to hold an entire
station, sweep or time window, regardless of traffic density. Detections are linked first, across
all sweeps at once; the filter then runs over each chain of links like any other track.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from trackweave.config import DEFAULT_CONFIG, SECOND_US, FilterConfig
from trackweave.functions.geometry import by_sensor
from trackweave.functions.numbers import double, quote_columns, seconds_between
from trackweave.kernel.models import StandardModel
from trackweave.operators.association import SWEEP_KEY, gated_pairs
from trackweave.operators.frames import derive, to_named_columns, null_safe_join
from trackweave.operators.graph import connected_components, greedy_matching
from trackweave.operators.readings import with_measured_position, valid_readings
from trackweave.operators.spatial import SMALL_GROUP_THRESHOLD, bounding_box_join
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS, TIME_ORDER
from trackweave.sources.scratch import materialize, materialize_to_parquet

# Initial variances of a new track's position, speed, heading and turn rate.
NEW_TRACK_VARIANCES = (1.0, 1.0, 1.0, 0.5, 0.1)

_DETECTION_SORT_KEY = "struct(ts_us, sensor_type, detection_id)"


@dataclass(frozen=True)
class SweepRules:
    """Thresholds for track confirmation, track termination and movement between detections.

    ``std_speed`` is in m/s, in any direction. ``link_gate`` is a squared Mahalanobis distance.
    """

    confirm_hits: int = 3
    max_silence_us: int = SECOND_US
    std_speed: float = 3.0
    link_gate: float = 14.0
    config: FilterConfig = DEFAULT_CONFIG


def track_unlabelled_detections(
    detections: DataFrame,
    states: DataFrame,
    tracks: DataFrame,
    rules: SweepRules = SweepRules(),
) -> DataFrame:
    """Return each valid detection with its track, keyed by ``first_detection_id``, and updated state.

    In each sweep, valid stored ``states`` are first matched one-to-one with detections in their
    gates. Each remaining detection is linked to the most recent detection within the link gate that
    has no successor yet, with ties broken by distance; if there is none, it is flagged as having
    ``started`` a track. A track is ``confirmed`` once it has enough hits or if it was stored, in
    which case ``track_id`` is set. ``ended`` marks the track's last detection. If the filter fails,
    the track's states are null.
    """
    pairs = gated_pairs(detections, states, tracks, rules.max_silence_us, rules.config)
    edges = derive(
        pairs,
        cost="nis",
        a=f"struct(track_id, {quote_columns(SWEEP_KEY)})",
        b="detection_id",
    )
    matches = greedy_matching(edges).selectExpr("b AS detection_id", "a.*")
    last_matches = matches.groupBy("track_id").agg(
        *to_named_columns(anchor=f"max({_DETECTION_SORT_KEY}).detection_id")
    )
    assignments = matches.join(last_matches, "track_id").select(
        "detection_id", "track_id", "anchor"
    )
    # A stored track continues from its last matched detection (the anchor), which represents all its matches.
    anchored_detections = materialize(
        valid_readings(detections)
        .select("detection_id", *SWEEP_KEY, "z")
        .join(assignments, "detection_id", "left")
        .transform(derive, anchor="nvl(anchor, detection_id)")
    )
    # Writing to Parquet gives Spark accurate size statistics for choosing the join strategy.
    chains = materialize_to_parquet(
        connected_components(
            greedy_matching(_candidate_links(anchored_detections, rules))
        )
    )
    chained = anchored_detections.join(chains.toDF("anchor", "chain"), "anchor", "left")
    chained = materialize(derive(chained, chain="nvl(chain, anchor)"))
    chain_bounds = chained.groupBy("chain").agg(
        *to_named_columns(
            first_us=f"min({_DETECTION_SORT_KEY}).ts_us",
            first_id=f"min({_DETECTION_SORT_KEY}).detection_id",
            last_id=f"max({_DETECTION_SORT_KEY}).detection_id",
            stored_id="min(track_id)",
        )
    )
    chained = materialize(null_safe_join(chained, chain_bounds, ["chain"], "inner"))
    chained = derive(chained, seq="detection_id")

    tracker = Tracker(
        ["chain"], TIME_ORDER, rules.config, StandardModel(proper_angles=True)
    )
    initial_states = _initial_chain_states(chained, states)
    estimates = tracker.estimates(
        chained, ["step", "nis", *STATE_COLUMNS], states=initial_states
    )
    is_track_start = "stored_id IS NULL AND detection_id = first_id"
    return chained.join(estimates.drop("chain", "ts_us"), "seq", "left").selectExpr(
        "detection_id",
        *SWEEP_KEY,
        "first_id AS first_detection_id",
        "stored_id AS track_id",
        f"{is_track_start} AS started",
        f"(stored_id IS NOT NULL OR step + 1 >= {rules.confirm_hits}) IS TRUE AS confirmed",
        "detection_id = last_id AS ended",
        f"if({is_track_start}, NULL, nis) AS nis",
        *STATE_COLUMNS,
    )


def _with_position(detections: DataFrame) -> DataFrame:
    """Add z0 to z2 and the measured position, which are cheaper to recompute than to shuffle."""
    return with_measured_position(valid_readings(detections))


def _initial_chain_states(chained: DataFrame, states: DataFrame) -> DataFrame:
    """Initialize each chain from its stored state, or its first position and first-second velocity.

    The filter only moves a track along its yaw, so it converges much faster with a rough heading.
    """
    resumed_states = (
        chained.filter("track_id IS NOT NULL AND anchor = detection_id")
        .select("track_id", "chain")
        .join(states, "track_id")
    )
    age = seconds_between("first_us", "ts_us")
    vx, vy = (
        f"nvl(try_divide(covar_pop({p}, {age}), var_pop({age})), 0)"
        for p in ("p1", "p2")
    )
    position = f"min_by(p1, {_DETECTION_SORT_KEY}), min_by(p2, {_DETECTION_SORT_KEY})"
    new_states = (
        _with_position(chained)
        .filter(f"stored_id IS NULL AND {age} <= 1")
        .groupBy("chain")
    )
    x = f"array({position}, hypot({vx}, {vy}), atan2({vy}, {vx}), 0D)"
    cov = f"array({', '.join(map(double, np.diag(NEW_TRACK_VARIANCES).ravel()))})"
    new_states = new_states.agg(*to_named_columns(ts_us="min(ts_us)", x=x, cov=cov))
    return derive(
        new_states.union(resumed_states.select(new_states.columns)), seq="bigint(NULL)"
    )


def _candidate_links(anchored_detections: DataFrame, rules: SweepRules) -> DataFrame:
    """Return pairs of a detection ``a`` and a later detection ``b`` that could be the same object."""
    config = rules.config
    gate = double(rules.link_gate)
    range_var = f"pow({config.std_radr}, 2)"
    cross_range_var = f"((z0 * z0 + {range_var}) * pow({config.std_radphi}, 2))"

    def build_variance_expr(lidar_std: float, direction_cosine: str) -> str:
        radar_var = f"{cross_range_var} + ({range_var} - {cross_range_var}) * pow({direction_cosine}, 2)"
        return by_sensor({"L": f"pow({lidar_std}, 2)", "R": radar_var})

    points = derive(
        _with_position(anchored_detections),
        xx=build_variance_expr(config.std_laspx, "cos(z1)"),
        yy=build_variance_expr(config.std_laspy, "sin(z1)"),
        xy=by_sensor(
            {"L": "0", "R": f"({range_var} - {cross_range_var}) * cos(z1) * sin(z1)"}
        ),
    )
    columns = ["detection_id", *SWEEP_KEY, "p1", "p2", "xx", "yy", "xy"]
    # The join scans these rows several times, so materialize them to avoid recomputation.
    points = materialize_to_parquet(points.select(*columns, "anchor", "track_id"))
    max_motion_var = double((rules.std_speed * rules.max_silence_us / SECOND_US) ** 2)
    # Assume the other detection's noise is at most that of a radar at this range.
    max_noise_var = f"{range_var} + (p1 * p1 + p2 * p2) * pow({config.std_radphi}, 2)"
    search_radius = f"sqrt({gate} * ({max_motion_var} + xx + yy + {max_noise_var}))"
    nearby_pairs = bounding_box_join(
        points.filter("anchor = detection_id").select(columns),
        points.filter("track_id IS NULL").select(columns),
        ["station_id"],
        centre=("p1", "p2"),
        reach=(search_radius, search_radius),
        position=("p1", "p2"),
        after_us=(0, rules.max_silence_us),
        few_points=SMALL_GROUP_THRESHOLD,
    )
    motion_var = f"pow({double(rules.std_speed)} * {seconds_between('origin.ts_us', 'point.ts_us')}, 2)"
    pair_deltas = derive(
        nearby_pairs,
        # At equal timestamps, lidar sweeps are ordered before radar sweeps.
        gap="""2 * (point.ts_us - origin.ts_us)
               + int(point.sensor_type = 'R') - int(origin.sensor_type = 'R')""",
        dx="point.p1 - origin.p1",
        dy="point.p2 - origin.p2",
        xx=f"point.xx + origin.xx + {motion_var}",
        yy=f"point.yy + origin.yy + {motion_var}",
        xy="point.xy + origin.xy",
    )
    mahalanobis_sq = (
        "try_divide(yy * dx * dx - 2 * xy * dx * dy + xx * dy * dy, xx * yy - xy * xy)"
    )
    return pair_deltas.selectExpr(
        f"struct(gap, {mahalanobis_sq} AS distance) AS cost",
        "origin.detection_id AS a",
        "point.detection_id AS b",
    ).filter(f"cost.gap > 0 AND cost.distance <= {gate}")
