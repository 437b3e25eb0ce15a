"""Data association: match detections without an object ID to existing tracks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.config import (
    CHI2_99,
    DEFAULT_CONFIG,
    SECOND_US,
    STRAIGHT_YAW_RATE_THRESHOLD,
    FilterConfig,
)
from trackweave.functions.geometry import bearing, by_sensor, extrapolate_position, norm
from trackweave.functions.numbers import double, quote_columns, seconds_between
from trackweave.kernel.arrays import Groups, values
from trackweave.kernel.matching import max_weight_matching
from trackweave.operators.assignment import optimal_matching
from trackweave.operators.frames import (
    repartition_and_sort,
    derive,
    with_pushdown_barrier,
    to_named_columns,
    null_safe_join,
    map_groups,
    build_schema,
)
from trackweave.operators.graph import connected_components
from trackweave.operators.readings import valid_readings
from trackweave.operators.skew import compute_key_stats
from trackweave.operators.spatial import SMALL_GROUP_THRESHOLD, bounding_box_join
from trackweave.operators.states import (
    expected_reading,
    flatten_covariance,
    flatten_state,
)
from trackweave.operators.stations import with_known_station
from trackweave.schemas import MEASUREMENT_COLUMNS
from trackweave.sources.scratch import materialize

SWEEP_KEY = ("station_id", "ts_us", "sensor_type")

_GATE_THRESHOLD = by_sensor(CHI2_99)
_COMPONENT_KEY = (*SWEEP_KEY, "contest")
_SCORE_TO_WEIGHT_SCALE = 2.0**50


def gated_pairs(
    detections: DataFrame,
    states: DataFrame,
    tracks: DataFrame,
    max_age_us: int = SECOND_US,
    config: FilterConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return same-station pairs of a valid detection and a valid state that pass the 99% gate.

    A state is a candidate for ``max_age_us`` after its timestamp. Pairs are prefiltered with a
    bounding box guaranteed to contain the state's gate, so NIS is only computed for those inside.
    """
    station_states = materialize(
        with_known_station(states.select("track_id", "ts_us", "x", "cov"), tracks)
    )
    candidates = bounding_box_join(
        _gate_boxes(station_states, max_age_us / SECOND_US, config),
        valid_readings(detections).select(
            "detection_id", *SWEEP_KEY, *MEASUREMENT_COLUMNS
        ),
        ["station_id", "sensor_type"],
        centre=("centre_0", "centre_1"),
        reach=("reach_0", "reach_1"),
        position=("z0", "z1"),
        after_us=(0, max_age_us),
        origin_columns=["track_id", "ts_us"],
        few_points=SMALL_GROUP_THRESHOLD,
    )
    # Group the candidates so that each state is predicted once per sweep, not once per detection.
    per_sweep = (
        candidates.selectExpr("point.*", "origin.track_id", "origin.ts_us AS state_us")
        .repartition("track_id")
        .groupBy("track_id", "state_us", *SWEEP_KEY)
        .agg(
            *to_named_columns(
                near=f"collect_list(struct(detection_id, {quote_columns(MEASUREMENT_COLUMNS)}))"
            )
        )
        .join(station_states.select("track_id", "x", "cov"), "track_id")
    )
    expected = expected_reading(per_sweep, seconds_between("state_us", "ts_us"), config)
    pairs = _with_nis(expected.selectExpr("*", "explode(near) AS seen"))
    pairs = pairs.select("seen.detection_id", *SWEEP_KEY, "track_id", "nis")
    return with_pushdown_barrier(pairs, "nis").filter(
        f"nis BETWEEN 0 AND {_GATE_THRESHOLD}"
    )


def associate_detections(detections: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each valid detection's count of gated tracks and the track with the lowest NIS."""
    best_matches = pairs.groupBy("detection_id").agg(
        *to_named_columns(n_gated="count(*)", best="min(struct(nis, track_id))")
    )
    return (
        valid_readings(detections)
        .join(best_matches, "detection_id", "left")
        .selectExpr(
            "detection_id",
            "coalesce(n_gated, 0) AS n_gated",
            "best.track_id",
            "best.nis",
        )
    )


def assign_detections(
    detections: DataFrame, pairs: DataFrame, task_rows: int = 500_000
) -> DataFrame:
    """Assign each sweep's detections to tracks one-to-one, maximising the sum of gate minus NIS.

    A sweep with more than ``task_rows`` gated pairs is split into connected components, and any
    component still over the limit is solved with iterative joins. No task holds more than
    ``task_rows`` pairs of a sweep, and the result is optimal for any value of ``task_rows``.
    """
    scored = materialize(derive(pairs, score=f"{_GATE_THRESHOLD} - nis"))
    matches = materialize(_match_pairs(derive(scored, contest="0L"), task_rows))
    totals = matches.groupBy(*SWEEP_KEY).agg(*to_named_columns(total="sum(score)"))
    return (
        null_safe_join(valid_readings(detections), totals, SWEEP_KEY, "left")
        .join(matches.select("detection_id", "track_id", "nis"), "detection_id", "left")
        .selectExpr(
            "detection_id", "track_id", "nis", "coalesce(total, 0) AS sweep_score"
        )
    )


def _with_nis(pairs: DataFrame) -> DataFrame:
    """Add the ``nis`` of the ``seen`` reading against the expected one, by Gaussian elimination."""
    with_factors = derive(
        pairs, r0="seen.z0 - z0", k1="try_divide(s01, s00)", k2="try_divide(s02, s00)"
    )
    first_pass = derive(
        with_factors,
        r1="seen.z1 - z1 - k1 * r0",
        r2="seen.z2 - z2 - k2 * r0",
        s11="s11 - k1 * s01",
        s12="s12 - k1 * s02",
        s22="s22 - k2 * s02",
    )
    factor = "try_divide(s12, s11)"
    second_pass = derive(
        first_pass, r2=f"r2 - {factor} * r1", s22=f"s22 - {factor} * s12"
    )
    terms = [f"try_divide(r{i} * r{i}, s{i}{i})" for i in range(3)]
    return derive(
        second_pass,
        nis=f"{terms[0]} + {terms[1]} + if(sensor_type = 'R', {terms[2]}, 0)",
    )


def _gate_boxes(states: DataFrame, span: float, config: FilterConfig) -> DataFrame:
    """Compute a (z0, z1) bounding box per state and sensor covering its gate for ``span`` seconds.

    ``spread`` bounds the weighted root sum of squares of the sigma points' distances from the
    centre point, by summing the position, speed, heading and acceleration contributions. Every
    point is then within sqrt(6) spreads, their mean is within sqrt(14/6), and a gated residual is
    at most sqrt(gate * variance) on each axis. A distance bound gives a bearing bound only if all
    points avoid the negative x axis, where the angle wraps; otherwise the bearing is unbounded.
    """
    t, half_t2 = double(span), double(span * span / 2)
    heading_term = f"sqrt(c33) * {t} + (sqrt(c44) + {double(2 * STRAIGHT_YAW_RATE_THRESHOLD)}) * {half_t2}"
    midpoint = extrapolate_position(span / 2)
    bounding_circles = derive(
        flatten_covariance(flatten_state(states)),
        mx=midpoint["px"],
        my=midpoint["py"],
        travel=f"abs(vel) * {t} / 2",
        spread=f"""sqrt(c00 + c11) + sqrt(c22) * {t} + {double(config.std_a)} * {half_t2}
                   + abs(vel) * least({heading_term}, {double(2 * math.sqrt(10 / 6))} * {t})""",
    )
    radius = "(travel + sqrt(6) * spread)"
    midpoint_range = norm("mx", "my")
    per_sensor = derive(
        bounding_circles,
        sensor_type="explode(array('L', 'R'))",
        radians_per_m=f"""if({radius} < if(mx < 0, abs(my), {midpoint_range}),
                             1 / ({midpoint_range} - {radius}), double('inf'))""",
    )

    def half_width_expr(scale: str, noise_std: str) -> str:
        offset = f"(travel + sqrt(14 / 6) * spread) * {scale}"
        return f"{offset} + sqrt({_GATE_THRESHOLD} * (pow(spread * {scale}, 2) + pow({noise_std}, 2)))"

    bounds = {
        "centre_0": by_sensor({"L": "mx", "R": midpoint_range}),
        "centre_1": by_sensor({"L": "my", "R": bearing("mx", "my")}),
        "reach_0": half_width_expr(
            "1", by_sensor({"L": config.std_laspx, "R": config.std_radr})
        ),
        "reach_1": half_width_expr(
            by_sensor({"L": 1, "R": "radians_per_m"}),
            by_sensor({"L": config.std_laspy, "R": config.std_radphi}),
        ),
    }
    return with_pushdown_barrier(
        derive(per_sensor, **bounds).select("track_id", *SWEEP_KEY, *bounds), *bounds
    )


def _match_pairs(pairs: DataFrame, task_rows: int) -> DataFrame:
    hot_sweeps = compute_key_stats(pairs, SWEEP_KEY, task_rows).hot
    if hot_sweeps is None:
        return _choose_in_tasks(pairs)
    cold_pairs = hot_sweeps.excluded_from(pairs)
    hot_pairs = materialize(_with_component_ids(hot_sweeps.taken_from(pairs)))
    hot_components = compute_key_stats(hot_pairs, _COMPONENT_KEY, task_rows).hot
    if hot_components is None:
        return _choose_in_tasks(cold_pairs.union(hot_pairs))
    local_pairs = cold_pairs.union(hot_components.excluded_from(hot_pairs))
    return _choose_in_tasks(local_pairs).union(
        _match_distributed(hot_components.taken_from(hot_pairs))
    )


def _with_component_ids(pairs: DataFrame) -> DataFrame:
    """Set ``contest`` to the ID of each pair's connected component within its sweep."""
    # A hash collision only merges two components, which does not affect the matching.
    edges = derive(
        pairs,
        node="xxhash64(detection_id)",
        track_node=f"xxhash64(track_id, {quote_columns(SWEEP_KEY)})",
    )
    components = connected_components(edges.select("node", "track_node"))
    labelled = derive(
        edges.join(components, "node", "left"), contest="coalesce(component, node)"
    )
    return labelled.select(pairs.columns)


def _match_distributed(pairs: DataFrame) -> DataFrame:
    weighted = derive(
        pairs,
        a="detection_id",
        b=f"struct(track_id, {quote_columns(SWEEP_KEY)})",
        weight=f"bigint(score * {double(_SCORE_TO_WEIGHT_SCALE)})",
    )
    return weighted.join(optimal_matching(weighted), ["a", "b"], "semi").select(
        pairs.columns
    )


def _choose_in_tasks(pairs: DataFrame) -> DataFrame:
    sorted_pairs = repartition_and_sort(
        pairs, _COMPONENT_KEY, ["detection_id", "track_id"]
    )
    return map_groups(
        sorted_pairs,
        _COMPONENT_KEY,
        _match_local,
        build_schema(sorted_pairs, sorted_pairs.columns),
    )


def _match_local(pairs: pa.Table) -> pa.Table:
    detection_idx = Groups.by(pairs, ["detection_id"]).of_row
    _, track_idx = np.unique(values(pairs["track_id"]), return_inverse=True)
    component_track_idx = (
        Groups.by(pairs, _COMPONENT_KEY).of_row * len(pairs) + track_idx
    )
    return pairs.filter(
        max_weight_matching(detection_idx, component_track_idx, values(pairs["score"]))
    )
