"""Tune filter configs by replaying historical readings under several candidates at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trackweave.config import DEFAULT_CONFIG, FilterConfig
from trackweave.functions.geometry import POSITION_ERROR
from trackweave.functions.numbers import double
from trackweave.operators.accuracy import IS_SUSPECT
from trackweave.operators.frames import derive, to_named_columns
from trackweave.operators.stations import collect_configs, readings_with_known_station
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TRUE_POSITION_COLUMNS
from trackweave.sources.scratch import materialize, materialize_to_parquet

_CONFIGS_PER_PASS = 16
_MAX_BROADCAST_STATIONS = 100_000

# Process noise search: initial grid, bounds and multiplicative step factors.
_INITIAL_STD_A_GRID = (0.2, 0.45, 0.9, 1.8)
_INITIAL_STD_YAWDD_GRID = (0.15, 0.3, 0.55)
_NOISE_RANGE = (0.1, 3.0)
_STEP_FACTORS = ((1.25, 1), (0.8, 1), (1, 1.25), (1, 0.8))

# Cap each filter step's NIS so that outliers don't dominate the search.
_NIS_CAP = 25


def noise_config_sweep(
    readings: DataFrame, configs: DataFrame, tracker: Tracker = Tracker()
) -> DataFrame:
    """Rank the filter configs in ``configs`` by mean position error."""
    candidates = list(collect_configs(configs).items())
    pass_scores = [
        _score_configs(readings, dict(candidates[i : i + _CONFIGS_PER_PASS]), tracker)
        for i in range(0, len(candidates), _CONFIGS_PER_PASS)
    ]
    default_scores = configs.selectExpr(
        "config_id",
        "0L AS n_scored",
        "double(NULL) AS mean_error",
        "double(NULL) AS share_over",
    )
    scores = (
        reduce(DataFrame.union, pass_scores, default_scores)
        .groupBy("config_id")
        .agg(
            *to_named_columns(
                **{name: f"max({name})" for name in default_scores.columns[1:]}
            )
        )
    )
    return derive(
        scores, place="row_number() OVER (ORDER BY mean_error NULLS LAST, config_id)"
    )


def tune_process_noise(
    readings: DataFrame,
    tracks: DataFrame,
    tracker: Tracker = Tracker(),
    min_improvement: float = 0.009,
) -> DataFrame:
    """Tune each station's ``std_a`` and ``std_yawdd`` using the filter's innovation likelihood.

    A coarse grid search picks the starting point. A local search then moves each station to its
    best neighbouring config until none lowers the cost by more than ``min_improvement``. Readings
    are joined to their stations once. All stations are searched in the same passes, and converged
    stations are excluded from later passes.
    """
    measurements = readings.select("track_id", "seq", "ts_us", "sensor_type", "z")
    station_readings = materialize_to_parquet(
        readings_with_known_station(measurements, tracks)
    )
    grid = list(product(_INITIAL_STD_A_GRID, _INITIAL_STD_YAWDD_GRID))
    is_default = f"std_a = {double(DEFAULT_CONFIG.std_a)} AND std_yawdd = {double(DEFAULT_CONFIG.std_yawdd)}"
    best_config_expr = "min(struct(cost, std_a, std_yawdd))"
    search_state = materialize(
        _station_costs(station_readings, grid, tracker)
        .groupBy("station_id")
        .agg(
            *to_named_columns(
                n_steps=f"max(n_steps) FILTER (WHERE {is_default})",
                default_cost=f"max(cost) FILTER (WHERE {is_default})",
                best=best_config_expr,
            )
        )
        .filter("n_steps > 0")
        .transform(derive, moving="true")
    )

    neighbours = [
        (_scale_and_clamp("best.std_a", a), _scale_and_clamp("best.std_yawdd", b))
        for a, b in _STEP_FACTORS
    ]
    while n_active := (
        active_stations := search_state.filter("moving").select("station_id", "best")
    ).count():
        # Broadcast to avoid skew: a shuffle would send all of a busy station's readings to one task.
        if n_active <= _MAX_BROADCAST_STATIONS:
            active_stations = broadcast(active_stations)
        best_neighbours = (
            _station_costs(
                station_readings.join(active_stations, "station_id"),
                neighbours,
                tracker,
                active_stations,
            )
            .groupBy("station_id")
            .agg(*to_named_columns(offer=best_config_expr))
        )
        evaluated = derive(
            search_state.join(best_neighbours, "station_id", "left"),
            moving=f"(offer.cost < best.cost - {double(min_improvement)}) IS TRUE",
        )
        search_state = materialize(
            derive(evaluated, best="if(moving, offer, best)").drop("offer")
        )
    return search_state.select(
        "station_id",
        "n_steps",
        "default_cost",
        "best.std_a",
        "best.std_yawdd",
        "best.cost",
    )


def _score_configs(
    readings: DataFrame, configs: Mapping[int, FilterConfig], tracker: Tracker
) -> DataFrame:
    estimates = replace(tracker, config=tuple(configs.values())).estimates(
        readings, ["px", "py", "nis"], carry=["sensor_type", *TRUE_POSITION_COLUMNS]
    )
    config_ids = ", ".join(f"bigint('{config_id}')" for config_id in configs)
    return (
        estimates.selectExpr("*", f"posexplode(array({config_ids})) AS (i, config_id)")
        .transform(derive, px="px[i]", py="py[i]", nis="nis[i]")
        .groupBy("config_id")
        .agg(
            *to_named_columns(
                n_scored=f"count({POSITION_ERROR})",
                mean_error=f"avg({POSITION_ERROR})",
                share_over=f"avg(int({IS_SUSPECT}))",
            )
        )
    )


def _station_costs(
    readings: DataFrame,
    candidates: Sequence[tuple[float | str, float | str]],
    tracker: Tracker,
    current_best: DataFrame | None = None,
) -> DataFrame:
    """Compute the cost per station and candidate. Candidates may reference ``current_best`` columns."""
    configs = tuple(
        replace(DEFAULT_CONFIG, std_a=a, std_yawdd=b) for a, b in candidates
    )
    steps = replace(tracker, config=configs).estimates(
        readings, ["nis", "log_det_s"], carry=["station_id"]
    )
    costs = (
        steps.selectExpr("station_id", "log_det_s", "posexplode(nis) AS (i, nis)")
        .filter("nis IS NOT NULL")
        .groupBy("station_id", "i")
        .agg(
            *to_named_columns(
                n_steps="count(*)", cost=f"avg(least(nis, {_NIS_CAP}) + log_det_s[i])"
            )
        )
    )
    std_a, std_yawdd = (", ".join(map(double, column)) for column in zip(*candidates))
    return derive(
        costs if current_best is None else costs.join(current_best, "station_id"),
        std_a=f"array({std_a})[i]",
        std_yawdd=f"array({std_yawdd})[i]",
    )


def _scale_and_clamp(value: str, factor: float) -> str:
    low, high = map(double, _NOISE_RANGE)
    return f"least(greatest({value} * {double(factor)}, {low}), {high})"
