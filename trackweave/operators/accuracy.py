"""Accuracy metrics for estimates: error against ground truth, and filter consistency."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from trackweave.config import CHI2_95, SECOND_US
from trackweave.functions.geometry import (
    POSITION_ERROR,
    VELOCITY,
    by_sensor,
    extrapolate_position,
    norm,
)
from trackweave.functions.numbers import double, is_finite, rms, seconds_between
from trackweave.operators.frames import derive, to_named_columns
from trackweave.operators.ordered import SEQ_BLOCK, asof_join, find_runs, over
from trackweave.operators.readings import with_measured_position, valid_readings
from trackweave.operators.stations import with_station
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TRACK_KEY, TRUE_POSITION_COLUMNS, TRUTH_COLUMNS

# True if a step's normalised innovation squared (NIS) exceeds the 95% chi-squared threshold.
IS_SUSPECT = f"nis > {by_sensor(CHI2_95)}"

_HAS_TRUTH = is_finite(*TRUTH_COLUMNS)
_HAS_TRUE_POSITION = is_finite(*TRUE_POSITION_COLUMNS)


def with_position_error(estimates: DataFrame) -> DataFrame:
    """Filter to estimates with a ground-truth position and add their ``error`` in metres."""
    return derive(estimates.filter(_HAS_TRUE_POSITION), error=POSITION_ERROR)


def track_rmse(estimates: DataFrame) -> DataFrame:
    """Compute position and velocity RMSE per track, plus the position RMSE of its raw readings."""
    error_exprs = {
        "rmse_px": "px - px_gt",
        "rmse_py": "py - py_gt",
        "rmse_vx": f"{VELOCITY['vx']} - vx_gt",
        "rmse_vy": f"{VELOCITY['vy']} - vy_gt",
        "raw_rmse_px": "p1 - px_gt",
        "raw_rmse_py": "p2 - py_gt",
    }
    return (
        derive(with_measured_position(estimates), has_truth=_HAS_TRUTH)
        .groupBy("track_id")
        .agg(
            *to_named_columns(
                n_estimates="count(*)",
                n_scored="count_if(has_truth)",
                **{
                    name: rms(f"if(has_truth, {sql}, NULL)")
                    for name, sql in error_exprs.items()
                },
            )
        )
    )


def worst_tracks(
    estimates: DataFrame, tracks: DataFrame, top_n: int = 5, min_scored: int = 10
) -> DataFrame:
    """Return the ``top_n`` tracks per station, ranked by descending position RMSE."""
    per_track = (
        with_position_error(estimates)
        .groupBy("track_id")
        .agg(
            *to_named_columns(
                n_scored="count(*)", position_rmse=rms("error"), max_error="max(error)"
            )
        )
        .filter(f"n_scored >= {min_scored}")
    )
    # Spark also applies the rank limit before the shuffle, so a large station shuffles few rows.
    rank_expr = f"row_number() {over('station_id', 'position_rmse DESC, track_id')}"
    ranked = derive(with_station(per_track, tracks), place=rank_expr).filter(
        f"place <= {top_n}"
    )
    return ranked.select("station_id", "place", *per_track.columns)


def convergence_curve(estimates: DataFrame, max_step: int = 50) -> DataFrame:
    """Compute RMSE by the track's first sensor and by step number, capped at ``max_step``."""
    velocity_error = norm(f"{VELOCITY['vx']} - vx_gt", f"{VELOCITY['vy']} - vy_gt")
    per_step = (
        derive(estimates, step_no=f"int(least(step, {max_step}))", has_truth=_HAS_TRUTH)
        .groupBy("track_id", "step_no")
        .agg(
            *to_named_columns(
                radar_first="bool_or(step = 0 AND sensor_type = 'R')",
                n="count_if(has_truth)",
                position=f"sum(pow({POSITION_ERROR}, 2)) FILTER (WHERE has_truth)",
                velocity=f"sum(pow({velocity_error}, 2)) FILTER (WHERE has_truth)",
            )
        )
    )
    first_sensor = "if(bool_or(radar_first) OVER (PARTITION BY track_id), 'R', 'L')"
    return (
        derive(per_step, first_sensor=first_sensor)
        .filter("n > 0")
        .groupBy("first_sensor", "step_no")
        .agg(
            *to_named_columns(
                n_scored="sum(n)",
                position_rmse="sqrt(sum(position) / sum(n))",
                velocity_rmse="sqrt(sum(velocity) / sum(n))",
            )
        )
    )


def fusion_gain(readings: DataFrame, tracker: Tracker = Tracker()) -> DataFrame:
    """Compute position RMSE per track for fused, lidar-only and radar-only filter runs."""
    runs = derive(
        readings,
        sensors="explode(array('both', if(sensor_type = 'R', 'radar', 'lidar')))",
    )
    run_tracker = replace(tracker, keys=(*tracker.keys, "sensors"))
    errors = derive(
        run_tracker.estimates(runs, ["px", "py"], TRUE_POSITION_COLUMNS),
        error=POSITION_ERROR,
    )
    return errors.groupBy(*run_tracker.keys).agg(
        *to_named_columns(
            n_estimates="count(*)", n_scored="count(error)", position_rmse=rms("error")
        )
    )


def nis_consistency(innovations: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute mean NIS and the fraction of suspect steps per sensor, at station and fleet grain."""
    per_track = innovations.groupBy("track_id", "sensor_type").agg(
        *to_named_columns(
            n="count(*)", n_suspect=f"count_if({IS_SUSPECT})", total="sum(nis)"
        )
    )
    return (
        with_station(per_track, tracks)
        .groupingSets(
            [["station_id", "sensor_type"], ["sensor_type"]],
            "station_id",
            "sensor_type",
        )
        .agg(
            *to_named_columns(
                grain="if(grouping(station_id) = 1, 'fleet', 'station')",
                n_steps="sum(n)",
                n_over="sum(n_suspect)",
                mean_nis="sum(total) / sum(n)",
                share_over="sum(n_suspect) / sum(n)",
            )
        )
        .select(
            "grain",
            "station_id",
            "sensor_type",
            "n_steps",
            "n_over",
            "mean_nis",
            "share_over",
        )
    )


def position_nees(estimates: DataFrame) -> DataFrame:
    """Compute position NEES (normalised estimation error squared) and 95% coverage per track."""
    normalised = derive(
        derive(with_position_error(estimates), ex="px - px_gt", ey="py - py_gt"),
        nees="try_divide(c11 * ex * ex - 2 * c01 * ex * ey + c00 * ey * ey, c00 * c11 - c01 * c01)",
    )
    n_inside = f"count_if(nees <= {double(CHI2_95['L'])})"
    return normalised.groupBy("track_id").agg(
        *to_named_columns(
            n_scored="count(*)",
            n_inside=n_inside,
            mean_nees="avg(nees)",
            coverage=f"{n_inside} / count(*)",
        )
    )


def error_quantiles(estimates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 position error by station and sensor."""
    return (
        with_station(
            with_position_error(estimates).select("track_id", "sensor_type", "error"),
            tracks,
        )
        .groupBy("station_id", "sensor_type")
        .agg(
            *to_named_columns(
                n_scored="count(*)", q="approx_percentile(error, array(0.5, 0.9, 0.99))"
            )
        )
        .selectExpr(
            "station_id",
            "sensor_type",
            "n_scored",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def divergence_episodes(
    estimates: DataFrame, threshold_m: float = 0.5, min_estimates: int = 3
) -> DataFrame:
    """Find runs of estimates with error above ``threshold_m``, flagging those that recovered."""
    flagged = derive(
        with_position_error(estimates), is_off=f"error > {double(threshold_m)}"
    )
    runs = find_runs(
        flagged,
        TRACK_KEY,
        ["seq"],
        SEQ_BLOCK,
        "is_off",
        greatest={"max_error": "error"},
    )
    return runs.filter(f"is_off AND n_rows >= {min_estimates}").selectExpr(
        "track_id",
        "first.seq AS first_seq",
        "last.seq AS last_seq",
        "n_rows AS n_estimates",
        "max_error",
        "NOT is_final AS recovered",
    )


def forecast_backtest(
    estimates: DataFrame,
    readings: DataFrame,
    keys: Sequence[str] = TRACK_KEY,
    horizon_us: int = SECOND_US,
    tolerance_us: int = SECOND_US // 2,
) -> DataFrame:
    """Extrapolate each estimate to the first ground-truth sample at least ``horizon_us`` later.

    Adds the target's ``target_seq``, ``px_gt`` and ``py_gt``, the lead time ``dt`` in seconds, the
    predicted position ``coast_x``, ``coast_y`` and its ``coast_error``. Estimates without a target
    within ``tolerance_us`` of the horizon are dropped.
    """
    ground_truth = valid_readings(readings).filter(_HAS_TRUE_POSITION)
    joined = asof_join(
        estimates,
        ground_truth.select(*keys, "seq", "ts_us", *TRUE_POSITION_COLUMNS),
        keys,
        at_us=f"try_add(ts_us, {horizon_us})",
        tolerance_us=tolerance_us,
        direction="forward",
    )
    targets = derive(
        joined.filter("partner IS NOT NULL"),
        target_seq="partner.seq",
        px_gt="partner.px_gt",
        py_gt="partner.py_gt",
        dt=seconds_between("ts_us", "partner.ts_us"),
    )
    predicted = extrapolate_position("dt")
    forecasts = derive(
        targets.drop("partner"), coast_x=predicted["px"], coast_y=predicted["py"]
    )
    return derive(forecasts, coast_error=norm("coast_x - px_gt", "coast_y - py_gt"))
