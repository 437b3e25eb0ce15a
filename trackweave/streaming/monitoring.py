"""Streaming aggregations for monitoring a sensor feed and its estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.config import SECOND_US
from trackweave.functions.geometry import extrapolate_position, norm
from trackweave.functions.numbers import (
    floor_div,
    alias_expressions,
    truncate_timestamp,
    seconds_between,
)
from trackweave.operators.accuracy import with_position_error
from trackweave.operators.audits import DELAY_US
from trackweave.operators.frames import derive, to_named_columns, null_safe_join, union
from trackweave.operators.parsing import decode_payload, parse_readings
from trackweave.operators.readings import with_measured_position, valid_readings
from trackweave.operators.stations import with_known_station, with_station
from trackweave.sources.scratch import materialize
from trackweave.sources.topics import MESSAGE_ID
from trackweave.streaming.batches import Batch

ERROR_WINDOW_KEY = ("station_id", "window_start_us")

_SENSOR_CODES = {"lidar": "L", "radar": "R"}


def extract_health_fields(messages: DataFrame) -> DataFrame:
    """Extract the fields that ``sensor_health`` needs from each message."""
    return parse_readings(decode_payload(messages)).selectExpr(
        *MESSAGE_ID,
        "msg_key",
        f"{truncate_timestamp('broker_ts', seconds=60)} AS window_start",
        "bigint(sensor_type <=> 'L') AS n_lidar",
        "bigint(sensor_type <=> 'R') AS n_radar",
        "bigint(sensor_type IS NULL) AS n_rejected",
        f"{DELAY_US} AS max_delay_us",
    )


def sensor_health(batch: Batch, lateness_seconds: int = 60) -> DataFrame:
    """Emit sensor, reject and track counts and max delay per partition and one-minute window.

    The input is ``extract_health_fields`` applied to deduplicated messages. Each partition has its
    own clock, and a window is closed and emitted once that is ``lateness_seconds`` past its end.
    Rows that arrive later than that are not dropped; they produce a second row for their window.
    """
    window_keys = ["partition_id", "window_start"]
    state = batch.memory("open_minutes")
    sum_aggs = {name: f"sum({name})" for name in ("n_lidar", "n_radar", "n_rejected")}
    by_track = union(batch.rows, state.recall()).groupBy(*window_keys, "msg_key")
    delay_agg = {"max_delay_us": "max(max_delay_us)"}
    track_stats = materialize(by_track.agg(*to_named_columns(**sum_aggs, **delay_agg)))

    partition_clocks = track_stats.groupBy("partition_id").agg(
        *to_named_columns(newest="max(window_start)")
    )
    age = seconds_between("unix_micros(window_start)", "unix_micros(newest)")
    is_open = "false" if batch.is_last else f"{age} < {60 + lateness_seconds}"
    joined = null_safe_join(track_stats, partition_clocks, ["partition_id"], "inner")
    state.replace(joined.filter(is_open).drop("newest"))
    window_aggs = dict(
        sum_aggs, n_tracks="count_if(n_lidar + n_radar > 0)", **delay_agg
    )
    return (
        joined.filter(f"NOT ({is_open})")
        .groupBy(*window_keys)
        .agg(*to_named_columns(**window_aggs))
    )


def partial_sensor_pairs(readings: DataFrame) -> DataFrame:
    """Map each valid reading to a lidar/radar pair with only its sensor's seq and position set."""
    sensor_columns = {
        f"{sensor}_{name}": f"if(sensor_type = '{code}', {name}, NULL)"
        for sensor, code in _SENSOR_CODES.items()
        for name in ("seq", "p1", "p2")
    }
    positions = with_measured_position(valid_readings(readings))
    return positions.selectExpr("track_id", "ts_us", *alias_expressions(sensor_columns))


def merge_sensor_pairs(partial_pairs: DataFrame) -> DataFrame:
    """Return each sensor's first reading and the distance between them, per track and timestamp.

    This is a full outer join written as an aggregation, so its output can be merged again.
    """
    seq_aggs = {f"{sensor}_seq": f"min({sensor}_seq)" for sensor in _SENSOR_CODES}
    position_aggs = {
        f"{sensor}_{axis}": f"min_by({sensor}_{axis}, {sensor}_seq)"
        for sensor in _SENSOR_CODES
        for axis in ("p1", "p2")
    }
    pairs = partial_pairs.groupBy("track_id", "ts_us").agg(
        *to_named_columns(**seq_aggs, **position_aggs)
    )
    return derive(pairs, gap_m=norm("lidar_p1 - radar_p1", "lidar_p2 - radar_p2"))


def error_windows(
    estimates: DataFrame,
    tracks: DataFrame,
    slide_us: int = 30 * SECOND_US,
    slides_per_window: int = 2,
) -> DataFrame:
    """Aggregate position error per station over the sliding windows containing ``estimates``."""
    errors = derive(with_position_error(estimates), slide=floor_div("ts_us", slide_us))
    slide_stats = errors.groupBy("track_id", "slide").agg(
        *to_named_columns(
            n_scored="count(*)", squares="sum(error * error)", max_error="max(error)"
        )
    )
    return merge_error_windows(
        with_station(slide_stats, tracks)
        .transform(
            derive, first=f"explode(sequence(slide - {slides_per_window - 1}, slide))"
        )
        .transform(derive, window_start_us=f"try_multiply(first, {slide_us})")
    )


def merge_error_windows(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial error aggregates into one row per station and window."""
    return partial_aggregates.groupBy(*ERROR_WINDOW_KEY).agg(
        *to_named_columns(
            n_scored="sum(n_scored)",
            position_rmse="sqrt(sum(squares) / sum(n_scored))",
            max_error="max(max_error)",
            squares="sum(squares)",
        )
    )


def positions_by_second(estimates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each track's last-applied estimate per second, extrapolated to that second's end."""
    tick_us = f"try_multiply({floor_div('ts_us', SECOND_US)} + 1, {SECOND_US})"
    extrapolated = extrapolate_position(seconds_between("ts_us", "tick_us"))
    latest = (
        derive(estimates, tick_us=tick_us)
        .selectExpr("track_id", "tick_us", "seq", *alias_expressions(extrapolated))
        .groupBy("track_id", "tick_us")
        .agg(*to_named_columns(px="max_by(px, seq)", py="max_by(py, seq)"))
    )
    return with_known_station(latest, tracks)
