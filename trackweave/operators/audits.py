"""Data quality checks on a feed that do not require running the filter."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.functions.geometry import bearing, norm, wrap_angle
from trackweave.functions.numbers import double, truncate_timestamp, seconds_between
from trackweave.operators.frames import derive, to_named_columns
from trackweave.operators.ordered import (
    SEQ_BLOCK,
    TIME_BLOCK,
    asof_join,
    counter_block,
    with_preceding_aggregates,
    with_lag_lead,
)
from trackweave.operators.readings import (
    distinct_valid_readings,
    valid_readings,
    validate_readings,
)
from trackweave.schemas import MEASUREMENT_COLUMNS, TRACK_KEY

# Delay between a parsed message's sensor timestamp and its broker timestamp.
DELAY_US = "try_subtract(unix_micros(broker_ts), ts_us)"


def track_feed_audit(readings: DataFrame) -> DataFrame:
    """Count duplicate, invalid, resent and late readings per track, and find its longest gap."""
    deduplicated = (
        validate_readings(readings)
        .groupBy(
            "track_id",
            "seq",
            *to_named_columns(
                sensor="if(reject_reason IS NULL, sensor_type, NULL)",
                valid_us="if(reject_reason IS NULL, ts_us, NULL)",
            ),
        )
        .count()
    )
    by_arrival = with_preceding_aggregates(
        deduplicated, TRACK_KEY, ["seq"], SEQ_BLOCK, greatest={"clock": "valid_us"}
    )
    counts = by_arrival.groupBy("track_id").agg(
        *to_named_columns(
            n_rows="sum(count)",
            n_copies="sum(count - 1)",
            n_invalid="count_if(sensor IS NULL)",
            n_lidar="count_if(sensor = 'L')",
            n_radar="count_if(sensor = 'R')",
            n_late="count_if(valid_us < clock)",
        )
    )

    measurements = (
        valid_readings(readings)
        .select("track_id", "ts_us", *MEASUREMENT_COLUMNS)
        .distinct()
    )
    by_time = with_lag_lead(
        measurements,
        TRACK_KEY,
        ["ts_us", *MEASUREMENT_COLUMNS],
        TIME_BLOCK,
        previous={"before_us": "ts_us"},
    )
    gaps = by_time.groupBy("track_id").agg(
        *to_named_columns(
            n_measurements="count(*)",
            max_gap_us="nullif(max(try_subtract(ts_us, before_us)), 0)",
        )
    )

    n_resent = "n_lidar + n_radar - coalesce(n_measurements, 0) AS n_resent"
    return counts.join(gaps, "track_id", "left").selectExpr(
        *counts.drop("n_late").columns, n_resent, "n_late", "max_gap_us"
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between each topic partition's first and last message."""
    partition_keys = ["topic", "partition_id"]
    lagged = with_lag_lead(
        messages.select(*partition_keys, "msg_offset", "broker_ts").distinct(),
        partition_keys,
        ["msg_offset"],
        counter_block("msg_offset"),
        previous={"before": "msg_offset", "before_ts": "broker_ts"},
    )
    return lagged.filter("msg_offset > before + 1").selectExpr(
        *partition_keys,
        "before + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "try_subtract(msg_offset - 1, before) AS n_missing",
        "before_ts",
        "broker_ts AS after_ts",
    )


def sensor_dropouts(readings: DataFrame, min_gap_seconds: float = 1.0) -> DataFrame:
    """Find reading gaps per track and sensor, and count the other sensor's readings in each gap."""
    per_timestamp = (
        distinct_valid_readings(readings, "ts_us", "sensor_type")
        .groupBy("track_id", "ts_us")
        .agg(
            *to_named_columns(
                lidar="count_if(sensor_type = 'L')", radar="count_if(sensor_type = 'R')"
            )
        )
    )
    last_seen = {
        f"{sensor}_heard": f"if({sensor} > 0, ts_us, NULL)"
        for sensor in ("lidar", "radar")
    }
    # Unpivot by sensor, assigning each timestamp to the interval since that sensor's last reading.
    per_sensor = with_preceding_aggregates(
        per_timestamp, TRACK_KEY, ["ts_us"], TIME_BLOCK, greatest=last_seen
    ).selectExpr(
        "track_id",
        "ts_us",
        """stack(2, 'L', lidar_heard, lidar, radar, 'R', radar_heard, radar, lidar)
           AS (sensor_type, start_us, own, other)""",
    )
    intervals = per_sensor.groupBy("track_id", "sensor_type", "start_us").agg(
        *to_named_columns(
            end_us="max(if(own > 0, ts_us, NULL))", n_other="sum(if(own > 0, 0, other))"
        )
    )
    return intervals.filter(
        f"{seconds_between('start_us', 'end_us')} > {double(min_gap_seconds)}"
    )


def sensor_disagreement(readings: DataFrame, tolerance_us: int = 150_000) -> DataFrame:
    """Compare each radar reading with the lidar reading nearest in time on the same track."""
    radar = distinct_valid_readings(
        readings.filter("sensor_type = 'R'"), "ts_us", "z0", "z1"
    )
    lidar = distinct_valid_readings(
        readings.filter("sensor_type = 'L'"), "ts_us", "z0", "z1"
    )
    joined = asof_join(radar, lidar, TRACK_KEY, "ts_us", tolerance_us, "nearest")
    lidar_point = ("partner.z0", "partner.z1")
    return joined.selectExpr(
        "track_id",
        "seq",
        "partner.seq AS lidar_seq",
        "ts_us - partner.ts_us AS offset_us",
        f"z0 - {norm(*lidar_point)} AS range_diff",
        f"{wrap_angle('z1 - ' + bearing(*lidar_point))} AS bearing_diff",
    )


def delay_quantiles(accepted: DataFrame) -> DataFrame:
    """Compute approximate percentiles of sensor-to-broker delay by UTC hour and sensor."""
    return (
        derive(
            accepted,
            hour_start=truncate_timestamp("broker_ts", seconds=3600),
            delay=DELAY_US,
        )
        .groupBy("hour_start", "sensor_type")
        .agg(
            *to_named_columns(
                n_messages="count(*)",
                max_us="max(delay)",
                q="approx_percentile(delay, array(0.5, 0.99, 0.999), 20000)",
            )
        )
        .transform(derive, p50_us="q[0]", p99_us="q[1]", p999_us="q[2]")
        .drop("q")
    )
