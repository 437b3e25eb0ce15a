"""Reference DuckDB SQL for cross-checking selected queries against the same tables."""

_VALIDATION_CTE = """
judged AS (
    SELECT DISTINCT ON (track_id, seq) *,
        CASE
            WHEN sensor_type IS NULL OR sensor_type NOT IN ('L', 'R') THEN 'unknown_sensor'
            WHEN ts_us IS NULL THEN 'bad_timestamp'
            WHEN z IS NULL OR len(z) != if(sensor_type = 'L', 2, 3) THEN 'bad_dimension'
            WHEN len(list_filter(z, lambda v: isfinite(v))) < len(z) THEN 'bad_number'
        END AS reject_reason
    FROM readings
)"""

_VALID_CTE = f"""{_VALIDATION_CTE},
valid AS (
    SELECT *,
        z[1] AS z0, z[2] AS z1, z[3] AS z2,
        if(sensor_type = 'L', z[1], z[1] * cos(z[2])) AS p1,
        if(sensor_type = 'L', z[2], z[1] * sin(z[2])) AS p2
    FROM judged
    WHERE reject_reason IS NULL
)"""

_TRUTH_COMPARISON_CTE = f"""{_VALID_CTE},
compared AS (
    SELECT *,
        sqrt(px_gt * px_gt + py_gt * py_gt) AS r,
        atan2(sin(z1 - atan2(py_gt, px_gt)), cos(z1 - atan2(py_gt, px_gt))) AS bearing_error
    FROM valid LEFT JOIN tracks USING (track_id)
    WHERE isfinite(px_gt) AND isfinite(py_gt) AND (px_gt != 0 OR py_gt != 0)
)"""

_ERRORS_CTE = f"""{_TRUTH_COMPARISON_CTE},
errors AS (
    SELECT station_id, component, assumed, r,
        CASE component
            WHEN 'px' THEN z0 - px_gt
            WHEN 'py' THEN z1 - py_gt
            WHEN 'rho' THEN z0 - r
            WHEN 'phi' THEN bearing_error
            ELSE z2 - (px_gt * vx_gt + py_gt * vy_gt) / r
        END AS miss
    FROM compared
    JOIN (
        VALUES ('L', 'px', 0.15), ('L', 'py', 0.15),
               ('R', 'rho', 0.3), ('R', 'phi', 0.03), ('R', 'rho_dot', 0.3)
    ) AS components(sensor_type, component, assumed) USING (sensor_type)
    WHERE isfinite(vx_gt) AND isfinite(vy_gt)
)"""

READING_VALIDATION = (
    f"WITH {_VALIDATION_CTE} SELECT track_id, seq, reject_reason FROM judged"
)

MEASURED_POSITIONS = (
    f"WITH {_VALID_CTE} SELECT track_id, seq, sensor_type, p1, p2 FROM valid"
)

TIME_DELTAS = f"""
WITH {_VALID_CTE}
SELECT track_id, seq, lag(seq) OVER w AS prev_seq, (ts_us - lag(ts_us) OVER w) / 1e6 AS dt
FROM valid
WINDOW w AS (PARTITION BY track_id ORDER BY seq)
"""

FEED_AUDIT = f"""
WITH {_VALID_CTE},
flagged AS (
    SELECT track_id, sensor_type,
        row_number() OVER (PARTITION BY track_id, ts_us, sensor_type, z) > 1 AS resent,
        ts_us < max(ts_us) OVER (PARTITION BY track_id ORDER BY seq) AS late,
        ts_us - lag(ts_us) OVER (PARTITION BY track_id ORDER BY ts_us) AS gap
    FROM valid
),
totals AS (
    SELECT track_id, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct FROM readings GROUP BY 1
)
SELECT track_id, n_rows,
    n_rows - n_distinct AS n_copies,
    n_distinct - count(sensor_type) AS n_invalid,
    count(*) FILTER (sensor_type = 'L') AS n_lidar,
    count(*) FILTER (sensor_type = 'R') AS n_radar,
    count(*) FILTER (resent) AS n_resent,
    count(*) FILTER (late) AS n_late,
    max(gap) FILTER (gap > 0) AS max_gap_us
FROM totals LEFT JOIN flagged USING (track_id)
GROUP BY track_id, n_rows, n_distinct
"""

OFFSET_GAPS = """
SELECT topic, partition_id,
    lag(msg_offset) OVER w + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - 1 - lag(msg_offset) OVER w AS n_missing,
    lag(broker_ts) OVER w AS before_ts,
    broker_ts AS after_ts
FROM sensor_messages
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY n_missing > 0
"""

SENSOR_DROPOUTS = f"""
WITH {_VALID_CTE},
silences AS (
    SELECT track_id, sensor_type,
        lag(ts_us) OVER (PARTITION BY track_id, sensor_type ORDER BY ts_us) AS start_us,
        ts_us AS end_us
    FROM valid
    QUALIFY end_us - start_us > 1000000
)
SELECT s.*, count(v.seq) AS n_other
FROM silences s
LEFT JOIN valid v
    ON v.track_id = s.track_id AND v.sensor_type != s.sensor_type
    AND v.ts_us > s.start_us AND v.ts_us < s.end_us
GROUP BY ALL
"""

SENSOR_DISAGREEMENT = f"""
WITH {_VALID_CTE},
nearest AS (
    SELECT r.track_id, r.seq, l.seq AS lidar_seq,
        r.ts_us - l.ts_us AS offset_us,
        r.z0 - sqrt(l.z0 * l.z0 + l.z1 * l.z1) AS range_diff,
        r.z1 - if(l.z0 = 0 AND l.z1 = 0, 0, atan2(l.z1, l.z0)) AS turn
    FROM (FROM valid WHERE sensor_type = 'R') r
    LEFT JOIN (FROM valid WHERE sensor_type = 'L') l
        ON l.track_id = r.track_id AND abs(r.ts_us - l.ts_us) <= 150000
    QUALIFY row_number() OVER (PARTITION BY r.track_id, r.seq ORDER BY abs(offset_us), l.seq) = 1
)
SELECT * EXCLUDE (turn), atan2(sin(turn), cos(turn)) AS bearing_diff FROM nearest
"""

SENSOR_ERROR_PROFILE = f"""
WITH {_ERRORS_CTE}
SELECT station_id, component, count(*) AS n_errors, avg(miss) AS bias,
    stddev_samp(miss) AS deviation, stddev_samp(miss) / assumed AS ratio
FROM errors
GROUP BY station_id, component, assumed
"""

RANGE_NOISE = f"""
WITH {_ERRORS_CTE},
fits AS (
    SELECT station_id, component, count(*) AS n_errors,
        regr_intercept(miss * miss, pow(r / 100, 2)) AS intercept,
        regr_slope(miss * miss, pow(r / 100, 2)) AS slope,
        count(*) >= 10 AND max(r) - min(r) >= 1 AS enough
    FROM errors
    WHERE abs(miss) <= 5 * assumed
    GROUP BY station_id, component
)
SELECT station_id, component, n_errors,
    if(enough, intercept, NULL) AS base_var, if(enough, slope, NULL) AS growth
FROM fits
"""

RADAR_CALIBRATION = f"""
WITH {_TRUTH_COMPARISON_CTE},
radar AS (FROM compared WHERE sensor_type = 'R' AND station_id IS NOT NULL),
fits AS (
    SELECT station_id, regr_intercept(z0 - r, r) AS range_offset,
        regr_slope(z0 - r, r) AS range_gain, avg(bearing_error) AS bearing_offset
    FROM radar
    GROUP BY station_id
    HAVING count(*) >= 10 AND max(r) - min(r) >= 1
)
SELECT station_id, count(*) AS n_readings, range_offset, range_gain,
    sqrt(avg(pow(z0 - r - range_offset - range_gain * r, 2))) AS range_rmse, bearing_offset
FROM radar LEFT JOIN fits USING (station_id)
GROUP BY station_id, range_offset, range_gain, bearing_offset
"""

READINGS_WITHOUT_RESENDS = f"""
WITH {_VALID_CTE}
SELECT track_id, seq, ts_us, sensor_type, z0, z1, z2
FROM valid
WINDOW w AS (PARTITION BY track_id, ts_us, sensor_type, z ORDER BY received_at, seq)
QUALIFY (epoch_us(received_at) - lag(epoch_us(received_at)) OVER w <= 10000000) IS NOT TRUE
"""

SENSOR_PAIRS = f"""
WITH {_VALID_CTE},
firsts AS (
    FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY track_id, ts_us, sensor_type)
)
SELECT track_id, ts_us, l.seq AS lidar_seq, r.seq AS radar_seq,
    sqrt(pow(l.p1 - r.p1, 2) + pow(l.p2 - r.p2, 2)) AS gap_m
FROM (FROM firsts WHERE sensor_type = 'L') l
FULL JOIN (FROM firsts WHERE sensor_type = 'R') r USING (track_id, ts_us)
"""
