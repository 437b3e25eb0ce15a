"""Column names and table schemas. Units are metres, seconds and radians; ``_us`` is microseconds."""

TRACK_KEY = ("track_id",)
STATE_COLUMNS = ("px", "py", "vel", "yaw", "yaw_rate")
MEASUREMENT_COLUMNS = ("z0", "z1", "z2")
TRUE_POSITION_COLUMNS = ("px_gt", "py_gt")
TRUTH_COLUMNS = (*TRUE_POSITION_COLUMNS, "vx_gt", "vy_gt")
REPORT_COLUMNS = (*STATE_COLUMNS, "p1", "p2", *TRUE_POSITION_COLUMNS)

# Maps column names to (row, column) indices in the upper triangle of the state covariance.
COVARIANCE_COLUMNS = {f"c{i}{j}": (i, j) for i in range(5) for j in range(i, 5)}

# The two sort orders in which a track's readings can be applied. "L" sorts before "R".
ARRIVAL_ORDER = ("seq",)
TIME_ORDER = ("ts_us", "sensor_type", "seq")

TABLE_SCHEMAS = {
    "readings": """
        track_id BIGINT, seq BIGINT, ts_us BIGINT, sensor_type STRING, z ARRAY<DOUBLE>,
        px_gt DOUBLE, py_gt DOUBLE, vx_gt DOUBLE, vy_gt DOUBLE, received_at TIMESTAMP""",
    "sensor_messages": """
        msg_key BINARY, msg_value BINARY, topic STRING, partition_id BIGINT, msg_offset BIGINT,
        broker_ts TIMESTAMP, ts_type INT""",
    "sensor_logs": "log_id BIGINT, station_id BIGINT, uploaded_at TIMESTAMP, log_text STRING",
    "track_states": "track_id BIGINT, seq BIGINT, ts_us BIGINT, x ARRAY<DOUBLE>, cov ARRAY<DOUBLE>",
    "scans": "track_id BIGINT, seq BIGINT, ts_us BIGINT, sensor_type STRING, z ARRAY<DOUBLE>",
    "detections": """
        detection_id BIGINT, station_id BIGINT, ts_us BIGINT, sensor_type STRING,
        z ARRAY<DOUBLE>""",
    "detection_truth": "detection_id BIGINT, object_id BIGINT",
    "tracks": "track_id BIGINT, station_id BIGINT, object_class STRING",
    "stations": "station_id BIGINT, station_name STRING, config_id BIGINT",
    "filter_configs": """
        config_id BIGINT, config_name STRING, std_a DOUBLE, std_yawdd DOUBLE, std_laspx DOUBLE,
        std_laspy DOUBLE, std_radr DOUBLE, std_radphi DOUBLE, std_radrd DOUBLE, init_var DOUBLE""",
}
