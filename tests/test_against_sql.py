from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from tests.support import assert_rows_equal
from trackweave.plans import duckdb_sql, ingest, quality, streams
from trackweave.schemas import TABLE_SCHEMAS

SQL_REFERENCES = {
    ingest.validate_readings: (duckdb_sql.READING_VALIDATION, "track_id seq"),
    ingest.measured_position: (duckdb_sql.MEASURED_POSITIONS, "track_id seq"),
    ingest.time_delta: (duckdb_sql.TIME_DELTAS, "track_id seq"),
    quality.track_feed_audit: (duckdb_sql.FEED_AUDIT, "track_id"),
    quality.topic_offset_gaps: (
        duckdb_sql.OFFSET_GAPS,
        "topic partition_id first_missing",
    ),
    quality.sensor_dropouts: (
        duckdb_sql.SENSOR_DROPOUTS,
        "track_id sensor_type start_us",
    ),
    quality.sensor_disagreement: (duckdb_sql.SENSOR_DISAGREEMENT, "track_id seq"),
    quality.sensor_error_profile: (
        duckdb_sql.SENSOR_ERROR_PROFILE,
        "station_id component",
    ),
    quality.learn_range_noise: (duckdb_sql.RANGE_NOISE, "station_id component"),
    quality.calibrate_radar: (duckdb_sql.RADAR_CALIBRATION, "station_id"),
    streams.stream_drop_resends: (duckdb_sql.READINGS_WITHOUT_RESENDS, "track_id seq"),
    streams.stream_pair_sensors: (duckdb_sql.SENSOR_PAIRS, "track_id ts_us"),
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("query", SQL_REFERENCES)
def test_query_matches_duckdb_reference(query, database, result_of):
    sql, key_columns = SQL_REFERENCES[query]
    assert_rows_equal(
        result_of(query),
        pa.table(database.sql(sql)).to_pylist(),
        key_columns,
        tolerance=1e-9,
    )
