"""Queries that initialize, validate, propagate, forecast, update and maintain track states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.config import DEFAULT_CONFIG
from trackweave.functions.numbers import double
from trackweave.jobs import upkeep
from trackweave.operators import states
from trackweave.operators.frames import derive
from trackweave.plans.inputs import read_stored_states
from trackweave.schemas import COVARIANCE_COLUMNS, STATE_COLUMNS, TRACK_KEY
from trackweave.sources.scratch import create_work_folder
from trackweave.sources.tables import read_table
from trackweave.sources.versioned import VersionedTable
from trackweave.streaming.replay import split_into_deliveries


def init_from_lidar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial state of each track whose first reading is from lidar."""
    initial = states.initial_states(read_table(spark, data_dir, "readings"))
    return _flatten_states(initial.filter("sensor_type = 'L'"), "seq")


def init_from_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial state of each track whose first reading is from radar."""
    initial = states.initial_states(read_table(spark, data_dir, "readings"))
    return _flatten_states(initial.filter("sensor_type = 'R'"), "seq")


def validate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stored states and return each state's reject reason, or its values if valid."""
    stored = read_table(spark, data_dir, "track_states")
    states.invalid_states(stored).write.parquet(
        f"{create_work_folder(spark, 'states')}/quarantine"
    )
    validated = derive(
        states.validate_states(stored), x="if(reject_reason IS NULL, x, NULL)"
    )
    return states.flatten_state(validated).select(
        "track_id", "reject_reason", *STATE_COLUMNS
    )


def flatten_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid stored state's mean and covariance into named columns."""
    return _flatten_states(read_stored_states(spark, data_dir), "seq")


def project_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each stored state 1.5 s ahead, with zero and with one-sigma linear and yaw acceleration."""
    accelerations = (
        f"{double(DEFAULT_CONFIG.std_a)}, {double(DEFAULT_CONFIG.std_yawdd)}"
    )
    scenarios = read_stored_states(spark, data_dir).selectExpr(
        "*",
        f"stack(2, 'coast', 0D, 0D, 'push', {accelerations}) AS (scenario, accel, yaw_accel)",
    )
    projected = states.project_motion(
        scenarios, dt=1.5, accel="accel", yaw_accel="yaw_accel"
    )
    return projected.select("track_id", "scenario", *STATE_COLUMNS)


def predict_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored state's mean and covariance two seconds ahead."""
    return _flatten_states(
        states.predict_states(read_stored_states(spark, data_dir).drop("seq"), dt=2.0)
    )


def to_radar_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored state to range, bearing and range rate."""
    polar_states = states.to_radar_frame(read_stored_states(spark, data_dir))
    return polar_states.select("track_id", "rho", "phi", "rho_dot")


def expected_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored track's lidar and radar readings half a second ahead."""
    per_sensor = read_stored_states(spark, data_dir).selectExpr(
        "track_id", "explode(array('L', 'R')) AS sensor_type", "x", "cov"
    )
    return states.expected_reading(per_sensor, dt=0.5)


def update_with_lidar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a predict and update step on each stored state with its next lidar scan."""
    scans = read_table(spark, data_dir, "scans").filter("sensor_type = 'L'")
    return _flatten_states(
        states.update_states(read_stored_states(spark, data_dir), scans), "seq"
    )


def update_with_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a predict and update step on each stored state with its next radar scan."""
    scans = read_table(spark, data_dir, "scans").filter("sensor_type = 'R'")
    return _flatten_states(
        states.update_states(read_stored_states(spark, data_dir), scans), "seq"
    )


def forecast_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stored track's position at four horizons, with its 95% uncertainty ellipse."""
    horizons = read_stored_states(spark, data_dir).selectExpr(
        "track_id",
        "explode(array(500, 1000, 2000, 5000)) AS horizon_ms",
        "ts_us",
        "x",
        "cov",
    )
    position_columns = ["px", "py", "c00", "c01", "c11", "semi_major", "semi_minor"]
    return (
        states.predict_states(horizons, dt="horizon_ms / 1000")
        .transform(states.uncertainty_ellipse)
        .transform(states.flatten_state)
        .transform(states.flatten_covariance)
        .select("track_id", "horizon_ms", "ts_us", *position_columns)
    )


def merge_scans_into_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending scans into a copy of the state table and return it with each track's outcome."""
    work_dir = create_work_folder(spark, "merge")
    scans = read_table(spark, data_dir, "scans")
    upkeep.import_states(
        read_table(spark, data_dir, "track_states"), f"{work_dir}/states"
    )
    merged = upkeep.merge_scans(
        scans, "scans", f"{work_dir}/states", f"{work_dir}/quarantine"
    )
    return _flatten_states(merged, "outcome", "n_applied", "seq")


def incremental_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of current states by loading historical readings in incremental batches."""
    work_dir = create_work_folder(spark, "loads")
    batches = split_into_deliveries(
        read_table(spark, data_dir, "readings"), order="seq"
    )
    for batch_id, batch in enumerate(batches.each()):
        upkeep.load_readings(
            batch, f"load {batch_id}", f"{work_dir}/states", f"{work_dir}/history"
        )
    return _flatten_states(
        VersionedTable(spark, f"{work_dir}/states", TRACK_KEY).read(),
        "n_readings",
        "seq",
    )


def _flatten_states(df: DataFrame, *columns: str) -> DataFrame:
    flattened = states.flatten_covariance(states.flatten_state(df))
    return flattened.select(
        "track_id", *columns, "ts_us", *STATE_COLUMNS, *COVARIANCE_COLUMNS
    )
