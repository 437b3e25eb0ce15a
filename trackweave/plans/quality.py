"""Queries that evaluate the quality of the feed, the sensors, the filter and its configs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.operators import accuracy, audits, calibration, tuning
from trackweave.operators.tracking import Tracker
from trackweave.plans.inputs import read_accepted_messages
from trackweave.schemas import STATE_COLUMNS, TRUE_POSITION_COLUMNS, TRUTH_COLUMNS
from trackweave.sources.tables import read_table, read_tables
from trackweave.sources.topics import MESSAGE_ID

_POSITION = ("px", "py")


def track_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's RMSE against ground truth, for both estimates and raw readings."""
    readings = read_table(spark, data_dir, "readings")
    estimates = Tracker().estimates(
        readings, carry=["sensor_type", "z0", "z1", *TRUTH_COLUMNS]
    )
    return accuracy.track_rmse(estimates)


def worst_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks with the highest position error at each station."""
    readings, tracks = read_tables(spark, data_dir, "readings", "tracks")
    return accuracy.worst_tracks(
        Tracker().estimates(readings, _POSITION, TRUE_POSITION_COLUMNS), tracks
    )


def convergence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many readings the filter needs to converge, for lidar and radar initialization."""
    readings = read_table(spark, data_dir, "readings")
    estimates = Tracker().estimates(
        readings, [*STATE_COLUMNS, "step"], carry=["sensor_type", *TRUTH_COLUMNS]
    )
    return accuracy.convergence_curve(estimates)


def fusion_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's fused, lidar-only and radar-only accuracy."""
    return accuracy.fusion_gain(read_table(spark, data_dir, "readings"))


def nis_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the noise config using NIS, per station sensor and fleet-wide, without ground truth."""
    readings, tracks = read_tables(spark, data_dir, "readings", "tracks")
    steps = Tracker().estimates(readings, ["nis", "step"], carry=["sensor_type"])
    return accuracy.nis_consistency(steps.filter("step > 0"), tracks)


def position_nees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each track's position covariance against its actual error using NEES."""
    readings = read_table(spark, data_dir, "readings")
    outputs = [*_POSITION, "c00", "c01", "c11"]
    return accuracy.position_nees(
        Tracker().estimates(readings, outputs, TRUE_POSITION_COLUMNS)
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central and tail quantiles of position error for each station and sensor."""
    readings, tracks = read_tables(spark, data_dir, "readings", "tracks")
    estimates = Tracker().estimates(
        readings, _POSITION, carry=["sensor_type", *TRUE_POSITION_COLUMNS]
    )
    return accuracy.error_quantiles(estimates, tracks)


def divergence_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where an estimate diverged from ground truth, and whether it recovered."""
    readings = read_table(spark, data_dir, "readings")
    return accuracy.divergence_episodes(
        Tracker().estimates(readings, _POSITION, TRUE_POSITION_COLUMNS)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-second position forecasts against ground truth."""
    readings = read_table(spark, data_dir, "readings")
    forecast_exprs = ["coast_x AS px", "coast_y AS py", "coast_error AS error_m"]
    results = accuracy.forecast_backtest(Tracker().estimates(readings), readings)
    return results.selectExpr("track_id", "seq", "target_seq", "dt", *forecast_exprs)


def noise_config_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored noise configs by accuracy over the full history."""
    return tuning.noise_config_sweep(
        *read_tables(spark, data_dir, "readings", "filter_configs")
    )


def tune_process_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each station's process noise from its readings, without ground truth."""
    return tuning.tune_process_noise(
        *read_tables(spark, data_dir, "readings", "tracks")
    )


def sensor_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's raw sensor bias and noise with the filter's assumptions."""
    errors = calibration.sensor_errors(
        *read_tables(spark, data_dir, "readings", "tracks")
    )
    return calibration.sensor_error_profile(errors)


def learn_range_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's sensor noise as a function of range."""
    errors = calibration.sensor_errors(
        *read_tables(spark, data_dir, "readings", "tracks")
    )
    return calibration.learn_range_noise(errors)


def calibrate_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's radar range and bearing bias."""
    return calibration.calibrate_radar(
        *read_tables(spark, data_dir, "readings", "tracks")
    )


def learn_noise_without_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's five sensor noise levels from its readings, without ground truth."""
    readings, tracks = read_tables(spark, data_dir, "readings", "tracks")
    return calibration.learn_noise_without_truth(readings, tracks)


def track_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each track's duplicate, invalid, resent and late readings, and find its longest gap."""
    return audits.track_feed_audit(read_table(spark, data_dir, "readings"))


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor dropouts per track and count the other sensor's readings during each one."""
    return audits.sensor_dropouts(read_table(spark, data_dir, "readings"))


def sensor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each radar reading with the lidar reading nearest in time, to detect misalignment."""
    return audits.sensor_disagreement(read_table(spark, data_dir, "readings"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the feed, which streaming jobs silently skip."""
    return audits.topic_offset_gaps(read_table(spark, data_dir, "sensor_messages"))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of event-to-broker latency, for choosing a watermark delay."""
    accepted = read_accepted_messages(spark, data_dir)
    return audits.delay_quantiles(
        accepted.select(*MESSAGE_ID, "broker_ts", "sensor_type", "ts_us").distinct()
    )
