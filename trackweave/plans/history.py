"""Queries that run the filter, or a variant of it, over historical readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.functions.geometry import VELOCITY, wrap_angle
from trackweave.functions.numbers import alias_expressions
from trackweave.jobs import archive, upkeep
from trackweave.kernel.models import GatedModel, StandardModel
from trackweave.operators import calibration, report, smoothing, stations, switching
from trackweave.operators.frames import derive
from trackweave.operators.tracking import Tracker
from trackweave.plans.inputs import stage_log_files
from trackweave.schemas import STATE_COLUMNS, TRACK_KEY
from trackweave.sources import reports
from trackweave.sources.scratch import materialize, create_work_folder
from trackweave.sources.tables import read_table, read_tables
from trackweave.sources.versioned import VersionedTable

# For a stationary object, the filter can amplify a mismatch at a segment boundary by a factor of a
# million. This tolerance keeps even that error below 0.01 m and 0.01 m/s.
SEAM_TOLERANCE = 1e-9


def track_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each object's position, speed, heading and turn rate after every reading."""
    return Tracker().estimates(read_table(spark, data_dir, "readings"))


def track_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export estimates, measured positions and true positions to CSV, and read the report back."""
    work_dir = create_work_folder(spark, "report")
    readings = read_table(spark, data_dir, "readings")
    archive.export_report(readings, f"{work_dir}/report", f"{work_dir}/quarantine")
    return reports.read_track_csv(spark, f"{work_dir}/report")


def write_track_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine-column CSV report, without ``track_id`` or ``seq``, and read it back."""
    report_dir = f"{create_work_folder(spark, 'report')}/report"
    readings = read_table(spark, data_dir, "readings")
    estimates = Tracker().estimates(readings, carry=report.REPORT_PASSTHROUGH_COLUMNS)
    reports.write_track_csv(report.track_report(estimates, identity=()), report_dir)
    return reports.read_track_csv(spark, report_dir, identity="")


def fuse_logs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the recorded logs into a stored report and return a per-file summary."""
    return archive.fuse_logs(
        spark, stage_log_files(spark, data_dir), create_work_folder(spark, "fused")
    )


def reading_innovations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the innovation (measurement residual) of each reading after a track's first."""
    outputs = ["r0", "r1", "r2", "nis", "log_det_s", "step"]
    steps = Tracker().estimates(
        read_table(spark, data_dir, "readings"), outputs, ["sensor_type"]
    )
    return steps.filter("step > 0").drop("ts_us", "step")


def backfill_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store estimates from on-time readings, then backfill tracks that have late-arriving ones."""
    table_path = create_work_folder(spark, "estimates")
    readings = read_table(spark, data_dir, "readings")
    on_time_readings = readings.filter(f"NOT {upkeep.is_delayed()}")
    upkeep.store_estimates(on_time_readings, table_path)
    upkeep.backfill(readings.filter(upkeep.is_delayed()), on_time_readings, table_path)
    return VersionedTable(spark, table_path, TRACK_KEY).read()


def track_by_station_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate states using the noise config of each track's station."""
    tables = ("readings", "tracks", "stations", "filter_configs")
    readings = stations.with_station_settings(*read_tables(spark, data_dir, *tables))
    tracker = Tracker(config=stations.CONFIG_FROM_COLUMNS)
    return tracker.estimates(readings, carry=["config_id"]).drop("ts_us")


def track_wrapped_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate states with bearing wraparound, so objects behind the sensor are tracked correctly."""
    tracker = Tracker(model=StandardModel(proper_angles=True))
    estimates = tracker.estimates(read_table(spark, data_dir, "readings"))
    return derive(estimates, yaw=wrap_angle("yaw")).drop("ts_us")


def track_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate states with gating, which rejects and flags readings too far from the prediction."""
    readings = read_table(spark, data_dir, "readings")
    return (
        Tracker(model=GatedModel())
        .estimates(readings, ["gated", "nis", *STATE_COLUMNS])
        .drop("ts_us")
    )


def track_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate states after removing each station's fitted radar bias from its readings."""
    readings, tracks = read_tables(spark, data_dir, "readings", "tracks")
    calibrations = materialize(calibration.calibrate_radar(readings, tracks))
    corrected_readings = calibration.remove_radar_bias(readings, tracks, calibrations)
    return Tracker().estimates(corrected_readings, carry=["corrected"]).drop("ts_us")


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each estimate using the track's subsequent readings."""
    return smoothing.smooth_tracks(read_table(spark, data_dir, "readings")).drop(
        "ts_us"
    )


def track_switching_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate states by mixing all stored noise configs, weighted by measurement likelihood."""
    configs = stations.collect_configs(read_table(spark, data_dir, "filter_configs"))
    return switching.track_switching(read_table(spark, data_dir, "readings"), configs)


def track_long_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate position and velocity using smaller track segments and a looser boundary tolerance."""
    tracker = Tracker(task_rows=100_000, seam_tolerance=SEAM_TOLERANCE)
    estimates = tracker.estimates(read_table(spark, data_dir, "readings"))
    return estimates.selectExpr(
        "track_id", "seq", "ts_us", "px", "py", *alias_expressions(VELOCITY)
    )
