"""Queries that decode, parse and validate sensor data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.jobs import archive
from trackweave.operators import parsing, readings
from trackweave.operators.frames import to_named_columns, null_safe_join
from trackweave.plans.inputs import (
    read_accepted_messages,
    stage_log_files,
    read_parsed_messages,
)
from trackweave.schemas import MEASUREMENT_COLUMNS, TRUTH_COLUMNS
from trackweave.sources import logs
from trackweave.sources.scratch import create_work_folder
from trackweave.sources.tables import read_table
from trackweave.sources.topics import MESSAGE_ID, FolderTopic


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct messages from all topics, with key and value decoded as text."""
    return _read_decoded_messages(spark, data_dir).select(
        "topic", *MESSAGE_ID, "track_key", "line"
    )


def sensor_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message as text, tagged with its declared sensor."""
    tagged = parsing.with_sensor_tag(_read_decoded_messages(spark, data_dir))
    return tagged.select(
        "topic", *MESSAGE_ID, "track_key", "line", "sensor_type", "device"
    )


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct sensor message into a typed reading or a reject reason."""
    measurement_exprs = (
        f"get(z, {i}) AS {name}" for i, name in enumerate(MEASUREMENT_COLUMNS)
    )
    columns = [
        "reject_reason",
        "sensor_type",
        "ts_us",
        "event_time",
        *measurement_exprs,
        *TRUTH_COLUMNS,
    ]
    return (
        read_parsed_messages(spark, data_dir)
        .selectExpr(*MESSAGE_ID, *columns)
        .distinct()
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's event time, in microseconds and as a timestamp."""
    return (
        read_accepted_messages(spark, data_dir)
        .select(*MESSAGE_ID, "ts_us", "event_time")
        .distinct()
    )


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's ground-truth position and velocity, where available."""
    return (
        read_accepted_messages(spark, data_dir)
        .select(*MESSAGE_ID, *TRUTH_COLUMNS)
        .distinct()
    )


def lidar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's lidar fields, which are null for radar messages."""
    messages = parsing.with_lidar_struct(read_accepted_messages(spark, data_dir))
    return messages.select(*MESSAGE_ID, "track_key", "lidar.*").distinct()


def radar_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's radar fields, which are null for lidar messages."""
    messages = parsing.with_radar_struct(read_accepted_messages(spark, data_dir))
    return messages.select(*MESSAGE_ID, "track_key", "radar.*").distinct()


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored readings into valid and quarantine tables, and return each validation result."""
    work_dir = create_work_folder(spark, "validate")
    raw_readings = read_table(spark, data_dir, "readings")
    archive.clean_readings(raw_readings, f"{work_dir}/valid", f"{work_dir}/quarantine")
    reader = spark.read.schema("track_id BIGINT, seq BIGINT, reject_reason STRING")
    return reader.parquet(f"{work_dir}/valid", f"{work_dir}/quarantine")


def measured_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured Cartesian position of each distinct valid reading."""
    raw_readings = read_table(spark, data_dir, "readings")
    valid = readings.distinct_valid_readings(raw_readings, "sensor_type", "z0", "z1")
    return readings.with_measured_position(valid).drop("z0", "z1")


def time_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since each track's previous valid reading, from either sensor."""
    return readings.time_delta(read_table(spark, data_dir, "readings"))


def read_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the recorded logs as text files and read them back with line numbers."""
    return logs.read_sensor_log(spark, stage_log_files(spark, data_dir))


def publish_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded logs to a topic and read them back with per-key sequence numbers."""
    topic = FolderTopic(create_work_folder(spark, "topic"))
    archive.publish_logs(
        spark, stage_log_files(spark, data_dir), topic.path, topic.name
    )
    messages = parsing.decode_payload(topic.read(spark))
    # A log's messages have consecutive offsets, so seq is the offset relative to the first one.
    first_offsets = messages.groupBy("track_key").agg(
        *to_named_columns(first_offset="min(msg_offset)")
    )
    return null_safe_join(messages, first_offsets, ["track_key"], "inner").selectExpr(
        "track_key", "msg_offset - first_offset AS seq", "topic", "line", *MESSAGE_ID
    )


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "sensor_messages")
    return parsing.decode_payload(
        messages.select("topic", *MESSAGE_ID, "msg_key", "msg_value").distinct()
    )
