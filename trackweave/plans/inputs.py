"""Input helpers shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackweave.operators.parsing import decode_payload, parse_readings
from trackweave.operators.states import valid_states
from trackweave.sources.logs import write_log_files
from trackweave.sources.scratch import create_work_folder
from trackweave.sources.tables import read_table
from trackweave.sources.topics import DEFAULT_TOPIC


def read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the sensor topic's messages, including duplicates and rejected messages."""
    messages = read_table(spark, data_dir, "sensor_messages").filter(
        col("topic") == DEFAULT_TOPIC
    )
    return parse_readings(decode_payload(messages))


def read_accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor topic's successfully parsed messages, including duplicates."""
    return read_parsed_messages(spark, data_dir).filter("reject_reason IS NULL")


def read_stored_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored states that pass validation."""
    return valid_states(read_table(spark, data_dir, "track_states"))


def stage_log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the recorded logs as files in a work folder and return its path."""
    log_dir = create_work_folder(spark, "logs")
    write_log_files(read_table(spark, data_dir, "sensor_logs"), log_dir)
    return log_dir
