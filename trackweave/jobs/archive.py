"""Batch jobs that turn recorded logs and stored readings into reports and clean tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trackweave.config import DEFAULT_CONFIG, FilterConfig
from trackweave.operators.frames import derive
from trackweave.operators.parsing import parse_readings
from trackweave.operators.readings import invalid_readings, validate_readings
from trackweave.operators.report import (
    REPORT_PASSTHROUGH_COLUMNS,
    summarize_logs,
    track_report,
)
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TRUE_POSITION_COLUMNS
from trackweave.sources.logs import find_empty_logs, read_sensor_log
from trackweave.sources.reports import write_track_csv
from trackweave.sources.scratch import materialize
from trackweave.sources.topics import open_topic
from trackweave.sources.versioned import VersionedTable


class FusedLines(NamedTuple):
    """All parsed lines, the report for valid lines, and the rejected lines with their reasons."""

    parsed: DataFrame
    report: DataFrame
    rejects: DataFrame


def publish_logs(spark: SparkSession, log_dir: str, target: str, topic: str) -> None:
    """Replay a directory of logs into a topic in order, one message per line, keyed by file."""
    open_topic(target, topic).publish(read_sensor_log(spark, log_dir))


def fuse_logs(
    spark: SparkSession,
    log_dir: str,
    output: str,
    config: FilterConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reprocess a directory of logs and return a per-file summary.

    Overwrites the versioned tables ``report`` and ``quarantine`` in the output directory.
    """
    fused = fuse_lines(read_sensor_log(spark, log_dir), config)
    VersionedTable(spark, f"{output}/quarantine").replace(fused.rejects)
    report_table = VersionedTable(spark, f"{output}/report")
    report_table.replace(fused.report)
    return summarize_logs(
        find_empty_logs(spark, log_dir), fused.parsed, report_table.read()
    )


def fuse_lines(lines: DataFrame, config: FilterConfig = DEFAULT_CONFIG) -> FusedLines:
    """Parse the numbered lines of complete logs and process each log as a single track."""
    reject_columns = ["log_id", "seq", "line", "reject_reason"]
    parsed = materialize(
        parse_readings(lines)
        .transform(derive, line="if(reject_reason IS NULL, NULL, line)")
        .select(*reject_columns, "ts_us", "sensor_type", "z", *TRUE_POSITION_COLUMNS)
        # Small files create many small partitions, which would slow down every downstream stage.
        .hint("rebalance")
    )
    estimates = Tracker(["log_id"], config=config).estimates(
        parsed, carry=REPORT_PASSTHROUGH_COLUMNS
    )
    rejects = parsed.filter("reject_reason IS NOT NULL").select(reject_columns)
    return FusedLines(parsed, track_report(estimates, ["log_id", "seq"]), rejects)


def export_report(
    readings: DataFrame, output: str, quarantine: str, tracker: Tracker = Tracker()
) -> None:
    """Export a CSV report from stored readings and quarantine invalid rows, in new directories."""
    invalid_readings(readings).distinct().write.parquet(quarantine)
    estimates = tracker.estimates(readings, carry=REPORT_PASSTHROUGH_COLUMNS)
    write_track_csv(track_report(estimates, [*tracker.keys, "seq"]), output)


def clean_readings(
    readings: DataFrame, output: str, quarantine: str, strict: bool = False
) -> None:
    """Deduplicate readings and write valid and rejected rows to two new directories.

    All input columns are preserved. With ``strict``, the first invalid row fails the job instead.
    """
    valid = validate_readings(readings, strict).filter("reject_reason IS NULL")
    valid.drop("reject_reason").distinct().write.parquet(output)
    invalid_readings(readings).distinct().write.parquet(quarantine)
