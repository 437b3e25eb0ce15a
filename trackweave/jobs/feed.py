"""Streaming jobs that ingest raw lines from a topic or directory. Each returns its queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackweave.config import DEFAULT_CONFIG, FilterConfig
from trackweave.functions import wire
from trackweave.jobs.archive import fuse_lines
from trackweave.operators.frames import derive, null_safe_join
from trackweave.operators.parsing import decode_payload, parse_readings
from trackweave.operators.report import REPORT_PASSTHROUGH_COLUMNS, track_report
from trackweave.operators.states import flatten_state
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS, TRUE_POSITION_COLUMNS
from trackweave.sources.folders import Folder
from trackweave.sources.logs import number_lines, stream_sensor_log
from trackweave.sources.reports import CSV_OPTIONS
from trackweave.sources.topics import MESSAGE_ID, StartingOffsets, open_topic
from trackweave.sources.versioned import VersionedTable
from trackweave.streaming.batches import Batch
from trackweave.streaming.duplicates import deduplicate_messages
from trackweave.streaming.monitoring import extract_health_fields, sensor_health
from trackweave.streaming.runs import StreamRun

# Offsets are only ordered within a partition, so each (partition, key) pair is a separate track.
TOPIC_TRACK_KEY = ("partition_id", "msg_key")

# Key columns that precede the nine standard columns in each CSV report type.
TOPIC_REPORT_KEY_SCHEMA = "partition_id BIGINT, msg_offset BIGINT, track_key STRING"
LOG_REPORT_KEY_SCHEMA = "log_id BIGINT, seq BIGINT"

_RAW_COLUMNS = (*MESSAGE_ID, "msg_key", "msg_value", "broker_ts")


def fuse_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    quarantine: str,
    run: StreamRun,
    start: StartingOffsets = "earliest",
    config: FilterConfig = DEFAULT_CONFIG,
    nine_columns: bool = False,
) -> list[StreamingQuery]:
    """Fuse readings from a topic into a CSV report with one row per accepted message.

    Rows begin with partition, offset and key unless ``nine_columns`` is set. All other messages go
    to a versioned quarantine table keyed by ``MESSAGE_ID``: invalid lines, and a track's messages
    at or after the offset where its filter failed.
    """
    key_columns = () if nine_columns else (*MESSAGE_ID, "track_key")
    report_dir = Folder(spark, output).create()

    def process_batch(batch: Batch) -> None:
        estimates, states = batch.track(
            Tracker(TOPIC_TRACK_KEY, config=config), carry=REPORT_PASSTHROUGH_COLUMNS
        )
        failed_tracks = states.filter("broken_seq IS NOT NULL").select(
            *TOPIC_TRACK_KEY, "broken_seq"
        )
        reason_expr = (
            "nvl(reject_reason, if(seq >= broken_seq, 'track_broke_down', NULL))"
        )
        validated = batch.rows
        if not failed_tracks.isEmpty():
            validated = derive(
                null_safe_join(validated, failed_tracks, TOPIC_TRACK_KEY, "left"),
                reject_reason=reason_expr,
            )
        rejects = _select_rejected(validated, *_RAW_COLUMNS).distinct()
        batch.meanwhile(VersionedTable(spark, quarantine, MESSAGE_ID).upsert, rejects)

        keyed_estimates = derive(
            estimates, msg_offset="seq", track_key=wire.text("msg_key")
        )
        report_dir.append_once(
            track_report(keyed_estimates, key_columns),
            batch.label,
            "csv",
            **CSV_OPTIONS,
        )

    messages = open_topic(source, topic).read_stream(spark, start, run.checkpoint)
    return [
        run.each_batch(
            "report",
            _messages_to_readings(messages, *_RAW_COLUMNS, *TRUE_POSITION_COLUMNS),
            process_batch,
        )
    ]


def land_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    quarantine: str,
    run: StreamRun,
) -> list[StreamingQuery]:
    """Ingest each message in a topic exactly once, as a typed reading or a quarantined row."""
    messages = open_topic(source, topic).read_stream(spark, "earliest", run.checkpoint)
    accepted = _parse_messages(
        deduplicate_messages(messages.select(*_RAW_COLUMNS))
    ).filter("reject_reason IS NULL")
    readings = accepted.drop("msg_value", "line", "reject_reason", "event_time")
    return [
        run.append("readings", readings, output),
        run.append(
            "quarantine",
            deduplicate_messages(
                _select_rejected(_parse_messages(messages), *_RAW_COLUMNS)
            ),
            quarantine,
        ),
    ]


def keep_latest_states(
    spark: SparkSession, source: str, topic: str, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Upsert each track's latest state into a versioned table keyed by ``TOPIC_TRACK_KEY``."""

    def process_batch(batch: Batch) -> None:
        latest_states = flatten_state(
            batch.track(Tracker(TOPIC_TRACK_KEY), outputs=()).states
        ).selectExpr(
            *TOPIC_TRACK_KEY,
            f"{wire.text('msg_key')} AS track_key",
            "n_readings",
            "seq AS last_offset",
            "ts_us",
            *STATE_COLUMNS,
        )
        VersionedTable(spark, output, TOPIC_TRACK_KEY).upsert(
            latest_states, batch.label
        )

    messages = open_topic(source, topic).read_stream(spark, "earliest", run.checkpoint)
    return [
        run.each_batch(
            "latest", _messages_to_readings(messages, *TOPIC_TRACK_KEY), process_batch
        )
    ]


def watch_health(
    spark: SparkSession, source: str, topic: str, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append health metrics per topic partition as each one-minute window closes."""
    messages = open_topic(source, topic).read_stream(spark, "earliest", run.checkpoint)
    health_records = deduplicate_messages(extract_health_fields(messages))
    return [
        run.append_batches(
            "health", health_records, sensor_health, output, holds_back=True
        )
    ]


def watch_logs(
    spark: SparkSession,
    log_dir: str,
    output: str,
    quarantine: str,
    run: StreamRun,
    config: FilterConfig = DEFAULT_CONFIG,
) -> list[StreamingQuery]:
    """Process each new log file in a directory as a single track and append to the CSV report.

    Each file holds a complete track, so the only state retained is which files have been read.
    """
    report_dir, quarantine_dir = (
        Folder(spark, path).create() for path in (output, quarantine)
    )

    def process_batch(batch: Batch) -> None:
        fused = fuse_lines(number_lines(batch.rows), config)
        report_dir.append_once(fused.report, batch.label, "csv", **CSV_OPTIONS)
        quarantine_dir.append_once(fused.rejects, batch.label)

    return [run.each_batch("report", stream_sensor_log(spark, log_dir), process_batch)]


def _messages_to_readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse messages into readings sequenced by offset, with ``reject_reason`` and ``columns``."""
    reading_exprs = ["msg_offset AS seq", "ts_us", "sensor_type", "z", "reject_reason"]
    return _parse_messages(messages).selectExpr(*columns, *reading_exprs)


def _parse_messages(messages: DataFrame) -> DataFrame:
    return parse_readings(decode_payload(messages))


def _select_rejected(parsed: DataFrame, *columns: str) -> DataFrame:
    return parsed.filter("reject_reason IS NOT NULL").select(*columns, "reject_reason")
