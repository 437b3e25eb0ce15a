"""Queries that replay a stored table through a streaming job and return the job's output.

The table is split into several deliveries, and the job is stopped and restarted between them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackweave.jobs import feed, live
from trackweave.operators.frames import derive, to_named_columns
from trackweave.schemas import TRUTH_COLUMNS
from trackweave.sources.logs import write_log_files
from trackweave.sources.reports import read_track_csv
from trackweave.sources.scratch import materialize_to_parquet, create_work_folder
from trackweave.sources.tables import read_table
from trackweave.sources.topics import DEFAULT_TOPIC, open_topic
from trackweave.sources.versioned import VersionedTable
from trackweave.streaming import alerts, duplicates, monitoring, reordering, sessions
from trackweave.streaming.batches import Batch
from trackweave.streaming.replay import Replay, split_into_deliveries
from trackweave.streaming.runs import StreamRun, await_all

_RECEIVED_US = "unix_micros(received_at)"


def fuse_topic_to_csv(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Run the main job, which fuses the topic's messages into a CSV tracking report."""
    replay = Replay(
        read_table(spark, data_dir, "sensor_messages"), "msg_offset", num_deliveries
    )
    replay.through(partial(feed.fuse_topic, spark, *_topic_paths(replay)))
    return read_track_csv(spark, replay.output, feed.TOPIC_REPORT_KEY_SCHEMA)


def fuse_topic_from_latest(
    spark: SparkSession,
    data_dir: str,
    num_deliveries: int = 2,
    start_ts: str = "2025-03-13 00:00:00Z",
) -> DataFrame:
    """Run the main job as if it had started from the latest offsets at ``start_ts``."""
    messages = read_table(spark, data_dir, "sensor_messages")
    end_offsets = materialize_to_parquet(
        messages.filter(col("broker_ts") < lit(start_ts).cast("timestamp"))
        .groupBy("topic", "partition_id")
        .agg(*to_named_columns(end_offset="max(msg_offset)"))
    )
    joined = messages.join(end_offsets, ["topic", "partition_id"], "left")
    backlog = joined.filter("msg_offset <= end_offset").select(messages.columns)
    new_messages = joined.filter(
        "end_offset IS NULL OR msg_offset > end_offset"
    ).select(messages.columns)
    replay = Replay(new_messages, "msg_offset", num_deliveries)
    job = partial(feed.fuse_topic, spark, *_topic_paths(replay), start="latest")

    replay.inbox.deliver(backlog, "earlier")
    await_all(job(StreamRun(replay.checkpoint, until="caught_up")))
    replay.through(job)
    return read_track_csv(spark, replay.output, feed.TOPIC_REPORT_KEY_SCHEMA)


def read_sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic from its earliest offsets and archive the deduplicated raw messages."""
    replay = Replay(read_table(spark, data_dir, "sensor_messages"), order="msg_offset")
    messages = open_topic(replay.inbox.path).read_stream(
        spark, "earliest", replay.checkpoint
    )
    deduplicated = duplicates.deduplicate_messages(messages)
    replay.through(lambda run: [run.append("messages", deduplicated, replay.output)])
    return spark.read.parquet(replay.output)


def replay_logs_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded logs to a watched folder in upload order and run the tracker on each."""
    work_dir = create_work_folder(spark, "watch")
    input_dir, report_dir, quarantine_dir = (
        f"{work_dir}/{name}" for name in ("logs", "report", "quarantine")
    )
    uploads = read_table(spark, data_dir, "sensor_logs")
    run = StreamRun(f"{work_dir}/checkpoint", until="caught_up")
    for logs in split_into_deliveries(uploads, order="unix_micros(uploaded_at)").each():
        write_log_files(logs, input_dir)
        await_all(feed.watch_logs(spark, input_dir, report_dir, quarantine_dir, run))
    return read_track_csv(spark, report_dir, feed.LOG_REPORT_KEY_SCHEMA)


def land_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into typed readings and a quarantine; summarize by partition and outcome."""
    replay = Replay(read_table(spark, data_dir, "sensor_messages"), order="msg_offset")
    source, topic, *output_dirs = _topic_paths(replay)
    replay.through(partial(feed.land_topic, spark, source, topic, *output_dirs))
    ingested = spark.read.schema(
        "partition_id BIGINT, msg_offset BIGINT, ts_us BIGINT, sensor_type STRING, "
        f"reject_reason STRING, {', '.join(f'{name} DOUBLE' for name in TRUTH_COLUMNS)}"
    ).parquet(*output_dirs)
    return (
        derive(ingested, outcome="coalesce(reject_reason, sensor_type)")
        .groupBy("partition_id", "outcome")
        .agg(
            *to_named_columns(
                n_messages="count(*)",
                first_offset="min(msg_offset)",
                last_offset="max(msg_offset)",
                min_ts_us="min(ts_us)",
                max_ts_us="max(ts_us)",
                n_with_truth=f"count({', '.join(TRUTH_COLUMNS)})",
            )
        )
    )


def stream_latest_states(
    spark: SparkSession, data_dir: str, num_deliveries: int = 3
) -> DataFrame:
    """Stream the topic into a table holding each object's latest state."""
    replay = Replay(
        read_table(spark, data_dir, "sensor_messages"), "msg_offset", num_deliveries
    )
    source, topic, output_dir, _ = _topic_paths(replay)
    replay.through(partial(feed.keep_latest_states, spark, source, topic, output_dir))
    return (
        VersionedTable(spark, output_dir, feed.TOPIC_TRACK_KEY).read().drop("msg_key")
    )


def stream_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute feed metrics: volume, sensor mix, invalid lines and latency."""
    replay = Replay(
        read_table(spark, data_dir, "sensor_messages"), order="unix_micros(broker_ts)"
    )
    source, topic, output_dir, _ = _topic_paths(replay)
    replay.through(partial(feed.watch_health, spark, source, topic, output_dir))
    return spark.read.parquet(output_dir)


def track_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming tracker and return each object's state after every reading."""
    replay = Replay(
        read_table(spark, data_dir, "readings").drop(*TRUTH_COLUMNS, "received_at"),
        "seq",
    )
    replay.through(partial(live.append_estimates, replay.stream(), replay.output))
    return spark.read.parquet(replay.output)


def stream_from_stored_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending scans through a tracker initialized from the stored states."""
    replay = Replay(
        read_table(spark, data_dir, "scans"), order="seq", delivery_rows=5_000_000
    )
    states = read_table(spark, data_dir, "track_states")
    replay.through(
        partial(live.resume_estimates, replay.stream(), replay.output, states=states)
    )
    return spark.read.parquet(replay.output)


def stream_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate states, buffering readings for half a second to apply them in event-time order."""
    return _replay_through_operator(
        spark, data_dir, "seq", reordering.track_reordered, holds_back=True
    )


def stream_idle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize tracks with a two-second inactivity gap, including each session's final state."""
    return _replay_through_operator(
        spark, data_dir, _RECEIVED_US, sessions.track_sessions, holds_back=True
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by dropping measurements repeated within ten seconds."""
    return _replay_through_operator(
        spark, data_dir, _RECEIVED_US, duplicates.drop_resends
    ).drop("received_at", "z")


def stream_nis_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when three consecutive readings of a track fail the NIS consistency check."""
    return _replay_through_operator(spark, data_dir, "seq", alerts.nis_alerts)


def stream_pair_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separate lidar and radar streams into one record per track and timestamp."""
    replay = Replay(
        read_table(spark, data_dir, "readings").drop(*TRUTH_COLUMNS), order="seq"
    )
    lidar, radar = (
        replay.stream().filter(col("sensor_type") == sensor) for sensor in "LR"
    )
    replay.through(partial(live.keep_sensor_pairs, lidar, radar, replay.output))
    pairs = VersionedTable(spark, replay.output, live.SENSOR_PAIR_KEY).read()
    return pairs.select(*live.SENSOR_PAIR_KEY, "lidar_seq", "radar_seq", "gap_m")


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tracking error per station over one-minute windows sliding every 30 seconds."""
    replay = Replay(read_table(spark, data_dir, "readings"), order="seq")
    tracks = read_table(spark, data_dir, "tracks")
    replay.through(
        partial(live.keep_error_windows, replay.stream(), tracks, replay.output)
    )
    return (
        VersionedTable(spark, replay.output, monitoring.ERROR_WINDOW_KEY)
        .read()
        .drop("squares")
    )


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects within two metres of each other, per station and second."""
    replay = Replay(
        read_table(spark, data_dir, "readings").drop(*TRUTH_COLUMNS), order="seq"
    )
    tracks = read_table(spark, data_dir, "tracks")
    replay.through(
        partial(live.keep_proximity_alerts, replay.stream(), tracks, replay.output)
    )
    return VersionedTable(spark, replay.output, live.STATION_TICK_KEY).read()


def _topic_paths(replay: Replay) -> tuple[str, str, str, str]:
    """Return a replay's source path, topic name, output path and quarantine path."""
    return (
        replay.inbox.path,
        DEFAULT_TOPIC,
        replay.output,
        f"{replay.folder}/quarantine",
    )


def _replay_through_operator(
    spark: SparkSession,
    data_dir: str,
    order: str,
    operator: Callable[[Batch], DataFrame],
    holds_back: bool = False,
) -> DataFrame:
    """Replay the stored readings through an operator and return all the rows it appends."""
    replay = Replay(read_table(spark, data_dir, "readings").drop(*TRUTH_COLUMNS), order)
    readings = replay.stream()
    output_dir = replay.output
    replay.through(
        lambda run: [
            run.append_batches("rows", readings, operator, output_dir, holds_back)
        ]
    )
    return spark.read.parquet(replay.output)
