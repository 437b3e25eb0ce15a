"""Command-line interface: ``python -m trackweave JOB ...``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackweave.config import SETTING_NAMES, FilterConfig
from trackweave.jobs import archive, feed, upkeep
from trackweave.operators.tracking import Tracker
from trackweave.plans.catalog import discover_queries
from trackweave.schemas import TABLE_SCHEMAS
from trackweave.session import build_session
from trackweave.sources.topics import DEFAULT_TOPIC
from trackweave.streaming.runs import StreamRun, await_all

_ARGUMENTS = {
    "source": dict(help="kafka://host:port, or a folder of Parquet messages"),
    "logs": dict(help="a folder of text files named <log_id>.log"),
    "readings": dict(help="a Parquet table of typed readings"),
    "delayed": dict(help="a Parquet table of the readings that came late"),
    "name": dict(help="a name for this input; it is applied only once under that name"),
    "stored": dict(help="a Parquet table of filter states"),
    "states": dict(help="the folder of the versioned state table"),
    "output": dict(help="the folder to write to"),
    "checkpoint": dict(help="the folder that keeps offsets and state between runs"),
    "query": dict(
        choices=discover_queries(), metavar="query", help="one of: %(choices)s"
    ),
    "tables": dict(help="the folder that holds <table>.parquet"),
    "--topic": dict(default=DEFAULT_TOPIC, help="default: %(default)s"),
    "--quarantine": dict(
        help="the folder for rejected rows; default: <output>-quarantine"
    ),
    "--start": dict(choices=["earliest", "latest"], default="earliest"),
    "--until": dict(
        choices=["stopped", "caught_up", "end_of_input"], default="stopped"
    ),
    "--nine-columns": dict(
        action="store_true", help="leave out the columns that identify a row"
    ),
    "--strict": dict(action="store_true", help="fail on the first bad row"),
    "--set": dict(
        action="append",
        default=[],
        metavar="SETTING=VALUE",
        help=f"change a filter setting: {', '.join(SETTING_NAMES)}",
    ),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def fuse_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fuse lidar and radar messages from a topic into a CSV report."""
    options = dict(
        start=args.start, config=_parse_config(args), nine_columns=args.nine_columns
    )
    paths = (args.output, _quarantine_path(args))
    await_all(
        feed.fuse_topic(spark, args.source, args.topic, *paths, _run(args), **options)
    )


def land_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a topic as typed readings and quarantine invalid messages."""
    paths = (args.output, _quarantine_path(args))
    await_all(feed.land_topic(spark, args.source, args.topic, *paths, _run(args)))


def latest_states(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a table with the latest state of each track in a topic."""
    await_all(
        feed.keep_latest_states(spark, args.source, args.topic, args.output, _run(args))
    )


def watch_health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record per-minute volume, sensor mix, reject and latency metrics for a topic."""
    await_all(
        feed.watch_health(spark, args.source, args.topic, args.output, _run(args))
    )


def watch_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the tracker on each new log file in a directory and append to the CSV report."""
    paths = (args.logs, args.output, _quarantine_path(args))
    await_all(feed.watch_logs(spark, *paths, _run(args), _parse_config(args)))


def publish_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a directory of logs into a topic."""
    archive.publish_logs(spark, args.logs, args.source, args.topic)


def fuse_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess a directory of logs into a report table."""
    log_summaries = archive.fuse_logs(
        spark, args.logs, args.output, _parse_config(args)
    )
    totals = (
        f"sum({name}) AS {name}" for name in ("n_lines", "n_rejected", "n_reported")
    )
    log_summaries.selectExpr("count(*) AS n_files", *totals).show()


def export_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a CSV report from stored readings."""
    tracker = Tracker(config=_parse_config(args))
    archive.export_report(
        _read_readings(spark, args.readings),
        args.output,
        _quarantine_path(args),
        tracker,
    )


def clean_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and deduplicate stored readings, quarantining invalid rows."""
    readings = _read_readings(spark, args.readings)
    archive.clean_readings(readings, args.output, _quarantine_path(args), args.strict)


def load_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply an incremental load to a state table and append its estimates to the output."""
    upkeep.load_readings(
        _read_readings(spark, args.readings), args.name, args.states, args.output
    )


def import_states(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a state table from stored filter states."""
    stored_states = spark.read.schema(TABLE_SCHEMAS["track_states"]).parquet(
        args.stored
    )
    upkeep.import_states(stored_states, args.states)


def merge_scans(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of readings into a state table."""
    quarantine = args.quarantine or f"{args.states.rstrip('/')}-quarantine"
    merged = upkeep.merge_scans(
        _read_readings(spark, args.readings), args.name, args.states, quarantine
    )
    merged.groupBy("outcome").count().show()


def store_estimates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize an estimates table from readings processed in event-time order."""
    upkeep.store_estimates(_read_readings(spark, args.readings), args.output)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute event-time-ordered estimates for tracks with late-arriving readings."""
    upkeep.backfill(
        _read_readings(spark, args.delayed),
        _read_readings(spark, args.readings),
        args.output,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of tables and write the result as Parquet."""
    discover_queries()[args.query](spark, args.tables).write.parquet(args.output)


_TOPIC_ARGUMENTS = "source output checkpoint --topic --until"
_COMMANDS: dict[Command, str] = {
    fuse_topic: f"{_TOPIC_ARGUMENTS} --quarantine --start --nine-columns --set",
    land_topic: f"{_TOPIC_ARGUMENTS} --quarantine",
    latest_states: _TOPIC_ARGUMENTS,
    watch_health: _TOPIC_ARGUMENTS,
    watch_logs: "logs output checkpoint --quarantine --until --set",
    publish_logs: "logs source --topic",
    fuse_logs: "logs output --set",
    export_report: "readings output --quarantine --set",
    clean_readings: "readings output --quarantine --strict",
    load_readings: "readings name states output",
    import_states: "stored states",
    merge_scans: "readings name states --quarantine",
    store_estimates: "readings output",
    backfill: "delayed readings output",
    query: "query tables output",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="trackweave", description="Lidar and radar fusion jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    args.command(spark or build_session(), args)


def _run(args: argparse.Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.until)


def _quarantine_path(args: argparse.Namespace) -> str:
    return args.quarantine or f"{args.output.rstrip('/')}-quarantine"


def _parse_config(args: argparse.Namespace) -> FilterConfig:
    try:
        pairs = (setting.split("=") for setting in args.set)
        return FilterConfig(**{name: float(value) for name, value in pairs})
    except (TypeError, ValueError) as error:
        raise SystemExit(f"bad --set: {error}") from error


def _read_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["readings"]).parquet(path)
