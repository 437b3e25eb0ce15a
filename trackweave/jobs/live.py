"""Streaming jobs on typed readings. Each takes a streaming DataFrame and returns its queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackweave.config import SECOND_US
from trackweave.operators.frames import union
from trackweave.operators.spatial import close_pairs
from trackweave.operators.states import valid_states
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TRUE_POSITION_COLUMNS
from trackweave.sources.scratch import materialize
from trackweave.sources.versioned import Clustering, VersionedTable
from trackweave.streaming import monitoring
from trackweave.streaming.batches import Batch
from trackweave.streaming.runs import StreamRun
from trackweave.streaming.tracking import estimate_group_count, track_stream

SENSOR_PAIR_KEY = ("track_id", "ts_us")
STATION_TICK_KEY = ("station_id", "tick_us")


def append_estimates(
    readings: DataFrame, output: str, run: StreamRun, tracker: Tracker = Tracker()
) -> list[StreamingQuery]:
    """Append an estimate for each distinct valid reading, splitting long tracks across tasks."""
    return [
        run.append_batches(
            "estimates", readings, lambda b: b.track(tracker).estimates, output
        )
    ]


def resume_estimates(
    readings: DataFrame, output: str, run: StreamRun, states: DataFrame
) -> list[StreamingQuery]:
    """Resume tracking from a table of ``states`` and append an estimate for each reading.

    The states initialize the state store on the first run and are ignored on restart.
    """
    spark = readings.sparkSession
    n_groups = run.fixed(
        spark, "n_groups", lambda: estimate_group_count(spark, states.count())
    )
    initial_states = run.once("starting_states", valid_states(states))
    return [
        run.append(
            "estimates", track_stream(readings, n_groups, states=initial_states), output
        )
    ]


def keep_sensor_pairs(
    lidar: DataFrame, radar: DataFrame, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain a versioned table of paired lidar and radar readings, keyed by ``SENSOR_PAIR_KEY``.

    The first reading inserts a row, which is updated whenever the other sensor's reading arrives.
    """

    def process_batch(batch: Batch) -> None:
        table = _time_partitioned_table(batch, output, SENSOR_PAIR_KEY)
        partial_pairs = _union_with_stored(
            monitoring.partial_sensor_pairs(batch.rows), table
        )
        table.upsert(monitoring.merge_sensor_pairs(partial_pairs), batch.label)

    return [run.each_batch("pairs", lidar.unionByName(radar), process_batch)]


def keep_error_windows(
    readings: DataFrame, tracks: DataFrame, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Maintain windowed tracking error per station in a versioned table (``ERROR_WINDOW_KEY``).

    Windows never close, so late readings always count toward their event-time windows.
    """

    def process_batch(batch: Batch) -> None:
        table = _time_partitioned_table(batch, output, monitoring.ERROR_WINDOW_KEY)
        estimates = batch.track(
            outputs=["px", "py"], carry=TRUE_POSITION_COLUMNS
        ).estimates
        partial_aggregates = _union_with_stored(
            materialize(monitoring.error_windows(estimates, tracks)), table
        )
        table.upsert(monitoring.merge_error_windows(partial_aggregates), batch.label)

    return [run.each_batch("windows", readings, process_batch)]


def keep_proximity_alerts(
    readings: DataFrame,
    tracks: DataFrame,
    output: str,
    run: StreamRun,
    threshold_m: float = 2.0,
) -> list[StreamingQuery]:
    """Maintain a versioned table of per-second proximity alerts, keyed by ``STATION_TICK_KEY``.

    A later reading can change an object's position for an earlier second, so each micro-batch
    recomputes the affected seconds and inserts, updates or deletes their alerts.
    """

    def process_batch(batch: Batch) -> None:
        positions = _time_partitioned_table(
            batch, f"{batch.folder}/positions", ["track_id", "tick_us"]
        )
        updates = monitoring.positions_by_second(batch.track().estimates, tracks)
        positions.upsert(updates, batch.label)
        affected_ticks = (
            positions.written_by(batch.label).select(*STATION_TICK_KEY).distinct()
        )
        alerts = close_pairs(
            _current_positions(positions, batch.label, affected_ticks), threshold_m
        )
        _time_partitioned_table(batch, output, STATION_TICK_KEY).upsert(
            alerts, batch.label, clear=affected_ticks
        )

    return [run.each_batch("alerts", readings, process_batch)]


def _time_partitioned_table(
    batch: Batch, path: str, keys: Sequence[str]
) -> VersionedTable:
    """Open a table clustered on its last key, a timestamp, so batches skip unaffected minutes."""
    time_clustering = Clustering(keys[-1], span=60 * SECOND_US)
    return VersionedTable(
        batch.rows.sparkSession, path, keys, clustering=time_clustering
    )


def _current_positions(
    positions: VersionedTable, label: str, seconds: DataFrame
) -> DataFrame:
    """Return the positions written by a batch, plus the unchanged positions in ``seconds``."""
    updates = positions.written_by(label)
    previous_version = positions.before(label)
    if not previous_version.exists():
        return updates
    unchanged = previous_version.lookup(seconds).join(
        updates, list(positions.keys), "anti"
    )
    # Materialize so that the downstream self-join does not repeat the lookup on each side.
    return union(updates, materialize(unchanged))


def _union_with_stored(df: DataFrame, table: VersionedTable) -> DataFrame:
    lookup_keys = df.select(*table.keys).distinct()
    return union(df, table.lookup(lookup_keys)) if table.exists() else df
