"""Scheduled jobs that maintain the state and estimates tables. All are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.functions.numbers import double, seconds_between
from trackweave.operators.frames import derive, null_safe_join
from trackweave.operators.readings import invalid_readings, valid_readings
from trackweave.operators.states import valid_states, invalid_states
from trackweave.operators.tracking import Tracker
from trackweave.schemas import TIME_ORDER, TRACK_KEY
from trackweave.sources.versioned import VersionedTable

_TIME_ORDERED_TRACKER = Tracker(order=TIME_ORDER)


def import_states(states: DataFrame, path: str) -> None:
    """Initialize a state table from the given states."""
    table = VersionedTable(states.sparkSession, path, TRACK_KEY)
    table.replace(Tracker().state_input(states).drop("is_reading"))


def merge_scans(
    scans: DataFrame, batch_label: str, states: str, quarantine: str
) -> DataFrame:
    """Upsert a labeled batch of scans into the state table at ``states``.

    Updates existing tracks and inserts new ones. Invalid states are deleted from the table and
    quarantined along with invalid scans. Returns the updated table with each track's
    ``outcome`` ("inserted", "updated" or "kept") and ``n_applied``.
    """
    spark = scans.sparkSession
    table = VersionedTable(spark, states, TRACK_KEY)
    stored_states = table.read()
    state_quarantine = VersionedTable(spark, f"{quarantine}/states")
    state_quarantine.append(invalid_states(stored_states), batch_label)
    scan_quarantine = VersionedTable(spark, f"{quarantine}/scans")
    scan_quarantine.append(invalid_readings(scans).distinct(), batch_label)

    previous_states = valid_states(stored_states)
    if not table.has(batch_label):
        merged = Tracker().final_states(
            scans, _filter_to_tracks(previous_states, scans)
        )
        table.upsert(
            merged, batch_label, clear=state_quarantine.written_by(batch_label)
        )

    previous_counts = previous_states.selectExpr("track_id", "n_readings AS n_before")
    return derive(
        table.read().join(previous_counts, "track_id", "left"),
        outcome="""CASE WHEN n_before IS NULL THEN 'inserted'
                        WHEN n_before < n_readings THEN 'updated' ELSE 'kept' END""",
        n_applied="n_readings - coalesce(n_before, 0)",
    ).drop("n_before")


def load_readings(
    readings: DataFrame, batch_label: str, states: str, history_path: str
) -> None:
    """Load a labeled batch of readings: append its estimates and upsert the affected states.

    Batches must preserve ``seq`` order within each track. The history table is committed first, so
    a load that fails between the two commits can be completed by rerunning it.
    """
    spark = readings.sparkSession
    table = VersionedTable(spark, states, TRACK_KEY)
    if table.has(batch_label):
        return
    affected_states = (
        _filter_to_tracks(table.read(), readings) if table.exists() else None
    )
    result = Tracker().advance(readings, affected_states)
    VersionedTable(spark, history_path).append(result.estimates, batch_label)
    table.upsert(result.states, batch_label)


def is_delayed(seconds: float = 0.6) -> str:
    """Build a predicate for readings received more than ``seconds`` after their event time."""
    return (
        f"({seconds_between('ts_us', 'unix_micros(received_at)')} > {double(seconds)})"
    )


def store_estimates(readings: DataFrame, estimates_path: str) -> None:
    """Compute estimates in event-time order and overwrite the table at ``estimates_path``."""
    table = VersionedTable(readings.sparkSession, estimates_path, TRACK_KEY)
    table.replace(derive(_TIME_ORDERED_TRACKER.estimates(readings), rewritten="false"))


def backfill(
    late_readings: DataFrame, existing_readings: DataFrame, estimates_path: str
) -> None:
    """Recompute tracks with late-arriving data from both their late and existing readings."""
    affected_readings = _filter_to_tracks(
        existing_readings, valid_readings(late_readings)
    ).unionByName(late_readings)
    table = VersionedTable(late_readings.sparkSession, estimates_path, TRACK_KEY)
    table.upsert(
        derive(_TIME_ORDERED_TRACKER.estimates(affected_readings), rewritten="true")
    )


def _filter_to_tracks(df: DataFrame, readings: DataFrame) -> DataFrame:
    return null_safe_join(df, readings.select("track_id").distinct(), TRACK_KEY, "semi")
