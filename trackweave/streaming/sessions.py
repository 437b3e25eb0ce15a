"""A streaming tracker that evicts idle tracks, so its state is bounded by the active traffic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from trackweave.config import SECOND_US
from trackweave.functions.numbers import (
    double,
    floor_div,
    quote_columns,
    seconds_between,
)
from trackweave.kernel.tracks import STATE_FIELDS
from trackweave.operators.frames import derive, to_named_columns, null_safe_join, union
from trackweave.operators.ordered import over, with_preceding_aggregates, with_lag_lead
from trackweave.operators.readings import distinct_valid_readings
from trackweave.operators.states import flatten_state
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS
from trackweave.sources.scratch import materialize
from trackweave.streaming.batches import Batch
from trackweave.streaming.clocks import with_received_time, with_idle_time

_ORDER = ("received_us", "seq")
_BLOCK = floor_div("received_us", 30 * SECOND_US)


def track_sessions(
    batch: Batch,
    tracker: Tracker = Tracker(),
    idle_seconds: float = 2.0,
    lateness_seconds: float = 5.0,
) -> DataFrame:
    """Run a separate filter for each session of a track, and emit one row when the session closes.

    A session closes when its track receives nothing for more than ``idle_seconds``, as measured by
    ``with_idle_time``; its state is then evicted. Each track's readings must arrive in
    ``received_at`` order, but may lag arbitrarily far behind other tracks.
    """
    keys = tracker.keys
    session_keys = [*tracker.keys, "first_seq"]
    state = batch.memory("sessions")
    open_sessions = state.recall()
    new_rows = distinct_valid_readings(
        batch.rows, "ts_us", "sensor_type", "z", "received_at", keys=keys
    )
    sessionized = _sessionize(
        with_received_time(new_rows), open_sessions, keys, idle_seconds
    )

    initial_states = (
        None if open_sessions is None else derive(open_sessions, seq="bigint(NULL)")
    )
    final_states = replace(tracker, keys=session_keys, order=_ORDER).final_states(
        sessionized, initial_states
    )
    totals = sessionized.groupBy(*session_keys, "opened_us").agg(
        *to_named_columns(
            seq="max_by(seq, struct(received_us, seq))",
            received_us="max(received_us)",
            n_readings="sum(n_readings)",
            heard_us="if(count(*) = 1, max(heard_us), NULL)",
        )
    )
    final_states = final_states.select(*session_keys, "ts_us", *STATE_FIELDS).drop(
        "n_readings"
    )
    sessions = with_idle_time(
        materialize(null_safe_join(totals, final_states, session_keys, "inner"))
    )
    is_latest = (
        f"lead(false, 1, true) {over(quote_columns(keys) or 'true', 'opened_us')}"
    )
    is_open = f"{is_latest} AND silence <= {double(idle_seconds + lateness_seconds)}"
    sessions = derive(sessions, is_open="false" if batch.is_last else is_open).drop(
        "silence"
    )

    state.replace(sessions.filter("is_open").drop("is_open"))
    return flatten_state(sessions.filter("NOT is_open")).selectExpr(
        *session_keys,
        "seq AS last_seq",
        "timestamp_micros(opened_us) AS opened_at",
        "timestamp_micros(received_us) AS closed_at",
        "n_readings",
        *STATE_COLUMNS,
    )


def _sessionize(
    new_rows: DataFrame,
    open_sessions: DataFrame | None,
    keys: Sequence[str],
    idle_seconds: float,
) -> DataFrame:
    """Union the open sessions with newer readings, and label each row with its session's start.

    Every reading starts as its own session, and is merged into the previous one if the gap is at
    most ``idle_seconds``.
    """
    session_columns = dict(first_seq="seq", opened_us="received_us", n_readings="1L")
    df = derive(new_rows, **session_columns)
    if open_sessions is not None:
        last_seen = open_sessions.selectExpr(*keys, "struct(received_us, seq) AS seen")
        is_new = "seen IS NULL OR struct(received_us, seq) > seen"
        sessions = open_sessions.select(*keys, *_ORDER, *session_columns, "heard_us")
        df = union(
            null_safe_join(df, last_seen, keys, "left").filter(is_new).drop("seen"),
            sessions,
        )
    df = with_lag_lead(df, keys, _ORDER, _BLOCK, previous={"last_us": "received_us"})
    is_same_session = (
        f"{seconds_between('last_us', 'received_us')} <= {double(idle_seconds)}"
    )
    df = materialize(
        derive(df, start=f"if({is_same_session}, NULL, struct(opened_us, first_seq))")
    )
    df = with_preceding_aggregates(
        df, keys, _ORDER, _BLOCK, greatest={"last_start": "start"}
    )
    start_columns = {
        name: f"nvl(start, last_start).{name}" for name in ("opened_us", "first_seq")
    }
    return materialize(
        derive(df, **start_columns).drop("start", "last_start", "last_us")
    )
