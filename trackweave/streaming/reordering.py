"""A streaming tracker that buffers out-of-order readings and applies them in event-time order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from trackweave.functions.numbers import double, seconds_between
from trackweave.operators.frames import derive, to_named_columns, null_safe_join, union
from trackweave.operators.ordered import SEQ_BLOCK, with_preceding_aggregates
from trackweave.operators.readings import distinct_valid_readings
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS, TIME_ORDER
from trackweave.sources.scratch import materialize
from trackweave.streaming.batches import Batch


def track_reordered(
    batch: Batch, tracker: Tracker = Tracker(), lateness_seconds: float = 0.5
) -> DataFrame:
    """Apply readings in event-time order, buffering each until no earlier one can be accepted.

    Every track has its own clock, the maximum ``ts_us`` it has seen. A reading that arrives more
    than ``lateness_seconds`` behind that clock is emitted as ``too_late``, with a null state. Each
    track's readings must arrive in ``seq`` order across batches.
    """

    def is_behind_watermark(clock_column: str) -> str:
        return f"({seconds_between('ts_us', clock_column)} > {double(lateness_seconds)}) IS TRUE"

    # The reading that sets a track's clock is always buffered, so the clock needs no extra state.
    keys = tracker.keys
    buffer = batch.memory("held", keys)
    filter_state = batch.memory("filters", keys)
    new_rows = distinct_valid_readings(
        batch.rows, "ts_us", "sensor_type", "z", keys=keys
    )
    new_rows = derive(new_rows, last_seq="bigint(NULL)")
    df = materialize(
        union(new_rows, buffer.recall(None if batch.is_last else batch.rows))
    )
    high_water_marks = df.groupBy(*keys).agg(
        *to_named_columns(
            clock="max(ts_us)", seen="max(last_seq)", newest="max(nvl(last_seq, seq))"
        )
    )
    with_clock = with_preceding_aggregates(
        df, keys, ["seq"], SEQ_BLOCK, greatest={"clock_then": "ts_us"}
    )
    flagged = materialize(
        null_safe_join(with_clock, high_water_marks, keys, "inner")
        .filter("last_seq IS NOT NULL OR (seq <= seen) IS NOT TRUE")
        .transform(
            derive, too_late=is_behind_watermark("clock_then"), last_seq="newest"
        )
        .transform(
            derive, due="true" if batch.is_last else is_behind_watermark("clock")
        )
    )
    (buffer.replace if batch.is_last else buffer.update)(
        flagged.filter("NOT due").select(df.columns)
    )

    ready = flagged.filter("due AND NOT too_late")
    result = replace(tracker, order=TIME_ORDER).advance(
        ready, filter_state.recall(ready)
    )
    filter_state.update(derive(result.states, seq="bigint(NULL)"))
    output = union(
        derive(result.estimates, too_late="false"), flagged.filter("too_late")
    )
    return output.select(*keys, "seq", "ts_us", "too_late", *STATE_COLUMNS)
