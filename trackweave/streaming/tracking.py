"""A tracker backed by Spark's state store, for workloads where no single track dominates a batch.

It returns a streaming DataFrame and runs one stage per batch. For skewed data, where one track can
be too large for a task, use ``Batch.track``, which produces the same estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trackweave.functions.numbers import quote_columns
from trackweave.kernel.arrays import sort
from trackweave.operators.frames import derive, get_column_types
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS
from trackweave.streaming.stateful import map_with_state

_TRACKS_PER_GROUP = 1000


def estimate_group_count(spark: SparkSession, n_tracks: int) -> int:
    """Return a group count that keeps all cores busy and each group's state at about 0.5 MB."""
    return max(n_tracks // _TRACKS_PER_GROUP, 2 * spark.sparkContext.defaultParallelism)


def track_stream(
    readings: DataFrame,
    n_groups: int,
    tracker: Tracker = Tracker(),
    outputs: Sequence[str] = STATE_COLUMNS,
    carry: Sequence[str] = (),
    states: DataFrame | None = None,
) -> DataFrame:
    """Emit one estimate per distinct valid reading, like ``Tracker.estimates``. State never expires.

    Each track's readings must arrive in ``seq`` order across batches, but can be in any order
    within a batch. Results then match the batch tracker's, regardless of batch boundaries and
    restarts.

    Tracks are hashed into ``n_groups`` groups, each processed in one vectorized call, because a
    call per track would be nearly all overhead. ``n_groups`` must stay the same for a checkpoint.

    ``states`` is a stream of valid states for tracks to resume from. When it is given, estimates
    gain a ``resumed`` column. A state that arrives after its track has started is ignored.
    """
    df, inherited_columns = tracker.filter_input(readings, carry), []
    if states is not None:
        initial_states = derive(tracker.state_input(states), resumed="true")
        df = derive(df, resumed="false").unionByName(
            initial_states, allowMissingColumns=True
        )
        inherited_columns = ["resumed"]
    track_filter = tracker.track_filter()
    keys = tracker.group_keys
    columns = ["seq", "ts_us", *inherited_columns, *carry]

    def advance_filters(
        new_rows: pa.Table, state: pa.Table | None
    ) -> tuple[pa.Table, pa.Table]:
        sorted_rows = sort(new_rows, ["is_reading", "seq"])
        return track_filter.advance(
            state, sorted_rows, [*keys, *columns], outputs, inherited_columns
        )

    return map_with_state(
        df,
        [f"pmod(xxhash64({quote_columns(keys)}), {n_groups})"],
        advance_filters,
        output=get_column_types(df, [*tracker.keys, *columns])
        | tracker.output_types(outputs),
        identity=[*keys, "seq", "is_reading"],
    )
