"""Streaming deduplication of redelivered messages and resent measurements."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.functions.numbers import (
    double,
    floor_div,
    quote_columns,
    seconds_between,
)
from trackweave.kernel.arrays import values
from trackweave.operators.frames import derive, to_named_columns, null_safe_join, union
from trackweave.operators.ordered import over
from trackweave.operators.readings import valid_readings
from trackweave.schemas import MEASUREMENT_COLUMNS, TRACK_KEY
from trackweave.sources.scratch import materialize
from trackweave.streaming.batches import Batch
from trackweave.streaming.clocks import with_received_time, with_idle_time
from trackweave.streaming.stateful import map_with_state

_OFFSETS_PER_BLOCK = 1 << 16


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the first message for each partition and offset, however late its duplicates arrive.

    The state is a bitmap with one bit per offset, so it needs no watermark that could drop a
    message. Grouping offsets into blocks spreads a hot partition across tasks.
    """

    def deduplicate_block(
        new_rows: pa.Table, state: pa.Table | None
    ) -> tuple[pa.Table, pa.Table]:
        bitmap = (
            values(state["bits"])
            if state
            else np.zeros(_OFFSETS_PER_BLOCK // 8, np.uint8)
        )
        seen = np.unpackbits(bitmap)
        offsets, first_indices = np.unique(
            values(new_rows["msg_offset"]), return_index=True
        )
        unseen = new_rows.take(first_indices[seen[offsets % _OFFSETS_PER_BLOCK] == 0])
        seen[offsets % _OFFSETS_PER_BLOCK] = 1
        return unseen, pa.table({"bits": np.packbits(seen)})

    block_key = ["partition_id", floor_div("msg_offset", _OFFSETS_PER_BLOCK)]
    return map_with_state(
        messages,
        block_key,
        deduplicate_block,
        dict(messages.dtypes),
        identity=["msg_offset"],
    )


def drop_resends(
    batch: Batch,
    keys: Sequence[str] = TRACK_KEY,
    within_seconds: float = 10.0,
    lateness_seconds: float = 5.0,
) -> DataFrame:
    """Return valid readings whose measurement wasn't received in the preceding ``within_seconds``.

    A measurement is identified by its track, time, sensor and values. Each duplicate resets its
    TTL, and it is evicted from state once the TTL expires on its own track's clock; see
    ``with_idle_time``. Readings are emitted immediately. Each track's readings must arrive in
    ``received_at`` order, but may lag arbitrarily far behind other tracks.
    """
    dedup_keys = [*keys, "ts_us", "sensor_type", *MEASUREMENT_COLUMNS]
    state = batch.memory("recent")
    new_rows = valid_readings(batch.rows).drop("z").dropDuplicates([*keys, "seq"])
    # Measurements restored from state have a null seq and sort first.
    window_spec = quote_columns(dedup_keys), "seq IS NOT NULL, received_us, seq"
    last_us = f"max(received_us) {over(*window_spec, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    df = union(with_received_time(new_rows), state.recall())
    df = with_idle_time(materialize(derive(df, last_us=last_us)))

    latest = df.groupBy(*dedup_keys).agg(
        *to_named_columns(received_us="max(received_us)", heard_us="max(heard_us)")
    )
    track_clocks = df.groupBy(*keys).agg(
        *to_named_columns(now_us="max(received_us)", idle="min(silence)")
    )
    min_idle = f"greatest(idle - {double(lateness_seconds)}, 0)"
    age = f"{seconds_between('received_us', 'now_us')} + {min_idle}"
    unexpired = null_safe_join(latest, track_clocks, keys, "inner").filter(
        f"{age} <= {double(within_seconds)}"
    )
    state.replace(unexpired.select(latest.columns))

    is_duplicate = (
        f"{seconds_between('last_us', 'received_us')} <= {double(within_seconds)}"
    )
    deduplicated = df.filter(
        f"seq IS NOT NULL AND ({is_duplicate}) IS NOT TRUE"
    ).select(new_rows.columns)
    return derive(
        deduplicated, z="if(sensor_type = 'R', array(z0, z1, z2), array(z0, z1))"
    )
