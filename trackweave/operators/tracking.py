"""Fuse stored readings into state estimates, for any number of tracks.

The query plan is one shuffle on the track key, a sort, and one Arrow pass in which each task
vectorizes the filter across hundreds of tracks. Tracks too long for one task are handled as
described in ``long_tracks``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.config import DEFAULT_CONFIG, FilterConfig
from trackweave.functions.numbers import double
from trackweave.kernel.arrays import concat_tables
from trackweave.kernel.models import StandardModel
from trackweave.kernel.scan import LANES, BOUNDARY_TOLERANCE
from trackweave.kernel.tracks import (
    STATE_FIELDS,
    FilterResult,
    TrackFilter,
    setting_columns,
)
from trackweave.operators.frames import (
    repartition_and_sort,
    derive,
    null_safe_join,
    map_groups,
    build_schema,
    union,
)
from trackweave.operators.long_tracks import LongTracks
from trackweave.operators.readings import valid_readings
from trackweave.operators.skew import compute_key_stats
from trackweave.schemas import (
    ARRIVAL_ORDER,
    MEASUREMENT_COLUMNS,
    STATE_COLUMNS,
    TRACK_KEY,
)
from trackweave.sources.scratch import materialize

EmitFn = Callable[[FilterResult], pa.Table]

_SINGLE_OBJECT = "_object"

# Initializing a track uses as much memory as several rows, so also cap the tracks per chunk.
_CHUNK_TRACKS = 8 * LANES


class Workload(NamedTuple):
    """Filter input: the tracks that fit in a single task, their task count, and any long tracks."""

    short: DataFrame
    n_tasks: int
    long: LongTracks | None

    @property
    def remaining(self) -> DataFrame:
        """The rows still to be filtered: short tracks and the last piece of each long track."""
        return union(self.short, self.long and self.long.last_pieces())

    def completed(self, estimates: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Union the remaining rows' estimates with those already computed for long tracks."""
        return union(estimates, self.long and self.long.estimates(columns))


class AdvanceResult(NamedTuple):
    """The estimates for a batch of readings and the resulting track states."""

    estimates: DataFrame
    states: DataFrame


@dataclass(frozen=True)
class Tracker:
    """An unscented Kalman filter applied to every track in a table of readings.

    Readings have the key columns, ``seq``, ``ts_us``, ``sensor_type`` and ``z``. Invalid readings
    are skipped and the rest are deduplicated by ``seq``. Each is then applied once, in ``order``,
    even if its timestamp is equal to or earlier than the previous one.

    Methods that take ``states`` resume from them. A state has the keys, ``seq``, ``ts_us``, ``x``
    and ``cov``, and must be valid; its track skips the readings up to that ``seq``, if any.

    Calling a method eagerly counts the readings by key and filters any long tracks. The rest of
    the result is evaluated lazily.

    Attributes:
        keys: the columns that identify a track. Null is a valid key; empty means a single object.
        order: the columns that order a track's readings, ending in ``seq``.
        config: the noise settings. A tuple runs several configurations after a single shuffle,
            and turns each output into an array with one element per configuration.
        model: how a reading is applied; see ``trackweave.kernel.models``.
        strict: raise an error when the filter fails on a track. Otherwise its estimates end there,
            and the track and seq are logged.
        task_rows: a track that needs more filter steps than this is split across several tasks.
        seam_tolerance: the allowed difference between the initial state of a long track's piece
            and the final state of the previous piece. Between 0 and 1.
        held_rows: bounds worker memory, since the filter keeps a state for each buffered row.
            Longer tracks run in pieces of up to 1.5 times this many rows, and shorter ones in
            chunks of half this many, or individually.
    """

    keys: Sequence[str] = TRACK_KEY
    order: Sequence[str] = ARRIVAL_ORDER
    config: FilterConfig | tuple[FilterConfig, ...] = DEFAULT_CONFIG
    model: StandardModel = StandardModel()
    strict: bool = False
    task_rows: int = 500_000
    seam_tolerance: float = BOUNDARY_TOLERANCE
    held_rows: int = 125_000

    def estimates(
        self,
        readings: DataFrame,
        outputs: Sequence[str] = STATE_COLUMNS,
        carry: Sequence[str] = (),
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per applied reading: keys, ``seq``, ``ts_us``, ``carry`` and ``outputs``.

        ``carry`` names passthrough columns: input columns or z0 to z2. The available outputs are
        the state after the reading (``px``, ``py``, ``vel``, ``yaw``, ``yaw_rate``), its covariance
        (``c00`` to ``c44``), the residual (``r0`` to ``r2``), ``nis``, ``log_det_s``, ``gated``,
        ``weight``, and ``step``, the reading's zero-based index within its track.
        """
        workload = self.workload(readings, carry, states, outputs)
        columns = [*self.keys, "seq", "ts_us", *carry]
        estimates = self.map_filtered(
            workload,
            lambda filtered: filtered.estimates(columns, outputs),
            build_schema(workload.short, columns, self.output_types(outputs)),
        )
        return workload.completed(estimates, columns)

    def final_states(
        self, readings: DataFrame, states: DataFrame | None = None
    ) -> DataFrame:
        """Return each track's state after its last reading, from which filtering can resume.

        ``n_readings`` counts the readings applied so far. ``broken_seq`` is null unless the filter
        failed on the track, in which case the last valid state is returned.
        """
        workload = self.workload(readings, states=states)
        columns = [*self.keys, "seq", "ts_us"]
        schema = build_schema(workload.short, columns, STATE_FIELDS)
        return self.map_filtered(
            workload, lambda filtered: filtered.states(columns), schema
        )

    def advance(
        self,
        readings: DataFrame,
        states: DataFrame | None = None,
        outputs: Sequence[str] = STATE_COLUMNS,
        carry: Sequence[str] = (),
    ) -> AdvanceResult:
        """Compute both the estimates and the final states in one pass over the readings."""
        workload = self.workload(readings, carry, states, outputs)
        id_columns = [*self.keys, "seq", "ts_us"]
        columns = [*id_columns, *carry]
        schema = build_schema(
            workload.short, columns, self.output_types(outputs) | STATE_FIELDS
        )

        def emit_estimates_and_states(filtered: FilterResult) -> pa.Table:
            return concat_tables(
                filtered.estimates(columns, outputs), filtered.states(id_columns)
            )

        combined = materialize(
            self.map_filtered(workload, emit_estimates_and_states, schema)
        )
        return AdvanceResult(
            workload.completed(
                combined.filter("x IS NULL").select(*columns, *outputs), columns
            ),
            combined.filter("x IS NOT NULL").select(*id_columns, *STATE_FIELDS),
        )

    def breakdowns(self, readings: DataFrame) -> DataFrame:
        """Return the keys, ``seq`` and ``ts_us`` of each reading at which the filter failed."""
        workload = self.workload(readings)
        columns = [*self.keys, "seq", "ts_us"]
        schema = build_schema(workload.short, columns)
        return self.map_filtered(
            workload, lambda filtered: filtered.breakdowns(columns), schema
        )

    def workload(
        self,
        readings: DataFrame,
        carry: Sequence[str] = (),
        states: DataFrame | None = None,
        outputs: Sequence[str] = (),
    ) -> Workload:
        """Isolate the long tracks and filter them, keeping ``outputs``. Triggers Spark jobs."""
        input_df = self.filter_input(readings, carry)
        state_rows = None if states is None else self.state_input(states)
        n_tasks, hot_keys = compute_key_stats(
            self._keyed(readings), self.group_keys, self._limit
        )
        if hot_keys is None:
            return Workload(union(input_df, state_rows), n_tasks, None)

        # A track may be long only because of duplicates, which are combined before the shuffle.
        long_rows = hot_keys.taken_from(input_df).distinct()
        if state_rows is not None:
            long_states = hot_keys.taken_from(state_rows)
            long_rows = union(
                self._unseen(long_rows, hot_keys.shared(long_states)), long_states
            )
        long_tracks = LongTracks(
            long_rows,
            hot_keys,
            ["is_reading", *self.order],
            self.track_filter(),
            outputs,
        )
        return Workload(
            hot_keys.excluded_from(union(input_df, state_rows)), n_tasks, long_tracks
        )

    def map_filtered(self, workload: Workload, emit: EmitFn, schema: str) -> DataFrame:
        """Filter a workload's remaining rows; ``emit`` converts each chunk of tracks to output."""
        order = ["is_reading", *self.order]
        # Spark would size these tasks by bytes, which underestimates the compute cost per reading.
        sorted_df = repartition_and_sort(
            workload.remaining, self.group_keys, order, workload.n_tasks
        )
        return self.map_arranged(sorted_df, emit, schema)

    def map_arranged(
        self, sorted_df: DataFrame, emit: EmitFn, schema: str, *extra_keys: str
    ) -> DataFrame:
        """Like ``map_filtered``, for rows already partitioned and sorted, optionally by extra keys."""
        track_filter = self.track_filter(*extra_keys)
        keys = self.keys
        return map_groups(
            sorted_df.drop("is_reading"),
            track_filter.keys,
            lambda chunk: emit(track_filter.run(chunk).report_breakdowns(keys)),
            schema,
            chunk_rows=self._limit // 2 + 1,
            chunk_groups=_CHUNK_TRACKS,
        )

    def filter_input(self, readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the valid readings, projected to the columns that the filter needs."""
        settings = {
            name: double(sql) for sql, name in setting_columns(self._configs).items()
        }
        columns = [
            *self.group_keys,
            "seq",
            "ts_us",
            "sensor_type",
            *MEASUREMENT_COLUMNS,
            *self.order,
            *carry,
        ]
        return derive(
            valid_readings(self._keyed(readings)), is_reading="true", **settings
        ).select(*dict.fromkeys(columns), "is_reading", *settings)

    def state_input(self, states: DataFrame) -> DataFrame:
        """Convert stored states to the input rows that initialize their tracks."""
        defaults = {
            "root": "cast(array() AS array<double>)",
            "mode": f"array_repeat(0D, {len(self._configs)})",
            "n_readings": "0L",
            "broken_seq": "bigint(NULL)",
        }
        missing = {
            name: sql for name, sql in defaults.items() if name not in states.columns
        }
        return derive(self._keyed(states), is_reading="false", **missing).select(
            *self.group_keys, "seq", "ts_us", "is_reading", *STATE_FIELDS
        )

    def track_filter(self, *extra_keys: str) -> TrackFilter:
        """Build the filter that runs on the executors."""
        keys = (*self.group_keys, *extra_keys)
        return TrackFilter(
            keys, self.model, self.config, self.strict, self.seam_tolerance
        )

    def output_types(self, outputs: Sequence[str]) -> dict[str, str]:
        return {name: self.track_filter().output_type(name) for name in outputs}

    @property
    def group_keys(self) -> tuple[str, ...]:
        """The key columns, or a constant placeholder column when tracking a single object."""
        return tuple(self.keys) or (_SINGLE_OBJECT,)

    @property
    def _configs(self) -> tuple[FilterConfig, ...]:
        return self.track_filter().configs

    @property
    def _limit(self) -> int:
        """The maximum number of rows of one track that a task processes at once."""
        return max(min(self.task_rows // len(self._configs), self.held_rows), 1)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df if self.keys else derive(df, **{_SINGLE_OBJECT: "0"})

    def _unseen(self, df: DataFrame, state_rows: DataFrame) -> DataFrame:
        last_processed = derive(state_rows, _seen="struct(seq, broken_seq)").select(
            *self.group_keys, "_seen"
        )
        return (
            null_safe_join(df, last_processed, self.group_keys, "left")
            .filter("(seq <= _seen.seq) IS NOT TRUE AND _seen.broken_seq IS NULL")
            .drop("_seen")
        )
