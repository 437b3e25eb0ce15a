"""Filter the tracks that are too long for one task, in parallel and yet exactly.

A long track is spread over tasks in ranges of consecutive rows, and each range is filtered from a
cold start. A filter forgets, so only the first rows of a range, its *head*, come out wrong. The
heads then run again from the state that the range before them ended in. Every seam between two
pieces is checked. Where they still disagree the filter doesn't forget, as with a parked object, so
a third pass streams through each such stretch in order. If even that leaves a seam, a fourth runs
from there to the track's end.

A cold start may settle on the same motion under another spelling, with yaw off by half turns and
speed negated. Seams record those half turns, and the outputs are corrected as they are read.

The last piece of a track is not settled here. It is handed back, opened by its true state, to be
filtered like any short track; that is what yields final states and reports breakdowns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.kernel import models, scan
from trackweave.kernel.arrays import (
    Groups,
    column_to_ndarray,
    concat_tables,
    values,
    with_columns,
)
from trackweave.kernel.tracks import (
    STATE_FIELDS,
    FilterResult,
    TrackFilter,
    state_columns,
)
from trackweave.operators.frames import (
    derive,
    null_safe_join,
    map_groups,
    build_schema,
    union,
)
from trackweave.operators.skew import PIECE_COLUMN, HotKeys
from trackweave.sources.scratch import materialize, materialize_to_parquet

# A range makes three pieces: its head, its body, and its last row, which is cheap to hand back.
_PIECES_PER_RANGE = 3
_HEAD, _BODY, _LAST_ROW = range(_PIECES_PER_RANGE)

# Consecutive pieces that run as one are a chain, which is named after the first of them.
_CHAIN = "_chain"

# What is kept of a piece's run: the memories that it went from and to, its last time, its length.
_RUN_FIELDS = {
    "_start": "array<double>",
    "_end": "array<double>",
    "_end_us": "bigint",
    "_size": "bigint",
}

# What linking adds: the state that opens the piece, and the chain to redo it in, if any.
_LINK_FIELDS = {
    "ts_us": "bigint",
    **STATE_FIELDS,
    "_half_turns": "array<double>",
    _CHAIN: "bigint",
    "pieces_left": "bigint",
}

# The outputs that change sign when the same motion is written with its speed negated.
_SIGN_FLIPPED_OUTPUTS = ("vel", "c02", "c12", "c23", "c24")


class LongTracks:
    """Long tracks whose pieces have been filtered until all seams agree. Building one runs jobs."""

    def __init__(
        self,
        rows: DataFrame,
        hot: HotKeys,
        order: Sequence[str],
        track_filter: TrackFilter,
        outputs: Sequence[str] = (),
    ) -> None:
        self.hot = hot
        self.order = order
        self.outputs = outputs
        self.piece_keys = (*hot.keys, PIECE_COLUMN)
        self._filter = replace(track_filter, keys=(*hot.keys, _CHAIN))
        self._columns = rows.columns
        self._passes: list[DataFrame] = []
        self._links = self._settle(rows)

    def estimates(self, columns: Sequence[str]) -> DataFrame:
        """The given columns and the outputs of every reading before its track's last piece."""
        current = [*self.piece_keys, "_attempt"]
        fixes = self._links.filter("pieces_left > 0").selectExpr(
            *current, "_half_turns", "n_readings AS _earlier"
        )
        rows = reduce(DataFrame.union, self._passes).filter("is_reading")
        fixed = derive(
            null_safe_join(rows, self.hot.shared(fixes), current, "inner"),
            **{name: self._true_value(name) for name in self.outputs},
        )
        return fixed.select(*columns, *self.outputs)

    def last_pieces(self) -> DataFrame:
        """Each track's last piece, or the one that it breaks down in, as a track that resumes."""
        return self._opened(self._links.filter("pieces_left = 0")).drop(PIECE_COLUMN)

    def all_pieces(self) -> DataFrame:
        """Every piece, opened by the state that the piece before it ends in."""
        return self._opened(self._links)

    def arranged(self, pieces: DataFrame, unit: str = PIECE_COLUMN) -> DataFrame:
        """Rows spread over tasks by piece or by chain, and in order."""
        ranges = self.hot.spread(pieces, f"{unit} div {_PIECES_PER_RANGE}")
        return ranges.sortWithinPartitions(*self.piece_keys, *self.order)

    def _settle(self, rows: DataFrame) -> DataFrame:
        """Run the pieces, and then the stale ones, until none is left; return their last links."""
        ranges = self.hot.cut(rows, self.order)
        runs = self._run(derive(ranges, **{_CHAIN: PIECE_COLUMN}))
        while True:
            links = self._link(runs)
            stale = links.filter(f"{_CHAIN} IS NOT NULL")
            if stale.isEmpty():
                return links
            reruns = self._run(self.arranged(self._opened(stale, _CHAIN), _CHAIN))
            runs = reruns.union(
                links.filter(f"{_CHAIN} IS NULL").select(reruns.columns)
            )

    def _opened(self, links: DataFrame, unit: str = PIECE_COLUMN) -> DataFrame:
        """The input rows of the linked pieces, and the state row that opens each piece or chain."""
        rows = (
            self._passes[0]
            .filter("is_reading IS NOT NULL")
            .select(*self._columns, PIECE_COLUMN)
        )
        names = list(dict.fromkeys([*self.piece_keys, unit]))
        chosen = self.hot.shared(links.select(names))
        states = links.filter(f"ts_us IS NOT NULL AND {PIECE_COLUMN} = {unit}")
        states = derive(
            states.select(*names, "ts_us", *STATE_FIELDS), is_reading="false"
        )
        return union(null_safe_join(rows, chosen, self.piece_keys, "inner"), states)

    def _run(self, arranged: DataFrame) -> DataFrame:
        """Filter pieces, store their rows and outputs as a pass, and return a summary of each."""
        attempt = len(self._passes)
        columns = [*self._columns, PIECE_COLUMN]
        added = {
            name: self._filter.output_type(name) for name in self.outputs
        } | _RUN_FIELDS
        run = _PieceRunner(self._filter, columns, self.outputs, are_ranges=attempt == 0)
        schema = build_schema(arranged, columns, added)
        chunk_rows = self.hot.task_rows // 2 + 1
        ran = map_groups(arranged, self.piece_keys, run, schema, chunk_rows)
        stored = derive(materialize_to_parquet(ran), _attempt=str(attempt))
        self._passes.append(stored)
        return stored.filter("_size IS NOT NULL").select(
            *self.piece_keys, "_attempt", *_RUN_FIELDS
        )

    def _link(self, runs: DataFrame) -> DataFrame:
        track_filter = self._filter
        attempt = len(self._passes) - 1
        links = runs.groupBy(*self.hot.keys).applyInArrow(
            lambda track: _link_runs(track, track_filter, attempt),
            build_schema(runs, runs.columns, _LINK_FIELDS),
        )
        return materialize(links)

    def _true_value(self, output: str) -> str:
        """An output as the whole track gives it, from the output of a piece that ran by itself."""
        if output == "step":
            return "step + _earlier"
        side_by_side = self._filter.side_by_side
        value, turns = (
            ("value", "turns") if side_by_side else (output, "_half_turns[0]")
        )
        if output == "yaw":
            value = f"{value} + pi() * {turns}"
        elif output in _SIGN_FLIPPED_OUTPUTS:
            value = f"if({turns} % 2 = 0, {value}, -{value})"
        if side_by_side:
            return f"zip_with({output}, _half_turns, (value, turns) -> nvl2(turns, {value}, NULL))"
        return value


@dataclass
class _PieceRunner:
    """Filters a task's pieces chunk by chunk, carrying a chain on from one chunk to the next."""

    chain_filter: TrackFilter
    columns: Sequence[str]
    outputs: Sequence[str]
    are_ranges: bool
    last_state: dict | None = None

    def __call__(self, rows: pa.Table) -> pa.Table:
        """The rows with their outputs, then a row of ``_RUN_FIELDS`` for each piece."""
        piece_keys = [*self.chain_filter.keys[:-1], PIECE_COLUMN]
        if not self.are_ranges and rows["is_reading"][0].as_py():
            opening = with_columns(
                rows[:1].select([*piece_keys, _CHAIN]), **self.last_state
            )
            rows = concat_tables(opening, rows)
        filtered = self.chain_filter.run(rows)
        rows, memory = filtered.rows, filtered.memory
        self.last_state = {
            "ts_us": rows["ts_us"][-1:],
            **state_columns(memory[-1:].copy()),
        }
        if self.are_ranges:
            rows = with_columns(rows, **{PIECE_COLUMN: _compute_piece_ids(filtered)})
        pieces = Groups.by(rows, piece_keys)

        # Steps count from each piece's first reading. A stored state belongs to its piece and
        # stands for the readings behind it; a state that was handed on does not.
        is_handed_on = filtered.is_state[pieces.firsts] & (not self.are_ranges)
        continues = is_handed_on | ~filtered.tracks.opens[pieces.firsts]
        before = pieces.firsts + is_handed_on - 1
        earlier = np.where(continues, filtered.step[before] + 1, 0)
        local = replace(filtered, step=filtered.step - earlier[pieces.of_row])

        closing = rows.take(pieces.lasts)
        summaries = with_columns(
            closing.select(piece_keys),
            _start=np.where(continues[:, None, None], memory[before], np.nan),
            _end=memory[pieces.lasts],
            _end_us=closing["ts_us"],
            _size=local.step[pieces.lasts] + 1,
        )
        outputs = {name: local.output(name) for name in self.outputs}
        return concat_tables(
            with_columns(rows.select(self.columns), **outputs), summaries
        )


def _compute_piece_ids(filtered: FilterResult) -> np.ndarray:
    ranges = filtered.tracks
    head_rows = scan.warm_up_rows(
        filtered.readings, ranges, filtered.filter.seam_tolerance
    )
    part = np.where(ranges.position < head_rows[ranges.of_row], _HEAD, _BODY)
    part[ranges.lasts[ranges.sizes > head_rows]] = _LAST_ROW
    return values(filtered.rows[PIECE_COLUMN]) * _PIECES_PER_RANGE + part


def _link_runs(runs: pa.Table, track_filter: TrackFilter, attempt: int) -> pa.Table:
    """Check the seams between one track's pieces, and give each piece its opening state."""
    runs, place, members = (
        runs.sort_by(PIECE_COLUMN),
        np.arange(len(runs)),
        len(track_filter.configs),
    )
    start, end = (
        column_to_ndarray(runs[name], [members, models.MEMORY_SLOTS])
        for name in ("_start", "_end")
    )
    arrived = np.concatenate([start[:1], end[:-1]])
    half_turns, stale = scan.check_segment_boundaries(
        start, arrived, track_filter.seam_tolerance
    )
    half_turns = np.cumsum(half_turns, axis=0)
    end = models.apply_half_turns(end, half_turns)

    # A breakdown ends the track, but only counts once the pieces that lead to it are settled.
    spent = scan.is_diverged(end) & ~np.logical_or.accumulate(stale)[:, None]
    is_over = np.cumsum(spent, axis=0) > spent
    end[is_over] = np.nan
    last = place[np.isnan(end[..., 0]).all(axis=1)].min(initial=len(runs) - 1)

    return with_columns(
        runs,
        ts_us=pa.array(np.roll(values(runs["_end_us"]), 1), mask=place == 0),
        **state_columns(np.roll(end, 1, axis=0)),
        n_readings=np.cumsum(values(runs["_size"])) - values(runs["_size"]),
        broken_seq=pa.nulls(len(runs), pa.int64()),
        _half_turns=np.where(is_over, np.nan, half_turns),
        **{_CHAIN: runs[PIECE_COLUMN].take(_chains_to_rerun(stale, attempt))},
        pieces_left=last - place,
    )


def _chains_to_rerun(stale: np.ndarray, attempt: int) -> pa.Array:
    """For each piece, the first piece of the chain in which it must run again; else null.

    A stale piece runs alone at first, then on through the next range, and at last to the end.
    """
    place = np.arange(len(stale))
    if attempt == 0:
        return pa.array(place, mask=~stale)
    run_on = _PIECES_PER_RANGE + 1 if attempt == 1 else len(stale)
    redo = place <= np.maximum.accumulate(np.where(stale, place + run_on, -1))
    return pa.array(Groups(~np.append(False, redo[:-1])).first_of_row, mask=~redo)
