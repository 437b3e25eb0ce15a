"""Unscented Rauch-Tung-Striebel smoother, which refines each estimate using later readings.

A row's correction is an affine function of the next row's. Because affine functions compose, a
task can smooth whole tracks in O(log n) array passes, and each piece of a long track reduces to
a single affine map that propagates corrections to the previous piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackweave.kernel import models, unscented
from trackweave.kernel.arrays import column_to_ndarray, with_columns
from trackweave.kernel.scan import LANES
from trackweave.kernel.tracks import FilterResult
from trackweave.operators.frames import null_safe_join, build_schema
from trackweave.operators.long_tracks import LongTracks
from trackweave.operators.skew import PIECE_COLUMN
from trackweave.operators.tracking import Tracker
from trackweave.schemas import STATE_COLUMNS
from trackweave.sources.scratch import materialize


def smooth_tracks(
    readings: DataFrame,
    tracker: Tracker = Tracker(),
    carry: Sequence[str] = (),
    keep_broken: bool = False,
) -> DataFrame:
    """Return the rows of ``tracker.estimates`` with smoothed states instead of filtered ones.

    With ``keep_broken``, readings at and after a track's filter failure are kept with a null state.
    """
    workload = tracker.workload(readings, carry)
    long_tracks = workload.long
    columns = [*tracker.keys, "seq", "ts_us", *carry]
    emit = partial(_apply_smoothing, columns, keep_broken)
    schema = build_schema(
        workload.short, columns, dict.fromkeys(STATE_COLUMNS, "double")
    )
    smoothed = tracker.map_filtered(workload._replace(long=None), emit, schema)
    if long_tracks is None:
        return smoothed
    pieces = long_tracks.arranged(_with_last_corrections(long_tracks, tracker))
    return tracker.map_arranged(pieces, emit, schema, PIECE_COLUMN).union(smoothed)


def _with_last_corrections(long_tracks: LongTracks, tracker: Tracker) -> DataFrame:
    """Return all pieces, each with the correction that later pieces apply to its last row."""
    pieces = long_tracks.all_pieces()
    keys = long_tracks.piece_keys
    array_type = "array<double>"
    map_schema = build_schema(pieces, keys, {"shift": array_type, "gain": array_type})
    piece_maps = tracker.map_arranged(
        long_tracks.arranged(pieces), _piece_links, map_schema, PIECE_COLUMN
    )
    corrections = piece_maps.groupBy(*long_tracks.hot.keys).applyInArrow(
        _resolve_links, build_schema(pieces, keys, {"last_correction": array_type})
    )
    return null_safe_join(
        pieces, long_tracks.hot.shared(materialize(corrections)), keys, "inner"
    )


def _apply_smoothing(
    columns: list[str], keep_broken: bool, filtered: FilterResult
) -> pa.Table:
    shift, gain = _corrections(filtered)
    if "last_correction" in filtered.rows.column_names:
        shift += gain @ column_to_ndarray(filtered.rows["last_correction"], [5, 1])
    state = filtered.memory[:, 0, models.MEAN] + shift[..., 0]
    smoothed = with_columns(
        filtered.rows.select(columns), **dict(zip(STATE_COLUMNS, state.T))
    )
    return smoothed.filter((filtered.sound | keep_broken) & ~filtered.is_state)


def _piece_links(filtered: FilterResult) -> pa.Table:
    # A piece's first row holds the previous piece's final state, so its map corrects that state.
    shift, gain = _corrections(filtered)
    first_indices = filtered.tracks.firsts
    keys = filtered.rows.select(filtered.filter.keys).take(first_indices)
    return with_columns(keys, shift=shift[first_indices], gain=gain[first_indices])


def _resolve_links(piece_maps: pa.Table) -> pa.Table:
    piece_maps = piece_maps.sort_by(PIECE_COLUMN)
    shift = column_to_ndarray(piece_maps["shift"], [5])
    gain = column_to_ndarray(piece_maps["gain"], [5, 5])
    correction = np.zeros_like(shift)
    for piece in range(len(piece_maps) - 1, 0, -1):
        correction[piece - 1] = shift[piece] + gain[piece] @ correction[piece]
    return with_columns(
        piece_maps.drop_columns(["shift", "gain"]), last_correction=correction
    )


def _corrections(filtered: FilterResult) -> tuple[np.ndarray, np.ndarray]:
    """Express each row's correction as ``shift + gain @ c``, given its group's last correction c."""
    tracks = filtered.tracks
    states = filtered.memory[:, 0]
    readings = filtered.readings[:, 0]
    maps = np.zeros((len(states), 5, 6))
    gain, shift = maps[..., :5], maps[..., 5:]
    gain[tracks.lasts] = np.eye(5)

    predecessor_indices = np.flatnonzero(filtered.sound & ~tracks.opens) - 1
    for offset in range(0, len(predecessor_indices), 2 * LANES):
        indices = predecessor_indices[offset : offset + 2 * LANES]
        state = np.ascontiguousarray(states[indices].T)
        next_reading = readings[indices + 1].T
        predicted, smoother_gain = unscented.smoother_gain(
            state[models.MEAN],
            state[models.ROOT].reshape(5, 5, -1),
            next_reading[models.DT],
            next_reading[models.PROCESS_STD],
        )
        gain[indices] = smoother_gain.transpose(2, 0, 1)
        shift[indices] = (
            gain[indices] @ (states[indices + 1, models.MEAN] - predicted.T)[..., None]
        )
    _compose_affine_maps(maps, is_open=~np.roll(tracks.opens, -1))
    return shift, gain


def _compose_affine_maps(maps: np.ndarray, is_open: np.ndarray) -> None:
    """Compose each affine map in place with its successors, up to the first with ``is_open`` false."""

    def compose_with_next(indices: np.ndarray) -> None:
        indices = indices[is_open[indices]]
        composed = maps[indices, :, :5] @ maps[indices + 1]
        composed[..., 5] += maps[indices, :, 5]
        maps[indices], is_open[indices] = composed, is_open[indices + 1]

    if len(maps) > 1:
        compose_with_next(np.arange(0, len(maps) - 1, 2))
        _compose_affine_maps(maps[::2], is_open[::2])
        compose_with_next(np.arange(1, len(maps) - 1, 2))
