"""Run a filter model over many tracks as a vectorized scan.

Each step depends on the previous one, so throughput comes from batching across tracks. A single
long track would reduce the batch size to one. However, a filter initialized far enough before a
row converges to the same state as one that processed the full history. Long tracks are therefore
split into segments that run in parallel from speculative initial states. Each boundary is then
checked against the previous segment's final state, and mismatched segments are rerun. The result
matches the sequential filter to within a tolerance at each boundary, however slowly it converges.
"""

from __future__ import annotations

import itertools

import numpy as np

from trackweave.kernel import models
from trackweave.kernel.arrays import Groups
from trackweave.kernel.models import CARRIED, DT, MEAN, MEMORY_SLOTS

BOUNDARY_TOLERANCE = 1e-10

# Maximum number of filters per batch; more would not fit in the CPU cache.
LANES = 512

# Approximate fixed overhead of a step, in multiples of the per-filter cost.
_STEP_OVERHEAD = 45

# Warm-up length, in sensor time and rows, for a speculative state to reach BOUNDARY_TOLERANCE.
_WARM_UP_SECONDS = 32.0
_WARM_UP_ROWS = 300

# A track shorter than this many warm-up periods is not worth splitting.
_MIN_SEGMENTS = 5

_SPECULATIVE_ATTEMPTS = 3


def scan(
    model: models.StandardModel,
    readings: np.ndarray,
    tracks: Groups,
    initial_states: np.ndarray,
    tolerance: float = BOUNDARY_TOLERANCE,
) -> np.ndarray:
    """Return the state after every row, given each track's first state. NaN after divergence."""
    states = np.empty((*readings.shape[:2], MEMORY_SLOTS))
    states[tracks.firsts] = initial_states

    segments, starts, ends, warm_up = _split_into_segments(readings, tracks, tolerance)
    is_speculative = ~segments.opens
    warm_up_starts = (starts - warm_up)[is_speculative]
    _run_segments(
        model,
        readings,
        states,
        warm_up_starts,
        starts[is_speculative],
        model.start(readings[warm_up_starts]),
    )

    start_states = states[starts]
    pending = np.ones(len(starts), dtype=bool)
    for attempt in itertools.count():
        _run_segments(
            model,
            readings,
            states,
            starts[pending],
            ends[pending],
            start_states[pending],
        )
        half_turns, stale = check_segment_boundaries(
            start_states, states[starts], tolerance
        )
        # After repeated failures, only rerun stale segments that directly follow a valid one.
        pending = (
            stale
            if attempt < _SPECULATIVE_ATTEMPTS
            else stale & ~np.append(False, stale[:-1])
        )
        if not pending.any():
            break
        start_states[pending] = states[starts[pending]]

    cumulative_half_turns = segments.running_sum(half_turns)
    for segment in np.flatnonzero(cumulative_half_turns.any(axis=1)):
        rows = slice(starts[segment] + 1, ends[segment] + 1)
        states[rows] = models.apply_half_turns(
            states[rows], cumulative_half_turns[segment]
        )
    _mask_after_divergence(states, tracks)
    return states


def check_segment_boundaries(
    assumed: np.ndarray, actual: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half turns from assumed to actual states, and a mask of remaining mismatches."""
    half_turns = models.half_turns_between(assumed, actual)
    error = np.abs(models.apply_half_turns(assumed, half_turns) - actual)[
        ..., :CARRIED
    ].max(axis=-1)
    rounding_margin = 1e-13 * np.abs(actual[..., MEAN]).max(axis=-1)
    matches = (error <= tolerance + rounding_margin) | is_diverged(actual)
    return half_turns, ~matches.all(axis=-1)


def is_diverged(states: np.ndarray) -> np.ndarray:
    """Return a mask of members whose state is non-finite and cannot be advanced."""
    return ~np.isfinite(states[..., :CARRIED]).all(axis=-1)


def warm_up_rows(readings: np.ndarray, tracks: Groups, tolerance: float) -> np.ndarray:
    """Estimate, per track, the rows needed for the initial state's effect to become negligible."""
    dt = np.where(tracks.opens, 0.0, np.clip(readings[:, 0, DT], -2.0, 2.0))
    duration_seconds = np.maximum(tracks.total(dt), _WARM_UP_SECONDS)
    n_rows = np.maximum(
        tracks.sizes * _WARM_UP_SECONDS // duration_seconds, _WARM_UP_ROWS
    )
    return np.ceil(n_rows * (np.log(tolerance) / np.log(BOUNDARY_TOLERANCE))).astype(
        np.int64
    )


def _split_into_segments(
    readings: np.ndarray, tracks: Groups, tolerance: float
) -> tuple[Groups, np.ndarray, np.ndarray, np.ndarray]:
    """Return segments grouped by track, with each one's start row, end row and warm-up length.

    A segment resumes from the state at its start row and fills the rows after it.
    """
    warm_up = warm_up_rows(readings, tracks, tolerance)
    max_segments = tracks.sizes // warm_up
    # More segments mean fewer steps but more warm-ups; the square root balances the two.
    target_segments = np.ceil(
        np.sqrt(max_segments * _STEP_OVERHEAD / readings.shape[1])
    ).astype(np.int64)
    counts = np.where(
        max_segments < _MIN_SEGMENTS, 1, np.minimum(max_segments, target_segments)
    )
    segments = Groups.sized(counts)
    track_idx = segments.of_row
    starts = (
        tracks.firsts[track_idx]
        + segments.position * tracks.sizes[track_idx] // counts[track_idx]
    )
    ends = np.roll(starts, -1)
    ends[segments.lasts] = tracks.lasts
    return segments, starts, ends, warm_up[track_idx]


def _run_segments(
    model: models.StandardModel,
    readings: np.ndarray,
    states: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    start_states: np.ndarray,
) -> None:
    """Run segments in batches, sorted longest first so the active ones are always a prefix."""
    batch_size = max(LANES // readings.shape[1], 1)
    lengths = ends - starts
    longest_first = np.argsort(-lengths, kind="stable")
    for offset in range(0, len(lengths), batch_size):
        batch = longest_first[offset : offset + batch_size]
        rows, current = starts[batch], start_states[batch]
        active_counts = np.searchsorted(-lengths[batch], -np.arange(lengths[batch[0]]))
        for n_active in active_counts.tolist():
            rows = rows[:n_active] + 1
            states[rows] = current = model.step(current[:n_active], readings[rows])


def _mask_after_divergence(states: np.ndarray, tracks: Groups) -> None:
    diverged = is_diverged(states)
    if diverged.any():
        after_divergence = tracks.running_sum(diverged.astype(np.int64)) > diverged
        states[after_divergence | ~np.isfinite(states[..., MEAN]).all(axis=-1)] = np.nan
