"""Filter models that update a track's packed state with its next reading.

States and readings are arrays of shape ``(tracks, members, slots)``. A track has one member for
each filter configuration that it is run under, usually just one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trackweave.kernel import unscented

# Packed state layout. The first CARRIED slots feed the next step; the rest are step diagnostics.
MEAN = slice(0, 5)
ROOT = slice(5, 30)
MODE = 30
CARRIED = 31
RESIDUAL = slice(31, 34)
NIS = 34
LOG_DET_S = 35
GATED = 36
MEMORY_SLOTS = 37
_VEL, _YAW = 2, 3

# Packed reading layout.
DT, RADAR, Z = 0, 1, slice(2, 5)
PROCESS_STD = slice(5, 7)
VARIANCE = slice(7, 10)
INIT_VAR = 10
READING_SLOTS = 11

# Sign changes applied to the carried slots when speed is negated.
_SPEED_SIGN = np.where(np.arange(5) == _VEL, -1.0, 1.0)
_REVERSAL_SIGNS = np.concatenate(
    [_SPEED_SIGN, np.outer(_SPEED_SIGN, _SPEED_SIGN).ravel(), [1.0]]
)


@dataclass(frozen=True)
class StandardModel:
    """Unscented Kalman filter that runs one predict and correct step per reading.

    ``proper_angles`` wraps radar bearings in the predicted reading and the residual, and leaves
    lidar positions unwrapped. It improves tracking of objects that pass behind the sensor.
    """

    proper_angles: bool = False

    def start(self, readings: np.ndarray) -> np.ndarray:
        """Initialize the filter state from each track's first reading."""
        slots = readings.T
        state = np.full((*readings.shape[:2], MEMORY_SLOTS), np.nan)
        state[..., MEAN] = unscented.initial_mean(slots[Z], slots[RADAR] > 0).T
        state[..., ROOT] = np.sqrt(readings[..., [INIT_VAR]]) * np.eye(5).ravel()
        state[..., [MODE, GATED]] = 0.0
        return state

    def step(self, state: np.ndarray, readings: np.ndarray) -> np.ndarray:
        """Return the filter state after applying one reading per track."""
        posterior = self._step(_to_batch_last(state), _to_batch_last(readings))
        return posterior.T[: state[..., 0].size].reshape(*state.shape[:2], -1)

    def forecast(self, state: np.ndarray, readings: np.ndarray) -> unscented.Forecast:
        """Return the prior at each reading's timestamp, without using the measured values."""
        prior = self._forecast(_to_batch_last(state), _to_batch_last(readings))
        return unscented.Forecast(
            *(moment[..., : state[..., 0].size] for moment in prior)
        )

    def _step(self, state: np.ndarray, reading: np.ndarray) -> np.ndarray:
        return self._correct(self._forecast(state, reading), reading)

    def _forecast(self, state: np.ndarray, reading: np.ndarray) -> unscented.Forecast:
        return unscented.forecast(
            state[MEAN],
            state[ROOT].reshape(5, 5, -1),
            reading[DT],
            reading[PROCESS_STD],
            reading[RADAR] > 0,
            reading[VARIANCE],
            self.proper_angles,
        )

    def _correct(self, prior: unscented.Forecast, reading: np.ndarray) -> np.ndarray:
        residual = reading[Z] - prior.mean[unscented.READING]
        if self.proper_angles:
            np.copyto(
                residual[1], unscented.wrap_angle(residual[1]), where=reading[RADAR] > 0
            )
        posterior = np.zeros((MEMORY_SLOTS, residual.shape[-1]))
        posterior[MEAN], chol, posterior[NIS], posterior[LOG_DET_S] = unscented.correct(
            prior, residual
        )
        posterior[ROOT] = chol.reshape(25, -1)
        posterior[RESIDUAL] = residual
        return posterior


@dataclass(frozen=True)
class GatedModel(StandardModel):
    """Reject readings whose NIS exceeds ``limit`` as outliers and keep the prediction instead.

    A track's first ``grace`` readings are never rejected, and neither is a second consecutive
    outlier: by then the filter is more likely to be wrong than the sensor. The mode slot counts
    the upcoming readings that are exempt from gating.
    """

    limit: float = 30.0
    grace: int = 10

    def start(self, readings: np.ndarray) -> np.ndarray:
        state = super().start(readings)
        state[..., MODE] = self.grace - 1
        return state

    def _step(self, state: np.ndarray, reading: np.ndarray) -> np.ndarray:
        prior = self._forecast(state, reading)
        posterior = self._correct(prior, reading)
        is_outlier = posterior[NIS] > self.limit
        posterior[MODE] = np.maximum(state[MODE] - 1, is_outlier)
        if is_outlier.any():
            posterior[GATED] = is_rejected = is_outlier & (state[MODE] <= 0)
            chol = unscented.cholesky(
                prior.cov[unscented.STATE, unscented.STATE, is_rejected]
            )
            posterior[MEAN, is_rejected] = prior.mean[unscented.STATE, is_rejected]
            posterior[ROOT, is_rejected] = chol.reshape(25, -1)
        return posterior


@dataclass(frozen=True)
class IMMModel(StandardModel):
    """Interacting multiple models (Blom and Bar-Shalom, 1988) over a track's members.

    The mode slot holds each member's probability. An object's active configuration is assumed
    to be resampled, on average, every ``dwell_seconds``.
    """

    dwell_seconds: float = 10.0

    def start(self, readings: np.ndarray) -> np.ndarray:
        state = super().start(readings)
        state[..., MODE] = 1.0 / readings.shape[1]
        return state

    def step(self, state: np.ndarray, readings: np.ndarray) -> np.ndarray:
        # The lower bound keeps every mode probability positive when readings share a timestamp.
        resample_prob = np.maximum(
            -np.expm1(-np.abs(readings[..., DT]) / self.dwell_seconds), 1e-9
        )
        transition_prob = resample_prob / state.shape[1]
        mode_prior = (1 - resample_prob) * state[..., MODE] + transition_prob
        posterior = super().step(
            _mix_members(state, transition_prob / mode_prior), readings
        )
        log_weight = np.log(mode_prior) - 0.5 * (
            posterior[..., NIS] + posterior[..., LOG_DET_S]
        )
        weight = np.exp(log_weight - log_weight.max(axis=1, keepdims=True))
        posterior[..., MODE] = weight / weight.sum(axis=1, keepdims=True)
        return posterior


def covariance(state: np.ndarray) -> np.ndarray:
    """Reconstruct the ``(tracks, members, 5, 5)`` covariances from the stored Cholesky factors."""
    chol = state[..., ROOT].reshape(*state.shape[:2], 5, 5)
    return chol @ chol.swapaxes(-1, -2)


def pack_filter_state(
    mean: np.ndarray, cov: np.ndarray, mode: np.ndarray | None = None
) -> np.ndarray:
    """Pack means and covariances into a filter state; one member per track if ``mode`` is None."""
    mode = np.zeros((len(mean), 1)) if mode is None else mode
    state = np.full((*mode.shape, MEMORY_SLOTS), np.nan)
    chol = unscented.cholesky(cov.reshape(-1, 5, 5).transpose(1, 2, 0))
    state[..., MEAN] = mean.reshape(*mode.shape, 5)
    state[..., ROOT] = chol.transpose(2, 0, 1).reshape(*mode.shape, 25)
    state[..., MODE] = mode
    return state


def apply_half_turns(state: np.ndarray, half_turns: np.ndarray) -> np.ndarray:
    """Add ``half_turns`` times pi to yaw, negating speed for odd counts to preserve the motion.

    These representations are equivalent to the filter, so they can be converted after filtering.
    """
    result = state.copy()
    result[..., :CARRIED] *= np.where(half_turns[..., None] % 2, _REVERSAL_SIGNS, 1.0)
    result[..., _YAW] += np.pi * half_turns
    return result


def half_turns_between(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the yaw difference between two states, rounded to half turns; 0 if undefined."""
    half_turns = np.rint((end[..., _YAW] - start[..., _YAW]) / np.pi)
    return np.where(np.abs(half_turns) < 2**31, half_turns, 0).astype(np.int64)


def _to_batch_last(rows: np.ndarray) -> np.ndarray:
    """Move the batch axis last. Duplicate a batch of one to keep NumPy's summation order fixed."""
    slots = rows.reshape(-1, rows.shape[-1]).T
    return (
        slots.repeat(2, axis=1) if slots.shape[1] == 1 else np.ascontiguousarray(slots)
    )


def _mix_members(state: np.ndarray, mix_ratio: np.ndarray) -> np.ndarray:
    """Blend each member with the probability-weighted mixture of all members by ``mix_ratio``."""
    weight = state[..., MODE, None]
    mix_ratio = mix_ratio[..., None]
    mean, cov = state[..., MEAN], covariance(state)
    deviation = mean - (weight * mean).sum(axis=1, keepdims=True)
    spread = deviation[..., :, None] * deviation[..., None, :]
    combined_cov = (weight[..., None] * (cov + spread)).sum(axis=1, keepdims=True)
    mixed_cov = cov + mix_ratio[..., None] * (
        combined_cov - cov + (1 - mix_ratio[..., None]) * spread
    )
    return pack_filter_state(mean - mix_ratio * deviation, mixed_cov, state[..., MODE])
