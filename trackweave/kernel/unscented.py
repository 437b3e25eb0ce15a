"""Vectorized unscented Kalman filter step for the constant turn rate and velocity (CTRV) model.

The last axis of every array is the batch axis: a mean is ``(5, n)``, a covariance ``(5, 5, n)``
and a set of sigma points ``(components, 15, n)``. State covariances are passed as lower Cholesky
factors (``chol`` or ``root``). Numerical failures never raise: the affected object becomes NaN and
the rest of the batch is unaffected. In batches of two or more, every object goes through the same
operations in the same order, so its result is bit-identical regardless of the other objects.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trackweave.config import STRAIGHT_YAW_RATE_THRESHOLD

# The 15 sigma points as offsets in standard deviations: the mean itself, then a symmetric pair
# for each of the five state components, for acceleration and for yaw acceleration.
_SIGMA_OFFSETS = np.sqrt(3.0) * np.vstack(
    [np.zeros(7), np.kron(np.eye(7), [[1.0], [-1.0]])]
)
_STATE_OFFSETS, _ACCEL_OFFSETS, _YAW_ACCEL_OFFSETS = map(
    np.copy, np.hsplit(_SIGMA_OFFSETS, [5, 6])
)

# The weight of each outer sigma point. The central point has the remaining weight, -4/3.
_SIGMA_WEIGHT = 1.0 / 6.0

# A forecast is the joint distribution of the reading and the state, with eight components.
READING, STATE = slice(0, 3), slice(3, 8)
_BEARING, _YAW = 1, 6


class Forecast(NamedTuple):
    """The joint mean and covariance of an object's next reading and its state at that time."""

    mean: np.ndarray
    cov: np.ndarray


class Correction(NamedTuple):
    """The posterior state after a reading, with its innovation statistics."""

    mean: np.ndarray
    root: np.ndarray
    nis: np.ndarray
    log_det_s: np.ndarray


def wrap_angle(angle: np.ndarray) -> np.ndarray:
    """Map angles into [-pi, pi)."""
    return angle - 2 * np.pi * np.floor((angle + np.pi) / (2 * np.pi))


def outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for each object in the batch."""
    return np.einsum("ik...,jk...->ij...", left, right)


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """Compute lower Cholesky factors from lower triangles; NaN from the first pivot <= 0 onward."""
    submatrix, chol = matrix, np.zeros(matrix.shape)
    for j in range(len(matrix)):
        subcolumn = np.divide(
            submatrix[:, 0], np.sqrt(submatrix[0, 0]), out=chol[j:, j]
        )[1:]
        submatrix = submatrix[1:, 1:] - subcolumn[:, None] * subcolumn
    return chol


def initial_mean(z: np.ndarray, is_radar: np.ndarray) -> np.ndarray:
    """Estimate the initial state mean from a track's first reading."""
    zeros = np.zeros_like(z[0])
    radar_mean = [z[0] * np.cos(z[1]), z[0] * np.sin(z[1]), z[2], z[1], zeros]
    return np.where(is_radar, radar_mean, [z[0], z[1], zeros, zeros, zeros])


def forecast(
    mean, chol, dt, process_std, is_radar, variance, proper_angles=False
) -> Forecast:
    """Predict the state and the corresponding reading ``dt`` seconds ahead.

    Lidar readings are padded with a zero third component; with a ``variance`` of 1 it has no
    effect, so both sensors share every array. Covariances are computed around the central sigma
    point, which keeps them positive semidefinite. Unless ``proper_angles`` is set, the second
    component is wrapped for both sensors and averaged arithmetically.
    """
    points = np.empty((8, 15, mean.shape[-1]))
    _propagate_sigma_points(mean, chol, dt, process_std, out=points[STATE])
    _observe_sigma_points(points[STATE], is_radar, out=points[READING])
    centre = points[:, 0].copy()
    points -= centre[:, None]
    if proper_angles:
        np.copyto(points[_BEARING], wrap_angle(points[_BEARING]), where=is_radar)
    centre += _mean_offset(points)
    angles = points[_YAW] if proper_angles else points[_BEARING :: _YAW - _BEARING]
    if not np.abs(angles).max() < 3:
        angles[...] = wrap_angle(angles)
    cov = np.ascontiguousarray(outer_sum(points, points))
    cov *= _SIGMA_WEIGHT
    _diagonal(cov)[READING] += variance
    return Forecast(centre, cov)


def correct(prior: Forecast, residual: np.ndarray) -> Correction:
    """Apply the measurement update to a forecast, given the reading's ``residual``.

    Only one factorization is needed. The Cholesky factor of the joint covariance, bordered with
    the residual, contains the factor of the innovation covariance, the whitened gain, the factor
    of the posterior covariance and, in its last row, the whitened residual.
    """
    bordered = np.zeros((9, 9, residual.shape[-1]))
    bordered[:8, :8] = prior.cov
    bordered[8, READING] = residual
    bordered[8, 8] = np.inf
    chol = cholesky(bordered)
    whitened_residual = chol[8, READING]
    updates = np.einsum("ikn,kn->in", chol[3:, READING], whitened_residual)
    log_det_s = 2 * np.log(chol[0, 0] * chol[1, 1] * chol[2, 2])
    return Correction(
        prior.mean[STATE] + updates[:5], chol[STATE, STATE], updates[5], log_det_s
    )


def smoother_gain(mean, chol, dt, process_std) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted mean and the Rauch-Tung-Striebel smoother gain for one step."""
    points = np.empty((5, 15, mean.shape[-1]))
    _propagate_sigma_points(mean, chol, dt, process_std, out=points)
    deviations = points - points[:, :1]
    predicted_mean = points[:, 0] + _mean_offset(deviations)
    deviations[3] = wrap_angle(deviations[3])
    inv_chol = _invert_lower_triangular(cholesky(outer_sum(deviations, deviations)))
    cross_cov = outer_sum(_STATE_OFFSETS @ chol, deviations)
    return predicted_mean, outer_sum(
        outer_sum(cross_cov, inv_chol), inv_chol.swapaxes(0, 1)
    )


def _propagate_sigma_points(mean, chol, dt, process_std, out) -> None:
    np.matmul(_STATE_OFFSETS, chol, out=out)
    out += mean[:, None]
    px, py, vel, yaw, yaw_rate = out
    half_dt = 0.5 * dt
    vel_noise = _ACCEL_OFFSETS * (process_std[0] * dt)
    half_yaw_delta = yaw_rate * half_dt

    # Displacement along an arc is its chord, which points along the heading at mid-turn. Straight
    # motion is the zero-angle case; the epsilon keeps sin(half_angle)/half_angle at 1 there.
    half_angle = half_yaw_delta * (np.abs(yaw_rate) > STRAIGHT_YAW_RATE_THRESHOLD)
    heading = yaw + half_angle
    half_angle += 1e-300
    chord = vel * dt * (np.sin(half_angle) / half_angle)
    pos_noise = vel_noise * half_dt
    px += chord * np.cos(heading) + pos_noise * np.cos(mean[3])
    py += chord * np.sin(heading) + pos_noise * np.sin(mean[3])
    vel += vel_noise
    yaw_rate += _YAW_ACCEL_OFFSETS * (process_std[1] * dt)
    yaw += half_yaw_delta + yaw_rate * half_dt


def _observe_sigma_points(points, is_radar, out) -> None:
    out[:2] = points[:2]
    out[2] = 0.0
    radar_idx = is_radar.nonzero()[0]
    if radar_idx.size:
        px, py, vel, yaw = points[:4].take(radar_idx, axis=-1)
        rho = np.sqrt(px * px + py * py)
        nonzero_range = rho != 0
        phi = np.arctan2(py, px) * nonzero_range
        out[..., radar_idx] = rho, phi, vel * np.cos(yaw - phi) * nonzero_range


def _mean_offset(offsets: np.ndarray) -> np.ndarray:
    # Opposite points are added first, so that a symmetric set cancels exactly.
    return (offsets[:, 1::2] + offsets[:, 2::2]).sum(axis=1) * _SIGMA_WEIGHT


def _diagonal(matrix: np.ndarray) -> np.ndarray:
    size = len(matrix)
    return matrix.reshape(size * size, -1)[:: size + 1]


def _invert_lower_triangular(lower: np.ndarray) -> np.ndarray:
    inverse = np.zeros(lower.shape)
    for i in range(len(lower)):
        inverse[i, i] = 1.0
        inverse[i] -= np.einsum("kn,kjn->jn", lower[i, :i], inverse[:i])
        inverse[i] /= lower[i, i]
    return inverse
