"""Single filter stages on an Arrow table of stored states (``x``, ``cov``) with a ``dt`` each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trackweave.config import FilterConfig
from trackweave.kernel import models, unscented
from trackweave.kernel.arrays import column_to_ndarray, values
from trackweave.kernel.tracks import pack_readings
from trackweave.schemas import MEASUREMENT_COLUMNS

# Maps column names to (row, column) in the upper triangle of the innovation covariance.
READING_COVARIANCE = {f"s{i}{j}": (i, j) for i in range(3) for j in range(i, 3)}


def predicted(rows: pa.Table, config: FilterConfig) -> dict[str, np.ndarray]:
    """Predict ``x`` and ``cov`` after ``dt`` seconds."""
    prior = models.StandardModel().forecast(*_build_model_inputs(rows, config))
    state_slice = unscented.STATE
    return {
        "x": prior.mean[state_slice].T,
        "cov": prior.cov[state_slice, state_slice].T,
    }


def expected(rows: pa.Table, config: FilterConfig) -> dict[str, np.ndarray]:
    """Predict each row's sensor reading and its covariance after ``dt`` seconds."""
    state, readings = _build_model_inputs(rows, config)
    mean, cov = models.StandardModel().forecast(state, readings)
    is_lidar = readings[:, 0, models.RADAR] == 0
    mean[2, is_lidar] = cov[:, 2, is_lidar] = np.nan
    return dict(zip(MEASUREMENT_COLUMNS, mean)) | {
        name: cov[idx] for name, idx in READING_COVARIANCE.items()
    }


def corrected(rows: pa.Table, config: FilterConfig) -> dict[str, np.ndarray]:
    """Return ``x`` and ``cov`` after predicting ``dt`` seconds and applying each row's reading."""
    posterior = models.StandardModel().step(*_build_model_inputs(rows, config))
    return {"x": posterior[..., models.MEAN], "cov": models.covariance(posterior)}


def _build_model_inputs(
    rows: pa.Table, config: FilterConfig
) -> tuple[np.ndarray, np.ndarray]:
    readings = pack_readings(rows, [config])
    readings[:, 0, models.DT] = values(rows["dt"])
    return (
        models.pack_filter_state(
            column_to_ndarray(rows["x"], [5]), column_to_ndarray(rows["cov"], [5, 5])
        ),
        readings,
    )
