"""Filter configuration and shared constants."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, fields

SECOND_US = 1_000_000

# Motion is modeled as a straight line at or below this absolute yaw rate (rad/s).
STRAIGHT_YAW_RATE_THRESHOLD = 0.001

# Chi-squared quantiles for lidar (2 degrees of freedom) and radar (3 degrees of freedom).
CHI2_95 = {"L": 5.991, "R": 7.815}
CHI2_99 = {"L": 9.21, "R": 11.345}


@dataclass(frozen=True)
class FilterConfig:
    """Process and measurement noise for the filter, as standard deviations.

    Each setting is either a positive number or, for per-track values, a SQL expression over the
    input columns.
    """

    std_a: float | str = 0.45  # acceleration, m/s^2
    std_yawdd: float | str = 0.55  # yaw acceleration, rad/s^2
    std_laspx: float | str = 0.15  # lidar x, m
    std_laspy: float | str = 0.15  # lidar y, m
    std_radr: float | str = 0.3  # radar range, m
    std_radphi: float | str = 0.03  # radar bearing, rad
    std_radrd: float | str = 0.3  # radar range rate, m/s
    init_var: float | str = (
        1.0  # initial covariance is init_var times the identity matrix
    )

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not isinstance(value, str) and not 0 < value < math.inf:
                raise ValueError(f"{name} must be positive and finite, not {value!r}")


DEFAULT_CONFIG = FilterConfig()
SETTING_NAMES = tuple(field.name for field in fields(FilterConfig))
