"""Estimate sensor bias and noise per station, with or without ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.config import DEFAULT_CONFIG
from trackweave.functions.geometry import bearing, by_sensor, norm, wrap_angle
from trackweave.functions.numbers import (
    double,
    is_finite,
    quote_columns,
    seconds_between,
)
from trackweave.operators.frames import derive, with_pushdown_barrier, to_named_columns
from trackweave.operators.ordered import TIME_BLOCK, with_lag_lead
from trackweave.operators.readings import distinct_valid_readings
from trackweave.operators.stations import (
    with_known_station,
    join_by_track,
    readings_with_known_station,
    with_station,
)
from trackweave.schemas import MEASUREMENT_COLUMNS, TRUE_POSITION_COLUMNS, TRUTH_COLUMNS

# Each sensor's measurement components, in order, with the standard deviation the filter assumes.
ASSUMED_NOISE = {
    "L": {"px": DEFAULT_CONFIG.std_laspx, "py": DEFAULT_CONFIG.std_laspy},
    "R": {
        "rho": DEFAULT_CONFIG.std_radr,
        "phi": DEFAULT_CONFIG.std_radphi,
        "rho_dot": DEFAULT_CONFIG.std_radrd,
    },
}

# Lower bound, so that noise-free readings still give a standard deviation the filter can use.
_MIN_STDDEV = double(1e-9)

# An error of more than this many assumed standard deviations is an outlier.
OUTLIER_STDDEVS = 5

TRUE_RANGE = norm(*TRUE_POSITION_COLUMNS)
HAS_ERRORS = f"({is_finite(*TRUTH_COLUMNS)} AND {TRUE_RANGE} > 0)"

_CAN_FIT_LINE = "count(*) >= 10 AND max(true_range) - min(true_range) >= 1"
_MAD_TO_STDDEV = 1.4826


def reading_errors(px: str, py: str, vx: str, vy: str) -> dict[str, str]:
    """Build SQL expressions for each component's error against the given position and velocity."""
    return {
        "px": f"z0 - {px}",
        "py": f"z1 - {py}",
        "rho": f"z0 - {norm(px, py)}",
        "phi": wrap_angle(f"z1 - {bearing(px, py)}"),
        "rho_dot": f"z2 - coalesce(try_divide({px} * {vx} + {py} * {vy}, {norm(px, py)}), 0)",
    }


def sensor_errors(readings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one ``error`` against ground truth per component of each distinct valid reading."""
    with_truth = distinct_valid_readings(
        readings, "sensor_type", *MEASUREMENT_COLUMNS, *TRUTH_COLUMNS
    ).filter(HAS_ERRORS)
    enriched = derive(with_station(with_truth, tracks), true_range=TRUE_RANGE)
    return _unpivot_components(enriched, "error", reading_errors(*TRUTH_COLUMNS))


def sensor_error_profile(errors: DataFrame) -> DataFrame:
    """Compute bias, noise and the ratio of observed to assumed noise, by station and component."""
    return errors.groupBy("station_id", "component").agg(
        *to_named_columns(
            n_errors="count(*)",
            bias="avg(error)",
            deviation="stddev_samp(error)",
            ratio="stddev_samp(error) / max(assumed)",
        )
    )


def learn_range_noise(errors: DataFrame) -> DataFrame:
    """Fit variance = base_var + growth * (range / 100 m)^2 by station and component."""
    regr_args = "pow(error, 2), pow(true_range / 100, 2)"
    return (
        errors.filter(f"abs(error) <= {OUTLIER_STDDEVS} * assumed")
        .groupBy("station_id", "component")
        .agg(
            *to_named_columns(
                n_errors="count(*)",
                base_var=f"if({_CAN_FIT_LINE}, regr_intercept({regr_args}), NULL)",
                growth=f"if({_CAN_FIT_LINE}, regr_slope({regr_args}), NULL)",
            )
        )
    )


def calibrate_radar(readings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Regress radar range error on true range and estimate the bearing offset, per station."""
    radar = distinct_valid_readings(
        readings.filter("sensor_type = 'R'"), "z0", "z1", *TRUE_POSITION_COLUMNS
    )
    error_exprs = reading_errors(*TRUTH_COLUMNS)
    radar_errors = derive(
        readings_with_known_station(radar, tracks),
        true_range=TRUE_RANGE,
        range_error=error_exprs["rho"],
        bearing_error=error_exprs["phi"],
    )
    regr_args = "range_error, true_range"
    residual_variance = (
        f"var_pop(range_error) - regr_slope({regr_args}) * covar_pop({regr_args})"
    )
    fit_exprs = {
        "range_offset": f"regr_intercept({regr_args})",
        "range_gain": f"regr_slope({regr_args})",
        "range_rmse": f"sqrt(greatest({residual_variance}, 0))",
        "bearing_offset": "avg(bearing_error)",
    }
    return (
        radar_errors.filter("true_range > 0")
        .groupBy("station_id")
        .agg(
            *to_named_columns(
                n_readings="count(*)",
                **{
                    name: f"if({_CAN_FIT_LINE}, {sql}, NULL)"
                    for name, sql in fit_exprs.items()
                },
            )
        )
    )


def remove_radar_bias(
    readings: DataFrame, tracks: DataFrame, fits: DataFrame, max_gain: float = 0.5
) -> DataFrame:
    """Remove each station's fitted bias from its radar readings and flag them as ``corrected``.

    Skips readings at zero range and stations whose absolute range gain is ``max_gain`` or more.
    """
    valid_fits = fits.filter(f"abs(range_gain) < {double(max_gain)}")
    track_fits = tracks.join(valid_fits, "station_id").select(
        "track_id", "range_offset", "range_gain", "bearing_offset"
    )
    has_range = "sensor_type = 'R' AND array_size(z) = 3 AND get(z, 0) != 0"
    flagged = derive(
        join_by_track(readings, track_fits, "left"),
        corrected=f"({has_range} AND range_gain IS NOT NULL) IS TRUE",
    )
    unbiased = (
        "array((z[0] - range_offset) / (1 + range_gain), z[1] - bearing_offset, z[2])"
    )
    adjusted = derive(flagged, z=f"if(corrected, {unbiased}, z)")
    return with_pushdown_barrier(adjusted, "z").select(*readings.columns, "corrected")


def learn_noise_without_truth(readings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Estimate each station's sensor noise from third differences of its readings.

    The third divided difference of four consecutive readings cancels bias and constant-acceleration
    motion. Scaled to unit gain, it is distributed like the noise, and its median absolute value is
    robust to outliers. ``deviation`` is null if no track has four readings from the sensor.
    """
    per_timestamp = (
        distinct_valid_readings(readings, "sensor_type", "ts_us", *MEASUREMENT_COLUMNS)
        .groupBy("track_id", "sensor_type", "ts_us")
        .agg(
            *to_named_columns(
                n="count(*)", **{z: f"min_by({z}, seq)" for z in MEASUREMENT_COLUMNS}
            )
        )
    )
    columns = {
        name: z
        for noise in ASSUMED_NOISE.values()
        for name, z in zip(noise, MEASUREMENT_COLUMNS)
    }
    samples = _unpivot_components(
        with_known_station(_third_differences(per_timestamp), tracks),
        "roughness",
        columns,
    )
    stddev = f"{double(_MAD_TO_STDDEV)} * approx_percentile(roughness, 0.5, 2000)"
    return samples.groupBy("station_id", "component").agg(
        *to_named_columns(
            n_readings="sum(n)",
            deviation=f"if({is_finite(stddev)}, greatest({stddev}, {_MIN_STDDEV}), NULL)",
        )
    )


def _third_differences(readings: DataFrame) -> DataFrame:
    """Replace z0 to z2 with the absolute value of their scaled third backward difference."""
    points, lags = range(4), range(1, 4)
    lag_specs = {
        f"back{i}": (f"struct(ts_us, {quote_columns(MEASUREMENT_COLUMNS)})", i)
        for i in lags
    }
    partition_keys = ["track_id", "sensor_type"]
    lagged = derive(
        with_lag_lead(
            readings, partition_keys, ["ts_us"], TIME_BLOCK, previous=lag_specs
        ),
        t0="0D",
        **{f"t{i}": seconds_between(f"back{i}.ts_us", "ts_us") for i in lags},
        **{f"{z}_{i}": f"back{i}.{z} - {z}" for z in MEASUREMENT_COLUMNS for i in lags},
    )
    denominators = {
        i: " * ".join(f"(t{i} - t{j})" for j in points if j != i) for i in points
    }
    weighted = derive(
        lagged,
        **{f"w{i}": f"try_divide(1, {denominators[i]})" for i in points},
        **{
            f"z1_{i}": by_sensor({"L": f"z1_{i}", "R": wrap_angle(f"z1_{i}")})
            for i in lags
        },
    )
    gain = " + ".join(f"w{i} * w{i}" for i in points)
    differences = {
        z: " + ".join(f"w{i} * {z}_{i}" for i in lags) for z in MEASUREMENT_COLUMNS
    }
    scaled = {
        z: f"try_divide(abs({sql}), sqrt({gain}))" for z, sql in differences.items()
    }
    return derive(weighted, **scaled)


def _unpivot_components(
    rows: DataFrame, value_column: str, exprs: dict[str, str]
) -> DataFrame:
    """Unpivot to one row per component the sensor measures, with its value in ``value_column``."""

    def build_structs(sensor: str) -> str:
        return ", ".join(
            f"struct('{component}' AS component, {double(assumed_std)} AS assumed, "
            f"{exprs[component]} AS {value_column})"
            for component, assumed_std in ASSUMED_NOISE[sensor].items()
        )

    return rows.selectExpr(
        "*",
        f"inline(if(sensor_type = 'R', array({build_structs('R')}), array({build_structs('L')})))",
    )
