"""Validation and simple derived columns for typed readings, scans and detections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackweave.functions.geometry import MEASURED_POSITION
from trackweave.functions.numbers import (
    is_finite,
    finite_or_null,
    quote_columns,
    seconds_between,
)
from trackweave.operators.frames import derive
from trackweave.operators.ordered import SEQ_BLOCK, with_lag_lead
from trackweave.schemas import MEASUREMENT_COLUMNS, TRACK_KEY, TRUTH_COLUMNS

# Conditions a valid reading must meet, keyed by reject reason. The first failing rule is reported.
_VALIDATION_RULES = {
    "unknown_sensor": "sensor_type IN ('L', 'R')",
    "bad_timestamp": "ts_us IS NOT NULL",
    "bad_dimension": "array_size(z) = if(sensor_type = 'R', 3, 2)",
    "bad_number": is_finite("get(z, 0)", "get(z, 1)", "get(z, array_size(z) - 1)"),
}


def validate_readings(
    readings: DataFrame,
    strict: bool = False,
    id_columns: Sequence[str] = (*TRACK_KEY, "seq"),
) -> DataFrame:
    """Add ``reject_reason``, which is null for a valid reading.

    With ``strict``, an invalid row fails the job, reporting its reject reason and ``id_columns``.
    """
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in _VALIDATION_RULES.items()
    )
    validated = derive(readings, reject_reason=f"CASE {when_clauses} END")
    if not strict:
        return validated
    error_message = f"concat(reject_reason, ' in reading ', to_json(struct({quote_columns(id_columns)})))"
    return validated.filter(
        f"if(reject_reason IS NULL, true, raise_error({error_message}))"
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings, flattening ``z`` into z0 to z2 and nulling non-finite ground truth."""
    valid_df = readings.filter(" AND ".join(_VALIDATION_RULES.values()))
    truth_exprs = {
        name: finite_or_null(name) for name in TRUTH_COLUMNS if name in readings.columns
    }
    return derive(
        valid_df,
        **{name: f"get(z, {i})" for i, name in enumerate(MEASUREMENT_COLUMNS)},
        **truth_exprs,
    )


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Return invalid readings with all input columns and their ``reject_reason``."""
    return validate_readings(readings).filter("reject_reason IS NOT NULL")


def distinct_valid_readings(
    readings: DataFrame, *columns: str, keys: Sequence[str] = TRACK_KEY
) -> DataFrame:
    """Select the keys, ``seq`` and given columns from valid readings, and deduplicate."""
    return valid_readings(readings).select(*keys, "seq", *columns).distinct()


def with_measured_position(valid_df: DataFrame) -> DataFrame:
    """Add the measured Cartesian position ``p1``, ``p2`` to each valid reading."""
    return derive(valid_df, **MEASURED_POSITION)


def time_delta(readings: DataFrame, keys: Sequence[str] = TRACK_KEY) -> DataFrame:
    """Return each valid reading's ``prev_seq`` and ``dt``, the seconds since the previous one."""
    with_previous = with_lag_lead(
        distinct_valid_readings(readings, "ts_us", keys=keys),
        keys,
        order=["seq"],
        block=SEQ_BLOCK,
        previous={"prev_seq": "seq", "prev_ts_us": "ts_us"},
    )
    return derive(with_previous, dt=seconds_between("prev_ts_us", "ts_us")).select(
        *keys, "seq", "prev_seq", "dt"
    )
