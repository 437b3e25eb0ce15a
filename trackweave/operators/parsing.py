"""Parse raw messages and log lines into typed readings. All operators also support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackweave.functions import wire
from trackweave.functions.numbers import is_finite, finite_or_null
from trackweave.operators.frames import derive, with_pushdown_barrier
from trackweave.schemas import TRUTH_COLUMNS

_PARSED_COLUMNS = ("reject_reason", "sensor_type", "ts_us", "z")


def decode_payload(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value into the string columns ``track_key`` and ``line``."""
    return derive(messages, track_key=wire.text("msg_key"), line=wire.text("msg_value"))


def with_sensor_tag(decoded: DataFrame) -> DataFrame:
    """Add each decoded message's unvalidated sensor tag, as a character and as a byte code."""
    return derive(
        decoded,
        sensor_type=wire.tag("line"),
        device=f"string({wire.first_byte('msg_value')})",
    )


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``sensor_type``, ``ts_us``, ``z``, ``event_time`` and ground truth.

    Malformed lines are kept, with a ``reject_reason`` and nulls in all of those columns.
    Ground truth is optional: each value is null unless it is a finite number.
    """
    # In a radar line, the timestamp and the ground truth after it are shifted right by one field.
    ts_index = "if(_tag = 'R', 4, 3)"
    tokenised = derive(lines, _tag=wire.tag("line"), _fields=r"split(line, '\t', 10)")
    typed = derive(
        tokenised,
        _z0=wire.parse_decimal("get(_fields, 1)"),
        _z1=wire.parse_decimal("get(_fields, 2)"),
        _z2=f"if(_tag = 'R', {wire.parse_decimal('get(_fields, 3)')}, 0D)",
        _ts_us=wire.parse_integer(f"get(_fields, {ts_index})"),
    )
    validated = derive(
        typed,
        reject_reason=f"""CASE
            WHEN _tag IS NULL OR _tag NOT IN ('L', 'R') THEN 'unknown_sensor'
            WHEN _ts_us IS NULL THEN 'bad_timestamp'
            WHEN NOT {is_finite("_z0", "_z1", "_z2")} THEN 'bad_number'
        END""",
    )
    readings = derive(
        validated,
        sensor_type=_if_accepted("_tag"),
        ts_us=_if_accepted("_ts_us"),
        z=_if_accepted("if(_tag = 'R', array(_z0, _z1, _z2), array(_z0, _z1))"),
    )
    with_truth = derive(
        with_pushdown_barrier(readings, *_PARSED_COLUMNS),
        event_time=wire.micros_to_timestamp("ts_us"),
        **{
            name: _if_accepted(wire.parse_decimal(f"get(_fields, {ts_index} + {i})"))
            for i, name in enumerate(TRUTH_COLUMNS, start=1)
        },
    )
    return derive(
        with_truth, **{name: finite_or_null(name) for name in TRUTH_COLUMNS}
    ).drop("_tag", "_fields", "_z0", "_z1", "_z2", "_ts_us")


def with_lidar_struct(readings: DataFrame) -> DataFrame:
    """Add the ``lidar`` struct column, which is null for non-lidar rows."""
    struct_expr = "named_struct('px', get(z, 0), 'py', get(z, 1), 'ts_us', ts_us)"
    return derive(readings, lidar=f"if(sensor_type = 'L', {struct_expr}, NULL)")


def with_radar_struct(readings: DataFrame) -> DataFrame:
    """Add the ``radar`` struct column, which is null for non-radar rows."""
    fields = (
        "'rho', get(z, 0), 'theta', get(z, 1), 'rho_dot', get(z, 2), 'ts_us', ts_us"
    )
    return derive(
        readings, radar=f"if(sensor_type = 'R', named_struct({fields}), NULL)"
    )


def _if_accepted(expr: str) -> str:
    return f"if(reject_reason IS NULL, {expr}, NULL)"
