"""Parsers for the sensor wire format. Fields are tab-separated; extra fields are ignored::

L  px   py   ts_us    px_gt  py_gt  vx_gt  vy_gt
R  rho  phi  rho_dot  ts_us  px_gt  py_gt  vx_gt  vy_gt
"""

from __future__ import annotations

# Stricter than Spark casts, which accept hex, type suffixes and padded or fractional integers.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"


def text(payload: str) -> str:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return f"make_valid_utf8(string({payload}))"


def tag(line: str) -> str:
    """Extract the sensor tag (the first character), or null for an empty line."""
    return f"nullif(substring({line}, 1, 1), '')"


def first_byte(payload: str) -> str:
    """Extract the first byte as a signed integer, or null for an empty payload."""
    unsigned = f"int(conv(nullif(hex(substring({payload}, 1, 1)), ''), 16, 10))"
    return f"(({unsigned} + 128) % 256 - 128)"


def parse_decimal(field: str) -> str:
    """Parse a plain ASCII decimal as a DOUBLE, or null if invalid. May overflow to infinity."""
    return f"if({field} RLIKE r'{_DECIMAL_PATTERN}', try_cast({field} AS DOUBLE), NULL)"


def parse_integer(field: str) -> str:
    """Parse an optionally signed integer as a BIGINT, or null if invalid."""
    return f"if({field} RLIKE r'{_INTEGER_PATTERN}', try_cast({field} AS BIGINT), NULL)"


def micros_to_timestamp(ts_us: str) -> str:
    """Convert epoch microseconds to a TIMESTAMP, or null outside the years 1 to 9999."""
    min_ts = "TIMESTAMP '0001-01-01 00:00:00Z'"
    max_ts = "TIMESTAMP '9999-12-31 23:59:59.999999Z'"
    in_range = f"{ts_us} BETWEEN unix_micros({min_ts}) AND unix_micros({max_ts})"
    return f"if({in_range}, timestamp_micros({ts_us}), NULL)"
