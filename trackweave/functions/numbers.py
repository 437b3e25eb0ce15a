"""Numeric SQL expressions that handle nulls, infinities and extreme timestamps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from trackweave.config import SECOND_US


def double(value: float | str) -> str:
    """Format a number as a DOUBLE literal, or cast an expression to DOUBLE."""
    return f"double({value})" if isinstance(value, str) else f"({float(value)!r}D)"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def quote_columns(columns: Iterable[str]) -> str:
    """Quote column names with backticks and join them with commas."""
    return ", ".join(f"`{name}`" for name in columns)


def is_finite(*values: str) -> str:
    """Check that no value is null, NaN or infinite. Never evaluates to null."""
    condition = " AND ".join(f"abs({value}) < double('inf')" for value in values)
    return f"(({condition}) IS TRUE)"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def all_finite(array: str) -> str:
    """Check that an array is non-empty and all elements are finite. Never evaluates to null."""
    # array_contains returns null instead of false when the array contains a null.
    no_null_or_nan = f"array_contains({array}, double('nan')) IS FALSE"
    return f"(({no_null_or_nan}) AND {is_finite(f'array_min({array})', f'array_max({array})')})"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({value}) div {divisor} - if(({value}) % {divisor} < 0, 1, 0))"


def truncate_timestamp(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to a multiple of ``seconds`` in UTC, regardless of session time zone."""
    period_us = seconds * SECOND_US
    return f"timestamp_micros({floor_div(f'unix_micros({timestamp})', period_us)} * {period_us})"


def seconds_between(start_us: str, end_us: str) -> str:
    """Compute elapsed seconds by integer subtraction, falling back to DOUBLE on overflow."""
    exact_diff = f"try_subtract({end_us}, {start_us})"
    double_diff = f"double({end_us}) - double({start_us})"
    return f"(coalesce(double({exact_diff}), {double_diff}) / {SECOND_US})"


def rms(value: str) -> str:
    """Build a root mean square aggregate that ignores nulls."""
    return f"sqrt(avg(pow({value}, 2)))"
