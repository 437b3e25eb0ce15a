"""Order-dependent operators that scale to skewed keys.

A plain window sends all of a key's rows through one task, and one track can hold a large share
of a table. These operators first compute within *blocks*, bounded ranges of the sort order, and
then correct the block boundaries using a summary of one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from trackweave.config import SECOND_US
from trackweave.functions.numbers import floor_div, quote_columns, alias_expressions
from trackweave.operators.frames import derive, to_named_columns


def counter_block(column: str) -> str:
    """Build SQL that buckets a sequence number or offset into blocks."""
    return f"shiftright({column}, 16)"


SEQ_BLOCK = counter_block("seq")
TIME_BLOCK = floor_div("ts_us", 30 * SECOND_US)

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(partition_by: str, order: str, frame: str = "") -> str:
    """Build a SQL window clause."""
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order} {frame})"


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    *,
    previous: Mapping[str, str | tuple[str, int]] | None = None,
    following: Mapping[str, str | tuple[str, int]] | None = None,
) -> DataFrame:
    """Add values from previous and following rows, like ``lag`` and ``lead``.

    Each mapping goes from a new column's name to an expression, or to an expression and a row
    offset. ``block`` must be non-decreasing in ``order``.
    """
    shifts, max_offset = {}, 1
    for flag, function, specs in (
        ("_opens", "lag", previous),
        ("_closes", "lead", following),
    ):
        for name, expr in (specs or {}).items():
            expr, offset = (expr, 1) if isinstance(expr, str) else expr
            shifts[name], max_offset = (flag, f"{function}({expr}, {offset})"), max(
                max_offset, offset
            )
    block_window = over(quote_columns([*keys, "_block"]), quote_columns(order))
    key_window = over(quote_columns(keys) or "true", quote_columns(order))
    within_block = derive(
        derive(rows, _block=block),
        **_boundary_flags(block_window, max_offset),
        **{name: f"{shift} {block_window}" for name, (_, shift) in shifts.items()},
    )
    # Both branches reuse the same shuffle, so the input is computed once.
    boundary_rows = derive(
        within_block.filter("_opens OR _closes"),
        **{
            name: f"if({flag}, {shift} {key_window}, {name})"
            for name, (flag, shift) in shifts.items()
        },
    )
    return (
        within_block.filter("NOT (_opens OR _closes)")
        .union(boundary_rows)
        .drop("_block", "_opens", "_closes")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    *,
    total: Mapping[str, str] | None = None,
    greatest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sums (``total``) and maxima (``greatest``) over all preceding rows with the same key.

    On a key's first row, sums are 0 and maxima are null. The input is read twice.
    """
    agg_specs = _build_agg_specs(total, greatest)

    # A single struct key lets the window and the join share one shuffle, and is null-safe.
    keyed = derive(
        rows, _place=f"struct(struct({quote_columns(keys)}) AS key, {block} AS block)"
    )
    block_window = over("_place", quote_columns(order), _PRECEDING_FRAME)
    key_window = over("_place.key", "_place.block", _PRECEDING_FRAME)
    agg_exprs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in agg_specs.items()
    }
    preceding_exprs = {
        f"_earlier_{name}": f"{agg_func}({name}) {key_window}"
        for name, (agg_func, _) in agg_specs.items()
    }
    preceding_blocks = (
        keyed.groupBy("_place")
        .agg(*to_named_columns(**agg_exprs))
        .selectExpr("_place", *alias_expressions(preceding_exprs))
    )
    within_block = derive(
        keyed, **{name: f"{sql} {block_window}" for name, sql in agg_exprs.items()}
    )
    return derive(
        within_block.join(preceding_blocks, "_place"),
        **{
            name: f"coalesce({name}, 0) + coalesce(_earlier_{name}, 0)"
            for name in total or {}
        },
        **{name: f"greatest({name}, _earlier_{name})" for name in greatest or {}},
    ).drop("_place", *preceding_exprs)


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    label: str,
    *,
    total: Mapping[str, str] | None = None,
    greatest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same ``label`` value.

    Each row has the keys and the label; ``first`` and ``last``, structs of the order columns;
    ``n_rows``; the requested sums and maxima; and ``is_final``, true for the key's last run.
    """
    sort_key = f"struct({quote_columns(order)})"
    agg_specs = {
        "first": ("min", sort_key),
        "last": ("max", sort_key),
        "n_rows": ("sum", "1"),
        **_build_agg_specs(total, greatest),
    }

    partial_runs = (
        _with_run_ids(
            derive(rows, _block=block),
            label,
            quote_columns([*keys, "_block"]),
            quote_columns(order),
        )
        .groupBy(*keys, "_block", "_run", label)
        .agg(
            *to_named_columns(
                **{
                    name: f"{agg_func}({expr})"
                    for name, (agg_func, expr) in agg_specs.items()
                },
                _at_edge="bool_or(_opens OR _closes)",
            )
        )
    )

    # Only runs at a block boundary can span blocks, so only those are merged across blocks.
    scoped_runs = derive(partial_runs, _scope="if(_at_edge, NULL, _block)")
    partition_by = quote_columns([*keys, "_scope"])
    same_block = f"_block <=> lag(_block) {over(partition_by, 'first')}"
    return (
        _with_run_ids(scoped_runs, label, partition_by, "first", also_breaks=same_block)
        .groupBy(*keys, "_scope", "_run", label)
        .agg(
            *to_named_columns(
                **{
                    name: f"{agg_func}({name})"
                    for name, (agg_func, _) in agg_specs.items()
                },
                is_final="bool_or(_at_edge AND _closes)",
            )
        )
        .select(*keys, label, *agg_specs, "is_final")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at_us: str,
    tolerance_us: int,
    direction: Literal["backward", "forward", "nearest"],
) -> DataFrame:
    """Add ``partner`` to each left row: the same-key right row closest in time to ``at_us``.

    Right rows need ``ts_us`` and ``seq``; ties go to the lowest ``seq``. ``partner`` is a struct of
    the right row's columns, or null if none lies within ``tolerance_us``. Both sides are unioned
    and sorted in short time buckets, which avoids a range join and splits long tracks across tasks.
    """
    bucket_us = 32 * max(tolerance_us, 1)
    bucket = floor_div("_at_us", bucket_us)
    bucket_offset = f"pmod(_at_us, {bucket_us})"
    payload = quote_columns(name for name in right.columns if name not in keys)
    right_bucketed = derive(
        right, _at_us="ts_us", _offer=f"struct({payload})"
    ).selectExpr(
        *keys,
        "_at_us",
        "_offer",
        f"""explode(sequence(
            {bucket} - int({bucket_offset} < {tolerance_us}),
            {bucket} + int({bucket_offset} >= {bucket_us - tolerance_us}))) AS _slot""",
    )
    left_bucketed = derive(derive(left, _at_us=at_us), _slot=bucket)

    def build_match_expr(sort_direction: str) -> str:
        order = f"_at_us {sort_direction}, _offer IS NULL, _offer.seq DESC"
        return f"last(_offer, true) {over(quote_columns([*keys, '_slot']), order, _CUMULATIVE_FRAME)}"

    def build_sort_key(candidate: str) -> str:
        return f"struct(abs({candidate}.ts_us - _at_us) AS gap, {candidate}.seq)"

    combined = left_bucketed.unionByName(right_bucketed, allowMissingColumns=True)
    if direction == "nearest":
        combined = derive(
            combined, _before=build_match_expr("ASC"), _after=build_match_expr("DESC")
        )
        closest = f"""CASE WHEN _before IS NULL THEN _after WHEN _after IS NULL THEN _before
            WHEN {build_sort_key("_before")} <= {build_sort_key("_after")} THEN _before ELSE _after END"""
    else:
        closest = build_match_expr({"backward": "ASC", "forward": "DESC"}[direction])
    joined = derive(combined, partner=closest).filter("_offer IS NULL")
    match_within_tolerance = (
        f"if(abs(partner.ts_us - _at_us) <= {tolerance_us}, partner, NULL)"
    )
    return derive(joined, partner=match_within_tolerance).select(
        *left.columns, "partner"
    )


def _build_agg_specs(
    total: Mapping[str, str] | None, greatest: Mapping[str, str] | None
) -> dict[str, tuple[str, str]]:
    sum_specs = {name: ("sum", expr) for name, expr in (total or {}).items()}
    return sum_specs | {name: ("max", expr) for name, expr in (greatest or {}).items()}


def _boundary_flags(window: str, offset: int = 1) -> dict[str, str]:
    call_suffix = f"(false, {offset}, true) {window}"
    return {"_opens": f"lag{call_suffix}", "_closes": f"lead{call_suffix}"}


def _with_run_ids(
    rows: DataFrame,
    label: str,
    partition_by: str,
    order: str,
    also_breaks: str = "false",
) -> DataFrame:
    window = over(partition_by, order)
    flagged = derive(
        rows,
        **_boundary_flags(window),
        _breaks=f"NOT ({label} <=> lag({label}) {window}) OR {also_breaks}",
    )
    return derive(
        flagged,
        _run=f"count_if(_breaks) {over(partition_by, order, _CUMULATIVE_FRAME)}",
    )
