"""DataFrame utilities shared by the operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from trackweave.functions.numbers import quote_columns, alias_expressions
from trackweave.kernel.arrays import group_start_mask, concat_tables

OUTPUT_BATCH_ROWS = 20_000


def to_named_columns(**columns: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``groupBy``."""
    return [expr(sql) for sql in alias_expressions(columns)]


def derive(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute ``columns``.

    Catalyst pushes a filter through projections by inlining their expressions, but not
    through a generator, even one that yields a single row.
    """
    other_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *other_columns, f"inline(array(struct({quote_columns(columns)})))"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null join keys as equal.

    Both sides are reshuffled, so adaptive query execution (AQE) can split a hot key even if one
    side is aggregated by the same keys. AQE skips skew handling for a plain join in that case.
    """
    join_key = expr(f"struct({quote_columns(keys)})")
    right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(right, "_key", how).drop("_key")


def union(rows: DataFrame, other: DataFrame | None) -> DataFrame:
    """Union by name with ``other``, if given, filling missing columns with null."""
    return rows if other is None else rows.unionByName(other, allowMissingColumns=True)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate the DataFrame for its side effects by writing to the noop sink."""
    rows.write.format("noop").mode("append").save()


def get_column_types(rows: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return a mapping of column name to data type for the given columns."""
    types = dict(rows.dtypes)
    return {name: types[name] for name in columns}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())


def build_schema(
    rows: DataFrame,
    columns: Iterable[str],
    extra_fields: Mapping[str, str] | None = None,
) -> str:
    """Build a DDL schema from the given columns, followed by ``extra_fields`` (name to type)."""
    return to_ddl(get_column_types(rows, columns) | dict(extra_fields or {}))


def repartition_and_sort(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions by ``keys``, then ``order_by``."""
    # Partition on a hash because Spark skips the shuffle after a join on the same keys. It may then
    # split that join's skewed partitions, silently spreading a group across several partitions.
    key_hash = xxhash64(*keys)
    partitioned = (
        rows.repartition(n_partitions, key_hash)
        if n_partitions
        else rows.repartition(key_hash)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by)


def release_memory() -> None:
    """Release unused Arrow buffers to the OS so that an idle worker does not retain them."""
    pa.default_memory_pool().release_unused()


def map_groups(
    sorted_rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    chunk_rows: int = 100_000,
    chunk_groups: int | None = None,
) -> DataFrame:
    """Apply ``func`` to Arrow tables that each contain multiple complete groups.

    ``sorted_rows`` must be partitioned and sorted as by ``repartition_and_sort``, with groups of
    bounded size. Unlike ``applyInArrow``, this lets the function vectorise across groups. Null
    arrays are passed as empty arrays. Each table has at most ``chunk_groups`` groups and, unless
    it is a single group, at most ``chunk_rows`` rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_group_chunks(
            batches, keys, chunk_rows, chunk_groups or chunk_rows
        ):
            with np.errstate(all="ignore"):
                result = func(chunk)
            # Copy each batch: Spark holds the last one while the next chunk is processed, and a
            # slice would keep the whole result in memory.
            yield from (
                pa.concat_batches([batch])
                for batch in result.to_batches(OUTPUT_BATCH_ROWS)
            )
            del chunk, result
            release_memory()
        _trim_heap()

    # Spark takes quadratic time to convert consecutive null arrays to Arrow; empty ones are cheap.
    array_columns = [
        name for name, dtype in sorted_rows.dtypes if dtype.startswith("array")
    ]
    filled = derive(
        sorted_rows, **{name: f"coalesce(`{name}`, array())" for name in array_columns}
    )
    return filled.mapInArrow(process_partition, schema)


def _trim_heap() -> None:
    """Release freed NumPy memory to the OS. Reallocating is slow, so call only at task end."""
    # Arrow can't do this: release_unused() acts on the default pool, whichever one it is called on.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def _iter_group_chunks(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    chunk_rows: int,
    chunk_groups: int,
) -> Iterator[pa.Table]:
    # The last buffered group has no end offset yet, as it may continue in the next batch.
    buffer, ends = None, np.empty(0, dtype=np.int64)

    def pop_chunk(n_rows: int) -> pa.Table:
        """Remove and return the first ``n_rows`` buffered rows, to avoid holding them twice."""
        nonlocal buffer, ends
        chunk, buffer, ends = (
            buffer[:n_rows],
            buffer[n_rows:],
            ends[ends > n_rows] - n_rows,
        )
        return chunk.combine_chunks()

    for batch in filter(len, batches):
        last_idx = len(buffer) - 1 if buffer else 0
        buffer = concat_tables(buffer, pa.Table.from_batches([batch]))
        ends = np.append(
            ends,
            last_idx + np.flatnonzero(group_start_mask(buffer[last_idx:], keys))[1:],
        )
        while len(ends) >= (1 if len(buffer) > chunk_rows else chunk_groups):
            n_groups = np.clip(
                np.searchsorted(ends, chunk_rows, "right"), 1, chunk_groups
            )
            yield pop_chunk(int(ends[n_groups - 1]))
    if buffer:
        yield pop_chunk(len(buffer))
