"""Arrow/NumPy conversions and group boundary detection for sorted rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Groups:
    """Groups of consecutive rows, defined by a boolean mask marking each group's first row."""

    def __init__(self, start_mask: np.ndarray) -> None:
        self.opens = start_mask
        self.firsts = np.flatnonzero(start_mask)
        self.sizes = np.diff(self.firsts, append=len(start_mask))
        self.lasts = self.firsts + self.sizes - 1
        self.of_row = np.cumsum(start_mask) - 1
        self.first_of_row = self.firsts[self.of_row]
        self.position = np.arange(len(start_mask)) - self.first_of_row

    @classmethod
    def by(cls, table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> Groups:
        """Group consecutive rows by ``keys`` using null-safe equality."""
        return cls(group_start_mask(table, keys))

    @classmethod
    def sized(cls, sizes: np.ndarray) -> Groups:
        """Create consecutive groups with the given sizes, which must be positive."""
        start_mask = np.zeros(sizes.sum(), dtype=bool)
        start_mask[np.cumsum(sizes) - sizes] = True
        return cls(start_mask)

    def greatest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of each group."""
        return np.maximum.reduceat(values, self.firsts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of each group."""
        return np.add.reduceat(values, self.firsts)

    def running_sum(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative sum of integer values within each group."""
        cumulative = np.cumsum(values, axis=0)
        return cumulative - (cumulative - values)[self.first_of_row]


def group_start_mask(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any of ``columns``."""
    start_mask = np.arange(table.num_rows) == 0
    for name in columns:
        current = table[name][1:]
        previous = table[name][:-1]
        differs = pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        )
        start_mask[1:] |= differs.to_numpy(zero_copy_only=False)
    return start_mask


def values(column: pa.Array | pa.ChunkedArray, null=None) -> np.ndarray:
    """Convert a column to a NumPy array, filling missing values with ``null`` if given."""
    return (column if null is None else column.fill_null(null)).to_numpy(
        zero_copy_only=False
    )


def column_to_ndarray(
    column: pa.Array | pa.ChunkedArray, shape: Sequence[int]
) -> np.ndarray:
    """Convert a column of equal-length lists to an array, reshaping each list to ``shape``."""
    return values(pc.list_flatten(column)).reshape(len(column), *shape)


def to_column(array: np.ndarray) -> pa.Array:
    """Convert an array to a column of scalars if 1-D, else flattened lists. NaN becomes null."""
    flat = pa.array(array.ravel(), from_pandas=True)
    if array.ndim == 1:
        return flat
    width = int(np.prod(array.shape[1:]))
    return pa.ListArray.from_arrays(
        np.arange(len(array) + 1, dtype=np.int32) * width, flat
    )


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Add or replace columns using Arrow arrays, NumPy arrays or scalars."""
    result = dict(zip(table.column_names, table.columns))
    for name, column in columns.items():
        if np.isscalar(column):
            column = np.full(len(table), column)
        result[name] = to_column(column) if isinstance(column, np.ndarray) else column
    return pa.table(result)


def concat_tables(*tables: pa.Table | None) -> pa.Table:
    """Concatenate tables, filling missing columns with nulls and skipping None inputs."""
    non_null_tables = [table for table in tables if table is not None]
    return pa.concat_tables(non_null_tables, promote_options="default")


def sort(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort by ``columns`` in ascending order. The sort is stable."""
    return table.sort_by([(name, "ascending") for name in columns])
