"""NumPy views of Arrow text columns. ``bounds`` holds run start offsets plus the end offset."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier for polynomial hashes: 2^64 divided by the golden ratio.
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a non-null text or binary column, and each value's bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of a non-null text column, and each text's bounds."""
    data, _ = flat_bytes(texts)
    codes = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    return codes, lengths_to_bounds(pc.utf8_length(texts).to_numpy())


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of ``values``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with their row indexes."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_ids = bounds_to_run_ids(
        lengths_to_bounds(word_lists.value_lengths().to_numpy())
    )
    return words.filter(non_empty).dictionary_encode(), row_ids[non_empty]


def translate(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``function``, calling it once per distinct character."""
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        function(chr(code)) for code in np.flatnonzero(counts).tolist()
    ]
    return lookup.take(codes)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indexes ``start, ..., start + length - 1`` of every range."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or zero for an empty run."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_BASE
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
