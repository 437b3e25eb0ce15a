"""Build hashed word shingle sets for documents and find the shingles shared between sets.

A corpus has about as many shingles as words, and nearly all are unique. These are filtered out in
two shuffles of packed arrays, first by shingle and then by block of sets. Each shingle is encoded
in 8 bytes regardless of the bucket count: its row stores the residue (hash modulo bucket count),
which leaves room in the code for the index of its set within the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackweave.llm.arrays import (
    ROLLING_HASH_BASE,
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    bounds_to_run_ids,
    run_bounds,
    run_sums,
    splitmix64,
    split_words,
)
from trackweave.llm.frames import split_batches, map_texts, prepare_task_input

# The remaining bits of a long are reserved for the shingle's frequency.
GRAM_BITS = 57
# Target number of shingles a task holds in memory at once after a shuffle.
BUCKET_GRAMS = 2_000_000

_BLOCK_BYTES = 1 << 22
_MAX_TASKS = 100_000
# A set key consists of a 96-bit digest and the set size.
_SET_KEY = np.dtype([("digest", "<u4", 3), ("n", "<u4")])
_PACKED_SCHEMA = "bucket int, block long, residue int, shared boolean, data binary"
# Sentinel residue that marks the row holding a block's set keys.
_KEYS = -1
# A block's codes can index this many sets times the number of buckets.
_MAX_SETS_PER_BUCKET = 1 << (63 - GRAM_BITS)


def summarize_shingle_sets(docs: DataFrame, width: int, carry: list[str]) -> DataFrame:
    """Compute each ``text``'s shingle count ``n`` and a ``set_key`` shared by identical sets."""

    def compute_columns(texts: pa.Array) -> list[pa.Array]:
        keys, sets = zip(*_iter_shingle_sets(texts, width))
        return [pa.array(keys, pa.binary()), pa.array(map(len, sets), pa.int64())]

    return map_texts(
        docs,
        compute_columns,
        {"set_key": "binary", "n": "long"},
        "text",
        carry,
        _BLOCK_BYTES,
    )


def find_shared_shingles(
    docs: DataFrame,
    width: int,
    min_shared_ratio: Fraction,
    n_shingles: int,
    bucket_size: int,
) -> DataFrame:
    """Return each distinct set's ``set_key``, size ``n``, and ``grams`` shared with other sets.

    Sets whose fraction of shared shingles is below ``min_shared_ratio`` are dropped. A set that
    occurs in multiple texts may be returned with all its shingles. ``n_shingles`` is the total size
    of all sets and determines the number of shuffle partitions.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_shingles / bucket_size), parallelism)
    n_partitions = min(n_buckets, _MAX_TASKS)

    def shuffle(packed_df: DataFrame, sort_col: str) -> DataFrame:
        return packed_df.repartitionById(
            n_partitions, col("bucket")
        ).sortWithinPartitions(sort_col)

    by_shingle = prepare_task_input(docs, "text").mapInArrow(
        partial(_scatter, width, n_buckets), _PACKED_SCHEMA
    )
    by_block = shuffle(by_shingle, "bucket").mapInArrow(
        partial(_filter_shared_shingles, n_buckets), _PACKED_SCHEMA
    )
    schema = "set_key binary, n long, grams array<long>"
    sets = shuffle(by_block, "block").mapInArrow(
        partial(_gather_sets, min_shared_ratio, n_buckets), schema
    )
    return sets.dropDuplicates(["set_key"])


def _iter_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield the set key and the sorted, distinct shingle hashes of each text."""
    words, row_ids = split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    n_words = np.bincount(row_ids, minlength=len(texts))
    # Zero-pad each text so that one with fewer than `width` words still produces a shingle.
    bounds = lengths_to_bounds(n_words + width - 1)
    padded = np.zeros(bounds[-1], np.uint64)
    padded[np.arange(len(row_ids)) + row_ids * (width - 1)] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles = padded
    for offset in range(1, width):
        shingles = shingles[:-1] * ROLLING_HASH_BASE + padded[offset:]
    shingles = (splitmix64(shingles) >> np.uint64(64 - GRAM_BITS)).view(np.int64)

    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    for start, n in zip(bounds.tolist(), n_shingles.tolist()):
        shingle_set = np.sort(shingles[start : start + n])
        shingle_set = shingle_set[run_bounds(shingle_set)[:-1]]
        yield xxhash.xxh3_128_digest(shingle_set)[:12] + len(shingle_set).to_bytes(
            4, "little"
        ), shingle_set


def _pack_block(
    block_id: int, residues: np.ndarray, data: pa.Array, is_shared: bool, n_buckets: int
) -> pa.RecordBatch:
    """Build a block's packed rows, bucketed by block ID if ``is_shared``, otherwise by residue."""
    columns = {
        "bucket": np.where(is_shared, block_id % n_buckets, residues).astype(np.int32),
        "block": np.full(len(data), block_id, np.int64),
        "residue": residues.astype(np.int32),
        "shared": np.full(len(data), is_shared),
        "data": data,
    }
    return pa.record_batch(columns)


def _unpack_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle codes of a packed batch and each row's bounds."""
    data, bounds = flat_bytes(batch["data"])
    return data.view(np.uint64), bounds // 8


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with the same ``key_col`` value."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch[key_col].to_numpy()))
    )
    for _, group in groupby(runs, lambda run: run[key_col][0].as_py()):
        yield pa.concat_batches(group)


def _scatter(
    width: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_sets = _MAX_SETS_PER_BUCKET * n_buckets
    for chunk in split_batches(batches, _BLOCK_BYTES):
        sets = list(dict(_iter_shingle_sets(chunk["text"], width)).items())
        for start in range(0, len(sets), max_sets):
            yield from _scatter_block(dict(sets[start : start + max_sets]), n_buckets)


def _scatter_block(
    sets: dict[bytes, np.ndarray], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket a block's shingles by hash and its set keys by block ID.

    Two occurrences are enough to mark a shingle as shared, so any more in the block are bucketed by
    block ID instead. This avoids partition skew from passages repeated across the corpus.
    """
    keys = b"".join(sets)
    # Derive the block ID from its content so that it is stable across task retries.
    block_id = xxhash.xxh3_64_intdigest(keys) >> 1
    yield _pack_block(block_id, np.array([_KEYS]), pa.array([keys]), True, n_buckets)

    shingles = np.concatenate(list(sets.values())).view(np.uint64)
    set_ids = bounds_to_run_ids(
        lengths_to_bounds(np.array([len(shingle_set) for shingle_set in sets.values()]))
    )
    quotients, residues = np.divmod(shingles, n_buckets)
    codes = quotients * (_MAX_SETS_PER_BUCKET * n_buckets) + set_ids.astype(np.uint64)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_extra = np.zeros(len(order), bool)
    is_extra[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = True
    for is_shared in (False, True):
        indices = np.flatnonzero(is_extra == is_shared)
        sort_keys = np.sort(residues[indices].view(np.int64) << 32 | indices)
        row_bounds = run_bounds(sort_keys >> 32)
        data = to_binary_array(codes[sort_keys & 0xFFFFFFFF], row_bounds)
        yield _pack_block(
            block_id, sort_keys[row_bounds[:-1]] >> 32, data, is_shared, n_buckets
        )


def _filter_shared_shingles(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the shingles that occur at least twice and rebucket them by block ID."""
    for bucket in _iter_groups(batches, "bucket"):
        yield bucket.filter(bucket["shared"])
        candidates = bucket.filter(pc.invert(bucket["shared"]))
        codes, bounds = _unpack_codes(candidates)
        order = np.argsort(codes)
        is_shared = np.zeros(len(codes), bool)
        counts = np.diff(run_bounds(codes[order] // (_MAX_SETS_PER_BUCKET * n_buckets)))
        is_shared[order[np.repeat(counts > 1, counts)]] = True
        sizes = run_sums(is_shared, bounds)
        columns = {
            "bucket": (candidates["block"].to_numpy() % n_buckets).astype(np.int32),
            "block": candidates["block"],
            "residue": candidates["residue"],
            "shared": np.ones(len(candidates), bool),
            "data": to_binary_array(codes[is_shared], lengths_to_bounds(sizes)),
        }
        yield pa.record_batch(columns).filter(sizes > 0)


def _gather_sets(
    min_shared_ratio: Fraction, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each block's shared shingles by set, keeping sets that meet ``min_shared_ratio``."""
    for block in _iter_groups(batches, "block"):
        is_key_row = block["residue"].to_numpy() == _KEYS
        keys = flat_bytes(block["data"].filter(is_key_row)[:1])[0].view(_SET_KEY)
        shingle_rows = block.filter(~is_key_row)
        sizes = keys["n"].astype(np.int64)
        codes, bounds = _unpack_codes(shingle_rows)
        quotients, set_ids = (
            x.view(np.int64) for x in np.divmod(codes, _MAX_SETS_PER_BUCKET * n_buckets)
        )
        shingles = quotients * n_buckets + np.repeat(
            shingle_rows["residue"].to_numpy(), np.diff(bounds)
        )
        order = np.lexsort((shingles, set_ids))
        order = order[run_bounds(set_ids[order], shingles[order])[:-1]]
        counts = np.bincount(set_ids[order], minlength=len(keys))
        shared_shingles = to_list_array(shingles[order], lengths_to_bounds(counts))
        columns = [
            to_binary_array(keys, np.arange(len(keys) + 1)),
            sizes,
            shared_shingles,
        ]
        meets_threshold = counts * min_shared_ratio.denominator >= np.maximum(
            sizes * min_shared_ratio.numerator, 1
        )
        yield pa.record_batch(columns, ["set_key", "n", "grams"]).filter(
            meets_threshold
        )
