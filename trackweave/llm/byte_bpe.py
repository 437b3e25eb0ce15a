"""Byte-level BPE tokenization using ranked merges, producing the same token ids as tiktoken.

Encoding runs in a single stage with no shuffle. Each task pre-tokenizes its texts and indexes the
distinct words. Spark higher-order functions then apply the merges to the bytes of each new word,
looking up ranks in a literal map. Finally, the task concatenates the token ids for each text.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    lit,
    raise_error,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)

from trackweave.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
)
from trackweave.llm.frames import (
    passthrough_columns,
    split_batches,
    coalesce_small_partitions,
    release_memory,
    prepare_task_input,
    task_schema,
)
from trackweave.llm.pieces import KNOWN_WORDS, PretokenizedTexts, WordIndexer

# The fold is quadratic in a word's byte length, so longer words use an equivalent heap-based merge.
MAX_FOLD_LENGTH = 1024

# Each part of a word is packed into one integer: the token id in the low bits, and the rank of
# merging it with the previous part in the high bits. Words are padded on both sides with a
# boundary sentinel that never merges.
_ID_BITS = 21
_BOUNDARY_ID = (1 << _ID_BITS) - 1
_NO_MERGE = _BOUNDARY_ID << _ID_BITS

_BUCKET_FACTOR = 40_503
_BLOCK_BYTES = 1 << 22
_WORD_INDEX_FIELDS = {
    "first_number": "int",
    "new_words": "array<array<bigint>>",
    "numbers": "binary",
}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
    known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """Tokenize each row's full text, returning the ``carry`` columns and the token ``ids``.

    Null or empty text produces no ids, and duplicate rows are encoded identically. There are no
    special tokens. Merges of equal rank are applied left to right. ``known_words`` limits each
    task's memory usage and does not affect the result.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= 1 << 19
    ):
        raise ValueError(
            "a vocabulary needs a token for every single byte, and ranks below 2^19"
        )
    carry = passthrough_columns(carry, ["ids"])
    input_df = prepare_task_input(coalesce_small_partitions(docs), text, carry)
    indexed_df = input_df.mapInArrow(
        partial(_index_words, dict(ranks), known_words),
        task_schema(input_df, len(carry), _WORD_INDEX_FIELDS),
    )
    merged_df = indexed_df.withColumn(
        "new_words", _merge_words(col("new_words"), ranks)
    )
    schema = task_schema(input_df, len(carry), {"ids": "array<int>"})
    return merged_df.mapInArrow(_assemble_token_ids, schema).toDF(*carry, "ids")


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null returns null; an unknown id raises an error."""
    base64_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    ordered_tokens = [base64_by_id.get(rank) for rank in range(max(base64_by_id) + 1)]
    # Casts between binary and string preserve all bytes, so tokens can contain partial characters.
    vocab = _literal(ordered_tokens, "array<binary>").cast("array<string>")
    unknown_id_error = raise_error("an id is not in the vocabulary")
    tokens = transform(
        ids, lambda token_id: coalesce(get(vocab, token_id), unknown_id_error)
    )
    return array_join(tokens, "").cast("binary")


def _literal(value: list, data_type: str) -> Column:
    """Build a large constant that Catalyst folds into one literal; ``lit`` would build a tree."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), body)[0]


def _rank_map(ranks: Mapping[bytes, int], n_buckets: int) -> Column:
    """Build a lookup from each mergeable id pair to its packed right part, as an array of maps.

    Spark map lookups are linear scans, so a single large map would be far too slow. There are more
    buckets than ids, so the bucket and the right id uniquely determine the left id.
    """
    buckets = [{} for _ in range(n_buckets)]
    for token, rank in ranks.items():
        for split_pos in range(1, len(token)):
            left_id = ranks.get(token[:split_pos])
            right_id = ranks.get(token[split_pos:])
            if left_id is not None and right_id is not None:
                bucket = buckets[(left_id + right_id * _BUCKET_FACTOR) % n_buckets]
                bucket[right_id] = rank << _ID_BITS | right_id
    return _literal(buckets, "array<map<string,bigint>>").cast(
        "array<map<bigint,bigint>>"
    )


def _merge_words(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Apply BPE merges to each word in an array, converting its byte ids to packed parts.

    The minimum packed value identifies the next merge. After each merge, only the merged part and
    its successor need a new rank lookup.
    """
    n_buckets = 1 << (max(ranks.values()) + 1).bit_length()

    def merge_all(rank_map: Column) -> Column:
        def lookup_part(left: Column, right_id: Column) -> Column:
            bucket = (left + right_id * _BUCKET_FACTOR).bitwiseAND(n_buckets - 1)
            return coalesce(rank_map[bucket][right_id], right_id.bitwiseOR(_NO_MERGE))

        def apply_next_merge(parts: Column, _: Column) -> Column:
            def merge_at(pos: Column, token_id: Column) -> Column:
                updated = lookup_part(parts[pos - 3], token_id), lookup_part(
                    token_id, parts[pos].bitwiseAND(_BOUNDARY_ID)
                )
                head = F.slice(parts, 1, pos - 2)
                tail = F.slice(parts, pos + 2, MAX_FOLD_LENGTH)
                return flatten(array(head, array(*updated), tail))

            min_part = array_min(parts)
            merge_args = array_position(parts, min_part).cast("int"), shiftright(
                min_part, _ID_BITS
            )
            merged = zip_with(*map(array, merge_args), merge_at)[0]
            return call_function("if", min_part < _NO_MERGE, merged, parts)

        def merge_word(word: Column) -> Column:
            parts = transform(
                word, lambda byte_id, i: lookup_part(word[F.abs(i - 1)], byte_id)
            )
            merged_parts = aggregate(
                F.slice(word, 4, MAX_FOLD_LENGTH), parts, apply_next_merge
            )
            return when(size(word) > MAX_FOLD_LENGTH + 2, word).otherwise(merged_parts)

        return transform(words, merge_word)

    return _let(_rank_map(ranks, n_buckets), merge_all)


def _index_words(
    ranks: dict[bytes, int], known_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace texts with word indices. Each row also includes the words first seen in that row."""
    indexer = WordIndexer(known_words)
    tokens = pa.array(ranks.keys(), pa.binary())
    token_ids = to_list_array(
        np.fromiter(ranks.values(), np.int64), np.arange(len(ranks) + 1)
    )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)

    def to_padded_ids(words: pa.Array) -> pa.Array:
        """Return each word's padded byte ids, or final ids if it is a token or too long to fold."""
        data, bounds = flat_bytes(words)
        ids = to_list_array(byte_ids[data], bounds)
        if (too_long := np.diff(bounds) > MAX_FOLD_LENGTH).any():
            merged = [
                _merge_by_heap(word, ranks)
                for word in words.filter(too_long).to_pylist()
            ]
            merged_indices = pa.array(np.cumsum(too_long) - 1, mask=~too_long)
            ids = pc.coalesce(pa.array(merged, ids.type).take(merged_indices), ids)
        ids = pc.coalesce(token_ids.take(pc.index_in(words, tokens)), ids)
        lengths = ids.value_lengths().to_numpy()
        padded = np.insert(
            ids.flatten().to_numpy(),
            np.repeat(lengths_to_bounds(lengths), 2)[1:-1],
            _BOUNDARY_ID,
        )
        return to_list_array(padded, lengths_to_bounds(lengths + 2))

    def index_block(block: pa.RecordBatch) -> pa.RecordBatch:
        splits = (PretokenizedTexts(chunk["text"]) for chunk in split_batches([block]))
        words, n_words = zip(
            *((split.words(), np.diff(split.first_words)) for split in splits)
        )
        word_indices, first_new_index, new_words = indexer.assign(
            pa.concat_arrays(words)
        )
        bounds = lengths_to_bounds(np.concatenate(n_words))
        n_known = np.maximum.accumulate(
            np.append(np.int32(first_new_index), word_indices + 1)
        )[bounds]
        index_columns = [
            n_known[:-1],
            to_list_array(to_padded_ids(new_words), n_known - first_new_index),
            to_binary_array(word_indices, bounds),
        ]
        names = [*block.schema.names[:-1], *_WORD_INDEX_FIELDS]
        return pa.record_batch([*block.columns[:-1], *index_columns], names)

    for result in map(index_block, split_batches(batches, _BLOCK_BYTES)):
        release_memory()
        yield result


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace word indices with token ids. Rows must arrive in the order this task indexed them."""
    word_cache = pa.array([], pa.list_(pa.int32()))
    for chunk in split_batches(batches, _BLOCK_BYTES // 2):
        n_new = chunk["new_words"].value_lengths().to_numpy()
        index_resets = (
            np.flatnonzero(np.diff(chunk["first_number"].to_numpy()) != n_new[:-1]) + 1
        )
        for start, end in pairwise([0, *index_resets, len(chunk)]):
            *passthrough, first_new_indices, new_words, packed_indices = chunk[
                start:end
            ].columns
            word_cache = word_cache[: first_new_indices[0].as_py()]
            word_cache = pa.concat_arrays(
                [word_cache, _parts_to_token_ids(new_words.flatten())]
            )
            index_bytes, bounds = flat_bytes(packed_indices)
            words = word_cache.take(index_bytes.view(np.int32))
            id_bounds = lengths_to_bounds(words.value_lengths().to_numpy())[bounds // 4]
            names = [*chunk.schema.names[: len(passthrough)], "ids"]
            yield pa.record_batch(
                [*passthrough, to_list_array(words.flatten(), id_bounds)], names
            )


def _parts_to_token_ids(words: pa.Array) -> pa.Array:
    ids = (words.flatten().to_numpy() & _BOUNDARY_ID).astype(np.int32)
    return to_list_array(
        ids[ids != _BOUNDARY_ID],
        lengths_to_bounds(words.value_lengths().to_numpy() - 2),
    )


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Compute the same ids as the fold in ``O(n log n)``. Parts are indexed by start offset."""
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(word):
            if (rank := ranks.get(word[start : ends[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, ends[middle]))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
