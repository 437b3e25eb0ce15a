"""Compute exact token counts for every prefix of a text using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to the same
two tokens in isolation (Berglund and van der Merwe, 2023). So exactly one token ending at each
position is compatible with the last token of the preceding prefix, which determines the count.
Counts can decrease as a prefix grows, so truncating at a token boundary isn't sufficient.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when

from trackweave.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    to_list_array,
    concat_ranges,
)
from trackweave.llm.frames import map_texts
from trackweave.llm.pieces import WORD_CHUNK_BYTES, PretokenizedTexts, WordIndexer

_PAIR_CACHE_SIZE = 500_000
_START = -1


class MergeTable:
    """A byte-level BPE vocabulary. Token IDs are assigned to bytes first, then in merge order."""

    def __init__(
        self, merges: Iterable[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ) -> None:
        self.specials = sorted(special_tokens, key=len, reverse=True)
        self._halves: list[tuple[int, int] | None] = [None] * 256
        self._merged: dict[tuple[int, int], int] = {}
        self._fits: dict[int, bool] = {}
        token_ids = {bytes([byte]): byte for byte in range(256)}
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            pair = token_ids[left], token_ids[right]
            token_ids[left + right] = self._merged[pair] = len(self._halves)
            self._halves.append(pair)

        self._tokens = ahocorasick.Automaton()
        reachable = set(range(256))
        for token, token_id in token_ids.items():
            merge_pair = self._halves[token_id]
            if (
                not merge_pair
                or reachable.issuperset(merge_pair)
                and self._stay_apart(*merge_pair, until=token_id)
            ):
                reachable.add(token_id)
                self._tokens.add_word(token.decode("latin-1"), (token_id, len(token)))
        self._tokens.make_automaton()

    @classmethod
    def read(cls, path: str | Path) -> MergeTable:
        """Read a plain byte-level BPE from a file of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        model_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *(model.get(name) for name in model_options),
            *(
                token[name]
                for token in added_tokens
                for name in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # The format stores printable Latin-1 bytes as is and maps the rest to U+0100 and above.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = dict(enumerate(non_printable, 0x100))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            [part.translate(byte_decoder).encode("latin-1") for part in pair]
            for pair in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def prefix_counts(self, words: Iterable[bytes]) -> np.ndarray:
        """Return token counts for the first 1, 2, ... bytes of each word, as one flat array."""
        pair_cache, result = self._fits, []
        for word in words:
            if len(pair_cache) > _PAIR_CACHE_SIZE:
                pair_cache.clear()
            last_tokens, counts, position = [_START], [0], 0
            for end, (token, size) in self._tokens.iter(word.decode("latin-1")):
                if end != position:
                    continue
                if (prev_token := last_tokens[-size]) != _START:
                    if (
                        is_compatible := pair_cache.get(
                            key := prev_token * 1_000_000_007 + token
                        )
                    ) is None:
                        is_compatible = pair_cache[key] = self._stay_apart(
                            prev_token, token
                        )
                    if not is_compatible:
                        continue
                counts.append(counts[-size] + 1)
                last_tokens.append(token)
                position += 1
            result += counts[1:]
        return np.array(result, np.int32)

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Check that no merge crosses two tokens' boundary by undoing their merges in reverse."""
        while self._merged.get((left, right), until) >= until:
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self._halves[left][1]
            else:
                # Rank ties go to the leftmost merge, which here is the one crossing the boundary.
                until, right = right + 1, self._halves[right][0]
        return False


def prefix_counts(
    docs: DataFrame,
    merge_table: MergeTable,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``prefix_tokens``: element ``i`` is the token count of the first ``i`` characters.

    Null or empty text gives ``[0]``, and duplicate rows get the same counts. A special token counts
    as one token once the prefix contains all of it. No BOS or EOS tokens are added.
    """
    counter = _PrefixCounter(merge_table)
    output_types = {"prefix_tokens": "array<int>"}
    return map_texts(
        docs,
        lambda texts: [to_list_array(*counter(texts))],
        output_types,
        text,
        carry,
        WORD_CHUNK_BYTES,
    )


def max_prefix_length(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return the maximum prefix length in characters within ``budget`` tokens (null if < 0)."""
    return array_max(
        transform(
            prefix_tokens, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
        )
    )


def count_tokens(
    docs: DataFrame,
    merge_table: MergeTable,
    budget: int,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Count tokens against a single budget without serializing the full ``prefix_counts`` arrays.

    Returns ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fit_chars``, the length of the longest
    prefix within the budget. All counts are zero for null or empty text.
    """
    if budget < 0:
        raise ValueError("a budget can't be negative")
    counter = _PrefixCounter(merge_table)

    def compute_columns(texts: pa.Array) -> list[np.ndarray]:
        counts, bounds = counter(texts)
        totals = counts[bounds[1:] - 1].astype(np.int64)
        within_budget = np.flatnonzero(counts <= budget)
        fit_chars = (
            within_budget[np.searchsorted(within_budget, bounds[1:]) - 1] - bounds[:-1]
        )
        return [np.diff(flat_bytes(texts)[1]), totals, totals > budget, fit_chars]

    output_types = {
        "n_bytes": "long",
        "n_tokens": "long",
        "over_limit": "boolean",
        "fit_chars": "long",
    }
    return map_texts(docs, compute_columns, output_types, text, carry, WORD_CHUNK_BYTES)


class _PrefixCounter:
    """Computes prefix token counts for full texts, caching the result for each distinct word."""

    def __init__(self, merge_table: MergeTable) -> None:
        self._table = merge_table
        self._numbering = WordIndexer()
        self._known_steps = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token counts for each text's first 0, 1, ... characters, and their bounds."""
        data, byte_bounds = flat_bytes(texts)
        special_spans = self._find_specials(data, byte_bounds)
        # Tokenization restarts after a special token. A partial special token is ordinary text.
        segments = to_binary_array(data, np.union1d(byte_bounds, special_spans[1]))
        pretokenized = PretokenizedTexts(segments.cast(pa.string()))
        deltas = self._steps(pretokenized)
        for start, end in np.searchsorted(pretokenized.byte_at, special_spans).T:
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()

        bounds = np.searchsorted(pretokenized.byte_at, byte_bounds)
        totals = lengths_to_bounds(deltas)
        lengths = np.diff(bounds) + 1
        counts = totals[concat_ranges(bounds[:-1], lengths)] - np.repeat(
            totals[bounds[:-1]], lengths
        )
        return counts.astype(np.int32), lengths_to_bounds(lengths)

    def _find_specials(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of all special tokens."""
        spans = []
        pattern = re.compile("|".join(map(re.escape, self._table.specials)).encode())
        if self._table.specials and pattern.search(data.data):
            for start, end in zip(bounds, bounds[1:]):
                spans += [
                    match.span() for match in pattern.finditer(data.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _steps(self, pretokenized: PretokenizedTexts) -> np.ndarray:
        """Return the change in the prefix token count at each character."""
        totals = lengths_to_bounds(self._word_steps(pretokenized.words()))[
            pretokenized.byte_at
        ]
        counts = totals.copy()

        # A prefix pre-tokenizes differently from the full text in two cases. First, if it ends in a
        # whitespace run, the last whitespace character stays in that run.
        inner_words = np.delete(
            np.arange(len(pretokenized.word_bounds)), pretokenized.first_words
        )
        starts = pretokenized.word_bounds[inner_words]
        inner_words = inner_words[
            pretokenized.blank[starts] & pretokenized.blank[starts - 1]
        ]
        starts = pretokenized.word_bounds[inner_words - 1]
        ends = pretokenized.word_bounds[inner_words] + 1
        n_bytes = pretokenized.byte_at[ends] - pretokenized.byte_at[starts]
        bounds = lengths_to_bounds(n_bytes)
        runs = to_binary_array(
            pretokenized.data[concat_ranges(pretokenized.byte_at[starts], n_bytes)],
            bounds,
        )
        counts[ends] = totals[starts] + np.diff(
            lengths_to_bounds(self._word_steps(runs))[bounds]
        )
        # Second, if it ends inside a contraction, the apostrophe and letter become separate words.
        for suffix, starts in pretokenized.contractions.items():
            if len(suffix) > 1:
                counts[starts + 2] = totals[starts] + 2
        return np.diff(counts)

    def _word_steps(self, words: pa.Array) -> np.ndarray:
        """Return the change in each word's token count at each of its bytes."""
        word_ids, first_new_id, new_words = self._numbering.assign(words)
        _, bounds = flat_bytes(new_words)
        counts = self._table.prefix_counts(new_words.to_numpy(zero_copy_only=False))
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[bounds[:-1]] = 1
        self._known_steps = pa.concat_arrays(
            [self._known_steps[:first_new_id], to_list_array(deltas, bounds)]
        )
        return self._known_steps.take(word_ids).flatten().to_numpy()
