"""Repetition-based text quality filters, using rolling hashes to detect repeated word n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackweave.llm.arrays import (
    ROLLING_HASH_BASE,
    lengths_to_bounds,
    flat_bytes,
    bounds_to_run_ids,
    run_bounds,
    run_sums,
    splitmix64,
    split_words,
)
from trackweave.llm.frames import filter_texts, map_texts

SYMBOLS = b"#*$%&|<>"

# Maximum character fractions by n-gram length, from Rae et al. (2021), table A1.
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails below ``min_words`` or if any metric exceeds its limit."""

    min_words: int = 10
    window: int = 5
    max_repeat_words: float = 0.20
    max_dup_lines: float = 0.30
    max_dup_line_chars: float = 0.20
    max_symbols_per_word: float = 0.10
    max_top_ngram_chars: Mapping[int, float] = field(
        default_factory=TOP_NGRAM_LIMITS.copy
    )
    max_dup_ngram_chars: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )

    def limits(self) -> dict[str, tuple[float, str]]:
        """Map each metric to its maximum allowed ratio and the name of its denominator metric."""
        top_limits = self.max_top_ngram_chars.items()
        dup_limits = self.max_dup_ngram_chars.items()
        return {
            "n_repeat_words": (self.max_repeat_words, "n_words"),
            "n_dup_lines": (self.max_dup_lines, "n_lines"),
            "dup_line_chars": (self.max_dup_line_chars, "line_chars"),
            **{f"top_{n}gram_chars": (limit, "word_chars") for n, limit in top_limits},
            **{f"dup_{n}gram_chars": (limit, "word_chars") for n, limit in dup_limits},
            "n_symbols": (self.max_symbols_per_word, "n_words"),
        }


def measure_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute full-text quality metrics and the first ``failed_rule`` (null if none) for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. Metrics besides the totals:

    - ``n_repeat_words``: words in any repeated ``window``, including its first occurrence;
    - ``n_dup_lines``, ``dup_line_chars``: lines that duplicate an earlier line;
    - ``top_Ngram_chars``: the maximum word characters covered by a single repeated n-gram;
    - ``dup_Ngram_chars``: word characters in n-grams that duplicate an earlier n-gram.

    Null or empty text scores zero on all metrics and fails on ``n_words``. A metric exactly at its
    limit passes. Rows are evaluated independently, so duplicate rows get the same result.
    """
    metric_names = ["n_words", "word_chars", "n_lines", "line_chars", *rules.limits()]

    def compute_columns(texts: pa.Array) -> list:
        metrics = _compute_metrics(texts, rules)
        return [
            *map(metrics.get, metric_names),
            pa.array(_first_failed_rule(metrics, rules), pa.string()),
        ]

    output_types = dict.fromkeys(metric_names, "long") | {"failed_rule": "string"}
    return map_texts(docs, compute_columns, output_types, text, carry)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule checked by ``measure_quality``."""
    return filter_texts(
        docs,
        lambda texts: np.equal(
            _first_failed_rule(_compute_metrics(texts, rules), rules), None
        ),
        text,
    )


def _first_failed_rule(
    metrics: dict[str, np.ndarray], rules: QualityRules
) -> np.ndarray:
    failures = {"n_words": metrics["n_words"] < rules.min_words}
    for name, (limit, denominator) in rules.limits().items():
        failures[name] = metrics[name] / np.maximum(metrics[denominator], 1) > limit
    return np.select(list(failures.values()), list(failures), None)


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    words, row_ids = split_words(texts)
    word_ids = words.indices.to_numpy()
    char_offsets = lengths_to_bounds(
        pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    )
    word_bounds = lengths_to_bounds(np.bincount(row_ids, minlength=len(texts)))
    data, byte_bounds = flat_bytes(texts)
    metrics = {
        "n_words": np.diff(word_bounds),
        "word_chars": np.diff(char_offsets[word_bounds]),
        "n_symbols": run_sums(
            np.isin(np.arange(256), list(SYMBOLS))[data], byte_bounds
        ),
        **_compute_line_metrics(texts),
    }

    def compute_coverage(starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Count the words and characters in each text covered by the n-grams at ``starts``."""
        starts = np.sort(starts)
        ends = np.minimum(starts + n, np.append(starts[1:], len(word_ids)))
        bounds = np.searchsorted(starts, word_bounds)
        char_counts = char_offsets[ends] - char_offsets[starts]
        return run_sums(ends - starts, bounds), run_sums(char_counts, bounds)

    max_n = max([rules.window, *rules.max_top_ngram_chars, *rules.max_dup_ngram_chars])
    for n, starts, group_bounds in _find_repeated_ngrams(
        word_ids, row_ids, word_bounds, max_n
    ):
        if n == rules.window:
            metrics["n_repeat_words"], _ = compute_coverage(starts, n)
        if n in rules.max_dup_ngram_chars:
            _, metrics[f"dup_{n}gram_chars"] = compute_coverage(
                np.delete(starts, group_bounds[:-1]), n
            )
        if n in rules.max_top_ngram_chars:
            next_start = np.roll(starts, -1)
            next_start[group_bounds[1:] - 1] = len(word_ids)
            char_counts = (
                char_offsets[np.minimum(starts + n, next_start)] - char_offsets[starts]
            )
            max_chars = metrics[f"top_{n}gram_chars"] = np.zeros(len(texts), np.int64)
            np.maximum.at(
                max_chars,
                row_ids[starts[group_bounds[:-1]]],
                run_sums(char_counts, group_bounds),
            )
    return metrics


def _find_repeated_ngrams(
    word_ids: np.ndarray, row_ids: np.ndarray, word_bounds: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n, yield the start positions of n-grams repeated within a text, grouped by n-gram.

    An n-gram can only repeat if its prefix does, so unique n-grams are pruned before the rolling
    hash is extended. Start positions are in ascending order within each group.
    """
    word_hashes = splitmix64(word_ids)
    hashes = splitmix64(~row_ids)
    starts = np.arange(len(word_ids))
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= word_bounds[row_ids[starts] + 1]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        order = np.argsort(hashes)
        sizes = np.diff(run_bounds(hashes[order]))
        order = order[np.repeat(sizes > 1, sizes)]
        group_bounds = lengths_to_bounds(sizes[sizes > 1])
        sorted_keys = np.sort(
            bounds_to_run_ids(group_bounds).astype(np.int64) << 32 | starts[order]
        )
        hashes = hashes[order]
        starts = sorted_keys & 0xFFFFFFFF
        yield n, starts, group_bounds


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_ids = bounds_to_run_ids(
        lengths_to_bounds(line_lists.value_lengths().to_numpy())
    )[has_word].astype(np.int64)
    lines = lines.filter(has_word)
    keys = row_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    char_counts = pc.utf8_length(lines).to_numpy()
    bounds = np.searchsorted(row_ids, range(len(texts) + 1))
    return {
        "n_lines": np.diff(bounds),
        "line_chars": run_sums(char_counts, bounds),
        "n_dup_lines": run_sums(is_duplicate, bounds),
        "dup_line_chars": run_sums(char_counts * is_duplicate, bounds),
    }
