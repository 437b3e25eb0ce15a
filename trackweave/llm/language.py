"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.llm.arrays import (
    lengths_to_bounds,
    code_points,
    bounds_to_run_ids,
    concat_ranges,
    run_bounds,
    run_sums,
    translate,
)
from trackweave.llm.frames import (
    split_batches,
    column,
    filter_texts,
    map_texts,
    prepare_task_input,
)

UNDETERMINED = "und"

_ROLLING_HASH_BASE = np.uint32(0x9E3779B1)
_SORT_LAST_SENTINEL = np.uint32(0xFFFFFFFF)

# N-gram hashing makes many passes, which are much faster when the arrays fit in the CPU cache.
_BLOCK_LETTERS = 1 << 16


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Counts of n-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 17

    def __post_init__(self) -> None:
        # The row index and bucket are packed into 32 bits, and a chunk has at most 2 ** 14 rows.
        if self.longest < 1 or not 1 <= self.bits <= 18:
            raise ValueError(
                "n-grams need a length of 1 or more, and buckets 1 to 18 bits"
            )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a CSR matrix as (buckets, counts, bounds). Texts with no letters get empty rows."""
        block_results = [
            self._count_block(letters, bounds)
            for _, letters, bounds in _letter_blocks(texts)
        ]
        buckets, counts, lengths = zip(*block_results)
        bounds = lengths_to_bounds(np.concatenate(lengths))
        return np.concatenate(buckets, dtype=np.intp), np.concatenate(counts), bounds

    def buckets(self, letters: np.ndarray, bounds: np.ndarray, none: int) -> np.ndarray:
        """Return the bucket for each n-gram length and end position, or ``none`` if out of range."""
        buckets = np.empty((self.longest, len(letters)), np.uint32)
        hashes = letters * _ROLLING_HASH_BASE
        for offset, row in enumerate(buckets):
            if offset:
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[offset:]
                ) * _ROLLING_HASH_BASE
            np.right_shift(hashes, 32 - self.bits, out=row[offset:])
            # Mask n-grams that would start before the beginning of their text.
            row[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), offset))] = none
        return buckets

    def _count_block(
        self, letters: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each text's distinct buckets, their counts, and the number of buckets per text."""
        packed_keys = self.buckets(letters, bounds, none=_SORT_LAST_SENTINEL)
        packed_keys |= bounds_to_run_ids(bounds).astype(np.uint32) << self.bits
        packed_keys = packed_keys.ravel()
        packed_keys.sort()
        runs = run_bounds(packed_keys[: packed_keys.searchsorted(_SORT_LAST_SENTINEL)])
        packed_keys = packed_keys[runs[:-1]]
        row_bounds = packed_keys.searchsorted(
            np.arange(len(bounds), dtype=np.uint32) << self.bits
        )
        return packed_keys & (1 << self.bits) - 1, np.diff(runs), np.diff(row_bounds)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels with their log priors and per-bucket log probabilities."""

    features: HashedNgramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    features: HashedNgramFeatures = HashedNgramFeatures(),
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on all labelled rows that contain at least one letter, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass distributed uniformly over
    all buckets, so low-resource languages get no advantage on unseen n-grams. Raises an error if
    there are more than ``max_languages`` labels, which limits the size of the broadcast model.
    """
    labelled_df = docs.select(
        column(label).cast("string").alias("label"), column(text).alias("text")
    )
    labelled_df = labelled_df.filter("label IS NOT NULL")
    distinct_labels = labelled_df.select("label").distinct().limit(max_languages + 1)
    labels = sorted(row.label for row in distinct_labels.collect())
    if len(labels) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} values")
    # Each language has one counter per bucket, one for masked n-grams, and one for its text count.
    n_buckets = 1 << features.bits
    label_offsets = {name: i * (n_buckets + 2) for i, name in enumerate(labels)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(labels) * (n_buckets + 2), np.int64)
        for chunk in split_batches(batches):
            row_offsets = np.array(
                [label_offsets[name] for name in chunk.column(0).to_pylist()]
            )
            for row_slice, letters, bounds in _letter_blocks(chunk["text"]):
                offsets = np.repeat(row_offsets[row_slice], np.diff(bounds))
                for buckets in features.buckets(letters, bounds, none=n_buckets):
                    np.add.at(totals, offsets + buckets, 1)
                np.add.at(
                    totals,
                    row_offsets[row_slice][np.diff(bounds) > 0] + n_buckets + 1,
                    1,
                )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["cell", "n"]
        )

    partial_counts = prepare_task_input(labelled_df, "text", ["label"]).mapInArrow(
        count_ngrams, "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros((len(labels), n_buckets + 2))
    totals.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    [trained_indices] = totals[:, -1].nonzero()
    counts = totals[trained_indices, :n_buckets]
    n_texts = totals[trained_indices, -1]
    probs = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / n_buckets
    log_priors = np.log(n_texts / max(n_texts.sum(), 1))
    return LanguageModel(
        features,
        [labels[i] for i in trained_indices],
        log_priors,
        np.log(probs, dtype="f4"),
    )


def identify(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's most likely language as ``lang_pred``, with its probability as ``score``.

    Predictions depend only on the full text, so duplicate rows get the same result. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model is empty. Ties
    are broken by label sort order.
    """
    predict = _make_predictor(docs, model)

    def predict_columns(texts: pa.Array) -> list:
        predictions, scores = predict(texts)
        return [pa.array(predictions, pa.string()), scores]

    return map_texts(
        docs, predict_columns, {"lang_pred": "string", "score": "double"}, text, carry
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows identified as one of ``languages`` (default: any) with at least ``min_score``.

    Texts with no letters are always dropped. If the model is empty and ``languages`` is not given,
    there is no basis for filtering, so all other rows are kept.
    """
    if not model.languages and languages is None:
        return docs.filter(column(text).rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    predict = _make_predictor(docs, model)

    def matches_language(texts: pa.Array) -> np.ndarray:
        predictions, scores = predict(texts)
        return np.isin(predictions, allowed_languages) & (scores >= min_score)

    return filter_texts(docs, matches_language, text)


def _letter_blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (row slice, letters, bounds) for blocks of whole texts, with spaces around words."""
    points, bounds = code_points(texts)
    letters = translate(
        points, lambda c: ord(c.lower()[0]) if c.isalpha() else 0, np.uint32
    )
    has_letter = run_sums(letters, bounds) > 0
    letters = np.insert(letters, np.repeat(bounds, 2)[1:-1], 0)
    bounds = lengths_to_bounds(np.diff(bounds) + 2)
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[bounds[:-1]] = has_letter
    letters = letters[keep_mask]
    bounds = lengths_to_bounds(run_sums(keep_mask, bounds))
    split_indices = run_bounds(bounds[:-1] // _BLOCK_LETTERS)[1:-1]
    for start, end in pairwise([0, *split_indices, len(texts)]):
        block_bounds = bounds[start : end + 1]
        yield slice(start, end), letters[
            block_bounds[0] : block_bounds[-1]
        ] + 1, block_bounds - block_bounds[0]


def _make_predictor(docs: DataFrame, model: LanguageModel) -> Callable:
    """Broadcast the model's matrix and return a function mapping texts to languages and scores."""
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    features = model.features
    log_priors = model.log_priors
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(log_priors):
            return labels.repeat(len(texts)), np.zeros(len(texts))
        buckets, counts, bounds = features.count(texts)
        counts = counts.astype(np.float32)
        log_likelihoods = np.array(
            [
                run_sums(row[buckets] * counts, bounds, float)
                for row in log_probs_broadcast.value
            ]
        )
        # Each character is counted for every n-gram length, so scale down to avoid overconfidence.
        logits = log_priors + log_likelihoods.T / features.longest
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.diff(bounds) > 0
        return (
            labels[np.where(has_letter, logits.argmax(axis=1), -1)],
            scores * has_letter,
        )

    return predict
