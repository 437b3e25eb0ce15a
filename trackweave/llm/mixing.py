"""Sample sources to target weights using hash thresholds, without sorting any documents.

Each document gets a sampling hash (``draw``). A source is repeated for as many full epochs as fit
in its target, and the remainder is filled with the documents whose hash is below a threshold. A
histogram of sizes over the leading hash bits locates the bucket containing that threshold; only
that bucket is then subdivided by the next bits, and so on. Hashes don't depend on the targets, so
samples are nested: a smaller target never yields more copies of a document than a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from trackweave.llm.frames import column, row_key_columns, spread, stored, text_or_empty
from trackweave.operators.frames import derive, to_named_columns, null_safe_join

Source = str | None

_SAMPLE_HASH_BITS = 60


@dataclass(frozen=True)
class Quota:
    """Per-source quota: ``epochs`` copies of a document, plus one if its hash < ``threshold``."""

    source: Source
    source_size: int
    target: float
    epochs: int
    threshold: int


def count_words(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+"))


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_epochs`` times its size.

    Excess is redistributed, or left unspent if all are capped. Sources without a weight get 0.
    """
    if min(budget, max_epochs, *weights.values()) < 0:
        raise ValueError("weights, budget and epochs can't be negative")
    weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    unspent = budget
    weight_left = sum(weights.values())
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        share = Fraction(unspent) * weights[source] / weight_left
        targets[source] = min(share, Fraction(max_epochs) * sizes[source])
        unspent = unspent - targets[source]
        weight_left = weight_left - weights[source]
    return targets


class SourceMixer:
    """Computes document sizes once and reuses them to sample any number of source mixes.

    ``size`` is an integer column that defaults to the word count; null or negative counts as 0.
    Null is treated as a separate source. Documents are never split, so a source misses its target
    by at most half a document. Rows with the same id and text share a hash and count as one large
    document. The same ``seed`` gives the same mix regardless of partitioning.

    Exceeding ``max_sources`` raises an error, which bounds the data collected and broadcast.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        seed: int = 0,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
        max_sources: int = 100_000,
    ) -> None:
        self._docs, self._key = docs, key
        row_hash = xxhash64(lit(seed), *row_key_columns(key, text))
        sample_hash = shiftrightunsigned(row_hash, 64 - _SAMPLE_HASH_BITS)
        self._lottery = [
            column(source).cast("string").alias("source"),
            sample_hash.alias("draw"),
        ]
        size = greatest(count_words(text) if size is None else size, lit(0)).cast(
            "long"
        )
        doc_sizes = spread(docs).select(
            column(key).alias("id"), size.alias("size"), *self._lottery
        )
        self._measured = stored(doc_sizes)

        totals = (
            self._measured.groupBy("source")
            .sum("size")
            .limit(max_sources + 1)
            .collect()
        )
        if len(totals) > max_sources:
            raise ValueError(f"{source} has more than {max_sources} values")
        # Sort sources by code point, nulls last.
        self.sizes = dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))

    def quotas(
        self, targets: Mapping[Source, float], bucket_bits: int = 12
    ) -> list[Quota]:
        """Compute the quota closest to each source's target. Missing targets default to 0."""
        epochs, remainders = {}, {}
        for source, size in self.sizes.items():
            target = round(targets.get(source, 0))
            epochs[source], remainders[source] = (
                divmod(target, size) if size else (0, 0)
            )
        thresholds = self._thresholds(remainders, bucket_bits)
        return [
            Quota(
                source,
                size,
                float(targets.get(source, 0)),
                epochs[source],
                thresholds[source],
            )
            for source, size in self.sizes.items()
        ]

    def report(self, quotas: Sequence[Quota]) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, ``taken`` size and ``copies`` per row."""
        return self._with_copies(self._measured, quotas).select(
            col("id").alias(self._key),
            "size",
            "source_size",
            "target",
            expr("size * copies AS taken"),
            "copies",
        )

    def mix(self, quotas: Sequence[Quota]) -> DataFrame:
        """Filter and repeat the input rows according to the quotas, without a shuffle."""
        df = self._docs.select(struct("*").alias("row"), *self._lottery)
        sampled = self._with_copies(df, quotas).filter("copies > 0")
        return sampled.selectExpr("row", "explode(sequence(1, copies))").select("row.*")

    def _with_copies(self, df: DataFrame, quotas: Sequence[Quota]) -> DataFrame:
        types = dict(
            source_size="int64", target="double", epochs="int64", threshold="int64"
        )
        joined = _join_sources(df, [astuple(quota) for quota in quotas], types)
        return derive(joined, copies="epochs + int(draw < threshold)")

    def _thresholds(
        self, remainders: Mapping[Source, int], bucket_bits: int
    ) -> dict[Source, int]:
        """Find the hash threshold whose sample size is closest to each source's remainder."""
        thresholds = dict.fromkeys(remainders, 0)
        width_bits = _SAMPLE_HASH_BITS
        pending = [
            (source, 0, remainder)
            for source, remainder in remainders.items()
            if remainder
        ]
        while pending:
            next_bits = max(width_bits - bucket_bits, 0)
            boundaries = self._boundary_buckets(
                pending, width_bits, next_bits
            ).collect()
            pending, width_bits = [], next_bits
            for row in boundaries:
                if row.divisible and row.rest < row.size:
                    pending.append((row.source, row.bucket, row.rest))
                else:
                    thresholds[row.source] = (
                        row.bucket + (2 * row.rest >= row.size) << width_bits
                    )
        return thresholds

    def _boundary_buckets(
        self, pending: list[tuple], width_bits: int, next_bits: int
    ) -> DataFrame:
        """Subdivide each pending bucket and find where cumulative size reaches the remainder."""
        df = _join_sources(
            self._measured, pending, dict(searched="int64", rest="int64")
        )
        histogram = (
            df.filter(f"size > 0 AND shiftright(draw, {width_bits}) = searched")
            .groupBy(
                "source",
                "rest",
                *to_named_columns(bucket=f"shiftright(draw, {next_bits})"),
            )
            .agg(*to_named_columns(size="sum(size)", divisible="min(draw) < max(draw)"))
        )
        remainder_expr = (
            "rest + size - sum(size) OVER (PARTITION BY source ORDER BY bucket)"
        )
        return derive(histogram, rest=remainder_expr).filter("rest BETWEEN 1 AND size")


def _join_sources(
    df: DataFrame, values: list[tuple], types: dict[str, str]
) -> DataFrame:
    """Broadcast-join a lookup of one tuple per source: its name, then the fields in ``types``."""
    table = pa.Table.from_struct_array(
        pa.array(values, pa.struct({"source": "string", **types}))
    )
    lookup = broadcast(df.sparkSession.createDataFrame(table))
    return null_safe_join(df, lookup, ["source"], "inner")
