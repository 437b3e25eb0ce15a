"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from trackweave.llm.arrays import lengths_to_bounds, run_bounds
from trackweave.operators.frames import to_ddl, to_named_columns, release_memory
from trackweave.session import temporary_settings
from trackweave.sources.scratch import estimated_bytes, materialize_to_parquet

# Bytes of text a task processes at a time. Temporary NumPy arrays are tens of times larger.
CHUNK_BYTES = 1 << 19
# Maximum row count for broadcasting a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 200_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALLEST_TASK_BYTES = 1 << 19
_FULL_TASK_BYTES = 1 << 23
_LONG_TASK_BYTES = 1 << 27


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def passthrough_columns(
    carry: Iterable[str], added_columns: Iterable[str]
) -> list[str]:
    """Return the ``carry`` columns that are not replaced by an added column."""
    added_names = {name.lower() for name in added_columns}
    return [name for name in carry if name.lower() not in added_names]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table whose files are too small to produce one input split per core."""
    n_bytes = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * _SMALLEST_TASK_BYTES <= n_bytes < cores * _FULL_TASK_BYTES:
        return df.repartition(min(cores, n_bytes // _SMALLEST_TASK_BYTES))
    return df


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions to amortize per-task costs while keeping all cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = -(-estimated_bytes(df) // (cores * _LONG_TASK_BYTES))
    return df.coalesce(min(max(task_waves, 1) * cores, 2**31 - 1))


def prepare_task_input(
    docs: DataFrame, text: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the ``carry`` columns with positional aliases, then ``text`` as valid, non-null UTF-8.

    Also lowers the session's Arrow batch size unless it is already set, because text fills batches
    to the size limit and a Python worker holds two or three batches at a time.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, "8m")
    passthrough = [column(name).alias(f"carried_{i}") for i, name in enumerate(carry)]
    return spread(docs).select(
        *passthrough, make_valid_utf8(text_or_empty(text)).alias("text")
    )


def task_schema(
    df: DataFrame, n_passthrough: int, added_columns: Mapping[str, str]
) -> StructType:
    """Build a schema from the leading fields of ``df`` and ``added_columns`` name-type pairs."""
    return StructType(
        [*df.schema.fields[:n_passthrough], *StructType.fromDDL(to_ddl(added_columns))]
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``chunk_bytes`` of data in the last column."""
    for batch in batches:
        # Add a fixed per-row overhead so the row count is bounded even when rows are empty.
        sizes = pc.binary_length(batch.columns[-1]).to_numpy() + 64
        n_chunks = max(round(sizes.sum() / chunk_bytes), 1)
        chunk_ids = lengths_to_bounds(sizes)[:-1] * n_chunks // max(sizes.sum(), 1)
        for start, end in pairwise(run_bounds(chunk_ids).tolist()):
            yield batch[start:end]
        release_memory()


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    added_columns: Mapping[str, str],
    text: str,
    carry: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``carry`` columns plus the ``added_columns`` ``func`` computes per text chunk."""
    carry = passthrough_columns(carry, added_columns)
    added_names = list(added_columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            *passthrough, texts = chunk.columns
            yield pa.record_batch(
                [*passthrough, *func(texts)], chunk.schema.names[:-1] + added_names
            )

    input_df = prepare_task_input(docs, text, carry)
    return input_df.mapInArrow(
        map_batches, task_schema(input_df, len(carry), added_columns)
    ).toDF(*carry, *added_names)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray], text: str
) -> DataFrame:
    """Return the rows whose text satisfies the vectorized ``predicate``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield chunk.drop_columns("text").filter(predicate(chunk["text"]))

    input_df = prepare_task_input(docs, text, docs.columns)
    return input_df.mapInArrow(filter_batches, input_df.drop("text").schema).toDF(
        *docs.columns
    )


def low_disk_usage_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return temporary_settings(spark, settings)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it is computed once and survives executor loss."""
    with low_disk_usage_conf(df.sparkSession):
        return materialize_to_parquet(df)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit. Assumes fixed-width rows."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def row_key_columns(key: str, text: str) -> list[Column]:
    """Return the key (``id``, ``text_hash``), which distinguishes rows with null or reused ids."""
    return [
        column(key).cast("long").alias("id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    ]


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, key: str, text: str
) -> DataFrame:
    """Filter ``docs`` by keep/drop decisions, deduplicating the rows marked to keep.

    ``decisions`` contains the ``row_key_columns`` and a ``stays`` flag for a subset of rows. Rows
    without a decision are kept.
    """
    affected_keys = stored(
        decisions.groupBy(struct("id", "text_hash").alias("identity"))
        .agg(*to_named_columns(stays="bool_or(stays)", n="count(*)"))
        .filter("NOT stays OR n > 1")
    )
    n_affected, n_duplicated = affected_keys.selectExpr(
        "count(*)", "count_if(stays)"
    ).first()
    affected_keys = broadcast_if_small(affected_keys, n_affected)
    row_key = struct(*row_key_columns(key, text))
    keyed_df = docs.select(struct("*").alias("row"), row_key.alias("identity"))
    result_df = keyed_df.join(affected_keys, "identity", "left_anti")
    if n_duplicated:
        duplicate_groups = keyed_df.join(
            affected_keys.filter("stays"), "identity", "left_semi"
        ).groupBy("identity")
        result_df = result_df.unionByName(
            duplicate_groups.agg(*to_named_columns(row="min_by(row, string(row))"))
        )
    return result_df.select("row.*")
