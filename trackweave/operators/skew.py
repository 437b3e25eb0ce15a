"""Size tasks by row count and detect hot keys that have too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_type

from trackweave.functions.numbers import quote_columns
from trackweave.operators.frames import derive, to_named_columns, null_safe_join
from trackweave.sources.scratch import materialize

PIECE_COLUMN = "_piece"

_MAX_BROADCAST_ROWS = 100_000

# monotonically_increasing_id() stores the row index in this many bits, below the partition ID.
_ROW_BITS = 33

# Beyond this many tasks per core, tasks grow instead, up to _MAX_FILL times their target size.
_TARGET_TASK_WAVES = 4
_MAX_FILL = 16


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than ``task_rows`` rows each, and ``n_rows`` rows in total."""

    keys: tuple[str, ...]
    found: DataFrame
    n_rows: int
    task_rows: int
    n_tasks: int

    def excluded_from(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.found, self.keys, "anti")

    def taken_from(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.found, self.keys, "semi")

    def cut(self, hot_rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Split hot-key rows into sorted, bounded pieces, with ``PIECE_COLUMN`` increasing per key.

        Range boundaries are sampled, so they may differ each time the result is evaluated.
        """
        partitioned = hot_rows.repartitionByRange(self.n_tasks, *self.keys, *order)
        ordered = partitioned.sortWithinPartitions(*self.keys, *order)
        numbered = ordered.withColumn(PIECE_COLUMN, monotonically_increasing_id())
        row_index = f"({PIECE_COLUMN} % {1 << _ROW_BITS})"
        piece_rows = math.ceil(1.5 * self.task_rows)
        return derive(
            numbered,
            **{
                PIECE_COLUMN: f"{PIECE_COLUMN} - {row_index} + {row_index} div {piece_rows}"
            },
        )

    def spread(self, df: DataFrame, piece_id: str) -> DataFrame:
        """Restore the balanced partitioning that ``cut`` encoded in ``piece_id``."""
        return df.repartitionById(
            self.n_tasks, expr(f"int(shiftright({piece_id}, {_ROW_BITS}))")
        )

    def shared(self, summary: DataFrame) -> DataFrame:
        """Broadcast a narrow table with a few rows per key or piece, if it is small enough."""
        can_broadcast = self.n_rows / self.task_rows <= _MAX_BROADCAST_ROWS
        return broadcast(summary) if can_broadcast else summary


class KeyStats(NamedTuple):
    """The number of tasks needed for the non-skewed keys, and the hot keys, if any."""

    n_tasks: int
    hot: HotKeys | None


def compute_key_stats(df: DataFrame, keys: Sequence[str], task_rows: int) -> KeyStats:
    """Count rows per key once, reading only the keys and pre-aggregating before the shuffle."""
    counts = df.groupBy(*keys).agg(*to_named_columns(_rows="count(*)"))
    hot_key = f"if(_rows > {task_rows}, struct({quote_columns(keys)}), NULL)"
    sizes = counts.groupBy(*to_named_columns(hot_key=hot_key)).agg(
        *to_named_columns(n="sum(_rows)")
    )
    collected = sizes.limit(_MAX_BROADCAST_ROWS + 1).collect()
    if can_broadcast := len(collected) <= _MAX_BROADCAST_ROWS:
        n_rows = sum(row.n for row in collected)
        n_hot_rows = sum(row.n for row in collected if row.hot_key)
    else:
        sizes = materialize(sizes)
        n_rows, n_hot_rows = sizes.selectExpr(
            "sum(n)", "sum(nvl2(hot_key, n, 0))"
        ).first()
    n_tasks = tasks_for(df.sparkSession, n_rows - n_hot_rows, task_rows)
    if not n_hot_rows:
        return KeyStats(n_tasks, None)
    if can_broadcast:
        table = pa.Table.from_struct_array(
            pa.array(collected, to_arrow_type(sizes.schema))
        )
        sizes = broadcast(df.sparkSession.createDataFrame(table))
    hot_keys = sizes.where("hot_key IS NOT NULL").select("hot_key.*")
    n_hot_tasks = tasks_for(df.sparkSession, n_hot_rows, task_rows, min_fill=0.2)
    return KeyStats(
        n_tasks, HotKeys(tuple(keys), hot_keys, n_hot_rows, task_rows, n_hot_tasks)
    )


def tasks_for(
    spark: SparkSession, n_rows: int, task_rows: int, min_fill: float = 0.02
) -> int:
    """Return the number of tasks for ``n_rows`` rows, given a target of ``task_rows`` per task.

    The count is a multiple of the core count, unless tasks would be less than ``min_fill`` full.
    It is at least two, so that small and large inputs use the same query plan.
    """
    base_tasks = n_rows / task_rows
    cores = spark.sparkContext.defaultParallelism
    waves = min(
        base_tasks / cores, max(_TARGET_TASK_WAVES, base_tasks / cores / _MAX_FILL)
    )
    return max(2, min(cores * math.ceil(waves), math.ceil(base_tasks / min_fill)))
