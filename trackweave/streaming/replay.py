"""Replay a stored table, unchanged, through a streaming job for backtesting or backfills."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackweave.functions.numbers import double
from trackweave.operators.frames import derive
from trackweave.operators.skew import tasks_for
from trackweave.sources.folders import Folder
from trackweave.sources.scratch import create_work_folder
from trackweave.streaming.runs import StreamRun, await_all

_STATE_TASK_ROWS = 500_000


class Deliveries(NamedTuple):
    """Rows range-partitioned by ``order`` into deliveries.

    ``cuts`` holds the inclusive upper bound of every delivery except the last, in ascending order.
    """

    rows: DataFrame
    order: str
    cuts: list[int]
    mean_rows: int

    def each(self) -> Iterator[DataFrame]:
        lower_bounds = ["true", *(f"{self.order} > {bound}L" for bound in self.cuts)]
        upper_bounds = [*(f"{self.order} <= {bound}L" for bound in self.cuts), "true"]
        return (
            self.rows.filter(low).filter(high)
            for low, high in zip(lower_bounds, upper_bounds)
        )

    def numbered(self) -> DataFrame:
        """Return all rows with their ``delivery`` number."""
        return derive(self.rows, delivery=self._number(0, len(self.cuts)))

    def _number(self, first: int, last: int) -> str:
        """Build a SQL binary search for a row's delivery number, from ``first`` to ``last``."""
        if first == last:
            return str(first)
        middle = (first + last) // 2
        branches = f"{self._number(first, middle)}, {self._number(middle + 1, last)}"
        return f"if({self.order} <= {self.cuts[middle]}L, {branches})"


def split_into_deliveries(
    df: DataFrame, order: str, min_deliveries: int = 3, delivery_rows: int | None = None
) -> Deliveries:
    """Split ``df`` at quantiles of the integer ``order``, up to about ``delivery_rows`` each."""
    n_rows = df.count()
    n_deliveries = max(
        min_deliveries, math.ceil(n_rows / delivery_rows) if delivery_rows else 0
    )
    fractions = ", ".join(double(i / n_deliveries) for i in range(n_deliveries))
    [quantiles] = df.selectExpr(
        f"approx_percentile({order}, array({fractions}), {20 * n_deliveries})"
    ).first()
    return Deliveries(
        df, order, (quantiles or [0] * n_deliveries)[1:], n_rows // n_deliveries
    )


class Replay:
    """Delivers a table to a streaming source folder in chunks of ascending ``order``.

    Each delivery becomes one micro-batch. Jobs that process a batch as a static DataFrame handle
    any size, so there are only a few by default; ``delivery_rows`` limits their size for jobs that
    keep their tracks in the state store.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: str,
        min_deliveries: int = 3,
        delivery_rows: int | None = None,
    ) -> None:
        self.rows, self.order = rows, order
        self.min_deliveries = min_deliveries
        self.delivery_rows = delivery_rows
        self.folder = create_work_folder(rows.sparkSession, "replay")
        self.inbox = Folder(rows.sparkSession, f"{self.folder}/inbox").create()
        self.checkpoint, self.output = (
            f"{self.folder}/checkpoint",
            f"{self.folder}/output",
        )

    def stream(self) -> DataFrame:
        """Read the delivered rows as a stream with the table's schema."""
        reader = self.rows.sparkSession.readStream.schema(self.rows.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self.inbox.path)

    def through(self, job: Callable[[StreamRun], Sequence[StreamingQuery]]) -> None:
        """Run ``job`` after each delivery, restarting it from its checkpoint every time."""
        spark = self.rows.sparkSession
        staging_path = f"{self.folder}/staged"
        deliveries = split_into_deliveries(
            self.rows, self.order, self.min_deliveries, self.delivery_rows
        )
        deliveries.numbered().write.partitionBy("delivery").parquet(staging_path)
        entries = Folder(spark, staging_path).names()
        delivery_ids = sorted(
            int(name.removeprefix("delivery=")) for name in entries if "=" in name
        )
        if not delivery_ids:
            # An empty delivery still makes the job create its tables.
            self.inbox.deliver(self.rows, "delivery-0")

        n_partitions = tasks_for(
            spark, deliveries.mean_rows, _STATE_TASK_ROWS, min_fill=0.004
        )
        for delivery_id in delivery_ids:
            self.inbox.move_in(
                f"{staging_path}/delivery={delivery_id}", f"delivery-{delivery_id}"
            )
            if delivery_id != delivery_ids[-1]:
                await_all(job(StreamRun(self.checkpoint, "caught_up", n_partitions)))
        await_all(job(StreamRun(self.checkpoint, "end_of_input", n_partitions)))
