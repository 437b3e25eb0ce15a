"""Run stream operators as Spark jobs per micro-batch, with state tables next to the checkpoint.

The state store sends all rows for a key to one task, and a single skewed track can make up a third
of a backlog. Processing a micro-batch as a static DataFrame lets the batch operators distribute
that track across the cluster.

Every write is idempotent on its batch label, and a batch reads the state version preceding that
label. A batch's writes can therefore run concurrently, and retrying it after a failure at any step
gives the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from trackweave.operators.frames import derive
from trackweave.operators.tracking import AdvanceResult, Tracker
from trackweave.schemas import STATE_COLUMNS
from trackweave.sources.scratch import scratch_scope
from trackweave.sources.versioned import Clustering, VersionedTable

_BY_TRACK_NUMBER = Clustering("_track_number", span=1 << 16)


class Batch:
    """A micro-batch of ``rows``. An empty batch with ``is_last`` set signals the end of input."""

    def __init__(
        self, rows: DataFrame, label: str, folder: str, is_last: bool = False
    ) -> None:
        self.rows = rows
        self.label = label
        self.folder = folder
        self.is_last = is_last
        self._pool = ThreadPoolExecutor()
        self._writes: list[Future] = []

    def process(self, batch_fn: Callable[[Batch], None]) -> None:
        """Call ``batch_fn``, wait for its writes to finish, and free its intermediate results."""
        with scratch_scope(), self._pool:
            batch_fn(self)
            for future in self._writes:
                future.result()

    def meanwhile(
        self, write_fn: Callable[[DataFrame, str], None], df: DataFrame
    ) -> None:
        """Write ``df`` asynchronously under this batch's label."""
        thread_target = inheritable_thread_target(df.sparkSession)(write_fn)
        self._writes.append(self._pool.submit(thread_target, df, self.label))

    def memory(self, name: str, keys: Sequence[str] = ()) -> OperatorState:
        table = VersionedTable(
            self.rows.sparkSession,
            f"{self.folder}/{name}",
            keys,
            clustering=_BY_TRACK_NUMBER,
        )
        return OperatorState(table, self)

    def track(
        self,
        tracker: Tracker = Tracker(),
        outputs: Sequence[str] = STATE_COLUMNS,
        carry: Sequence[str] = (),
    ) -> AdvanceResult:
        """Advance each track's filter with this batch, resuming from state that never expires.

        Each track's readings must arrive in ``seq`` order across batches, but can be in any order
        within a batch. Estimates then match the batch tracker's, regardless of batch boundaries.
        """
        filter_state = self.memory("filters", tracker.keys)
        result = tracker.advance(
            self.rows, filter_state.recall(self.rows), outputs, carry
        )
        filter_state.update(result.states)
        return result


class OperatorState:
    """State that an operator persists between micro-batches."""

    def __init__(self, table: VersionedTable, batch: Batch) -> None:
        self._table, self._batch = table, batch

    def recall(self, keys_df: DataFrame | None = None) -> DataFrame | None:
        """Read the previous state, restricted to the keys in ``keys_df`` if given.

        Returns None in the first batch.
        """
        snapshot = self._table.before(self._batch.label)
        if not snapshot.exists():
            return None
        if keys_df is None or not snapshot.keys:
            return snapshot.read().drop(_BY_TRACK_NUMBER.column)
        lookup_keys = self._numbered(keys_df.select(*snapshot.keys).distinct())
        return snapshot.lookup(lookup_keys).drop(_BY_TRACK_NUMBER.column)

    def update(self, df: DataFrame) -> None:
        """Upsert the state for the tracks in ``df``, leaving other tracks unchanged."""
        self._batch.meanwhile(self._table.upsert, self._numbered(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire state with ``df``."""
        self._batch.meanwhile(self._table.replace, self._numbered(df))

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Add the key's numeric suffix as a column. Sequential IDs let lookups skip old tracks."""
        key = f"string(`{self._table.keys[-1]}`)" if self._table.keys else "''"
        suffix = (
            f"nvl(try_cast(regexp_extract({key}, '[0-9]{{1,18}}$', 0) AS BIGINT), 0)"
        )
        return derive(df, **{_BY_TRACK_NUMBER.column: suffix})
