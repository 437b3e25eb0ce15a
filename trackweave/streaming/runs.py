"""Start a job's streaming queries under one checkpoint folder, and signal the end of input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackweave.session import temporary_settings
from trackweave.sources.folders import Folder
from trackweave.sources.scratch import (
    materialize,
    is_local_master,
    get_checkpoint_folder,
)
from trackweave.streaming.batches import Batch

_END_OF_INPUT = "end_of_input"

_START_LOCK = threading.Lock()

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Track state never expires, so it belongs on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default manager spawns a process for every file that it renames.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming job, which resumes from ``checkpoint`` if there was an earlier run.

    ``until`` controls when the run ends: "stopped" runs until it is stopped, and "caught_up"
    processes the currently available input. "end_of_input" catches up and then flushes all
    buffered rows, after which the stream can't accept more input.

    ``state_partitions`` only takes effect on a job's first start, and defaults to the session's
    number of shuffle partitions.
    """

    checkpoint: str
    until: Literal["stopped", "caught_up", "end_of_input"] = "stopped"
    state_partitions: int | None = None

    def append(
        self, name: str, stream_df: DataFrame, output_path: str
    ) -> StreamingQuery:
        """Append a stream to a Parquet folder, exactly once."""
        writer = stream_df.writeStream.format("parquet").option("path", output_path)
        return self._start(stream_df.sparkSession, name, writer)

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        batch_fn: Callable[[Batch], None],
        holds_back: bool = False,
    ) -> StreamingQuery:
        """Materialize each micro-batch once, for ``batch_fn`` to process as a static DataFrame.

        Set ``holds_back`` if ``batch_fn`` buffers rows. At the end of input, this then waits for
        the query to catch up and runs a final, empty batch to flush them.
        """
        spark = stream_df.sparkSession
        state_path = f"{self.checkpoint}/{name}_memory"
        state_folder = Folder(spark, state_path)
        get_checkpoint_folder(
            spark
        )  # Resolve before the query copies the session's settings.
        if state_folder.contains(_END_OF_INPUT) and self.until != "end_of_input":
            raise ValueError(
                f"the stream at {self.checkpoint} has ended and can't take more input"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart from 0 under a new checkpoint; its new query ID keeps labels unique.
            session = batch_df.sparkSession
            query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch = Batch(
                materialize(batch_df), f"{query_id}-batch-{batch_id}", state_path
            )
            # Spark may have disabled AQE for the stream, but a micro-batch is a static DataFrame.
            with temporary_settings(session, {"spark.sql.adaptive.enabled": "true"}):
                batch.process(batch_fn)

        query = self._start(
            spark, name, stream_df.writeStream.foreachBatch(process_batch)
        )
        if holds_back and self.until == "end_of_input":
            await_all([query])
            if not state_folder.contains(_END_OF_INPUT):
                state_folder.touch(_END_OF_INPUT)
            empty_df = spark.createDataFrame([], stream_df.schema).limit(0)
            Batch(empty_df, f"{query.id}-end", state_path, is_last=True).process(
                batch_fn
            )
        return query

    def append_batches(
        self,
        name: str,
        stream_df: DataFrame,
        operator: Callable[[Batch], DataFrame],
        output_path: str,
        holds_back: bool = False,
    ) -> StreamingQuery:
        """Run ``operator`` via ``each_batch`` and append its output to Parquet, exactly once."""
        sink = Folder(stream_df.sparkSession, output_path).create()
        return self.each_batch(
            name,
            stream_df,
            lambda batch: sink.append_once(operator(batch), batch.label),
            holds_back,
        )

    def fixed(
        self, spark: SparkSession, name: str, compute_value: Callable[[], int]
    ) -> int:
        """Return an integer that is computed on the job's first start and reused on restarts."""
        folder = Folder(spark, f"{self.checkpoint}/{name}")
        if not folder.names():
            folder.touch(str(compute_value()))
        return int(folder.names()[0])

    def once(self, name: str, df: DataFrame) -> DataFrame:
        """Return a stream that emits ``df`` in one batch and doesn't repeat it after a restart."""
        spark = df.sparkSession
        folder = Folder(spark, f"{self.checkpoint}/{name}").create()
        if not folder.contains("rows"):
            folder.deliver(df, "rows")
        reader = spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(folder.path)

    def _start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        if self.until != "stopped":
            writer = writer.trigger(availableNow=True)
        # By default Spark launches a task per file in a batch, just to look up its size. A file
        # source reads this from the session that defined it on every batch, so it must stay set.
        if not spark.conf.get(_LISTING_PARALLELISM_KEY, None):
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
            )
        # A query takes its own copy of the session's settings when it starts.
        with _START_LOCK, temporary_settings(spark, self._settings(spark)):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/{name}"
            ).start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        """Return tuned defaults for settings the session leaves unset, plus this run's overrides."""
        parallelism = str(spark.sparkContext.defaultParallelism)
        defaults = dict(_ROCKSDB_STATE_CONF)
        if is_local_master(spark):
            defaults["spark.sql.shuffle.partitions"] = parallelism
        if Folder(spark, self.checkpoint).uri().startswith("file:"):
            defaults |= _LOCAL_CHECKPOINT_CONF
        settings = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to finish. If one fails, stop the others and raise its error."""
    try:
        active = list(queries)
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
