"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trackweave.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_PLAUSIBLE_BYTES = 2**256
_SCOPE: ContextVar[list[Folder]] = ContextVar("scratch_scope")


def is_local_master(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode."""
    path = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_master(spark):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="trackweave-")
        spark.conf.set(_CHECKPOINT_DIR_KEY, path)
    return path


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder, deleted when its ``scratch_scope`` or the application ends."""
    root = Folder(spark, get_checkpoint_folder(spark))
    _SCOPE.get([]).append(root)
    return root.create_temporary(f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the work folders created inside the block on exit. Intended for long-running jobs."""
    token = _SCOPE.set(parents := [])
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for parent in parents:
            parent.remove_temporaries()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``; for a plain scan, the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, for results that are reused."""
    # A checkpoint inherits the size estimate, which every join multiplies. In a loop its digit
    # count grows exponentially until planning stalls. Writing Parquet resets it to the true size.
    if estimated_bytes(rows) > _MAX_PLAUSIBLE_BYTES:
        return materialize_to_parquet(rows)
    spark = rows.sparkSession
    root = Folder(spark, get_checkpoint_folder(spark))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir or not Folder(spark, checkpoint_dir).uri().startswith(
        root.uri()
    ):
        spark.sparkContext.setCheckpointDir(root.path)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large results where each consumer reads a subset."""
    path = f"{create_work_folder(rows.sparkSession, 'stored')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
