"""Folder operations on the session's configured Hadoop file system."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# By default, the file stream source ignores files over a week older than the newest it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for a single folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._made: set[str] = set()
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> Folder:
        self._fs.mkdirs(self._at())
        return self

    def create_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        if self.contains(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        self._made.add(name)
        return f"{self.path}/{name}"

    def remove_temporaries(self) -> None:
        """Delete the subfolders that this instance created with ``create_temporary``."""
        while self._made:
            temp_path = self._at(self._made.pop())
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at()).toUri().toASCIIString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names of this folder or a subfolder; empty if it doesn't exist."""
        if not self.contains(subfolder):
            return []
        statuses = self._fs.listStatus(self._at(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._fs.create(self._at(name), False).close()

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this folder with a rename, so that it appears atomically."""
        if self.contains(name) or not self._fs.rename(
            self._path_class(source), self._at(name)
        ):
            raise OSError(f"could not move {source} to {self.path}/{name}")

    def deliver(self, df: DataFrame, name: str) -> None:
        """Atomically write ``df`` as a new Parquet subfolder."""
        staging_path = f"{self.path}/_{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        self.move_in(staging_path, name)

    def append_once(
        self, df: DataFrame, label: str, kind: str = "parquet", **options
    ) -> None:
        """Idempotently append ``df`` as part files. Reusing a label only completes that append."""
        batch_dir = f"_appended/{quote(label, safe='')}"
        if not self.contains(batch_dir):
            staging_path = f"{self.path}/_appended/{uuid.uuid4().hex}"
            df.write.format(kind).options(**options).save(staging_path)
            self.move_in(staging_path, batch_dir)
        for name in self.names(batch_dir):
            if name.startswith("part-"):
                self.move_in(f"{self.path}/{batch_dir}/{name}", name)

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")
