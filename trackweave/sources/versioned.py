"""Versioned Parquet tables with atomic replace, append and upsert."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from trackweave.functions.numbers import quote_columns
from trackweave.operators.frames import derive, to_named_columns, null_safe_join
from trackweave.sources.folders import Folder

_METADATA_COLUMNS = ("_version", "_removed")
_MAX_RANGES = 64


class Clustering(NamedTuple):
    """An integer clustering column. Each commit touches only a few buckets of width ``span``."""

    column: str
    span: int


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str
    label: str

    @property
    def tier(self) -> int:
        return (
            int(self.kind.removeprefix("fold")) if self.kind.startswith("fold") else 0
        )


class VersionedTable:
    """A single-writer table stored as one Parquet folder per commit.

    A commit becomes visible once its marker file exists in ``_commits``, so an interrupted write
    leaves the table unchanged. An optional label, such as a batch id, acts as an idempotency key: a
    second commit with the same label is ignored. Files are never deleted; see ``obsolete_folders``.

    A table supports either appends or upserts. An upsert writes only its own rows. Once there are
    more than ``compact_every`` upserts, they are compacted into one ``fold`` commit. Each tier is
    compacted into the next at the same threshold, keeping write amplification low over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        compact_every: int = 16,
        clustering: Clustering | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.compact_every = compact_every
        self.clustering = clustering
        self._log = Folder(spark, f"{path}/_commits")
        self._commits = [_parse_commit(name) for name in self._log.names()]
        self._schema = None

    def exists(self) -> bool:
        return bool(self._commits)

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits)

    def before(self, label: str) -> VersionedTable:
        """Return the table as it was before the commit with this label, if any. For reads only."""
        snapshot = copy.copy(self)
        versions = (commit.version for commit in self._commits if commit.label == label)
        snapshot._commits = self._commits[: next(versions, None)]
        return snapshot

    def read(self) -> DataFrame:
        """Read the table as of when it was opened, plus any commits made by this instance."""
        return (
            self._newest(self._live()).filter("NOT _removed").drop(*_METADATA_COLUMNS)
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows matching ``lookup_df`` on all its columns, which must be immutable per key.

        On a clustered table, these must include the clustering column, used for data skipping.
        """
        active_commits = self._live()
        df = self._scan(active_commits)
        if self.clustering and len(self._commits) > 2:
            df = df.filter(self._within_spans_of(lookup_df))
        df = null_safe_join(df, lookup_df, lookup_df.columns, "semi")
        if len(active_commits) > 1:
            max_version = f"max(_version) OVER (PARTITION BY {quote_columns(self.keys) or 'true'})"
            df = derive(df, _removed=f"_removed OR _version < {max_version}")
        return df.filter("NOT _removed").drop(*_METADATA_COLUMNS)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        commits = [commit for commit in self._commits if commit.label == label]
        return self._scan(commits).filter("NOT _removed").drop(*_METADATA_COLUMNS)

    def replace(self, df: DataFrame, label: str = "") -> None:
        self._commit("snapshot", derive(df, _removed="false"), label)

    def append(self, df: DataFrame, label: str = "") -> None:
        self._commit("append", derive(df, _removed="false"), label)

    def upsert(
        self, df: DataFrame, label: str = "", clear: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys found only in ``clear``."""
        changes = derive(df, _removed="false")
        if clear is not None:
            tombstones = derive(clear.select(*self.keys), _removed="true")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit("upsert", changes, label)
        self._fold()

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by a snapshot or compaction, for a retention job to delete."""
        active_commits = set(self._live())
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._commits
            if commit not in active_commits
        ]

    def _fold(self) -> None:
        active_commits = self._live()
        tier_commits = [
            commit
            for commit in active_commits
            if commit.tier == active_commits[-1].tier
        ]
        if len(tier_commits) > self.compact_every:
            df = self._newest(tier_commits).filter(
                "NOT _removed" if tier_commits == active_commits else "true"
            )
            if cluster_by := self.clustering and self.clustering.column:
                df = df.repartitionByRange(cluster_by, *self.keys).sortWithinPartitions(
                    cluster_by
                )
            self._commit(f"fold{active_commits[-1].tier + 1}", df, "")
            self._fold()

    def _live(self) -> list[_Commit]:
        active_commits = []
        for commit in self._commits:
            while active_commits and (
                commit.kind == "snapshot" or active_commits[-1].tier < commit.tier
            ):
                active_commits.pop()
            active_commits.append(commit)
        return active_commits

    def _newest(self, commits: Sequence[_Commit]) -> DataFrame:
        df = self._scan(commits)
        if upserts := [commit for commit in commits[1:] if commit.kind != "append"]:
            changes_by_key = self._scan(upserts).groupBy(*self.keys)
            latest_versions = changes_by_key.agg(
                *to_named_columns(_newest="max(_version)")
            )
            df = null_safe_join(df, latest_versions, self.keys, "left")
            df = df.filter("_version >= coalesce(_newest, 0)").drop("_newest")
        return df

    def _within_spans_of(self, lookup_df: DataFrame) -> str:
        """Build a Parquet pushdown predicate, grouping buckets into a bounded number of ranges."""
        column, span = self.clustering
        by_slot = lookup_df.groupBy(
            *to_named_columns(slot=f"pmod(`{column}` div {span}, {_MAX_RANGES})")
        )
        ranges = by_slot.agg(
            *to_named_columns(low=f"min(`{column}`)", high=f"max(`{column}`)")
        ).collect()
        non_null_ranges = (row for row in ranges if row.slot is not None)
        predicates = [
            f"`{column}` >= {row.low}L AND `{column}` <= {row.high}L"
            for row in non_null_ranges
        ]
        return " OR ".join([*predicates, f"`{column}` IS NULL"])

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits))
        self._schema = df.schema
        return df

    def _commit(self, kind: str, df: DataFrame, label: str) -> None:
        if label and self.has(label):
            return
        commit = _Commit(len(self._commits), kind, uuid.uuid4().hex, label)
        df = derive(df, _version=f"{commit.version}L")
        df.write.parquet(f"{self.path}/{commit.folder}")
        self._log.touch(
            f"{commit.version:012d}-{kind}-{commit.folder}-{quote(label, safe='')}"
        )
        self._commits.append(commit)
        self._schema = df.schema


def _parse_commit(name: str) -> _Commit:
    version, kind, folder, label = name.split("-", 3)
    return _Commit(int(version), kind, folder, unquote(label))
