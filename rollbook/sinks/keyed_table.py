"""Upserts and deletes on plain Parquet, which has no MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.storage import Storage

_VERSION = "table_version"
_DELETED = "is_deletion"


class KeyedTable:
    """A merge-on-read table of versioned change sets. Each key's rows come from the latest version containing it.

    A merge writes only its changes, never modifies earlier files, and becomes visible only once its
    commit marker exists. Merges are therefore atomic and idempotent.
    Every ``compact_every`` merges the table is compacted into a full snapshot, which bounds read cost.
    Compaction also starts a new generation of markers, so finding live commits stays fast as history grows.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.compact_every = compact_every
        self._storage = Storage(spark, location)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        commits = self._live_commits()
        return int(commits[-1].partition(".")[0]) + 1 if commits else 0

    def exists(self) -> bool:
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        live_commits = self._live_commits()
        if not live_commits:
            raise FileNotFoundError(f"nothing has been merged into {self.location}")
        df = self.spark.read.parquet(*self._folders(live_commits))
        if len(live_commits) > 1:
            # Only later commits, which are usually small, can supersede a row, so skip aggregating the base commit.
            changes_df = self.spark.read.schema(df.schema).parquet(
                *self._folders(live_commits[1:])
            )
            latest_df = changes_df.groupBy(*self.keys).agg(
                F.max(_VERSION).alias("newest")
            )
            is_superseded = [
                df[key].eqNullSafe(latest_df[key]) for key in self.keys
            ] + [df[_VERSION] < latest_df["newest"]]
            df = df.join(latest_df, is_superseded, "left_anti")
        return df.filter(~F.col(_DELETED)).drop(_VERSION, _DELETED)

    def changes(self, version: int, *, with_deletions: bool = False) -> DataFrame:
        """Return the rows written by the merge at ``version``."""
        df = self.spark.read.parquet(
            *self._folders([_format_commit_name(version, "changes")])
        )
        return (df if with_deletions else df.filter(~F.col(_DELETED))).drop(
            _VERSION, _DELETED
        )

    def merge(
        self, changes_df: DataFrame, version: int, delete_when: Column | None = None
    ) -> bool:
        """Upsert ``changes_df``, replacing all rows for its keys. Rows matching ``delete_when`` become tombstones.

        Returns False without writing if the table has already reached ``version``.
        """
        if version < self.next_version():
            return False
        self._commit(changes_df, version, "changes", delete_when)
        if len(self._live_commits()) > self.compact_every:
            self._commit(self.read(), version, "whole")
        return True

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Replace all rows for ``keys`` with ``df``, deleting keys with no replacement, and return the written rows."""
        version = self.next_version()
        tombstones_df = keys.select(*self.keys).withColumn(_DELETED, F.lit(True))
        self.merge(
            df.unionByName(tombstones_df, allowMissingColumns=True),
            version,
            F.col(_DELETED),
        )
        return self.changes(version)

    def obsolete_folders(self) -> list[str]:
        """Return the folders superseded by compaction, which the storage retention policy can expire."""
        live_commits = self._live_commits()
        markers = (
            self._storage.names_in(self._markers(generation))
            for generation in range(self._generation()[0] + 1)
        )
        return self._folders(
            [name for names in markers for name in names if name not in live_commits]
        )

    def _commit(
        self,
        df: DataFrame,
        version: int,
        commit_type: str,
        delete_when: Column | None = None,
    ) -> None:
        commit_name = _format_commit_name(version, commit_type)
        is_deleted = (
            F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)
        )
        versioned_df = df.withColumns(
            {_DELETED: is_deleted, _VERSION: F.lit(version).cast("long")}
        )
        versioned_df.write.mode("overwrite").parquet(f"{self.location}/{commit_name}")
        generation = self._generation()[0] + (commit_type == "whole")
        self._storage.create_marker(f"{self._markers(generation)}/{commit_name}")

    def _markers(self, generation: int) -> str:
        return f"{self.location}/_commits" + (f"_{generation}" if generation else "")

    def _generation(self) -> tuple[int, list[str]]:
        """Return the latest generation number and its markers, using exponential search to avoid a full listing."""
        latest, step = 0, 1
        while self._storage.exists(self._markers(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._storage.exists(self._markers(latest + step))
        markers = self._storage.names_in(self._markers(latest))
        # A compaction may have failed after creating the folder but before writing its first marker.
        return (
            (latest, markers)
            if markers or not latest
            else (latest - 1, self._storage.names_in(self._markers(latest - 1)))
        )

    def _live_commits(self) -> list[str]:
        _, commits = self._generation()
        latest_snapshot = max(
            (name for name in commits if name.endswith(".whole")), default=""
        )
        return [name for name in commits if name >= latest_snapshot]

    def _folders(self, commits: Sequence[str]) -> list[str]:
        return [f"{self.location}/{name}" for name in commits]


def _format_commit_name(version: int, commit_type: str) -> str:
    """Return a commit name that sorts by version, with a version's 'whole' snapshot after its 'changes'."""
    return f"{version:019d}.{commit_type}"
