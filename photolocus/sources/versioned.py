"""A keyed Parquet table that supports atomic updates without a table format on the classpath.

Each write goes to a new version directory and is committed once that directory is marked complete, so
a failed write leaves the previous state readable. An upsert writes only its own rows, regardless of
table size. Changes are merged with the latest snapshot on read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from photolocus.operators.dedup import keep_last
from photolocus.sources.folders import (
    list_complete_versions,
    mark_complete,
    get_version_path,
)

SNAPSHOTS, CHANGES = "snapshots", "changes"
# Compact into a new snapshot after this many upserts, to keep reads fast under a long-running stream.
MAX_CHANGES = 100


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table at ``path``, unique on its non-null ``keys``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def _folder(self, kind: str, version: int) -> str:
        return get_version_path(f"{self.path}/{kind}", version)

    def _state(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version (-1 if none) and the change versions committed after it."""
        snapshot_version = max(
            list_complete_versions(self.spark, f"{self.path}/{SNAPSHOTS}"), default=-1
        )
        return snapshot_version, list_complete_versions(
            self.spark, f"{self.path}/{CHANGES}", after=snapshot_version
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        df.select(self.schema.names).write.parquet(
            self._folder(kind, version), "overwrite"
        )
        mark_complete(self.spark, self._folder(kind, version))

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        snapshot_version, change_versions = self._state()
        return max(change_versions, default=snapshot_version)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table contents with ``df``."""
        self._write(df, SNAPSHOTS, self.version() + 1)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        Streams pass their batch id as ``version``, which makes batch retries idempotent.
        """
        latest_version = self.version()
        if version is None or version > latest_version:
            self._write(df, CHANGES, latest_version + 1 if version is None else version)
        else:
            # A stateful stream commits its state only when the batch is consumed.
            df.write.save(format="noop", mode="overwrite")
        self.compact(MAX_CHANGES)

    def compact(self, min_changes: int = 1) -> None:
        """Merge the changes into a new snapshot, after which older versions are no longer read."""
        _, change_versions = self._state()
        if len(change_versions) >= min_changes:
            self._write(self.read(), SNAPSHOTS, change_versions[-1])

    def entries(self) -> DataFrame:
        """Return the unmerged rows of the latest snapshot and all later changes. Supports predicate pushdown."""
        snapshot_version, change_versions = self._state()
        snapshot_paths = (
            [self._folder(SNAPSHOTS, snapshot_version)] if snapshot_version >= 0 else []
        )
        return self.spark.read.schema(self.schema).parquet(
            *snapshot_paths, *[self._folder(CHANGES, v) for v in change_versions]
        )

    def read(self) -> DataFrame:
        """Return the current table contents. Later writes do not affect the result."""
        snapshot_version, change_versions = self._state()
        reader = self.spark.read.schema(self.schema)
        snapshot_df = (
            reader.parquet(self._folder(SNAPSHOTS, snapshot_version))
            if snapshot_version >= 0
            else reader.parquet()
        )
        if not change_versions:
            return snapshot_df
        changelog_df = self.spark.read.schema(
            StructType([*self.schema, StructField("version", LongType())])
        ).load(
            [self._folder(CHANGES, version) for version in change_versions],
            "parquet",
            basePath=f"{self.path}/{CHANGES}",
        )
        updates_df = keep_last(changelog_df, self.keys, ["version"]).drop("version")
        if snapshot_version < 0:
            return updates_df
        return updates_df.unionByName(
            snapshot_df.join(
                updates_df.select(*self.keys), list(self.keys), "left_anti"
            )
        )


class CountTable(VersionedTable):
    """A table whose non-key columns are counts. Upserts increment them, so a negative count is a retraction.

    Keys may be null. Files are sorted by the keys to enable data skipping for filters on the first key.
    """

    def net(self, entries: DataFrame) -> DataFrame:
        """Sum the counts in ``entries`` per key, dropping keys whose totals are all zero."""
        count_cols = [name for name in self.schema.names if name not in self.keys]
        totals = entries.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        return totals.filter(" OR ".join(f"{name} <> 0" for name in count_cols))

    def read(self) -> DataFrame:
        return self.net(self.entries())

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        super()._write(df.sortWithinPartitions(*self.keys), kind, version)
