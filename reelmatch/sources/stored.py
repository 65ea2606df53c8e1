"""Parquet tables with atomic commits, so readers never see a partial write.

Each write stages data in a new directory, then publishes a small versioned JSON file in `_commits` that references it.
An interrupted job leaves an uncommitted directory, which readers ignore. Files are never overwritten.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmatch import filesystem


@dataclass(frozen=True)
class Commit:
    version: int
    folder: str
    is_snapshot: bool
    schema: dict
    note: dict | None
    # Number of immediately preceding versions compacted into this commit.
    absorbed: int = 0


@dataclass(frozen=True)
class PendingCommit:
    folder: filesystem.RunDirectory
    schema: StructType


class StoredTable:
    """A versioned table made up of its latest snapshot and subsequent appends. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known_versions: int | None = None
        self._own_folders: dict[int, filesystem.RunDirectory] = {}

    def next_version(self) -> int:
        """Return the next version number. Versions are contiguous from 0, so this is also the commit count."""
        if self._known_versions is None:
            file_names = filesystem.list_directory(self.spark, f"{self.path}/_commits")
            self._known_versions = sum(name.endswith(".json") for name in file_names)
        while filesystem.exists(self.spark, self._commit_path(self._known_versions)):
            self._known_versions += 1
        return self._known_versions

    def exists(self) -> bool:
        return self.next_version() > 0

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return the active commits, newest first, optionally as they were prior to version `before`."""
        active_commits = []
        version = len(range(self.next_version())[:before]) - 1
        while version >= 0:
            active_commits.append(self._read_commit(version))
            version = (
                -1
                if active_commits[-1].is_snapshot
                else version - 1 - active_commits[-1].absorbed
            )
        return active_commits

    def superseded_folders(self) -> list[str]:
        """List data directories that can be deleted because neither the current nor the previous version uses them."""
        versions = range(self.next_version())
        retained = {
            commit.version
            for before in (None, len(versions) - 1)
            for commit in self.commits(before)
        }
        folders = [
            f"{self.path}/{self._read_commit(version).folder}"
            for version in versions
            if version not in retained
        ]
        return [folder for folder in folders if filesystem.exists(self.spark, folder)]

    def note(self) -> dict | None:
        """Return the latest commit's metadata, such as the parameters used to build the table."""
        return (
            self._read_commit(self.next_version() - 1).note if self.exists() else None
        )

    def read(self, before: int | None = None) -> DataFrame:
        commits = self.commits(before)
        if not commits:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(commits[0].schema))
        return reader.parquet(*[f"{self.path}/{commit.folder}" for commit in commits])

    def replace(
        self,
        df: DataFrame,
        metadata: dict | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Replace the table's contents with `df` and read back the stored result."""
        self.publish(self.draft(df, partition_by), metadata, is_snapshot=True)
        return self.read().select(*df.columns)

    def append(self, df: DataFrame, metadata: dict | None = None) -> None:
        self.publish(self.draft(df), metadata)

    def draft(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> PendingCommit:
        """Stage `df` in a new directory, which readers ignore until it is published."""
        folder = filesystem.RunDirectory(
            self.spark, self.path, f"v{self.next_version():010d}"
        )
        df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
        return PendingCommit(folder, df.schema)

    def publish(
        self,
        pending: PendingCommit,
        metadata: dict | None,
        is_snapshot: bool = False,
        absorbed: int = 0,
    ) -> None:
        """Commit staged data as a full snapshot, or as an append that supersedes the last `absorbed` versions."""
        version = self.next_version()
        commit = Commit(
            version,
            pending.folder.name,
            is_snapshot,
            pending.schema.jsonValue(),
            metadata,
            absorbed,
        )
        filesystem.publish_text(
            self.spark, self._commit_path(version), json.dumps(asdict(commit))
        )
        self._own_folders[version] = pending.folder

    def ensure(self, metadata: dict, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table if `metadata` matches its latest commit; otherwise rebuild and store it."""
        if self.note() == json.loads(json.dumps(metadata)):
            return self.read()
        return self.replace(build(), metadata)

    def discard_superseded(self, keep_previous: bool = False) -> None:
        """Delete the data of superseded versions. Only directories written by this instance are removed."""
        version_cutoffs = [None, self.next_version() - 1] if keep_previous else [None]
        retained = {
            commit.version
            for before in version_cutoffs
            for commit in self.commits(before)
        }
        for version in self._own_folders.keys() - retained:
            self._own_folders.pop(version).remove()

    def _read_commit(self, version: int) -> Commit:
        return Commit(
            **json.loads(filesystem.read_text(self.spark, self._commit_path(version)))
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"


def overwrite_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Replace the table at `path` with `df` and read back the stored result."""
    return StoredTable(df.sparkSession, path).replace(df, partition_by=partition_by)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    return StoredTable(spark, path).read()
