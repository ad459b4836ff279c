"""A file-based table with atomic commits, so an interrupted job never exposes a partial write."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from metamart.schemas import enforce_schema, parse_schema
from metamart.storage.filesystem import PARQUET_CODEC, HadoopFolder, empty_dataframe

# A merge compacts the table once there are this many change sets, or once their total size reaches the base snapshot's.
MAX_CHANGE_SETS = 200

_FULL = "full"
_EMPTY = "empty"
_CHANGES = "changes"
_CHANGE_COLUMNS = parse_schema("_version:int _removed_owner")


class _Commit(NamedTuple):
    folder: str
    version: int
    kind: str
    size: int


@dataclass(frozen=True)
class StoredTable:
    """A versioned merge-on-read table with one subfolder per write, named ``<version>-<kind>-<attempt>``.

    A write is committed once a marker with its name and size exists in ``_commits``; until then readers see the
    previous version. ``replace`` writes a full snapshot, while ``merge`` writes a change set that ``read`` applies.
    Files are never deleted, so concurrent readers are safe. Concurrent writers are not supported.

    ``owners`` lists the string columns that a merge matches on to delete rows, such as a key or a datasource.
    """

    spark: SparkSession
    path: str
    schema: StructType
    owners: Sequence[str] = ()
    file_format: str = "parquet"

    @classmethod
    def save(cls, df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
        """Overwrite the table at ``path`` with ``df`` and read it back."""
        table = cls(df.sparkSession, path, df.schema, file_format=file_format)
        table.replace(df)
        return table.read()

    def version(self) -> int:
        """Return the number of commits, or 0 if the table does not exist."""
        return max((commit.version for commit in self._writes_in_use()), default=0)

    def folders_in_use(self) -> list[str]:
        """Return the subfolders that make up the current version."""
        return [
            commit.folder for commit in self._writes_in_use() if commit.kind != _EMPTY
        ]

    def superseded_folders(self) -> list[str]:
        """Return the subfolders of superseded versions, which can be expired once their readers have finished."""
        base_version = min(
            (commit.version for commit in self._writes_in_use()), default=0
        )
        return [
            commit.folder
            for commit in self._writes()
            if commit.version < base_version and commit.kind != _EMPTY
        ]

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later writes. It is empty if the table has never been written."""
        commits = self._writes_in_use()
        df = self._load(commits, _FULL, self.schema)
        if len(commits) <= 1:
            return df
        changes_df = self._load(
            commits, _CHANGES, StructType([*self.schema, *_CHANGE_COLUMNS])
        )
        tombstones_df = (
            changes_df.filter("_removed_owner is not null")
            .groupBy("_removed_owner")
            .max("_version")
        )
        df = df.unionByName(
            changes_df.filter("_removed_owner is null"), allowMissingColumns=True
        )
        for owner_column in self.owners:
            joined_df = df.join(
                tombstones_df.toDF(owner_column, "_removed_at"), owner_column, "left"
            )
            df = joined_df.filter(
                "_removed_at is null or _version >= _removed_at"
            ).drop("_removed_at")
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame, **write_options: str) -> None:
        """Overwrite the table with ``df``."""
        self._commit(_FULL, enforce_schema(df, self.schema), **write_options)

    def clear(self) -> None:
        """Truncate the table."""
        self._commit(_EMPTY, None)

    def merge(self, df: DataFrame, remove: DataFrame, **write_options: str) -> None:
        """Atomically delete rows where any owner column matches the single-column ``remove``, and insert ``df``."""
        df = enforce_schema(df, self.schema)
        if self._is_due_for_rewrite():
            retained_df = self.read()
            for owner_column in self.owners:
                retained_df = retained_df.join(
                    remove.toDF(owner_column), owner_column, "left_anti"
                )
            self.replace(retained_df.unionByName(df), **write_options)
        else:
            changes_df = df.unionByName(
                remove.toDF("_removed_owner"), allowMissingColumns=True
            )
            self._commit(
                _CHANGES,
                changes_df.withColumn("_version", lit(self.version() + 1)),
                **write_options,
            )

    def _is_due_for_rewrite(self) -> bool:
        commits = self._writes_in_use()
        changes_size = sum(commit.size for commit in commits if commit.kind == _CHANGES)
        return (
            not commits
            or len(commits) > MAX_CHANGE_SETS
            or changes_size >= commits[-1].size
        )

    def _commits(self) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/_commits")

    def _writes(self) -> Iterator[_Commit]:
        for marker in self._commits().markers():
            version, kind, attempt, size = marker.split("-")
            yield _Commit(
                f"{self.path}/{version}-{kind}-{attempt}", int(version), kind, int(size)
            )

    def _writes_in_use(self) -> list[_Commit]:
        """Return the commits back to and including the latest overwrite or truncate, newest first."""
        commits = []
        for commit in self._writes():
            commits.append(commit)
            if commit.kind != _CHANGES:
                break
        return commits

    def _load(self, commits: list[_Commit], kind: str, schema: StructType) -> DataFrame:
        folders = [commit.folder for commit in commits if commit.kind == kind]
        return (
            self.spark.read.load(folders, self.file_format, schema)
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def _commit(self, kind: str, df: DataFrame | None, **write_options: str) -> None:
        folder_name = f"{self.version() + 1:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        size = 0
        if df is not None:
            codec_options = (
                {"compression": PARQUET_CODEC} if self.file_format == "parquet" else {}
            )
            df.write.save(
                f"{self.path}/{folder_name}",
                self.file_format,
                **(codec_options | write_options),
            )
            size = HadoopFolder(self.spark, f"{self.path}/{folder_name}").size()
        self._commits().add_marker(f"{folder_name}-{size}")
