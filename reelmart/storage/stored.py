"""Parquet tables with atomic writes.

Every write goes to a new subfolder and is committed by creating an empty marker of the same name
in ``_commits``. Nothing is modified in place, so a failed write leaves the table unchanged, a job
may overwrite a table that it is reading, and running queries keep their files. A table supports
only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from reelmart.storage import files
from reelmart.storage.scratch import scratch_folder

MAX_FOLDERS = 16

Merge = Callable[[DataFrame], DataFrame]


def folders_to_keep(
    spark: SparkSession, paths: Sequence[str], max_folders: int = MAX_FOLDERS
) -> int:
    """Return how many of a table's oldest folders to exclude from compaction.

    The rest should be compacted into one. A folder is included only once the newer ones add up to
    half its size, so a row is rewritten a logarithmic number of times as the table grows.
    """
    if len(paths) <= max_folders:
        return len(paths)
    sizes = [files.size(spark, path) for path in paths]
    keep = len(paths) - 2
    while keep and sizes[keep - 1] <= 2 * sum(sizes[keep:]):
        keep -= 1
    return keep


class Commit(NamedTuple):
    """A committed write: its version, the next unapplied load number, and its folder."""

    version: int
    next_load: int
    path: str


class CommitLog:
    """The ordered log of committed writes under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> list[Commit]:
        """Return the active (not superseded) commits, oldest first."""
        commits = []
        for name in files.list_names(self.spark, f"{self.folder}/_commits"):
            version, num_retained, next_load = map(int, name.split("-")[:3])
            commits[num_retained:] = [
                Commit(version, next_load, f"{self.folder}/{name}")
            ]
        return commits

    def paths(self) -> list[str]:
        """Return the folders of the active commits."""
        return [commit.path for commit in self.current()]

    def latest(self) -> Commit:
        """Return the latest commit, or a version 0 placeholder if the log is empty."""
        return max(self.current(), default=Commit(0, 0, ""))

    def has_load(self, load_no: int | None) -> bool:
        """Return whether the load with this number has already been applied."""
        return load_no is not None and load_no < self.latest().next_load

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes."""
        names = files.list_names(self.spark, self.folder)
        active_paths = self.paths()
        paths = (f"{self.folder}/{name}" for name in names if name[0].isdigit())
        return [path for path in paths if path not in active_paths]

    @contextmanager
    def write(
        self, keep: int | None = None, load_no: int | None = None
    ) -> Iterator[str]:
        """Yield a new output path and commit it if the ``with`` block succeeds.

        The commit supersedes all but the first ``keep`` active commits. By default, all are kept.
        """
        latest = self.latest()
        keep = len(self.current()) if keep is None else keep
        next_load = latest.next_load if load_no is None else load_no + 1
        path = files.unique_folder_path(
            self.folder, f"{latest.version + 1:012d}-{keep}-{next_load}"
        )
        try:
            yield path
        except BaseException:
            files.remove_if_own(self.spark, path)
            raise
        files.create(self.spark, self._marker(path))

    def remove_if_own(self, path: str) -> None:
        """Delete an obsolete write and its commit marker if this process created them."""
        files.remove_if_own(self.spark, self._marker(path))
        files.remove_if_own(self.spark, path)

    def _marker(self, path: str) -> str:
        return f"{self.folder}/_commits/{path.rpartition('/')[2]}"


class StoredTable:
    """A table that supports full overwrites and incremental appends.

    Loads may have increasing numbers. A load numbered at or below the last applied one is skipped,
    which makes replaying micro-batches idempotent. Other writes do not consume a load number.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.commits = CommitLog(spark, folder)
        self._schema = schema

    @property
    def folder(self) -> str:
        """The table's root folder."""
        return self.commits.folder

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.current())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_folders(self.commits.paths())

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the rows in the given subset of the table's folders."""
        if not paths:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.read_folders([self._commit(df, keep=0)])

    def append(
        self,
        df: DataFrame,
        load_no: int | None = None,
        merge: Merge = lambda df: df,
        max_folders: int = MAX_FOLDERS,
    ) -> None:
        """Append ``df``. If ``max_folders`` is exceeded, compact the newest folders with ``merge``."""
        if not self.commits.has_load(load_no):
            self._commit(df, load_no=load_no)
            self.compact(
                merge, folders_to_keep(self.spark, self.commits.paths(), max_folders)
            )

    def compact(self, merge: Merge = lambda df: df, keep: int = 0) -> None:
        """Compact all but the first ``keep`` loads into one.

        Superseded files remain available to readers until the next compaction.
        """
        if len(paths_to_compact := self.commits.paths()[keep:]) > 1:
            for path in self.commits.unused_folders():
                self.commits.remove_if_own(path)
            self._commit(merge(self.read_folders(paths_to_compact)), keep)

    def _commit(
        self, df: DataFrame, keep: int | None = None, load_no: int | None = None
    ) -> str:
        with self.commits.write(keep, load_no) as path:
            self._write(df, path)
        self._schema = df.schema
        return path

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)


class UpsertTable:
    """A merge-on-read table: loads are appended, then merged with existing rows by key later.

    ``merge`` must reduce the rows of each key, and give the same result however they were grouped
    into loads. A read merges only the keys of loads not yet compacted into the oldest folder.
    """

    def __init__(
        self,
        table: StoredTable,
        keys: Sequence[str],
        merge: Merge,
        max_folders: int = MAX_FOLDERS,
    ):
        self.table = table
        self._keys = keys
        self._merge = merge
        self._max_folders = max_folders

    def read(self) -> DataFrame:
        """Return the merged rows for all keys."""
        paths = self.table.commits.paths()
        base_df = self.table.read_folders(paths[:1])
        if len(paths) == 1:
            return base_df
        updates_df = self.table.read_folders(paths[1:])
        key = struct(*self._keys)
        updated_keys = updates_df.select(key.alias("_key"))
        join_condition = key == col("_key")
        merged_df = self._merge(
            base_df.join(updated_keys, join_condition, "left_semi").unionByName(
                updates_df
            )
        )
        return base_df.join(updated_keys, join_condition, "left_anti").unionByName(
            merged_df
        )

    def upsert(self, updates_df: DataFrame, load_no: int | None = None) -> None:
        """Merge ``updates_df``, which must have the table's columns, into the table."""
        self.table.append(
            self._merge(updates_df), load_no, self._merge, self._max_folders
        )

    def compact(self) -> None:
        """Compact all loads, so that reads are plain scans until the next upsert."""
        self.table.compact(self._merge)


def scratch_table(spark: SparkSession, name: str) -> StoredTable:
    """Return an empty table in shared storage that is deleted on application exit."""
    return StoredTable(spark, scratch_folder(spark, name))
