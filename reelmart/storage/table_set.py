"""Multi-table transactions: one atomic commit covers the writes to all tables in a set.

A commit's folder has a subfolder for each write to a table. Its name encodes how many of that
table's earlier subfolders are retained: none for an overwrite, all for an append.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split
from pyspark.sql.types import StructType

from reelmart.storage import files
from reelmart.storage.scratch import short_lived, write_and_read
from reelmart.storage.stored import CommitLog, folders_to_keep

_SUBFOLDER = re.compile(r"\d+-(\w+)-(\d+)-\w+")


class Snapshot(Mapping[str, DataFrame]):
    """A point-in-time view of a table set, keyed by table name."""

    def __init__(self, spark: SparkSession, folders: dict[str, list[str]]):
        self.spark, self.folders = spark, folders
        self.schemas: dict[str, StructType] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self.folders)

    def __len__(self) -> int:
        return len(self.folders)

    def __contains__(self, name: object) -> bool:
        return name in self.folders

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders[name])

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if name not in self.schemas:
            self.schemas[name] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)


class Transaction(Snapshot):
    """Uncommitted writes, invisible to other readers. Different tables may be written concurrently."""

    def __init__(
        self, spark: SparkSession, folders: dict[str, list[str]], pending_path: str
    ):
        super().__init__(spark, folders)
        self._pending, self._steps = pending_path, count()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._write(name, df, keep=0)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return only the newly stored rows."""
        appended_df = self._write(name, df, len(self.folders.get(name, ())))
        paths = self.folders[name]
        if (keep := folders_to_keep(self.spark, paths)) < len(paths):
            self._write(name, self._read(name, paths[keep:]), keep)
        return appended_df

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``. Folders before the first match are not rewritten."""
        subfolder = element_at(split("_metadata.file_path", "/"), -2).alias(
            "_subfolder"
        )
        matches = (
            self[name]
            .select(*keys.columns, subfolder)
            .join(keys, keys.columns, "left_semi")
        )
        matched_folders = tuple(
            row[0] for row in matches.select("_subfolder").distinct().collect()
        )
        for keep, path in enumerate(self.folders[name]):
            if path.endswith(matched_folders):
                df = self._read(name, self.folders[name][keep:])
                self._write(
                    name, df.join(keys, keys.columns, "left_anti")[df.columns], keep
                )
                return

    def _write(self, name: str, df: DataFrame, keep: int) -> DataFrame:
        path = files.unique_folder_path(
            self._pending, f"{next(self._steps):04d}-{name}-{keep}"
        )
        stored_df = write_and_read(df, path)
        self.folders[name] = [*self.folders.get(name, ())[:keep], path]
        self.schemas[name] = stored_df.schema
        return stored_df


class TableSet:
    """The tables under one folder. ``on_commit`` receives each commit's before and after snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        on_commit: Callable[[Snapshot, Snapshot], None],
    ):
        self.spark = spark
        self.commits = CommitLog(spark, folder)
        self._announce = on_commit

    def read(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        folders: dict[str, list[str]] = {}
        for path, name, keep in self._writes():
            folders.setdefault(name, [])[keep:] = [path]
        return Snapshot(self.spark, folders)

    @contextmanager
    def change(
        self, afresh: bool = False, load_no: int | None = None
    ) -> Iterator[Transaction]:
        """Commit the ``with`` block's writes atomically. ``afresh`` starts from an empty table set.

        Scratch data created inside the block is deleted. So are incomplete writes, even if the
        Python process is killed.
        """
        before = self.read()
        with self.commits.write(0 if afresh else None, load_no) as pending_path:
            with short_lived(self.spark), files.unless_finished(
                self.spark, pending_path
            ):
                yield (
                    after := Transaction(
                        self.spark, {} if afresh else dict(before.folders), pending_path
                    )
                )
        self._announce(before, after)

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes."""
        active_paths = set(chain.from_iterable(self.read().folders.values()))
        return self.commits.unused_folders() + [
            p for p, *_ in self._writes() if p not in active_paths
        ]

    def remove_own_unused(self) -> None:
        """Delete the superseded writes created by this process."""
        for path in self.unused_folders():
            self.commits.remove_if_own(path)
        for path in self.commits.paths()[1:-1]:
            if not files.list_names(self.spark, path):
                self.commits.remove_if_own(path)

    def _writes(self) -> Iterator[tuple[str, str, int]]:
        for path in self.commits.paths():
            names = files.list_names(self.spark, path)
            for match in filter(None, map(_SUBFOLDER.fullmatch, names)):
                yield f"{path}/{match[0]}", match[1], int(match[2])
