"""Manifest-based commit protocol for shard files written directly by Spark tasks.

Each task attempt writes to unique temporary paths, so failed or retried attempts cannot interfere
with each other. Spark keeps the file list of one attempt per task. The executors then rename those
files, and the folder is committed once its manifest, a Parquet table, is in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.batches import ship_library_to_executors
from reelmart.session import shuffle_partitions
from reelmart.storage import files

MANIFEST = "manifest"


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


@dataclass(frozen=True)
class TaskAttempt:
    """Staging paths for the files written by one task attempt."""

    pending: str
    name: str

    def path(self, file_name: str) -> str:
        """Return the staging path used until the file is committed."""
        return f"{self.pending}/{file_name}.{self.name}.open"

    def create(self, file_name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        filesystem, path = resolve_uri(self.path(file_name))
        return filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )


@dataclass(frozen=True)
class ShardFolder:
    """Context manager for writing a shard folder. Removes temporary files on exit."""

    folder: str
    pending: str

    @classmethod
    def begin(cls, spark: SparkSession, folder: str) -> ShardFolder:
        """Start writing to ``folder``, which must not be committed yet."""
        folder = files.qualified_uri(spark, folder)
        if files.exists(spark, f"{folder}/{MANIFEST}"):
            raise FileExistsError(f"{folder} has already been written")
        staging_folder = files.unique_folder_path(folder, "pending")
        files.make_folder(spark, staging_folder)
        ship_library_to_executors(spark)
        return cls(folder, staging_folder)

    def __enter__(self) -> ShardFolder:
        return self

    def __exit__(self, *_: object) -> None:
        files.remove_if_own(SparkSession.active(), self.pending)

    def new_attempt(self) -> TaskAttempt:
        """Create a task attempt with unique staging paths."""
        return TaskAttempt(self.pending, uuid4().hex)

    def commit(
        self, staged_shards: DataFrame, suffixes: tuple[str, ...] = ("",)
    ) -> DataFrame:
        """Move staged files to their final paths, then write and return the manifest.

        ``staged_shards`` must already be materialized. It has an ``attempt`` and a ``name`` for
        each shard, plus any extra columns. File names are ``name`` followed by each of ``suffixes``.
        """

        def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.select(["attempt", "name"]).to_pylist():
                    for name in (shard["name"] + suffix for suffix in suffixes):
                        source = TaskAttempt(self.pending, shard["attempt"]).path(name)
                        _move_idempotent(source, f"{self.folder}/{name}")
                yield batch

        spark = staged_shards.sparkSession
        staging_path = f"{self.pending}/{MANIFEST}"
        manifest = (
            repartition_shards(staged_shards)
            .mapInArrow(rename_files, staged_shards.schema)
            .drop("attempt")
        )
        manifest.hint("rebalance").write.parquet(staging_path)
        files.move(spark, staging_path, f"{self.folder}/{MANIFEST}")
        return read_manifest(spark, self.folder)


def _move_idempotent(source: str, target: str) -> None:
    """Rename a file, unless an earlier attempt of the same task has done so."""
    (filesystem, source), (_, target) = resolve_uri(source), resolve_uri(target)
    if (
        filesystem.get_file_info(source).is_file
        or not filesystem.get_file_info(target).is_file
    ):
        filesystem.move(source, target)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder's manifest, one row per shard. Unlisted files should be ignored."""
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(
            f"{folder} has no manifest, so its writing never finished"
        )
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def repartition_shards(shards: DataFrame) -> DataFrame:
    """Repartition a shard list for parallelism; it is so small that Spark would use one partition."""
    n_partitions = min(shards.count(), shuffle_partitions(shards.sparkSession))
    return shards.repartitionByRange(max(n_partitions, 1), "name")
