"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmart.storage import files

_lock = Lock()
_scratch_roots: dict[str, str] = {}
_scoped_scratch_root: ContextVar[str | None] = ContextVar(
    "short_lived_root", default=None
)


def application_folder(spark: SparkSession) -> str:
    """Return this application's path under the shared checkpoint directory.

    ``spark.checkpoint.dir`` may be left unset only in local mode.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
            checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/reelmart-{sc.applicationId}"


def scratch_root(spark: SparkSession) -> str:
    """Get or create the scratch root in shared storage, which is deleted on application exit."""
    parent = application_folder(spark)
    with _lock:
        if parent not in _scratch_roots:
            _scratch_roots[parent] = files.new_temporary_folder(
                spark, parent, "scratch"
            )
    return _scratch_roots[parent]


def application_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under :func:`scratch_root`."""
    return files.unique_folder_path(scratch_root(spark), label)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Like :func:`application_scratch_folder`, but scoped to any enclosing :func:`short_lived`."""
    root = _scoped_scratch_root.get()
    return (
        files.unique_folder_path(root, label)
        if root
        else application_scratch_folder(spark, label)
    )


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in the ``with`` block on exit. Save results before it ends."""
    root = scratch_folder(spark, "short-lived")
    token = _scoped_scratch_root.set(root)
    try:
        yield
    finally:
        _scoped_scratch_root.reset(token)
        files.remove_if_own(spark, root)


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder that must not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to shared storage and reading it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    for deciding whether to broadcast the result.
    """
    return write_and_read(df, scratch_folder(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, retaining only the last two on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folders: list[str] = []

    def keep(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state and return the checkpointed DataFrame."""
        spark = state.sparkSession
        self._folders.append(scratch_folder(spark, self._label))
        checkpointed_df = write_and_read(state, self._folders[-1])
        if len(self._folders) > 2:
            files.remove_if_own(spark, self._folders.pop(0))
        return checkpointed_df

    def keep_and_measure(
        self, state: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, list]:
        """Checkpoint the next state and return it with the aggregates observed during the write."""
        observation = Observation()
        metric_exprs = (
            aggregate.alias(f"_{i}") for i, aggregate in enumerate(aggregates)
        )
        checkpointed_df = self.keep(state.observe(observation, *metric_exprs))
        metrics = observation.get
        return checkpointed_df, [metrics[f"_{i}"] for i in range(len(aggregates))]
