"""Partition sizing helpers that keep task size constant as a table grows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from reelmart.operators.ranking import hot_values
from reelmart.session import cores, overridden, shuffle_partitions

ROWS_PER_TASK = 1_000_000
_SHUFFLED_BYTES_PER_ROW = 8
_STORED_BYTES_PER_ROW = 16


def estimate_num_partitions(df: DataFrame, weight: float = 1) -> int:
    """Estimate the partition count, given that a row uses the memory of ``weight`` narrow rows."""
    return max(cores(df.sparkSession), math.ceil(df.count() * weight / ROWS_PER_TASK))


def apply_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
    weight: float = 1,
) -> DataFrame:
    """Apply ``func`` with a single shuffle. It must never combine rows with different ``keys``.

    Rows are repartitioned by the keys first, so groupings that include them need no extra shuffle.
    Hot keys use Spark's default plan, which distributes them by each step's finer grouping. If
    ``df`` is expensive to compute, pass ``like``, a table with the same keys, for size estimates.
    """
    like = df if like is None else like
    key_hash = xxhash64(*keys)
    num_tasks = estimate_num_partitions(like, weight)
    hot_keys = hot_values(like.select(key_hash.alias("key")), "key")
    if not hot_keys:
        return func(df.repartition(num_tasks, *keys))
    is_hot = key_hash.isin(hot_keys)
    return func(df.where(~is_hot).repartition(num_tasks, *keys)).union(
        func(df.where(is_hot))
    )


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and cluster the rows by ``keys``, except for hot keys."""
    return apply_partitioned(
        df, keys, lambda part: part.distinct().sortWithinPartitions(*keys)
    )


def sized_partitions(df: DataFrame, weight: float = 1) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle partitions for ``df``.

    By default Spark coalesces partitions up to 64 MB and splits skewed join partitions only above
    256 MB. These are compressed sizes, so one hot key can take gigabytes in a single task.
    """
    spark = df.sparkSession
    num_tasks = estimate_num_partitions(df, weight)
    if num_tasks <= cores(spark):
        return nullcontext()
    task_bytes = str(ROWS_PER_TASK * _SHUFFLED_BYTES_PER_ROW)
    settings = {
        "spark.sql.shuffle.partitions": str(max(num_tasks, shuffle_partitions(spark))),
        "spark.sql.files.maxPartitionBytes": str(ROWS_PER_TASK * _STORED_BYTES_PER_ROW),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    return overridden(spark, settings)
