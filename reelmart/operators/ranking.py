"""Top-k selection per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, row_number, struct


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``position``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark applies the
    limit before the shuffle too, so each task sends at most ``k`` rows of even the largest group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("position", position).where(col("position") <= k)
    return top_rows.withColumn("position", col("position").cast("long"))


def max_row_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``by`` values for each key, with nulls ranked lowest.

    Ties are broken by the remaining columns, so the result never depends on row order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*by, *tiebreakers)).alias("_greatest")
    )
    return max_rows.select(*keys, "_greatest.*").select(*df.columns)


def hot_values(
    df: DataFrame, column: str, min_rows: int = 100_000, limit: int = 1000
) -> list:
    """Return the top ``limit`` values estimated by sampling to have at least ``min_rows`` rows."""
    fraction = min(100 / min_rows, 1.0)
    counts = df.select(column).dropna().sample(fraction, seed=0).groupBy(column).count()
    hot = (
        counts.where(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .limit(limit)
    )
    return [value for value, _ in hot.collect()]


def max_row_per_id(
    df: DataFrame, key: str, by: Sequence[str], hot_keys: Sequence
) -> DataFrame:
    """Variant of :func:`max_row_per_key` for a non-null, nearly unique key.

    Deduplicating such rows before the shuffle would add a redundant sort, so it is done only for
    ``hot_keys``. The choice of hot keys does not affect the result.
    """
    tiebreakers = [name for name in df.columns if name not in (key, *by)]
    order_by = [desc_nulls_last(name) for name in (*by, *tiebreakers)]
    is_hot = col(key).isin(*hot_keys)
    max_rows = top_k_per_group(df.where(~is_hot).repartition(key), [key], order_by, 1)
    if hot_keys:
        max_rows = max_rows.union(top_k_per_group(df.where(is_hot), [key], order_by, 1))
    return max_rows.select(*df.columns)
