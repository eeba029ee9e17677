"""Row numbers and running aggregates over a globally sorted table.

An unpartitioned window would send all rows through one task. Instead, rows are range-partitioned
evenly, and each partition is processed independently, starting from an aggregate of the preceding
ones. Only a small summary per partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from reelmart.storage.scratch import materialize


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding partition ID ``_range`` and sequential ID ``_place``."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so materialize to prevent them from being recomputed.
    return materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "ranges",
    )


def _lookup_by_range(values: dict[int, int | None]) -> Column:
    """Look up each row's ``_range`` in ``values``."""
    range_values = (
        values.get(range_id) for range_id in range(max(values, default=0) + 1)
    )
    literals = ", ".join(
        "NULL" if value is None else f"{value}L" for value in range_values
    )
    return get(expr(f"array({literals})"), col("_range")).cast("long")


def _collect_range_stats(ranges: DataFrame, *aggregates: Column) -> list[tuple]:
    return sorted(
        tuple(row) for row in ranges.groupBy("_range").agg(*aggregates).collect()
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a consecutive row number as ``output_col``."""
    ranges = _range_partition(df, order_by)
    offsets = {}
    for range_id, min_id, num_rows in _collect_range_stats(
        ranges, F.min("_place"), count("*")
    ):
        offsets[range_id] = start - min_id
        start += num_rows
    return ranges.select(
        (col("_place") + _lookup_by_range(offsets)).alias(output_col), *df.columns
    )


def assign_dense_keys(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Assign consecutive keys to a one-column table's distinct values, ascending, nulls last."""
    (column,) = df.columns
    return with_row_number(
        df.distinct(), [col(column).asc_nulls_last()], output_col, start
    )


def with_preceding_max(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the max of integer ``value_col`` over all preceding rows; ``order_by`` must be unique."""
    ranges = _range_partition(df, [order_by])
    prefix_maxes, running_max = {}, None
    for range_id, range_max in _collect_range_stats(ranges, F.max(value_col)):
        prefix_maxes[range_id] = running_max
        running_max = max(
            (v for v in (running_max, range_max) if v is not None), default=None
        )
    window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest(
        F.max(value_col).over(window), _lookup_by_range(prefix_maxes)
    )
    return ranges.select(*df.columns, preceding_max.alias(output_col))


def with_preceding_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of integer ``value_col`` over all preceding rows, treating nulls as 0."""
    ranges = _range_partition(df, order_by)
    offsets, total = {}, 0
    for range_id, subtotal in _collect_range_stats(ranges, F.sum(value_col)):
        offsets[range_id] = total
        total += subtotal or 0
    window = Window.partitionBy("_range").orderBy("_place")
    local_sum = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return ranges.select(
        *df.columns,
        (zeroifnull(local_sum) + _lookup_by_range(offsets)).alias(output_col),
    )
