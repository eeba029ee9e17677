"""Exact column statistics for multiple tables, computed in one scan per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from reelmart.functions.wall_clock import epoch_micros
from reelmart.operators.joins import union_by_name


def _encode_value(column_index: int, field: StructField) -> Column:
    """Encode a value of any type as a struct with either ``number`` or ``text`` set."""
    value, null = col(field.name), lit(None)
    if field.dataType == LongType():
        number, text = value, null
    elif field.dataType == TimestampNTZType():
        number, text = epoch_micros(value), null
    else:
        number, text = null, value
    return struct(
        lit(column_index).alias("column_no"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per ``table_name`` and ``column_name``, even for empty tables.

    ``row_count``, ``filled`` and ``distinct_values`` are the row, non-null and distinct counts.
    ``low`` and ``high`` are the min and max of the value for integers, of wall-clock microseconds
    for timestamps, and of the length for other types. ``total`` is the sum of an integer column.
    """
    columns = [
        (name, field) for name, table in tables.items() for field in table.schema
    ]
    unpivoted = union_by_name(
        table.select(
            inline(
                array(
                    *(
                        _encode_value(i, field)
                        for i, (source, field) in enumerate(columns)
                        if source == name
                    )
                )
            )
        )
        for name, table in tables.items()
    )
    measure = coalesce("number", length("text"))
    statistics = (
        unpivoted.groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(measure.isNotNull(), col("count"))).alias("filled"),
            count(measure).alias("distinct_values"),
            F.min(measure).alias("low"),
            F.max(measure).alias("high"),
            F.sum(col("number").cast("decimal(19,0)") * col("count")).alias("total"),
        )
    )
    metadata = array(
        *(
            struct(
                lit(i).alias("column_no"),
                lit(name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(field.dataType == LongType()).alias("is_integer"),
            )
            for i, (name, field) in enumerate(columns)
        )
    )
    profile = unpivoted.sparkSession.tvf.inline(metadata).join(
        statistics, "column_no", "left"
    )
    return profile.fillna(0, ["row_count", "filled", "distinct_values"]).select(
        "table_name",
        "column_name",
        "row_count",
        "filled",
        "distinct_values",
        "low",
        "high",
        when(col("is_integer"), col("total")).alias("total"),
    )
