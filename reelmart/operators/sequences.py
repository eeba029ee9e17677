"""Lag and as-of join operators that scale to keys with very long histories.

A window partitioned only by key would sort the key's entire history in one task. These operators
partition by key and clock hour instead. Rows with no preceding value in their own hour use the
value carried forward from earlier hours, which requires only one row per key and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lit, struct, when

from reelmart.functions.wall_clock import hour_start
from reelmart.operators.joins import skew_join, union_by_name


def _previous_non_null(
    value: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)


def consecutive_pairs(events: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Return ``(key, previous, value)`` for each event that follows another with the same key.

    Events are ordered by ``time`` and then by ``value``; neither may be null.
    """
    hourly = events.select(
        key,
        hour_start(time).alias("_hour"),
        col(time).alias("_time"),
        col(value).alias("_value"),
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy("_time", "_value")
    full_hour = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = hourly.withColumns(
        {
            "previous": lag("_value").over(hour_window),
            "_closing": last("_value").over(full_hour),
        }
    )
    key_window = Window.partitionBy(key).orderBy("_hour")
    first_per_hour = lagged.where(col("previous").isNull()).withColumn(
        "previous", lag("_closing").over(key_window)
    )
    pairs = lagged.unionByName(first_per_hour).where(col("previous").isNotNull())
    return pairs.select(key, "previous", col("_value").alias(value))


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, value: str
) -> DataFrame:
    """Add to each left row the ``value`` of the latest matching right row at or before its time.

    Rows match on ``keys``, and ``time`` names the timestamp column on both sides. Ties on time
    resolve to the greatest value. Null keys, times and values never match, and unmatched left rows
    get null.
    """
    valid_right = right.groupBy(*keys, time).agg(F.max(value).alias(value)).dropna()
    events = union_by_name(
        [
            valid_right.withColumn("_probe", lit(False)),
            left.withColumn("_probe", lit(True)),
        ]
    ).withColumn("_hour", hour_start(time))
    hour_keys = [*keys, "_hour"]
    timeline = events.dropna(subset=hour_keys)

    latest_value = F.max(when(~col("_probe"), struct(time, value)))[value]
    carried_forward = (
        timeline.groupBy(*hour_keys)
        .agg(latest_value.alias("_closing"), F.max("_probe").alias("_probed"))
        .withColumn("_handed_on", _previous_non_null("_closing", keys, ["_hour"]))
        .where(col("_probed") & col("_handed_on").isNotNull())
        .select(*hour_keys, "_handed_on")
    )
    filled = timeline.withColumn(
        value, _previous_non_null(value, hour_keys, [time, "_probe", value])
    )
    joined = skew_join(
        filled.where("_probe"), carried_forward, hour_keys, "left"
    ).select(*left.columns, coalesce(value, "_handed_on").alias(value))
    null_key_rows = left.where(
        " OR ".join(f"`{name}` IS NULL" for name in (*keys, time))
    )
    return union_by_name([joined, null_key_rows])
