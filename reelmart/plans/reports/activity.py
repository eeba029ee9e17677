"""User activity reports: active users, hourly heatmaps and rating sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    map_from_entries,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from reelmart.functions import wall_clock
from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    or_zero,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.plans.common import user_demographics
from reelmart.sources.tables import open_tables


def count_active_users(
    ratings: DataFrame, tags: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users per rolling window for every day, including days with no activity.

    Each active day is carried forward until the user's next active day or the end of the window,
    whichever comes first. This counts each user once without a windowed distinct count.
    """

    def to_events(df: DataFrame, time_col: str, count_col: str) -> DataFrame:
        return df.where(all_not_null("user_id", time_col)).select(
            "user_id",
            wall_clock.date_of(time_col).alias("active_on"),
            lit(1).alias(count_col),
        )

    count_cols = ("rating_count", "tag_count")
    events = union_by_name(
        [
            to_events(ratings, "rated_at", count_cols[0]),
            to_events(tags, "created_at", count_cols[1]),
        ]
    )
    next_active = lead("active_on").over(
        Window.partitionBy("user_id").orderBy("active_on")
    )
    day_offset = col("days_later")
    daily_counts = (
        events.groupBy("user_id", "active_on")
        .agg(*sum_columns(*count_cols))
        .withColumn(
            "reach", least(datediff(next_active, "active_on"), lit(max(window_days)))
        )
        .groupBy("active_on", "reach")
        .agg(*sum_columns(*count_cols), count("*").alias("users"))
        .withColumn("days_later", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("active_on", day_offset).alias("day"))
        .agg(
            *(
                F.sum(when(day_offset == 0, col(name))).alias(name)
                for name in count_cols
            ),
            *(
                F.sum(when(day_offset < n, col("users"))).alias(f"users_{n}d")
                for n in window_days
            ),
        )
    )
    date_range = events.agg(
        sequence(F.min("active_on"), F.max("active_on")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("day"))
    return calendar.join(daily_counts, "day", "left").select(
        "day", *map(or_zero, daily_counts.columns[1:])
    )


def build_heatmap(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return 24 rows of hourly rating counts per age band, with one column per weekday."""
    age_bands = user_demographics(users).select("user_id", "age_group").distinct()
    hour_of_week = weekday(wall_clock.date_of("rated_at")) * 24 + wall_clock.hour_of(
        "rated_at"
    )
    bucketed = ratings.where(all_not_null("rated_at")).select(
        "user_id", hour_of_week.alias("slot")
    )
    hourly_counts = (
        skew_join(bucketed, age_bands, "user_id")
        .groupBy("age_group", "slot")
        .count()
        .groupBy("age_group")
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("week"))
    )
    return hourly_counts.withColumn(
        "hour", explode(sequence(lit(0), lit(23).cast("long")))
    ).select(
        "age_group",
        "hour",
        *(
            zeroifnull(col("week")[col("hour") + 24 * day]).alias(name.lower())
            for day, name in enumerate(wall_clock.WEEKDAYS)
        ),
    )


def sessionize_ratings(ratings: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Split each user's ratings into sessions at inactivity gaps longer than ``max_gap_minutes``.

    Ratings are bucketed into slots as long as the maximum gap, so no slot spans two sessions. The
    window runs over slots, which bounds the rows per user even for a bot that rates continuously.
    """
    max_gap = max_gap_minutes * wall_clock.MINUTE
    slot = wall_clock.floor_divide(wall_clock.epoch_micros("rated_at"), max_gap)
    bucketed = ratings.where(all_not_null("user_id", "rated_at")).withColumn(
        "slot", slot
    )

    def time_bounds(start_col: str, end_col: str) -> list[Column]:
        return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]

    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("started_at") - lag("ended_at").over(user_window)
    is_same_session = gap <= make_dt_interval(mins=lit(max_gap_minutes))
    slot_sessions = (
        bucketed.groupBy("user_id", "slot")
        .agg(*time_bounds("rated_at", "rated_at"))
        .withColumn("opens", when(is_same_session, 0).otherwise(1))
        .select("user_id", "slot", F.sum("opens").over(user_window).alias("session_no"))
    )
    keys = ["user_id", "session_no"]
    return (
        skew_join(bucketed, slot_sessions, ["user_id", "slot"])
        .groupBy(*keys, "movie_id")
        .agg(*time_bounds("rated_at", "rated_at"), *rating_totals())
        .groupBy(*keys)
        .agg(
            *time_bounds("started_at", "ended_at"),
            *sum_columns(*TOTAL_COLUMNS),
            count("movie_id").alias("movie_count"),
        )
        .select(
            *keys,
            "started_at",
            "ended_at",
            "rating_count",
            "movie_count",
            mean_rating(),
        )
    )


@job
def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1-day, 7-day and 28-day active users for every calendar day."""
    tables = open_tables(spark, data_dir)
    return count_active_users(tables.ratings, tables.tags)


@job
def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rating activity by hour and weekday for each age band, to time campaigns."""
    tables = open_tables(spark, data_dir)
    return build_heatmap(tables.ratings, tables.users)


@job
def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's ratings into sessions to analyse rating behaviour."""
    return sessionize_ratings(open_tables(spark, data_dir).ratings)
