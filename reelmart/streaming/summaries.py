"""Streaming aggregations of ratings.

The groups that a batch changes are upserted into the summary table, so a late-arriving row simply
updates its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, date_sub, explode, lit
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import date_of, hour_start
from reelmart.jobs import job
from reelmart.operators.joins import union_by_name
from reelmart.operators.portions import estimate_num_partitions
from reelmart.operators.ranking import max_row_per_key
from reelmart.session import overridden
from reelmart.sources.tables import open_tables
from reelmart.storage.dated import DatePartitionedTable, days_around
from reelmart.storage.scratch import materialize, short_lived
from reelmart.storage.stored import StoredTable, UpsertTable, scratch_table
from reelmart.streaming.replay import replay
from reelmart.streaming.sinks import for_each_load, state_table, upsert_into

# A century has under a million hours, so hourly state needs few partitions on any cluster.
_HOURLY_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def _summary_table(table: StoredTable, keys: Sequence[str]) -> UpsertTable:
    # Counts increase monotonically, so the highest count identifies a group's latest version.
    return UpsertTable(
        table, keys, lambda df: max_row_per_key(df, keys, ["rating_count"])
    )


def hourly_activity(table: StoredTable) -> UpsertTable:
    """Wrap ``table`` for upserting and reading the output of :func:`start_hourly_activity`."""
    return _summary_table(table, ["hour_start"])


def busy_movies(table: StoredTable) -> UpsertTable:
    """Wrap ``table`` for upserting and reading the output of :func:`start_busy_movies`."""
    return _summary_table(table, ["first_day", "movie_id"])


def start_hourly_activity(
    ratings: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Maintain the rating count and mean per clock hour. State is limited to one row per hour."""
    by_hour = ratings.where(all_not_null("rated_at")).groupBy(
        hour_start("rated_at").alias("hour_start")
    )
    totals = by_hour.agg(
        count("*").alias("rating_count"), avg("rating").alias("avg_rating")
    )
    # A streaming query copies the session configuration when it starts.
    with overridden(ratings.sparkSession, _HOURLY_STATE_SETTINGS):
        return upsert_into(totals, hourly_activity(table), every=every)


def _daily_totals(ratings: DataFrame) -> DataFrame:
    valid = ratings.where(all_not_null("movie_id", "rating", "rated_at"))
    return valid.groupBy("movie_id", date_of("rated_at").alias("day")).agg(
        *rating_totals()
    )


def _changed_windows(
    new_totals: DataFrame, old_totals: DataFrame, days: int
) -> DataFrame:
    """Recompute the sliding windows affected by ``new_totals``, including nearby ``old_totals``.

    Daily totals are repartitioned by movie before being exploded into windows. The number of
    calendar days bounds how many totals a load has for one movie.
    """
    combined = union_by_name([new_totals.withColumn("is_new", lit(True)), old_totals])
    totals = (
        combined.repartition(estimate_num_partitions(combined, weight=days), "movie_id")
        .withColumn("has_news", F.max("is_new").over(Window.partitionBy("movie_id")))
        .where("has_news")
    )
    window_starts = array(*(date_sub("day", offset) for offset in range(days)))
    return (
        totals.withColumn("first_day", explode(window_starts))
        .groupBy("first_day", "movie_id")
        .agg(*sum_columns(*TOTAL_COLUMNS), F.max("is_new").alias("is_new"))
        .where("is_new")
        .select("first_day", "movie_id", "rating_count", mean_rating())
    )


def start_busy_movies(
    ratings: DataFrame,
    table: StoredTable,
    days: int = 7,
    min_ratings: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sliding windows of ``days`` calendar days where a movie reaches ``min_ratings``.

    Totals per movie and day are stored alongside the result. Each batch reads only the dates that
    share a window with its own.
    """
    daily_state = DatePartitionedTable(
        state_table(table, "days"), _daily_totals(ratings).schema, "day"
    )

    def process_batch(batch: DataFrame, load_no: int) -> None:
        with short_lived(table.spark):
            new_totals = materialize(_daily_totals(batch), "daily-totals")
            old_totals = daily_state.read_days(days_around(new_totals, "day", days - 1))
            windows = _changed_windows(new_totals, old_totals, days)
            # Commit windows before daily totals, so a replayed batch is never double-counted.
            busy_movies(table).upsert(
                windows.where(col("rating_count") >= min_ratings), load_no
            )
            daily_state.append(new_totals, load_no)

    return for_each_load(ratings, process_batch, table.folder, every)


@job
def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the rating count and mean per clock hour from the ratings stream."""
    ratings = open_tables(spark, data_dir).ratings
    table = scratch_table(spark, "hourly_activity")
    replay(lambda stream: start_hourly_activity(stream, table), ratings)
    return hourly_activity(table).read()


@job
def stream_busy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently rated movies over a seven-day sliding window of streamed ratings."""
    ratings = open_tables(spark, data_dir).ratings
    table = scratch_table(spark, "busy_movies")
    replay(lambda stream: start_busy_movies(stream, table), ratings)
    return busy_movies(table).read()
