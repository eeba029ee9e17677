"""Dimensions and dashboard aggregates maintained incrementally by streaming jobs.

These jobs hold no streaming state: each batch is aggregated and merged into the stored table. Their
joins run as ordinary batch joins, so hot user and movie keys get the usual skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.demographics import age_band
from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    rating_totals,
    rounded_mean_rating,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import max_row_per_key
from reelmart.plans.common import (
    distinct_ids,
    movie_genres,
    user_demographics,
    with_occupation,
)
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.stored import StoredTable, UpsertTable, scratch_table
from reelmart.streaming.replay import replay
from reelmart.streaming.sinks import upsert_into


class GenreDashboard:
    """Ratings by genre, gender and age band. Users and genres are read once, at construction."""

    KEYS = ("genre", "gender", "age_group")

    def __init__(self, table: StoredTable, tables: Tables):
        self._target = UpsertTable(table, self.KEYS, self._add_up)
        profiles = user_demographics(with_occupation(tables.users, tables.occupations))
        self._profiles = materialize(profiles.distinct(), "profiles")
        self._genres = movie_genres(tables)

    def _add_up(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy(*self.KEYS).agg(*sum_columns(*TOTAL_COLUMNS))

    def _totals(self, ratings: DataFrame) -> DataFrame:
        with_profiles = skew_join(ratings, self._profiles, "user_id")
        enriched = skew_join(with_profiles, self._genres, "movie_id")
        return enriched.groupBy(*self.KEYS).agg(*rating_totals())

    def start(self, ratings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts totals from a stream of ratings."""
        return upsert_into(ratings, self._target, self._totals, every)

    def read(self) -> DataFrame:
        """Return the current rating count and mean for each group."""
        return self._target.read().select(*self.KEYS, "rating_count", mean_rating())


class MovieAverages:
    """The count, mean and latest timestamp of each catalogued movie's ratings."""

    def __init__(self, table: StoredTable, movies: DataFrame):
        self._target = UpsertTable(table, ["movie_id"], self._add_up)
        self._movies = materialize(distinct_ids(movies, "movie_id"), "movie-ids")
        null_col = lit(None)
        unrated = self._movies.withColumns(
            {
                "rating": null_col.cast("long"),
                "rated_at": null_col.cast("timestamp_ntz"),
            }
        )
        self._target.upsert(self._totals(unrated), load_no=0)

    @staticmethod
    def _totals(ratings: DataFrame) -> DataFrame:
        last_rated_at = F.max("rated_at").alias("last_rated_at")
        return ratings.groupBy("movie_id").agg(
            *rating_totals(exact=True), last_rated_at
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        last_rated_at = F.max("last_rated_at").alias("last_rated_at")
        return totals.groupBy("movie_id").agg(
            *sum_columns(*TOTAL_COLUMNS), last_rated_at
        )

    def _changes(self, ratings: DataFrame) -> DataFrame:
        totals = self._totals(ratings.where(all_not_null("rating")))
        return totals.join(self._movies, "movie_id", "left_semi")

    def start(self, ratings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts totals from a stream of ratings."""
        return upsert_into(ratings, self._target, self._changes, every)

    def read(self) -> DataFrame:
        """Return one row per movie, including unrated movies."""
        return self._target.read().select(
            col("movie_id").alias("dim_movie_id"),
            col("rated").alias("rating_count"),
            rounded_mean_rating(),
            "last_rated_at",
        )


class CurrentUsers:
    """The latest snapshot per user. A late-arriving snapshot never overwrites a newer one."""

    PRECEDENCE = ("as_of", "delivered_on", "age", "occupation_id", "gender", "zip_code")

    def __init__(self, table: StoredTable, occupations: DataFrame):
        self._target = UpsertTable(table, ["user_id"], self._newest)
        self._occupations = occupations

    def _newest(self, snapshots: DataFrame) -> DataFrame:
        return max_row_per_key(snapshots, ["user_id"], self.PRECEDENCE)

    def _changes(self, snapshots: DataFrame) -> DataFrame:
        enriched = with_occupation(
            snapshots.where(all_not_null("user_id")), self._occupations, "left"
        )
        return enriched.withColumn("age_group", age_band("age"))

    def start(self, snapshots: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts a stream of user snapshots."""
        return upsert_into(snapshots, self._target, self._changes, every)

    def read(self) -> DataFrame:
        """Return one row per user."""
        attributes = ("as_of", "gender", "zip_code", "age_group", "occupation")
        return self._target.read().select("user_id", *attributes)


@job
def stream_genre_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the genre dashboard by enriching streamed ratings with users and genres."""
    tables = open_tables(spark, data_dir)
    dashboard = GenreDashboard(scratch_table(spark, "genre_dashboard"), tables)
    replay(dashboard.start, tables.ratings)
    return dashboard.read()


@job
def stream_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each movie's mean rating from the ratings stream."""
    tables = open_tables(spark, data_dir)
    averages = MovieAverages(scratch_table(spark, "movie_averages"), tables.movies)
    replay(averages.start, tables.ratings)
    return averages.read()


@job
def stream_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's current attributes from snapshots that may arrive out of order."""
    tables = open_tables(spark, data_dir)
    users = CurrentUsers(scratch_table(spark, "current_users"), tables.occupations)
    replay(users.start, tables.user_snapshots)
    return users.read()
