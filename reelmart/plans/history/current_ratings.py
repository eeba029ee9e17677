"""Track each user's first and latest rating of a movie."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from reelmart.functions.predicates import is_before, all_not_null
from reelmart.functions.wall_clock import DAY, epoch_micros
from reelmart.jobs import job
from reelmart.sources.tables import open_tables
from reelmart.storage.stored import StoredTable, UpsertTable
from reelmart.storage.warehouse import incremental_table


def _to_rating_states(ratings: DataFrame) -> DataFrame:
    """Initialize each complete rating as both the first and the latest for its user and movie."""
    columns = ("user_id", "movie_id", "rating", "rated_at")
    first_rating_cols = {
        "first_rating": col("rating"),
        "first_rated_at": col("rated_at"),
    }
    return (
        ratings.where(all_not_null(*columns))
        .select(*columns)
        .withColumns(first_rating_cols)
    )


def _aggregate_first_and_latest(opinions: DataFrame) -> DataFrame:
    aggregated = opinions.groupBy("user_id", "movie_id").agg(
        F.max(struct("rated_at", "rating")).alias("latest"),
        F.min(struct("first_rated_at", "first_rating")).alias("first"),
    )
    return aggregated.select("user_id", "movie_id", "latest.*", "first.*").select(
        *opinions.columns
    )


class CurrentRatings:
    """Store the first and latest rating per user and movie, regardless of arrival order."""

    def __init__(self, table: StoredTable):
        self._table = UpsertTable(
            table, ["user_id", "movie_id"], _aggregate_first_and_latest
        )

    def upsert(self, ratings: DataFrame) -> None:
        """Upsert ratings. An older rating never replaces a newer one as the latest."""
        self._table.upsert(_to_rating_states(ratings))

    def read(self) -> DataFrame:
        """Return one row per user and movie."""
        return self._table.read()


def count_revisions(ratings: DataFrame) -> DataFrame:
    """Count user-movie pairs rated at more than one timestamp, by first and latest rating."""
    days_apart = (epoch_micros("rated_at") - epoch_micros("first_rated_at")) / DAY
    return (
        _aggregate_first_and_latest(_to_rating_states(ratings))
        .where(col("rated_at") > col("first_rated_at"))
        .groupBy("first_rating", col("rating").alias("latest_rating"))
        .agg(count("*").alias("revisions"), avg(days_apart).alias("avg_days_apart"))
    )


@job
def current_ratings_upsert(
    spark: SparkSession, data_dir: str, new_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Store the current rating per user and movie, then upsert ratings from a cutoff date onward."""
    ratings = open_tables(spark, data_dir).ratings
    current = CurrentRatings(incremental_table(spark, "current_ratings"))
    current.upsert(ratings.where(is_before("rated_at", new_from)))
    current.upsert(ratings.where(~is_before("rated_at", new_from)))
    return current.read()


@job
def rating_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how ratings change when users rate a movie again, and the average time elapsed."""
    return count_revisions(open_tables(spark, data_dir).ratings)
