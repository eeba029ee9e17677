"""Source table views shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.demographics import age_band
from reelmart.functions.predicates import all_not_null
from reelmart.sources.tables import Tables
from reelmart.storage.scratch import materialize


def distinct_ids(df: DataFrame, alias: str) -> DataFrame:
    """Return the distinct non-null ``id`` values in a column named ``alias``."""
    return df.where(all_not_null("id")).select(col("id").alias(alias)).distinct()


def movie_genres(tables: Tables) -> DataFrame:
    """Return the distinct pairs of ``movie_id`` and ``genre`` name.

    The result is materialized because Spark overestimates the size of a join, and would otherwise
    shuffle all ratings to join a table that is often small enough to broadcast.
    """
    names = tables.genres.select(
        col("id").alias("genre_id"), col("name").alias("genre")
    )
    links = tables.genres_movies.where(all_not_null("movie_id"))
    joined = links.join(names, "genre_id").select("movie_id", "genre")
    return materialize(joined.distinct(), "movie-genres")


def with_occupation(
    users: DataFrame, occupations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``occupation`` name by joining on ``occupation_id``."""
    names = occupations.select(
        col("id").alias("occupation_id"), col("name").alias("occupation")
    )
    return users.join(names, "occupation_id", how)


def user_demographics(users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``gender`` and ``age_group`` for each user row with a non-null id."""
    return users.where(all_not_null("id")).select(
        col("id").alias("user_id"), "gender", age_band("age").alias("age_group")
    )


def seen_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(user_id, movie_id)`` pairs in ``ratings``."""
    return (
        ratings.where(all_not_null("user_id", "movie_id"))
        .select("user_id", "movie_id")
        .distinct()
    )
