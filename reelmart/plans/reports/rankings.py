"""Top-k movie rankings. Ties are always broken by ascending movie id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    unix_date,
    zeroifnull,
)

from reelmart.functions.measures import mean_rating, rating_totals
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import week_start, year_of
from reelmart.jobs import job
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.common import movie_genres
from reelmart.sources.tables import open_tables


def most_rated_per_year(
    ratings: DataFrame, movies: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` catalogued movies per year by number of distinct raters."""
    titles = movies.groupBy(col("id").alias("movie_id")).agg(
        F.max("title").alias("title")
    )
    yearly_stats = (
        ratings.where(all_not_null("user_id", "rating", "rated_at"))
        .groupBy(year_of("rated_at").alias("year"), "movie_id")
        .agg(
            count_distinct("user_id").alias("raters"), avg("rating").alias("avg_rating")
        )
        .join(titles, "movie_id")
    )
    return top_k_per_group(
        yearly_stats, ["year"], [desc("raters"), "movie_id"], k
    ).select("year", "position", "movie_id", "title", "raters", "avg_rating")


def best_rated_per_genre(
    ratings: DataFrame, genres: DataFrame, k: int = 10, damping: int = 10
) -> DataFrame:
    """Return the top ``k`` movies per genre by Bayesian average, with prior weight ``damping``."""
    valid_ratings = ratings.where(all_not_null("movie_id", "rating"))
    global_mean = valid_ratings.agg(avg("rating")).scalar()
    scored = (
        valid_ratings.groupBy("movie_id")
        .agg(*rating_totals())
        .withColumn(
            "score", (col("stars") + damping * global_mean) / (col("rated") + damping)
        )
        .join(genres, "movie_id")
    )
    # Round the score so that floating-point error does not break ties.
    return top_k_per_group(
        scored, ["genre"], [F.round("score", 9).desc(), "movie_id"], k
    ).select("genre", "position", "movie_id", "rating_count", mean_rating(), "score")


def fastest_rising_per_week(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` movies per week by week-over-week increase in rating count."""
    movie_window = Window.partitionBy("movie_id").orderBy(unix_date("week_start"))
    previous_count = zeroifnull(
        F.sum("rating_count").over(movie_window.rangeBetween(-7, -7))
    )
    weekly_gains = (
        ratings.where(all_not_null("movie_id", "rated_at"))
        .groupBy("movie_id", week_start("rated_at").alias("week_start"))
        .agg(count("*").alias("rating_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("gain", col("rating_count") - col("previous_count"))
        .where(col("gain") > 0)
    )
    return top_k_per_group(
        weekly_gains, ["week_start"], [desc("gain"), "movie_id"], k
    ).select(
        "week_start", "position", "movie_id", "rating_count", "previous_count", "gain"
    )


@job
def top_movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most popular movies of each year by number of distinct raters."""
    tables = open_tables(spark, data_dir)
    return most_rated_per_year(tables.ratings, tables.movies)


@job
def best_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies per genre, shrinking small-sample means toward the global mean."""
    tables = open_tables(spark, data_dir)
    return best_rated_per_genre(tables.ratings, movie_genres(tables))


@job
def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's top five movies by increase in rating count."""
    return fastest_rising_per_week(open_tables(spark, data_dir).ratings)
