"""Detection of bot-like or coordinated accounts, and movie averages that exclude them.

Each signal ranges from 0 to 1 and is reported with the score, so a moderator can see why an account
was flagged:

* ``rapid``: the share of its ratings submitted in minutes with an implausibly high rating count.
* ``uniform``: how far the share of its most frequent rating value exceeds two thirds.
* ``contrary``: the share of its ratings that deviate from the movie's mean by two stars or more.
* ``campaign``: the share of its ratings that match the dominant extreme rating on a burst day.
* ``cloned``: 1 if another account has rated a large, nearly identical set of movies.
* ``unregistered``: 1 if the account is missing from the users table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, when

from reelmart.functions import wall_clock
from reelmart.functions.measures import HIGHEST_STARS, LOWEST_STARS
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.portions import distinct_by
from reelmart.operators.similar_sets import SimilarSets
from reelmart.plans.common import distinct_ids
from reelmart.plans.quality.bursts import find_bursts
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize

# The suspicion score produced when a signal is 1 and all other signals are 0.
SIGNAL_WEIGHTS = {
    "rapid": 0.9,
    "uniform": 0.45,
    "contrary": 0.6,
    "campaign": 0.9,
    "cloned": 0.8,
    "unregistered": 0.2,
}
FLAG_THRESHOLD = 0.5

RAPID_RATINGS_PER_MINUTE = 10
CLONE_MIN_MOVIES, CLONE_MIN_SIMILARITY = 10, 0.8
# Smooth each share by adding this many unflagged ratings to its denominator.
SMOOTHING_COUNT = 1


def _smoothed_share(count: Column) -> Column:
    return count / (col("rating_count") + SMOOTHING_COUNT)


def _with_rating_flags(ratings: DataFrame) -> DataFrame:
    """Add the ``contrary`` and ``campaign`` flags to each rating."""
    movie_means = ratings.groupBy("movie_id").agg(avg("rating").alias("consensus"))
    extreme = when(col("avg_rating") >= HIGHEST_STARS - 0.5, HIGHEST_STARS).when(
        col("avg_rating") <= LOWEST_STARS + 0.5, LOWEST_STARS
    )
    campaigns = (
        find_bursts(ratings).select("movie_id", "day", extreme.alias("pushed")).dropna()
    )
    with_day = ratings.withColumn("day", wall_clock.date_of("rated_at"))
    campaigns = materialize(campaigns, "campaigns")
    with_mean = skew_join(with_day, movie_means, "movie_id")
    return skew_join(with_mean, campaigns, ["movie_id", "day"], "left").withColumns(
        {
            "contrary": F.abs(col("rating") - col("consensus")) >= 2,
            "campaign": col("rating") == col("pushed"),
        }
    )


def _behaviour_signals(ratings: DataFrame) -> DataFrame:
    star_counts = (
        count_if(col("rating") == n) for n in range(LOWEST_STARS, HIGHEST_STARS + 1)
    )
    counts = ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_count"), greatest(*star_counts).alias("commonest")
    )
    minute = wall_clock.floor_divide(
        wall_clock.epoch_micros("rated_at"), wall_clock.MINUTE
    )
    rapid_counts = (
        ratings.where(all_not_null("rated_at"))
        .groupBy("user_id", minute)
        .count()
        .where(col("count") >= RAPID_RATINGS_PER_MINUTE)
        .groupBy("user_id")
        .agg(F.sum("count").alias("rapid"))
    )
    # Filter before aggregating so that only flagged ratings are shuffled back by user.
    flag_cols = ["contrary", "campaign"]
    flag_counts = (
        _with_rating_flags(ratings)
        .where(" OR ".join(flag_cols))
        .groupBy("user_id")
        .agg(*(count_if(name).alias(name) for name in flag_cols))
    )
    counts = counts.join(flag_counts, "user_id", "left").fillna(0, flag_cols)
    return counts.join(rapid_counts, "user_id", "left").withColumns(
        {
            "uniform": greatest(3 * _smoothed_share(col("commonest")) - 2, lit(0.0)),
            **{
                name: _smoothed_share(col(name))
                for name in ("rapid", "contrary", "campaign")
            },
        }
    )


def _cloned_accounts(ratings: DataFrame) -> DataFrame:
    movie_sets = SimilarSets(
        ratings, "user_id", "movie_id", CLONE_MIN_SIMILARITY, CLONE_MIN_MOVIES
    )
    return (
        movie_sets.owners_with_a_match().toDF("user_id").withColumn("cloned", lit(1.0))
    )


def score_accounts(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return each rater's signals, combined ``suspicion`` score and ``flagged`` status.

    Ratings are deduplicated first, so a redelivered rating counts once.
    """
    valid_ratings = ratings.where(all_not_null("user_id", "movie_id", "rating")).drop(
        "id"
    )
    deduplicated = materialize(distinct_by(valid_ratings, ["user_id"]), "given-ratings")
    registered = distinct_ids(users, "user_id").withColumn("unregistered", lit(0.0))
    trust_score = math.prod(
        1 - weight * col(name) for name, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        _behaviour_signals(deduplicated)
        .join(_cloned_accounts(deduplicated), "user_id", "left")
        .join(registered, "user_id", "left")
        .fillna({"rapid": 0.0, "cloned": 0.0, "unregistered": 1.0})
        .select(
            "user_id",
            "rating_count",
            *SIGNAL_WEIGHTS,
            (1 - trust_score).alias("suspicion"),
        )
        .withColumn("flagged", col("suspicion") >= FLAG_THRESHOLD)
    )


def compare_averages_excluding_accounts(
    ratings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each movie's mean rating with and without ``accounts``, which must be distinct."""
    excluded = accounts.select("user_id", lit(True).alias("excluded"))
    trusted_rating = when(col("excluded").isNull(), col("rating"))
    return (
        skew_join(
            ratings.where(all_not_null("movie_id", "rating")),
            excluded,
            "user_id",
            "left",
        )
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            avg("rating").alias("avg_rating"),
            F.count(trusted_rating).alias("trusted_count"),
            avg(trusted_rating).alias("trusted_avg"),
        )
    )


@job
def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for bot-like or coordinated rating behaviour."""
    tables = open_tables(spark, data_dir)
    return score_accounts(tables.ratings, tables.users)


@job
def trusted_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each movie's mean rating with and without the accounts flagged as suspicious."""
    tables = open_tables(spark, data_dir)
    flagged = score_accounts(tables.ratings, tables.users).where("flagged")
    return compare_averages_excluding_accounts(tables.ratings, flagged)
