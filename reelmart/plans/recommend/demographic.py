"""Recommendations based on a user's age and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, struct

from reelmart.functions.demographics import age_band
from reelmart.functions.measures import is_liked
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.portions import sized_partitions
from reelmart.operators.ranking import max_row_per_key
from reelmart.operators.unseen import best_unseen
from reelmart.plans.common import seen_movies
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize


def recommend_by_segment(users: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` unseen movies by likes within their age band and gender."""
    accounts = users.where(all_not_null("id")).select(
        col("id").alias("user_id"), "age", "gender"
    )
    segment = struct("gender", age_band("age").alias("age_group"))
    user_segments = max_row_per_key(accounts, ["user_id"], by=["age", "gender"]).select(
        "user_id", segment.alias("segment")
    )
    like_counts = (
        skew_join(seen_movies(ratings.where(is_liked())), user_segments, "user_id")
        .groupBy("segment", "movie_id")
        .agg(count("*").alias("fans"))
    )
    with sized_partitions(ratings):
        candidates = materialize(like_counts, "favourites")
        seen = materialize(seen_movies(ratings), "seen-movies")
        top_movies = best_unseen(
            candidates, [desc("fans"), "movie_id"], user_segments, seen, k
        )
    return top_movies.select("user_id", "position", "movie_id", "fans")


@job
def demographic_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies popular in each user's segment, including for cold-start users."""
    tables = open_tables(spark, data_dir)
    return recommend_by_segment(tables.users, tables.ratings)
