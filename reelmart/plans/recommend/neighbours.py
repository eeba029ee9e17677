"""Item-based collaborative filtering using audience overlap between movies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    inline_outer,
    struct,
)

from reelmart.functions.measures import is_liked
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.cooccurrence import FrequentItemsets, jaccard
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.operators.portions import apply_partitioned
from reelmart.operators.ranking import top_k_per_group
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize


def nearest_movies(
    ratings: DataFrame, k: int = 10, min_shared_users: int = 3
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by Jaccard similarity of their audiences.

    Pairs with fewer than ``min_shared_users`` users in common are excluded.
    """

    def directed_pair(movie_col: str, neighbour_col: str) -> Column:
        return struct(
            col(movie_col).alias("movie_id"), col(neighbour_col).alias("neighbour_id")
        )

    pairs = FrequentItemsets(ratings, ["user_id"], "movie_id", min_shared_users).pairs()
    symmetric_pairs = pairs.select(
        inline(
            array(directed_pair("item_1", "item_2"), directed_pair("item_2", "item_1"))
        ),
        col("support").alias("shared_users"),
        jaccard().alias("similarity"),
    )
    nearest = top_k_per_group(
        symmetric_pairs, ["movie_id"], [desc("similarity"), "neighbour_id"], k
    )
    return nearest.select(
        "movie_id", "position", "neighbour_id", "shared_users", "similarity"
    )


def recommend_neighbours(
    ratings: DataFrame, neighbours: DataFrame, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` unseen movies by how many of their liked movies they neighbour.

    Neighbours are shuffled by user as one row per liked movie, then exploded and counted.
    """

    def rank_candidates(df: DataFrame) -> DataFrame:
        # Exclude rated movies in the same aggregation to avoid shuffling all candidates twice.
        exploded = df.select(
            "user_id",
            "movie_id",
            inline_outer(arrays_zip("neighbour_id", "similarity")),
        )
        candidates = (
            exploded.groupBy(
                "user_id", coalesce("neighbour_id", "movie_id").alias("candidate")
            )
            .agg(
                count("similarity").alias("votes"),
                F.max("similarity").alias("best_similarity"),
                count("movie_id").alias("vetoes"),
            )
            .where(col("vetoes") == 0)
        )
        order_by = [desc("votes"), desc("best_similarity"), "candidate"]
        return top_k_per_group(candidates, ["user_id"], order_by, k).selectExpr(
            "user_id", "position", "candidate AS movie_id", "votes", "best_similarity"
        )

    keys = ["user_id", "movie_id"]
    rated = ratings.where(all_not_null(*keys))
    neighbours_agg = collect_list(struct("neighbour_id", "similarity")).alias("near")
    neighbour_lists = neighbours.groupBy("movie_id").agg(neighbours_agg)
    neighbour_lists = neighbour_lists.select(
        "movie_id", "near.neighbour_id", "near.similarity"
    )
    votes = skew_join(
        rated.where(is_liked())[keys].distinct(), neighbour_lists, "movie_id"
    ).drop("movie_id")
    return apply_partitioned(
        union_by_name([votes, rated[keys]]),
        ["user_id"],
        rank_candidates,
        like=rated,
        weight=8,
    )


@job
def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar movies to each movie by audience overlap."""
    return nearest_movies(open_tables(spark, data_dir).ratings)


@job
def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies to each user from the neighbours of movies they liked."""
    ratings = open_tables(spark, data_dir).ratings
    return recommend_neighbours(
        ratings, materialize(nearest_movies(ratings), "neighbours")
    )
