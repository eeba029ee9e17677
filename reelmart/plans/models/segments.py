"""Segment users with k-means on the genre distribution of the movies they rate."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
    zip_with,
)

from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.portions import sized_partitions
from reelmart.plans.common import movie_genres, seen_movies
from reelmart.session import map_concurrently
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import default_warehouse


class Segmentation(NamedTuple):
    """Users with their segment and distance, and each segment's mean ``share`` of each genre."""

    users: DataFrame
    mean_profiles: DataFrame


def _profiles(tables: Tables, genres: list[str], min_movies: int) -> DataFrame:
    """Build each user's ``profile``: the share of their movie-genre pairs in each of ``genres``."""
    genre_lists = (
        movie_genres(tables)
        .groupBy("movie_id")
        .agg(collect_list("genre").alias("genres"))
    )
    genre_counts = array(
        *(count_if(array_contains("genres", genre)) for genre in genres)
    )
    return (
        skew_join(seen_movies(tables.ratings), genre_lists, "movie_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum(size("genres")).alias("all_pairs"),
            genre_counts.cast("array<double>").alias("pairs"),
        )
        .where(col("movie_count") >= min_movies)
        .withColumn(
            "profile", transform("pairs", lambda count: count / col("all_pairs"))
        )
        .select("user_id", "movie_count", "profile")
    )


def _fit_best_kmeans(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add a ``segment`` from the lowest-cost run, since k-means can reach a poor local optimum."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    models = map_concurrently(
        profiles.sparkSession,
        lambda seed: KMeans(k=k, seed=seed, maxIter=10, predictionCol="segment").fit(
            points
        ),
        range(restarts),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _compute_centroids(assignments: DataFrame, dimensions: int) -> DataFrame:
    means = array(*(avg(col("profile")[i]) for i in range(dimensions)))
    centroids = assignments.groupBy("segment").agg(
        means.cast("array<double>").alias("centre"),
        (F.min("profile") != F.max("profile")).alias("mixed"),
    )
    return materialize(centroids, "centres")


def _with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    sq_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    sq_distance = aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(centroids, "segment").withColumn("distance", sq_distance)


def segment_users(
    tables: Tables, k: int = 6, min_movies: int = 5, restarts: int = 3
) -> Segmentation:
    """Cluster users with at least ``min_movies`` rated movies into ``k`` segments.

    No segment is empty as long as there are at least ``k`` distinct profiles.
    """
    genres = sorted(
        name for (name,) in tables.genres.select("name").dropna().distinct().collect()
    )
    with sized_partitions(tables.ratings):
        profiles = materialize(_profiles(tables, genres, min_movies), "genre-profiles")
    assignments = _fit_best_kmeans(profiles, k, restarts)
    centroids = _compute_centroids(assignments, len(genres))

    # k-means may leave a segment empty; fill it with the profile farthest from its centroid.
    for empty_id in set(range(k)) - {
        segment for (segment,) in centroids.select("segment").collect()
    }:
        candidates = _with_distance(assignments, centroids.where("mixed"))
        farthest = candidates.orderBy(desc("distance"), "user_id").first()
        if farthest is None:
            break
        new_segment = when(col("profile") == lit(farthest["profile"]), empty_id)
        assignments = assignments.withColumn(
            "segment", new_segment.otherwise(col("segment"))
        )
        centroids = _compute_centroids(assignments, len(genres))

    segment = col("segment").cast("long")
    genre_shares = map_from_arrays(lit(genres).cast("array<string>"), "centre")
    return Segmentation(
        _with_distance(assignments, centroids).select(
            "user_id", "movie_count", segment, "distance"
        ),
        centroids.select(segment, explode(genre_shares).alias("genre", "share")),
    )


@job
def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six taste segments and store each segment's mean genre distribution."""
    segmentation = segment_users(open_tables(spark, data_dir))
    default_warehouse(spark).replace("segment_profiles", segmentation.mean_profiles)
    return segmentation.users
