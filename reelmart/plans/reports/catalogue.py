"""Browsing and searching the catalogue by genre and tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from reelmart.functions.measures import mean_rating, or_zero, rating_totals
from reelmart.functions.predicates import all_not_null
from reelmart.functions.text import normal_form
from reelmart.jobs import job
from reelmart.plans.common import distinct_ids, movie_genres
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.warehouse import default_warehouse


def build_movie_profiles(tables: Tables) -> DataFrame:
    """Return each distinct catalogue entry with sorted arrays of its ``genres`` and ``tags``.

    Tags are range-partitioned to avoid skew from collecting a heavily tagged movie in one task.
    A movie whose tags span several partitions has one row per ``part``, numbered in sort order.
    """
    sorted_genres = sort_array(collect_list("genre")).alias("genres")
    genres = movie_genres(tables).groupBy("movie_id").agg(sorted_genres)
    distinct_tags = (
        tables.tags.where(all_not_null("movie_id", "tags"))
        .select("movie_id", "tags")
        .distinct()
    )
    partitioned_tags = distinct_tags.repartitionByRange("movie_id", "tags").withColumn(
        "part", spark_partition_id()
    )
    sorted_tags = sort_array(collect_list("tags")).alias("tags")
    tags = partitioned_tags.groupBy("movie_id", "part").agg(sorted_tags)
    movies = tables.movies.withColumnRenamed("id", "movie_id").distinct()
    profiles = movies.join(genres, "movie_id", "left").join(tags, "movie_id", "left")
    array_cols = {name: coalesce(name, array()) for name in ("genres", "tags")}
    return profiles.withColumns(array_cols).withColumnRenamed(
        "movie_id", "dim_movie_id"
    )


def search_movies(
    tables: Tables, genres: Sequence[str], tags: Sequence[str]
) -> DataFrame:
    """Return movies with any of ``genres`` and any of ``tags``, ignoring tag case and spacing."""
    genre_matches = movie_genres(tables).where(col("genre").isin(*genres))
    tag_matches = (
        tables.tags.withColumn("tag", normal_form("tags"))
        .where(col("tag").isin(*(normal_form(lit(tag)) for tag in tags)))
        .groupBy("movie_id")
        .agg(
            size(collect_set("tag")).cast("long").alias("matched_tags"),
            count_distinct("user_id").alias("taggers"),
        )
    )
    totals = (
        tables.ratings.where(all_not_null("rating"))
        .groupBy("movie_id")
        .agg(*rating_totals())
    )
    return (
        tag_matches.join(distinct_ids(tables.movies, "movie_id"), "movie_id")
        .join(genre_matches.select("movie_id").distinct(), "movie_id")
        .join(totals, "movie_id", "left")
        .select(
            "movie_id",
            "matched_tags",
            "taggers",
            or_zero("rating_count"),
            mean_rating(),
        )
    )


@job
def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each movie's genres and tags as arrays; return counts and pipe-delimited strings."""
    profiles = build_movie_profiles(open_tables(spark, data_dir))
    stored = default_warehouse(spark).replace("movie_profiles", profiles)
    sorted_tags = flatten(sort_array(collect_list(struct("part", "tags")))["tags"])
    by_movie = stored.groupBy("dim_movie_id", "title", "release_year", "genres")
    return by_movie.agg(sorted_tags.alias("tags")).select(
        "dim_movie_id",
        "title",
        "release_year",
        size("genres").cast("long").alias("genre_count"),
        size("tags").cast("long").alias("tag_count"),
        array_join("genres", "|").alias("genres"),
        array_join("tags", "|").alias("tags"),
    )


@job
def movie_search(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] = ("Caper", "Dreamplay"),
    tags: Sequence[str] = ("gripping", "warm", "great cast"),
) -> DataFrame:
    """Find movies that match a requested genre and a requested tag, with their ratings."""
    return search_movies(open_tables(spark, data_dir), genres, tags)
