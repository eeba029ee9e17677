"""Deduplication of movie listings and tag spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    or_zero,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.functions.text import comparable_title, normal_form
from reelmart.jobs import job
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import skew_join
from reelmart.plans.common import distinct_ids
from reelmart.sources.tables import open_tables


def _duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Map ids that share a normalised title and year to the lowest id in their group."""
    # A struct join key is null-safe, so movies without a release year still match.
    match_key = struct(comparable_title("title").alias("match_title"), "release_year")
    listings = (
        movies.where(all_not_null("id"))
        .select(match_key.alias("film"), col("id").alias("movie_id"))
        .where(col("film.match_title") != "")
        .distinct()
    )
    duplicate_groups = (
        listings.groupBy("film")
        .agg(F.min("movie_id").alias("keep_id"), count("*").alias("ids"))
        .where(col("ids") > 1)
    )
    return skew_join(listings, duplicate_groups, "film")


def find_duplicate_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each duplicate movie listing with its canonical id and its own rating count."""
    counts = ratings.groupBy("movie_id").agg(count("*").alias("rating_count"))
    duplicates = _duplicate_movie_ids(movies).join(counts, "movie_id", "left")
    return duplicates.select("film.*", "movie_id", "keep_id", or_zero("rating_count"))


def merge_duplicate_movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per deduplicated movie, keyed by its lowest id.

    Matching is transitive: an id with several titles merges all of their duplicate groups.
    """
    duplicate_edges = _duplicate_movie_ids(movies).select("movie_id", "keep_id")
    canonical_ids = connected_components(duplicate_edges).toDF("movie_id", "keep_id")
    totals = (
        ratings.where(all_not_null("rating")).groupBy("movie_id").agg(*rating_totals())
    )
    return (
        distinct_ids(movies, "movie_id")
        .join(totals, "movie_id", "left")
        .join(canonical_ids, "movie_id", "left")
        .groupBy(coalesce("keep_id", "movie_id").alias("keep_id"))
        .agg(count("*").alias("pooled_ids"), *sum_columns(*TOTAL_COLUMNS))
        .select("keep_id", "pooled_ids", or_zero("rating_count"), mean_rating())
    )


def find_tag_variants(tags: DataFrame) -> DataFrame:
    """Map each tag to its most frequent case or whitespace variant."""
    variant_counts = (
        tags.where(all_not_null("tags"))
        .groupBy(col("tags").alias("tag"))
        .agg(count("*").alias("uses"))
        .withColumn("normal_form", normal_form("tag"))
    )
    canonical_tags = variant_counts.groupBy("normal_form").agg(
        count("*").alias("variants"),
        F.min(struct(-col("uses"), "tag"))["tag"].alias("preferred"),
    )
    return skew_join(variant_counts, canonical_tags, "normal_form").select(
        "tag", "normal_form", "uses", "variants", "preferred"
    )


@job
def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that the catalogue lists under several ids, which splits their ratings."""
    tables = open_tables(spark, data_dir)
    return find_duplicate_movies(tables.movies, tables.ratings)


@job
def pooled_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's mean rating across all of its duplicate ids."""
    tables = open_tables(spark, data_dir)
    return merge_duplicate_movie_ratings(tables.movies, tables.ratings)


@job
def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tag to its most frequent case or whitespace variant."""
    return find_tag_variants(open_tables(spark, data_dir).tags)
