"""Audience reports: user profiles, regional rollups and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, months_between, struct, substring

from reelmart.functions.demographics import postal_area
from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    is_liked,
    mean_rating,
    or_zero,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import date_of, month_start
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.plans.common import distinct_ids, movie_genres, seen_movies
from reelmart.sources.tables import Tables, open_tables

UNKNOWN_REGION = "other"


def roll_up_regions(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate users and ratings by postal area (level 0), zone (level 1) and overall (level 2)."""
    user_regions = (
        users.where(all_not_null("id"))
        .groupBy(col("id").alias("user_id"))
        .agg(F.min(postal_area("zip_code")).alias("area"))
        .withColumn("zone", substring("area", 1, 1))
        .fillna(UNKNOWN_REGION, ["zone", "area"])
    )
    totals = (
        ratings.where(all_not_null("rating")).groupBy("user_id").agg(*rating_totals())
    )
    measures = sum_columns("user_count", *TOTAL_COLUMNS)
    per_user = user_regions.join(totals, "user_id", "left").withColumn(
        "user_count", lit(1)
    )
    area_totals = per_user.groupBy("zone", "area").agg(*measures)
    # Unlike `rollup`, this gives a grand total even when there are no users.
    levels = union_by_name(
        area_totals.groupBy(*keys)
        .agg(*measures)
        .withColumn("level", lit(level).cast("long"))
        for level, keys in enumerate((["zone", "area"], ["zone"], []))
    )
    counts = map(or_zero, ("user_count", "rating_count"))
    return levels.select("level", "zone", "area", *counts, mean_rating())


def build_user_profiles(tables: Tables) -> DataFrame:
    """Return activity, mean rating and favourite genre for each user, including inactive users."""
    activity = (
        tables.ratings.groupBy("user_id", date_of("rated_at").alias("day"))
        .agg(
            *rating_totals(),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            count("day").alias("active_days"),
            F.min("first").alias("first_rated_at"),
            F.max("last").alias("last_rated_at"),
        )
    )
    movie_counts = (
        seen_movies(tables.ratings)
        .groupBy("user_id")
        .agg(count("*").alias("movie_count"))
    )
    tag_counts = tables.tags.groupBy("user_id").agg(count("*").alias("tag_count"))
    favourite_genres = (
        skew_join(tables.ratings.where(is_liked()), movie_genres(tables), "movie_id")
        .groupBy("user_id", "genre")
        .count()
        .groupBy("user_id")
        .agg(F.min(struct(-col("count"), "genre"))["genre"].alias("favourite_genre"))
    )
    profiles = distinct_ids(tables.users, "user_id")
    for user_stats in (activity, movie_counts, tag_counts, favourite_genres):
        profiles = profiles.join(user_stats, "user_id", "left")
    return profiles.select(
        "user_id",
        *map(or_zero, ("rating_count", "tag_count", "movie_count", "active_days")),
        mean_rating(),
        "first_rated_at",
        "last_rated_at",
        "favourite_genre",
    )


def retention_by_cohort(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each user's first rating."""
    months_since = months_between("month", "cohort_month").cast("long")
    # Every user is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        ratings.where(all_not_null("user_id", "rated_at"))
        .select("user_id", month_start("rated_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


@job
def zip_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise audience size and ratings by postal area, with subtotals and a grand total."""
    tables = open_tables(spark, data_dir)
    return roll_up_regions(tables.users, tables.ratings)


@job
def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity, mean rating and favourite genre for segmentation."""
    return build_user_profiles(open_tables(spark, data_dir))


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many users keep rating in the months after their first rating."""
    return retention_by_cohort(open_tables(spark, data_dir).ratings)
