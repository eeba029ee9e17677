"""Audits to run on staged tables before a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelmart.functions import wall_clock
from reelmart.functions.demographics import age_band
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.constraints import ForeignKey, count_key_violations
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import with_preceding_max
from reelmart.operators.profiling import profile_columns
from reelmart.plans.star.legacy_fact import LegacyJoins
from reelmart.sources.schemas import FEEDS, PRIMARY_KEY
from reelmart.sources.tables import Tables, open_tables

# Lateness buckets as (label, inclusive maximum delay); larger delays are labelled `longer`.
LATENESS_BUCKETS = (
    ("on_time", 0),
    ("hour", wall_clock.HOUR),
    ("day", wall_clock.DAY),
    ("month", 30 * wall_clock.DAY),
)


def audit_declared_keys(tables: Tables) -> DataFrame:
    """Count violations of the primary and foreign keys declared by the eight feeds."""
    foreign_keys = [
        ForeignKey(feed, field.name, field.references)
        for feed, fields in FEEDS.items()
        for field in fields
        if field.references
    ]
    staged = {feed: tables[feed] for feed in FEEDS}
    return count_key_violations(staged, dict.fromkeys(FEEDS, PRIMARY_KEY), foreign_keys)


def measure_join_fanout(tables: Tables) -> DataFrame:
    """Count the output rows and remaining source ratings after each legacy join.

    The totals are derived from each rating's match counts, without running the legacy joins.
    """
    joins = LegacyJoins.from_sources(tables)
    user_counts = joins.dim_users.groupBy(col("dim_user_id").alias("user_id")).agg(
        count("*").alias("user")
    )
    genre_counts = tables.genres_movies.groupBy("movie_id").agg(
        count("*").alias("genre_link"),
        count_if(joins.is_genre_key()).alias("genre_key"),
    )
    tag_counts = tables.tags.groupBy(col("movie_id").alias("rating_id")).agg(
        count("*").alias("tag_row"), count_if(joins.is_tag_key()).alias("tag_key")
    )
    ratings = tables.ratings.select(
        col("id").alias("rating_id"),
        "user_id",
        "movie_id",
        all_not_null("rated_at").cast("long").alias("time"),
    )
    grouped_ratings = (
        skew_join(
            skew_join(ratings, tag_counts, "rating_id", "left"),
            user_counts,
            "user_id",
            "left",
        )
        .groupBy("movie_id", "user", "time", "tag_row", "tag_key")
        .count()
    )
    match_counts = skew_join(grouped_ratings, genre_counts, "movie_id", "left")

    time_fanout = col("user") * col("time")
    fanout_by_stage = {
        "staged": lit(1),
        "user": col("user"),
        "time": time_fanout,
        "genre_link": time_fanout * col("genre_link"),
        "genre_key": time_fanout * col("genre_key"),
        "tag_row": time_fanout * col("genre_key") * col("tag_row"),
        "tag_key": time_fanout * col("genre_key") * col("tag_key"),
    }
    stages = (
        struct(
            lit(stage_no).cast("long").alias("stage_no"),
            lit(stage).alias("stage"),
            zeroifnull(F.sum(fanout * col("count"))).alias("joined_rows"),
            zeroifnull(F.sum(when(fanout > 0, col("count")))).alias("ratings_left"),
        )
        for stage_no, (stage, fanout) in enumerate(fanout_by_stage.items())
    )
    return match_counts.agg(array(*stages).alias("stages")).select(inline("stages"))


def compare_age_bands(users: DataFrame, age_group: DataFrame) -> DataFrame:
    """Count user rows by warehouse and lookup age band. A lookup id is its band's minimum age."""
    lookup = age_group.agg(collect_list(struct("id", "name"))).scalar()
    matched_band = array_max(F.filter("lookup", lambda band: band["id"] <= col("age")))
    return (
        users.groupBy("age")
        .count()
        .withColumn("lookup", lookup)
        .withColumns(
            {"lookup_id": matched_band["id"], "lookup_band": matched_band["name"]}
        )
        .groupBy(age_band("age").alias("coded_band"), "lookup_id", "lookup_band")
        .agg(
            F.sum("count").alias("user_rows"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )


def measure_lateness(ratings: DataFrame) -> DataFrame:
    """Bucket ratings by how far they lag the latest event time among earlier arrivals."""
    arrivals = (
        ratings.where(all_not_null("id", "rated_at"))
        .groupBy("id")
        .agg(wall_clock.epoch_micros(F.min("rated_at")).alias("given"))
    )
    lateness = greatest(col("newest") - col("given"), lit(0))
    bucket_exprs = (
        when(lateness <= max_delay, label) for label, max_delay in LATENESS_BUCKETS
    )
    return (
        with_preceding_max(arrivals, "id", "given", "newest")
        .groupBy(coalesce(*bucket_exprs, lit("longer")).alias("bucket"))
        .agg(
            count("*").alias("rating_count"),
            wall_clock.floor_divide(F.max(lateness), wall_clock.SECOND).alias(
                "max_late_seconds"
            ),
        )
    )


@job
def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared primary and foreign keys, which loads do not enforce."""
    return audit_declared_keys(open_tables(spark, data_dir))


@job
def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the eight staging tables: nulls, distinct values and ranges."""
    tables = open_tables(spark, data_dir)
    return profile_columns({feed: tables[feed] for feed in FEEDS}).select(
        "table_name",
        "column_name",
        "row_count",
        (col("row_count") - col("filled")).alias("nulls"),
        "distinct_values",
        "low",
        "high",
    )


@job
def fact_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many ratings each join of the legacy fact table drops or duplicates."""
    return measure_join_fanout(open_tables(spark, data_dir))


@job
def age_band_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age bands coded in the warehouse with those of the source's lookup table."""
    tables = open_tables(spark, data_dir)
    return compare_age_bands(tables.users, tables.age_group)


@job
def late_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late ratings arrive, to size batch lookback windows and streaming watermarks."""
    return measure_lateness(open_tables(spark, data_dir).ratings)
