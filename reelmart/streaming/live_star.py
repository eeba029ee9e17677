"""Stream landed CSV files into the rating-grain star schema, regardless of arrival order.

Each batch is one commit across all tables, so readers always see a consistent snapshot and replays
are idempotent. Unmatched rows are staged in the star schema's own tables until their match arrives:
an occupation for users, a genre for genre links, a rating for tags, and a user for ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.measures import or_zero
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import timestamp_from_date
from reelmart.jobs import job
from reelmart.operators.joins import null_safe_anti_join, skew_join
from reelmart.operators.ranking import max_row_per_key
from reelmart.plans.history.star_growth import (
    FACT_TABLE,
    append_calendar_members,
    append_facts,
    append_new_members,
    append_tag_posts,
)
from reelmart.plans.star.dimensions import build_users
from reelmart.plans.star.publish import Star, read_star, star_table_set
from reelmart.plans.star.rating_grain import FACT_NAMES, PRECEDENCE, build_genre_bridge
from reelmart.session import run_concurrently, map_concurrently
from reelmart.sources.csv_records import assemble_records
from reelmart.sources.landing import (
    split_into_batches,
    feed_name_from_uri,
    write_landing_files,
)
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import Tables, empty_tables, open_tables
from reelmart.sources.validation import select_valid_records, validate_records
from reelmart.storage import files
from reelmart.storage.scratch import materialize, scratch_folder
from reelmart.storage.table_set import Transaction
from reelmart.storage.warehouse import Warehouse, default_warehouse
from reelmart.streaming.intake import read_line_stream
from reelmart.streaming.sinks import for_each_load

_STAR_FEEDS = [feed for feed in FEEDS if feed != "age_group"]


def _incremental_join_inputs(
    star: Transaction, **increments: DataFrame
) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """Append new rows to two tables; return the two (left, right) input pairs not yet joined."""
    (left_name, new_left), (right_name, new_right) = increments.items()
    old_left = star.get(left_name, new_left.limit(0))
    map_concurrently(
        star.spark, lambda name: star.append(name, increments[name]), increments
    )
    return (new_left, star[right_name]), (old_left, new_right)


def _add_users(star: Transaction, feeds: Tables) -> DataFrame:
    users = feeds.users.withColumnRenamed("id", "user_id")
    join_inputs = _incremental_join_inputs(
        star, known_users=users, known_occupations=feeds.occupations
    )
    new, late_matched = (
        build_users(df.withColumnRenamed("user_id", "id"), occupations)
        for df, occupations in join_inputs
    )
    return star.append("dim_users", new.union(late_matched))


def _add_genres(star: Transaction, feeds: Tables) -> None:
    append_new_members(
        star, "dim_genres", feeds.genres.select(col("name").alias("genre"))
    )
    join_inputs = _incremental_join_inputs(
        star, known_links=feeds.genres_movies, known_genres=feeds.genres
    )
    new, late_matched = (
        build_genre_bridge(
            feeds.replacing(genres_movies=links, genres=genres), star["dim_genres"]
        )
        for links, genres in join_inputs
    )
    star.append(
        "genre_bridge",
        null_safe_anti_join(new.union(late_matched), star.get("genre_bridge")),
    )


def _add_movies(star: Transaction, feeds: Tables) -> None:
    movies = feeds.movies.withColumnRenamed("id", "dim_movie_id")
    star.append("dim_movies", null_safe_anti_join(movies, star.get("dim_movies")))


def _resolve_pending_ratings(star: Transaction, feeds: Tables) -> DataFrame:
    """Load users; return the new and pending ratings with a known user, deduplicated by id."""

    def select_user_ids(users: DataFrame) -> DataFrame:
        return users.select(col("dim_user_id").alias("user_id"))

    new_users = select_user_ids(_add_users(star, feeds))
    all_users = select_user_ids(star["dim_users"])
    incoming = feeds.ratings.where(all_not_null("id", "user_id", "rated_at"))
    matched = skew_join(incoming, all_users, "user_id", "left_semi")
    if "waiting_ratings" in star:
        matched = matched.union(
            skew_join(star["waiting_ratings"], new_users, "user_id", "left_semi")
        )
        star.delete("waiting_ratings", new_users)
    star.append(
        "waiting_ratings", skew_join(incoming, all_users, "user_id", "left_anti")
    )
    return materialize(max_row_per_key(matched, ["id"], PRECEDENCE), "released")


def _with_rated_at(facts: DataFrame, star: Star) -> DataFrame:
    for name in ("dim_date", "dim_time"):
        dimension = star[name].select(f"{name}_id", col("timestamp").alias(name))
        facts = skew_join(facts, dimension, f"{name}_id")
    return facts.withColumn("rated_at", timestamp_from_date("dim_date", "dim_time"))


def _remove_superseded_facts(star: Transaction, ratings: DataFrame) -> DataFrame:
    """Delete facts whose id has a higher-precedence rating; return the ratings to insert."""
    if FACT_TABLE not in star:
        return ratings
    (min_id,) = ratings.agg(F.min("id")).first()
    stored = star[FACT_TABLE].withColumnsRenamed(
        {new: old for old, new in FACT_NAMES.items()}
    )
    matched = stored.where(col("id") >= min_id).join(ratings, "id", "left_semi")
    existing = _with_rated_at(matched, star)
    joined = ratings.join(
        existing.select("id", struct(*PRECEDENCE).alias("rival")), "id", "left"
    )
    should_upsert = isnull("rival") | (struct(*PRECEDENCE) > col("rival"))
    upserts = materialize(joined.where(should_upsert), "winners")
    superseded = upserts.where(all_not_null("rival")).select(
        col("id").alias("fact_rating_id")
    )
    if not superseded.isEmpty():
        map_concurrently(
            star.spark,
            lambda name: star.delete(name, superseded),
            (FACT_TABLE, "tag_bridge"),
        )
    return upserts


def apply_feeds(star: Transaction, feeds: Tables) -> None:
    """Update the star schema incrementally to match a full rebuild, except for surrogate keys."""
    ratings, new_posts, *_ = run_concurrently(
        star.spark,
        lambda: _resolve_pending_ratings(star, feeds),
        lambda: append_tag_posts(star, feeds.tags),
        lambda: append_calendar_members(star, feeds.ratings),
        lambda: _add_genres(star, feeds),
        lambda: _add_movies(star, feeds),
    )
    append_facts(star, _remove_superseded_facts(star, ratings), new_posts)


def initialize_live_star(warehouse: Warehouse) -> None:
    """Reset the star schema to empty tables for :func:`start_star_load` to populate."""
    with star_table_set(warehouse).change(afresh=True, load_no=0) as star:
        apply_feeds(star, empty_tables(warehouse.spark))


def start_star_load(
    warehouse: Warehouse,
    landing_dir: str,
    crlf: bool = False,
    max_files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Load each landing file into the star schema once, skipping headers and invalid records.

    An empty star schema is created if the warehouse has none. One that was not initialized for
    streaming is rejected, because there is no record of which files it has ingested.
    """
    spark = warehouse.spark
    table_set = star_table_set(warehouse)
    if not table_set.read():
        initialize_live_star(warehouse)
    if "waiting_ratings" not in table_set.read():
        raise ValueError(f"the star in {warehouse.location} was not begun for a stream")
    feed = feed_name_from_uri("file", files.qualified_uri(spark, landing_dir))

    def process_batch(lines: DataFrame, load_no: int) -> None:
        if table_set.commits.has_load(load_no):
            return
        table_set.remove_own_unused()
        with table_set.change(load_no=load_no) as star:
            records = assemble_records(lines, crlf).select(
                feed.alias("feed"), "record_text"
            )
            records = materialize(records, "records")

            def parse_feed(name: str) -> DataFrame:
                validated = validate_records(records.where(col("feed") == name), name)
                return materialize(select_valid_records(validated, name), name)

            apply_feeds(
                star, Tables.of(map_concurrently(spark, parse_feed, _STAR_FEEDS))
            )

    # The checkpoint is stored in the first commit, so resetting the star reprocesses all files.
    lines = read_line_stream(spark, landing_dir, max_files_per_batch)
    return for_each_load(lines, process_batch, table_set.commits.paths()[0], every)


def fact_overview(star: Star) -> DataFrame:
    """Return each fact with its timestamp, an in-catalogue flag, and genre and tag counts."""
    catalogue = (
        star["dim_movies"].groupBy("dim_movie_id").agg(count("*").alias("entries"))
    )
    genres = (
        star["genre_bridge"]
        .groupBy("dim_movie_id")
        .agg(count("*").alias("genre_count"))
    )
    tags = (
        star["tag_bridge"].groupBy("fact_rating_id").agg(count("*").alias("tag_count"))
    )
    movies = catalogue.join(genres, "dim_movie_id", "full")
    facts = skew_join(
        _with_rated_at(star[FACT_TABLE], star), movies, "dim_movie_id", "left"
    )
    return facts.join(tags, "fact_rating_id", "left").select(
        *("fact_rating_id", "rating", "dim_user_id", "dim_movie_id", "rated_at"),
        all_not_null("entries").alias("in_catalogue"),
        or_zero("genre_count"),
        or_zero("tag_count"),
    )


@job
def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed files into a star schema as they land, restarting the query halfway."""
    warehouse = default_warehouse(spark, "live")
    landing_dir = scratch_folder(spark, "landing")
    initialize_live_star(warehouse)
    for batch in split_into_batches(open_tables(spark, data_dir).landing_records, 2):
        start_star_load(
            warehouse, write_landing_files(batch, landing_dir)
        ).awaitTermination()
    return fact_overview(read_star(warehouse))
