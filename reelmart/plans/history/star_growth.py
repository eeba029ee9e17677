"""Incrementally load a published rating-grain star schema, preserving existing keys and facts.

Each load is a single commit across all tables and adds only missing rows. Loads are therefore
atomic and idempotent: an interrupted load changes nothing, and a repeated load adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, struct

from reelmart.functions.predicates import is_before
from reelmart.jobs import job
from reelmart.operators.joins import null_safe_anti_join, skew_join, union_by_name
from reelmart.plans.history.fixed_members import (
    as_first_delivery,
    find_new_members,
    find_new_movies,
)
from reelmart.plans.history.user_history import (
    TRACKED_COLUMNS,
    build_scd2_history,
    winning_snapshots,
)
from reelmart.plans.star import dimensions
from reelmart.plans.star.legacy_fact import fact_columns
from reelmart.plans.star.publish import (
    DIMENSIONS,
    RATING_GRAIN,
    Star,
    build_tables,
    read_star,
    star_table_set,
)
from reelmart.plans.star.rating_grain import (
    build_tag_bridge,
    build_tag_posts,
    deduplicate_ratings,
)
from reelmart.session import run_concurrently
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.table_set import Transaction
from reelmart.storage.warehouse import Warehouse, default_warehouse

FACT_TABLE = "rating_grain_fact"


def append_new_members(
    txn: Transaction,
    name: str,
    values: DataFrame,
    add_attributes: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> None:
    """Append new values from a single-column DataFrame to a dimension, assigning surrogate keys."""
    txn.append(
        name, add_attributes(find_new_members(txn.get(name), values, f"{name}_id"))
    )


def append_calendar_members(txn: Transaction, ratings: DataFrame) -> None:
    """Append new times of day and dates from ``ratings`` to the calendar dimensions."""
    times = dimensions.observed_times(ratings)
    dates = dimensions.observed_dates(ratings)
    run_concurrently(
        txn.spark,
        lambda: append_new_members(txn, "dim_time", times, dimensions.describe_times),
        lambda: append_new_members(txn, "dim_date", dates, dimensions.describe_dates),
    )


def append_tag_posts(txn: Transaction, tags: DataFrame) -> DataFrame:
    """Append new tag values and tag posts (user, movie, tag), and return the new posts."""
    append_new_members(txn, "dim_tags", tags.select(col("tags").alias("tag")))
    posts = build_tag_posts(tags, txn["dim_tags"])
    return txn.append("tag_posts", null_safe_anti_join(posts, txn.get("tag_posts")))


def append_facts(txn: Transaction, ratings: DataFrame, new_posts: DataFrame) -> None:
    """Append ratings as facts, and add tag bridge rows for both new facts and new tag posts.

    The ids in ``ratings`` must not already be in the fact table.
    """
    keyed = dimensions.with_calendar_keys(ratings, txn["dim_time"], txn["dim_date"])
    links = [build_tag_bridge(txn[FACT_TABLE], new_posts)] if FACT_TABLE in txn else []
    new_facts = txn.append(FACT_TABLE, keyed.select(*fact_columns()))
    txn.append(
        "tag_bridge",
        union_by_name([*links, build_tag_bridge(new_facts, txn["tag_posts"])]),
    )


def merge_snapshots(txn: Transaction, snapshots: DataFrame) -> None:
    """Merge new or late-arriving snapshots into ``scd2_users``, rebuilding only affected users."""
    new_snapshots = null_safe_anti_join(
        winning_snapshots(snapshots), txn.get("known_snapshots")
    )
    affected_users = (
        txn.append("known_snapshots", new_snapshots).select("user_id").distinct()
    )
    if "scd2_users" in txn:
        txn.delete("scd2_users", affected_users)
    affected_snapshots = txn["known_snapshots"].join(
        affected_users, "user_id", "left_semi"
    )
    txn.append(
        "scd2_users", build_scd2_history(affected_snapshots, txn["known_occupations"])
    )


def _append_new_movies(txn: Transaction, deliveries: DataFrame) -> None:
    # A rebuilt dimension has a mean rating instead of a delivery date; it is null for new movies.
    existing = txn["dim_movies"]
    new_movies = union_by_name(
        [existing.limit(0), find_new_movies(existing, deliveries)]
    )
    txn.append("dim_movies", new_movies.select(existing.columns))


def _find_new_ratings(star: Star, ratings: DataFrame) -> DataFrame:
    user_ids = star["dim_users"].select(col("dim_user_id").alias("user_id")).distinct()
    # Ids increase in arrival order, so predicate pushdown skips nearly all Parquet row groups.
    (min_id,) = ratings.agg(F.min("id")).first()
    existing_ids = (
        star[FACT_TABLE]
        .select(col("fact_rating_id").alias("id"))
        .where(col("id") >= min_id)
    )
    return materialize(
        deduplicate_ratings(ratings, user_ids).join(existing_ids, "id", "left_anti"),
        "new-ratings",
    )


def publish_incremental_star(warehouse: Warehouse, tables: Tables) -> None:
    """Publish the rating-grain star schema with deduplicated movies and SCD Type 2 user history."""
    with star_table_set(warehouse).change(afresh=True) as txn:
        txn.replace(
            "dim_movies", find_new_movies(None, as_first_delivery(tables.movies))
        )
        build_tables(txn, tables, (DIMENSIONS | RATING_GRAIN).keys() - {"dim_movies"})
        merge_snapshots(txn, tables.user_snapshots)


def extend_star(warehouse: Warehouse, batch: Tables) -> None:
    """Load a batch of ``ratings``, ``tags``, ``movie_deliveries`` and ``user_snapshots``.

    The star schema must have been published with its rating-grain tables. Ratings with an existing
    id or an unknown user are skipped. ``fact_ratings`` and the mean movie ratings, if present, are
    not updated and reflect the last full rebuild.
    """
    if FACT_TABLE not in read_star(warehouse):
        raise ValueError(
            f"the star in {warehouse.location} has no rating-grain tables to extend"
        )
    with star_table_set(warehouse).change() as txn:
        new_ratings, new_posts, *_ = run_concurrently(
            txn.spark,
            lambda: _find_new_ratings(txn, batch.ratings),
            lambda: append_tag_posts(txn, batch.tags),
            lambda: append_calendar_members(txn, batch.ratings),
            lambda: _append_new_movies(txn, batch.movie_deliveries),
            lambda: merge_snapshots(txn, batch.user_snapshots),
        )
        append_facts(txn, new_ratings, new_posts)


def denormalize_facts(star: Star) -> DataFrame:
    """Return a row per fact and tag, with the movie title and user attributes as of the rating date."""
    version = struct("valid_from", "valid_to", *TRACKED_COLUMNS)
    user_versions = star["scd2_users"].groupBy("user_id").agg(collect_list(version))
    # Broadcast dates, as the calendar bounds their number. Join titles last to shuffle less text.
    dates = broadcast(star["dim_date"].select("dim_date_id", "timestamp"))
    is_valid = "v -> v.valid_from <= timestamp AND (v.valid_to IS NULL OR timestamp < v.valid_to)"
    facts_with_tags = skew_join(
        star[FACT_TABLE], star["tag_bridge"], "fact_rating_id", "left"
    )
    enriched = (
        skew_join(
            facts_with_tags,
            user_versions.toDF("dim_user_id", "versions"),
            "dim_user_id",
            "left",
        )
        .join(dates, "dim_date_id", "left")
        .selectExpr("*", f"inline_outer(filter(versions, {is_valid}))")
        .select(*facts_with_tags.columns, *TRACKED_COLUMNS)
    )
    enriched = skew_join(enriched, star["dim_movies"], "dim_movie_id", "left")
    return enriched.select(
        *star[FACT_TABLE].columns, "dim_tags_id", "title", *TRACKED_COLUMNS
    )


@job
def star_incremental_load(
    spark: SparkSession, data_dir: str, new_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Publish the star schema as of a cutoff date, then load later rows without changing any key."""
    tables = open_tables(spark, data_dir)
    before_cutoff = {
        "ratings": is_before("rated_at", new_from),
        "tags": is_before("created_at", new_from),
        "user_snapshots": col("delivered_on") < new_from,
    }
    initial = tables.replacing(
        **{name: tables[name].where(before_cutoff[name]) for name in before_cutoff}
    )
    batch = tables.replacing(
        **{name: tables[name].where(~before_cutoff[name]) for name in before_cutoff}
    )
    warehouse = default_warehouse(spark, "growing")
    publish_incremental_star(warehouse, initial)
    extend_star(warehouse, batch)
    return denormalize_facts(read_star(warehouse))
