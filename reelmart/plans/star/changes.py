"""Partial rebuilds of the star schema and diffs between two builds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, least, lit, zeroifnull

from reelmart.functions.predicates import is_before
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.plans.star.publish import Star, publish_star, read_star, refresh_star
from reelmart.plans.star.rebuild import manifest
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize, short_lived
from reelmart.storage.warehouse import default_warehouse

_SURROGATE_KEYS = ("dim_tags_id", "dim_time_id", "dim_date_id", "dim_genres_id")
_COUNTS = ("old_rows", "new_rows", "unchanged")


def _compare_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two tables by row counts, matching first on all columns, then on stable columns only."""
    drift_type = "revalued" if "avg_rating" in old.columns else "renumbered"
    stable_columns = [
        name for name in old.columns if name not in (*_SURROGATE_KEYS, "avg_rating")
    ]
    combined = union_by_name(
        [old.withColumn("_old", lit(1)), new.withColumn("_new", lit(1))]
    )
    matched_count = least("old_rows", "new_rows")
    totals = (
        combined.groupBy(*old.columns)
        .agg(count("_old").alias("old_rows"), count("_new").alias("new_rows"))
        .withColumn("unchanged", matched_count)
        .groupBy(*stable_columns)
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        .withColumn("paired", matched_count)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in (*_COUNTS, "paired")))
    )
    kinds = ("renumbered", "revalued")
    changed = (
        f"{'paired - unchanged' if kind == drift_type else '0L'} AS {kind}"
        for kind in kinds
    )
    unmatched = ("new_rows - paired AS added", "old_rows - paired AS removed")
    return totals.selectExpr(*_COUNTS, *changed, *unmatched)


def compare_builds(old: Star, new: Star) -> DataFrame:
    """Count row differences for each table in both stored builds, without modifying either.

    Rows are matched one to one using null-safe equality. A match is ``unchanged``, ``renumbered``
    if only surrogate keys differ, or ``revalued`` if only the mean rating does. Unmatched rows are
    ``added`` or ``removed``.
    """
    return union_by_name(
        _compare_tables(old[name], new[name]).select(lit(name).alias("table_name"), "*")
        for name in old
        if name in new
    )


def _filter_as_of(df: DataFrame, time_column: str, cutoff_date: date) -> DataFrame:
    return df.where(is_before(time_column, cutoff_date) | isnull(time_column))


@job
def star_partial_rebuild(
    spark: SparkSession, data_dir: str, new_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Refresh the star schema with delivered movies, then new tags; return each run's manifest."""
    tables = open_tables(spark, data_dir)
    older_tags = _filter_as_of(tables.tags, "created_at", new_from)
    all_movies = tables.movies.unionByName(tables.movie_deliveries.drop("delivered_on"))
    runs = {
        "movies": tables.replacing(movies=all_movies, tags=older_tags),
        "tags": tables.replacing(movies=all_movies),
    }
    warehouse = default_warehouse(spark, "refreshed")
    manifests = []
    publish_star(warehouse, tables.replacing(tags=older_tags))
    for run_no, (changed_table, sources) in enumerate(runs.items(), start=1):
        replaced = col("table_name").isin(
            refresh_star(warehouse, sources, changed_table)
        )
        run_manifest = manifest(read_star(warehouse))
        run = lit(run_no).cast("long").alias("run_no")
        cols = run_manifest.columns
        manifests.append(
            run_manifest.select(run, *cols[:2], replaced.alias("replaced"), *cols[2:])
        )
    return union_by_name(manifests)


@job
def rebuild_changes(
    spark: SparkSession, data_dir: str, built_on: date = date(2024, 1, 1)
) -> DataFrame:
    """Compare a build as of ``built_on`` with a current build that applies erasure requests."""
    tables = open_tables(spark, data_dir)
    with short_lived(spark):
        erased_users = materialize(
            tables.erasure_requests.select("user_id").distinct(), "leavers"
        )
        sources = {
            "old_build": tables.replacing(
                ratings=_filter_as_of(tables.ratings, "rated_at", built_on),
                tags=_filter_as_of(tables.tags, "created_at", built_on),
            ),
            "new_build": tables.replacing(
                users=skew_join(
                    tables.users, erased_users.toDF("id"), "id", "left_anti"
                ),
                ratings=skew_join(tables.ratings, erased_users, "user_id", "left_anti"),
                tags=skew_join(tables.tags, erased_users, "user_id", "left_anti"),
            ),
        }
        builds = [
            publish_star(default_warehouse(spark, name), sources[name])
            for name in sources
        ]
    return compare_builds(*builds)
