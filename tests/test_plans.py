"""Regression tests for the physical plan properties that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest

from reelmart.jobs import all_jobs
from reelmart.plans.star.dimensions import (
    build_calendar,
    build_movies,
    with_calendar_keys,
)
from reelmart.plans.star.rating_grain import latest_eligible_ratings
from reelmart.session import overridden
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize
from tests.support import assert_scalable, before_each_write, physical_plan


def ratings_scans(spark, df) -> list[tuple[set[str], set[str]]]:
    """Return the columns read and those with a pushed-down IsNotNull filter, per ratings scan."""
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        lines = physical_plan(df).splitlines()
    return [
        (
            set(re.findall(r"(\w+):", line.partition("ReadSchema: ")[2])),
            set(re.findall(r"IsNotNull\((\w+)\)", line)),
        )
        for line in lines
        if "FileScan" in line and "/ratings.parquet" in line
    ]


@pytest.mark.parametrize(
    "name, read, pushed",
    [
        ("avg_by_release_year", {"movie_id", "rating"}, {"movie_id"}),
        ("cohort_retention", {"user_id", "rated_at"}, {"user_id", "rated_at"}),
        ("activity_heatmap", {"user_id", "rated_at"}, {"user_id", "rated_at"}),
        ("trending_movies", {"movie_id", "rated_at"}, {"movie_id", "rated_at"}),
        ("movie_rating_spread", {"movie_id", "rating"}, {"movie_id", "rating"}),
        ("duplicate_movies", {"movie_id"}, {"movie_id"}),
    ],
)
def test_ratings_are_scanned_once_with_column_pruning_and_pushdown(
    spark, small_data, name, read, pushed
):
    assert ratings_scans(spark, all_jobs()[name](spark, small_data)) == [(read, pushed)]


@pytest.mark.parametrize(
    "name",
    ["user_profile", "gender_gap_movies", "rating_sessions", "count_by_gender_genre"],
)
def test_broadcast_is_not_forced_for_unbounded_tables(
    spark, small_data, many_partitions, name
):
    assert "Broadcast" not in physical_plan(all_jobs()[name](spark, small_data))


def test_calendar_key_lookup_shuffles_only_subsecond_timestamps(
    spark, small_data, many_partitions
):
    ratings_df = open_tables(spark, small_data).ratings
    plan = physical_plan(with_calendar_keys(ratings_df, *build_calendar(ratings_df)))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_build_calendar_scans_ratings_once(spark, small_data):
    scans = []
    with before_each_write(lambda df: scans.extend(ratings_scans(spark, df))):
        for dimension_df in build_calendar(open_tables(spark, small_data).ratings):
            materialize(dimension_df, "dimension")
    assert scans == [({"rated_at"}, set())]


def test_rating_deduplication_sorts_and_shuffles_once(spark, small_data):
    plan = physical_plan(latest_eligible_ratings(open_tables(spark, small_data)))
    assert plan.count("Sort [") == plan.count("Exchange hashpartitioning") == 1


def test_movie_aggregates_are_joined_without_extra_shuffle(
    spark, small_data, many_partitions
):
    tables = open_tables(spark, small_data)
    assert (
        physical_plan(build_movies(tables.movies, tables.ratings)).count("Exchange")
        == 3
    )


def test_plan_check_detects_cross_join_on_write(spark, warehouse):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    for write in (
        lambda: materialize(cross_joined_df, "all"),
        lambda: warehouse.replace("all", cross_joined_df),
    ):
        with before_each_write(assert_scalable), pytest.raises(
            AssertionError, match="plan has"
        ):
            write()
