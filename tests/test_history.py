"""Tests for incremental loads: idempotency, out-of-order data and partial failures."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from reelmart.plans.history.current_ratings import CurrentRatings
from reelmart.plans.history.fixed_members import append_new_movies, append_new_tags
from reelmart.plans.history.incremental_facts import IncrementalStar
from reelmart.plans.history.user_history import (
    StoredHistory,
    build_scd2_history,
    diff_histories,
)
from reelmart.storage.stored import StoredTable, scratch_table
from tests.odd_site import generate_edge_case_tables
from tests.support import assert_same_rows, with_injected_failure, collect_rows, source

OCCUPATIONS = [(1, "Baker"), (2, "Welder")]


def snapshots(spark, *states):
    """Build snapshots of one 30-year-old user from (month of 2022, occupation id, delivery date)."""
    rows = [
        (1, 30, "F", occupation, "", date(2022, month, 1), delivered_on)
        for month, occupation, delivered_on in states
    ]
    return source(spark, "user_snapshots", rows)


@pytest.fixture
def history(spark):
    return StoredHistory(
        scratch_table(spark, "versions"), scratch_table(spark, "snapshots")
    )


def test_late_arriving_snapshot_is_valid_until_next_unchanged_snapshot(spark, history):
    occupations_df = source(spark, "occupations", OCCUPATIONS)
    initial_df = snapshots(
        spark, (1, 1, "2022-01-01"), (6, 1, "2022-06-01"), (9, 2, "2022-09-01")
    )
    late_and_correction_df = snapshots(
        spark, (3, 2, "2023-01-01"), (9, 1, "2023-01-01")
    )
    before_df = history.merge(initial_df, occupations_df)
    after_df = history.merge(late_and_correction_df, occupations_df)
    assert_same_rows(
        diff_histories(before_df, after_df).drop("user_id", "age_group"),
        [
            (date(2022, 1, 1), "updated", "Baker", date(2022, 3, 1)),
            (date(2022, 3, 1), "inserted", "Welder", date(2022, 6, 1)),
            (date(2022, 6, 1), "inserted", "Baker", None),
            (date(2022, 9, 1), "deleted", "Welder", None),
        ],
    )


def test_incremental_merges_match_full_rebuild(spark, history):
    rows = generate_edge_case_tables()["user_snapshots"]
    occupations_df = source(spark, "occupations", OCCUPATIONS)
    for batch in (rows[200:], rows[:20], rows[20:200], rows[:20]):
        merged_df = history.merge(
            source(spark, "user_snapshots", batch), occupations_df
        )
    rebuilt_df = build_scd2_history(
        source(spark, "user_snapshots", rows), occupations_df
    )
    assert_same_rows(merged_df, collect_rows(rebuilt_df))


def test_failed_merge_preserves_history_and_can_be_retried(spark, history):
    occupations_df = source(spark, "occupations", OCCUPATIONS)
    before_rows = collect_rows(
        history.merge(snapshots(spark, (1, 1, "2022-01-01")), occupations_df)
    )
    update_df = snapshots(spark, (2, 2, "2022-02-01"))
    with pytest.raises(Exception, match="made to fail"):
        history.merge(update_df, with_injected_failure(occupations_df))
    assert collect_rows(history.read()) == before_rows
    after_df = history.merge(update_df, occupations_df)
    assert_same_rows(
        after_df.select("occupation", "is_current"),
        [("Baker", False), ("Welder", True)],
    )


def test_tag_surrogate_keys_are_stable_and_loads_are_idempotent(spark):
    dimension = scratch_table(spark, "tags")
    for load_no, tags in enumerate(
        (["m", None], ["z", "a", None, ""], ["z", "a", None]), 1
    ):
        append_new_tags(
            dimension,
            source(spark, "tags", [(1, 1, 1, t, None) for t in tags]),
            load_no,
        )
    expected = [(1, "m", 1), (2, None, 1), (3, "", 2), (4, "a", 2), (5, "z", 2)]
    assert_same_rows(dimension.read(), expected)


def test_existing_movies_are_never_updated(spark):
    dimension = scratch_table(spark, "movies")
    first_batch = [(1, None, None, "2024-01-01"), (None, "No id", "", "2024-01-01")]
    second_batch = [(1, "Late", "1999", "2024-02-01"), (2, "A", "2000", "2024-02-01")]
    for batch in (first_batch, second_batch, second_batch):
        append_new_movies(dimension, source(spark, "movie_deliveries", batch))
    expected = [(1, None, None, date(2024, 1, 1)), (2, "A", "2000", date(2024, 2, 1))]
    assert_same_rows(dimension.read(), expected)


def test_retrying_failed_fact_load_creates_no_duplicates(spark):
    class FailingTable(StoredTable):
        def append(self, rows, load_no=None):
            raise OSError("made to fail")

    facts, times, dates = (
        scratch_table(spark, name) for name in ("facts", "times", "dates")
    )
    first_batch = [(1, 1, 1, 5, "2024-05-01 12:00:00")]
    second_batch = [
        *first_batch,
        (2, 1, 2, 4, "2020-01-01 12:00:00"),
        (3, 1, 3, 3, "2024-05-01 01:00:00.5"),
    ]
    star = IncrementalStar(facts, times, dates)
    star.load(source(spark, "ratings", first_batch), 1)
    failing_star = IncrementalStar(FailingTable(spark, facts.folder), times, dates)
    with pytest.raises(OSError, match="made to fail"):
        failing_star.load(source(spark, "ratings", second_batch), 2)
    for _ in range(2):
        star.load(source(spark, "ratings", second_batch), 2)

    keys_df = facts.read().select(
        "fact_rating_id", "dim_time_id", "dim_date_id", "load_no"
    )
    assert_same_rows(keys_df, [(1, 1, 1, 1), (2, 1, 2, 2), (3, 2, 1, 2)])
    assert times.read().count() == dates.read().count() == 2


def test_upsert_never_replaces_newer_rating_with_older(spark):
    current_ratings = CurrentRatings(scratch_table(spark, "current"))
    newer_df = source(
        spark, "ratings", [(1, 1, 1, 2, "2024-01-01"), (2, 1, 1, 3, "2024-01-01")]
    )
    older_df = source(
        spark, "ratings", [(3, 1, 1, 5, "2020-01-01"), (4, 1, 1, 4, "2020-01-01")]
    )
    for batch_df in (newer_df, older_df, older_df):
        current_ratings.upsert(batch_df)
    with pytest.raises(Exception, match="made to fail"):
        current_ratings.upsert(
            with_injected_failure(
                source(spark, "ratings", [(5, 1, 1, 1, "2025-01-01")])
            )
        )
    assert collect_rows(current_ratings.read()) == [
        (1, 1, 3, datetime(2024, 1, 1), 4, datetime(2020, 1, 1))
    ]
