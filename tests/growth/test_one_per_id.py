"""Scalability tests for deduplicating ratings by id."""

from __future__ import annotations

from reelmart.plans.star.rating_grain import deduplicate_ratings
from tests.support import assert_same_rows, make_dataframe, count_shuffled_rows


def test_only_ratings_with_duplicate_ids_are_shuffled(spark):
    unique = [(rating_id, 1, 1, 3, 10) for rating_id in range(500)]
    duplicates = [
        (-1, 1, 1, 3, 10),
        (-1, 1, 1, 2, 11),
        (-1, 9, 1, 3, 12),
        (-1, None, 1, 3, 13),
    ]
    invalid = [(None, 1, 1, 3, 10), (-2, 1, 1, 3, None), (-3, 9, 1, 3, 10)]
    ratings = make_dataframe(
        spark, "id user_id movie_id rating rated_at", unique + duplicates + invalid
    )
    deduplicated = deduplicate_ratings(
        ratings, make_dataframe(spark, "user_id", [(1,)])
    )[ratings.columns]
    assert count_shuffled_rows(deduplicated) <= len(duplicates)
    assert_same_rows(deduplicated, [*unique, duplicates[1]])
