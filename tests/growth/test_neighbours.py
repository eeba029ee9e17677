"""Scalability tests for recommending the nearest neighbours of liked movies."""

from __future__ import annotations

from reelmart.plans.recommend.neighbours import recommend_neighbours
from tests.support import assert_same_rows, make_dataframe, count_shuffled_rows


def test_neighbour_votes_are_not_shuffled_individually(spark):
    ratings = [(user, movie, 5) for user in range(50) for movie in (0, 1, 1)] + [
        (None, 0, 5)
    ]
    neighbours = [
        (movie, movie + step, 1 / step) for movie in (0, 1) for step in range(1, 11)
    ]
    recommendations = recommend_neighbours(
        make_dataframe(
            spark,
            "user_id movie_id rating",
            [*ratings, *((u, 2, None) for u in range(50))],
        ),
        make_dataframe(spark, "movie_id neighbour_id similarity", neighbours),
        k=2,
    )
    assert count_shuffled_rows(recommendations) < 600
    expected = [(1, 3, 2, 1 / 2), (2, 4, 2, 1 / 3)]
    assert_same_rows(
        recommendations, [(user, *row) for user in range(50) for row in expected]
    )
