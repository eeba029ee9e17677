"""Scalability tests for per-account rating behaviour signals."""

from __future__ import annotations

from reelmart.plans.quality.suspicion import _behaviour_signals
from tests.support import collect_rows, count_shuffled_rows


def test_unflagged_ratings_are_not_reshuffled_by_user(spark, many_partitions):
    ratings = spark.range(10_000).selectExpr(
        "id DIV 5 AS user_id",
        "id % 101 AS movie_id",
        "if(id = 0, 1L, 4L) AS rating",
        "timestamp_ntz '2024-01-01' AS rated_at",
    )
    signals = _behaviour_signals(ratings)
    assert count_shuffled_rows(signals) < 28_000
    assert collect_rows(signals.where("contrary != 0")["user_id", "contrary"]) == [
        (0, 1 / 6)
    ]
    assert signals.where("contrary = 0 AND campaign = 0").count() == 1999
