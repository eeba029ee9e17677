"""Tests for suspicion scores, using a synthetic dataset with injected bot accounts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from reelmart.plans.quality.suspicion import (
    SIGNAL_WEIGHTS,
    suspicious_raters,
    trusted_movie_averages,
)
from tests.support import assert_same_rows, query, write_sources

START = datetime(2024, 1, 1)
PEOPLE = range(100)
SCRIPT = 200
CLONES = (300, 301)
RING = range(400, 415)
BOTS = {SCRIPT, *CLONES, *RING}


@pytest.fixture(scope="module")
def planted_data(tmp_path_factory) -> str:
    rng = random.Random(4)

    def generate_ratings(user_id: int, movie_ids) -> list[tuple]:
        timestamps = (START + timedelta(hours=rng.randrange(8000)) for _ in movie_ids)
        return [
            (None, user_id, m, rng.choice([2, 3, 3, 4]), ts)
            for m, ts in zip(movie_ids, timestamps)
        ]

    organic_ratings = [
        row
        for user_id in PEOPLE
        for row in generate_ratings(user_id, rng.sample(range(60), 12))
    ]
    duplicates = organic_ratings[:1] * 50
    scripted_ratings = [
        (None, SCRIPT, m, 2 + m % 3, START + timedelta(seconds=m)) for m in range(40)
    ]
    cloned_ratings = [
        row for user_id in CLONES for row in generate_ratings(user_id, range(15))
    ]
    campaign_ratings = [
        (None, u, m, 5, START + timedelta(days=m, minutes=u))
        for u in RING
        for m in (7, 50)
    ]
    source_rows = {
        "ratings": [
            *organic_ratings,
            *duplicates,
            *scripted_ratings,
            *cloned_ratings,
            *campaign_ratings,
            (1, None, 7, 1, None),
        ],
        "users": [(user_id, 30, "F", 1, "") for user_id in (*PEOPLE[1:], *BOTS)],
    }
    return write_sources(tmp_path_factory.mktemp("planted"), source_rows)


def test_flags_all_injected_bots_without_false_positives(spark, planted_data):
    scores = {
        row["user_id"]: row for row in suspicious_raters(spark, planted_data).collect()
    }
    assert {user_id for user_id, row in scores.items() if row["flagged"]} == BOTS
    assert scores[SCRIPT]["rapid"] > 0.9
    assert scores[CLONES[0]]["cloned"] == 1
    assert scores[RING[0]]["campaign"] > 0.5
    assert scores[PEOPLE[0]]["unregistered"] == 1


def test_trusted_averages_exclude_only_flagged_accounts(spark, planted_data):
    trusted_rating_expr = f"if(user_id IN {tuple(BOTS)}, NULL, rating)"
    reference_sql = f"""SELECT movie_id, count(*), avg(rating), count({trusted_rating_expr}), avg({trusted_rating_expr})
                    FROM ratings GROUP BY movie_id"""
    assert_same_rows(
        trusted_movie_averages(spark, planted_data), query(planted_data, reference_sql)
    )


def test_every_rater_has_bounded_scores_on_edge_case_data(spark, odd_data):
    reference_sql = """SELECT DISTINCT user_id FROM ratings
                   WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""
    scores = suspicious_raters(spark, odd_data).collect()
    assert_same_rows(
        [(row["user_id"],) for row in scores], query(odd_data, reference_sql)
    )
    assert all(
        0 <= row[name] <= 1 for row in scores for name in (*SIGNAL_WEIGHTS, "suspicion")
    )
