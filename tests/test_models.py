"""Evaluate models on held-out data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from reelmart.equivalent_sql import equivalent_sql
from reelmart.plans.models.forecast import activity_forecast, backtest
from reelmart.plans.models.genre_classifier import genre_from_tags
from reelmart.plans.models.lapse import lapse_prediction, predict_churn
from reelmart.plans.models.offsets import rating_prediction
from reelmart.plans.models.segments import segment_users, taste_segments
from reelmart.plans.models.sentiment import tag_sentiment
from reelmart.plans.models.topics import discover_topics, tag_topics
from tests.odd_site import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    query,
    collect_rows,
    source,
    make_tables,
    write_sources,
)

GENRES = f"({equivalent_sql('genres_of_movies')})"
TRAIN_TEST_SPLIT_SQL = """
    SELECT user_id, movie_id, rating,
           count(*) OVER (PARTITION BY user_id) >= 5 AND row_number()
               OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) = 1
    FROM (SELECT DISTINCT ON (user_id, movie_id) * FROM ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
            AND rating BETWEEN 1 AND 5
          ORDER BY rated_at DESC, rating DESC)"""


def split(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    rows = query(data_dir, TRAIN_TEST_SPLIT_SQL)
    return [row[:3] for row in rows if not row[3]], [row[:3] for row in rows if row[3]]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def mean_squared_error(pairs) -> float:
    return float(np.mean([(actual - predicted) ** 2 for actual, predicted in pairs]))


def test_rating_prediction_beats_movie_mean_baseline(spark, medium_data):
    training, held_out = split(medium_data)
    global_mean = np.mean([rating for *_, rating in training])
    movie_means = {
        m: np.mean(ratings)
        for m, ratings in group_by_key(row[1:] for row in training).items()
    }
    predictions = collect_rows(rating_prediction(spark, medium_data))
    assert_same_rows([row[:3] for row in predictions], held_out)
    baseline_mse = mean_squared_error(
        (rating, movie_means.get(movie, global_mean)) for _, movie, rating in held_out
    )
    assert (
        mean_squared_error(row[2:] for row in predictions) ** 0.5
        <= 0.96 * baseline_mse**0.5
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark, odd_data, tmp_path):
    held_out = split(odd_data)[1]
    tables = generate_edge_case_tables()
    held_out_keys = {row[:2] for row in held_out}
    tables["ratings"] = [
        (
            (*row[:3], 1, row[4])
            if row[1:3] in held_out_keys and row[3] in range(1, 6)
            else row
        )
        for row in tables["ratings"]
    ]
    before_df = rating_prediction(spark, odd_data)
    after_df = rating_prediction(spark, write_sources(tmp_path, tables))
    assert_same_rows(before_df.drop("prediction"), held_out)
    assert all(1 <= row["prediction"] <= 5 for row in before_df.collect())
    assert_same_rows(after_df.drop("rating"), collect_rows(before_df.drop("rating")))


@pytest.mark.parametrize(
    "data, most_spread", [("medium_data", 0.55), ("odd_data", 1.0)]
)
def test_segments_have_low_inertia_and_exact_centroid_distances(
    spark, request, data, most_spread
):
    data_dir = request.getfixturevalue(data)
    sql = f"""
        SELECT user_id, count(DISTINCT movie_id) AS movies, list(genre)
        FROM ({equivalent_sql("seen_movies")}) JOIN {GENRES} USING (movie_id)
        GROUP BY user_id HAVING movies >= 5 ORDER BY user_id"""
    users = query(data_dir, sql)
    genre_names = sorted({genre for *_, genres in users for genre in genres})
    profiles = np.array(
        [[g.count(name) / len(g) for name in genre_names] for *_, g in users]
    )

    result = sorted(collect_rows(taste_segments(spark, data_dir)))
    assert [row[:2] for row in result] == [row[:2] for row in users]
    segments = np.array([row[2] for row in result])
    assert set(segments) == set(range(6))
    centroids = np.array([profiles[segments == i].mean(axis=0) for i in range(6)])
    squared_distances = ((profiles - centroids[segments]) ** 2).sum(axis=1)
    assert [row[3] for row in result] == pytest.approx(squared_distances, abs=1e-9)
    assert (
        squared_distances.sum()
        <= most_spread * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_each_distinct_profile_gets_one_segment_even_if_rare(spark, kinds):
    genre_by_user = {user: user if user < kinds else 0 for user in range(300)}
    tables = {
        "genres": [(genre_id, f"genre {genre_id}") for genre_id in range(6)],
        "genres_movies": [(1, movie, movie // 5) for movie in range(30)],
        "ratings": [
            (1, u, 5 * genre_id + n, 3, None)
            for u, genre_id in genre_by_user.items()
            for n in range(5)
        ],
    }
    users = segment_users(make_tables(spark, tables)).users.collect()
    assert len({row["segment"] for row in users}) == kinds
    assert (
        len({(genre_by_user[row["user_id"]], row["segment"]) for row in users}) == kinds
    )


def test_sentiment_separates_held_out_likes_from_dislikes(spark, medium_data):
    sql = """
        SELECT rating >= 4, tags FROM tags
        JOIN (SELECT DISTINCT ON (user_id, movie_id) * FROM ratings WHERE rating IS NOT NULL
              ORDER BY rated_at DESC NULLS LAST, rating DESC) USING (user_id, movie_id)
        WHERE user_id % 5 = 0 AND tags IS NOT NULL AND rating <> 3"""
    scores = {
        tag: score for tag, _, score in collect_rows(tag_sentiment(spark, medium_data))
    }
    scores_by_label = group_by_key(
        (liked, scores[tag]) for liked, tag in query(medium_data, sql)
    )
    margins = np.subtract.outer(scores_by_label[True], scores_by_label[False])
    assert np.mean(margins > 0) + np.mean(margins == 0) / 2 >= 0.65
    assert scores["not dull"] > scores["dull"] < scores["gripping"]


def test_held_out_labels_do_not_leak_into_sentiment(spark, odd_data, tmp_path):
    tables = generate_edge_case_tables()
    tables["ratings"] = [
        (*row[:3], 1, row[4]) if row[1] is not None and row[1] % 5 == 0 else row
        for row in tables["ratings"]
    ]
    before = collect_rows(tag_sentiment(spark, odd_data))
    tag_counts = Counter(row[3] for row in tables["tags"] if row[3] is not None)
    assert_same_rows([row[:2] for row in before], tag_counts.items())
    assert all(0 <= sentiment <= 1 for *_, sentiment in before)
    assert_same_rows(tag_sentiment(spark, write_sources(tmp_path, tables)), before)


def test_genre_classifier_beats_most_frequent_genre_baseline(spark, medium_data):
    movie_genres = query(medium_data, f"FROM {GENRES} SEMI JOIN tags USING (movie_id)")
    genres_by_movie = group_by_key(movie_genres)
    ((top_genre, _),) = Counter(
        genre for movie, genre in movie_genres if movie % 5
    ).most_common(1)
    predictions = collect_rows(genre_from_tags(spark, medium_data))
    test_pairs = [
        (genres_by_movie[movie], genre)
        for movie, held_out, tag_count, genre in predictions
        if held_out and tag_count >= 3
    ]
    accuracy_gain = np.mean(
        [(genre in labels) - (top_genre in labels) for labels, genre in test_pairs]
    )
    assert len(test_pairs) >= 50 and accuracy_gain >= 0.25


def test_held_out_genres_do_not_leak_into_predictions(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["tags"] += [
        (1, 1, 4242, "never seen before", None),
        (1, 1, -10, "warm", None),
    ]
    training = [row for row in tables["genres_movies"] if row[1] and row[1] % 5]
    results = []
    for genre_id in (1, 3):
        tables["genres_movies"] = [*training, (1, 5, genre_id), (1, -10, genre_id)]
        data_dir = write_sources(tmp_path / str(genre_id), tables)
        results.append(collect_rows(genre_from_tags(spark, data_dir)))
    assert_same_rows(*results)
    sql = f"""
        SELECT movie_id, movie_id IN (SELECT movie_id FROM {GENRES}) AS held, count(DISTINCT tags)
        FROM tags WHERE tags IS NOT NULL AND (NOT held OR movie_id % 5 = 0) GROUP BY ALL"""
    assert_same_rows([row[:3] for row in results[0]], query(data_dir, sql))
    assert None not in [row[3] for row in results[0]]


def test_forecast_beats_mean_baseline(spark, medium_data):
    activity = query(medium_data, equivalent_sql("stream_hourly_activity"))
    counts = {hour: count for hour, count, _ in activity}
    end = max(counts).replace(hour=0) + timedelta(days=1)
    test_hours = [end - timedelta(hours=offset) for offset in range(364 * 24, 0, -1)]
    num_training_hours = (test_hours[0] - min(counts).replace(hour=0)) / timedelta(
        hours=1
    )
    training_mean = (
        sum(n for hour, n in counts.items() if hour < test_hours[0])
        / num_training_hours
    )

    result = sorted(collect_rows(activity_forecast(spark, medium_data)))
    assert [row[:2] for row in result] == [
        (hour, counts.get(hour, 0)) for hour in test_hours
    ]
    assert min(row[2] for row in result) >= 0
    baseline_mse = mean_squared_error((count, training_mean) for _, count, _ in result)
    assert mean_squared_error(row[1:] for row in result) <= 0.95 * baseline_mse


def test_held_out_counts_do_not_leak_into_forecast(spark):
    rows = generate_edge_case_tables()["ratings"]
    before_df = backtest(source(spark, "ratings", rows))
    after_df = backtest(
        source(spark, "ratings", rows + [(1, 1, 1, 1, "2023-12-24 20:00:00")] * 500)
    )
    assert_same_rows(
        after_df.drop("rating_count"), collect_rows(before_df.drop("rating_count"))
    )


def test_forecast_is_zero_without_history(spark):
    result_df = backtest(
        source(spark, "ratings", [(1, 1, 1, 1, "2024-03-10 02:30:00")])
    )
    assert_same_rows(
        result_df, [(datetime(2024, 3, 10, h), int(h == 2), 0.0) for h in range(24)]
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    vocabularies = [
        [f"{prefix}{i}" for i in range(6)] for prefix in ("sea", "war", "jazz")
    ]
    tags = [
        (1, user, movie, " ".join(rng.sample(vocabularies[movie % 3], 2)).upper(), None)
        for movie in range(90)
        for user in range(8)
    ]
    topics = discover_topics(source(spark, "tags", tags), count=3)
    words_by_topic = group_by_key(
        (row["topic"], row["word"]) for row in topics.words.collect()
    )
    assert sorted(map(sorted, words_by_topic.values())) == sorted(vocabularies)
    dominant_topics = collect_rows(topics.mixes.where("share > 0.8"))
    assert len(dominant_topics) == 90
    assert all(
        sorted(words_by_topic[topic]) == vocabularies[movie % 3]
        for movie, topic, _ in dominant_topics
    )


def test_topic_shares_sum_to_one_for_every_tagged_movie(spark, odd_data):
    shares = group_by_key(
        (row[0], row[2]) for row in collect_rows(tag_topics(spark, odd_data))
    )
    assert shares.keys() == {
        row[2] for row in generate_edge_case_tables()["tags"] if row[2] is not None
    }
    assert all(
        sum(distribution) == pytest.approx(1) for distribution in shares.values()
    )


CHURN_SQL = """
    SELECT user_id, count(DISTINCT age) FILTER (age BETWEEN 180 AND 359) AS days, min(age) >= 180
    FROM (SELECT user_id, max(rated_at::DATE) OVER () - rated_at::DATE AS age FROM ratings
          WHERE user_id IS NOT NULL AND rated_at IS NOT NULL)
    GROUP BY user_id HAVING days > 0"""


def test_churn_prediction_beats_churn_rate_baseline(spark, medium_data):
    rows = collect_rows(lapse_prediction(spark, medium_data))
    assert_same_rows([row[:3] for row in rows], query(medium_data, CHURN_SQL))
    churned, risk = np.array([row[2:] for row in rows], float).T
    assert np.mean((risk - churned) ** 2) <= 0.96 * churned.var()


@pytest.mark.parametrize("users", [3, 300])
def test_held_out_activity_does_not_leak_into_churn_risk(spark, users):
    rng = random.Random(0)
    end = datetime(2024, 12, 31)
    history = [
        (user, rng.randrange(180, 700))
        for user in range(users)
        for _ in range(user % 9)
    ]
    risk_dfs = []
    for held_out in (
        [(-1, 0)],
        [(-1, 0), *((user, 179) for user in range(0, users, 2))],
    ):
        rows = [
            (1, user, 1, 5, end - timedelta(days_ago))
            for user, days_ago in [(0, 180), *history, *held_out]
        ]
        risk_dfs.append(
            predict_churn(source(spark, "ratings", rows), 180).select("user_id", "risk")
        )
    assert_same_rows(risk_dfs[0], collect_rows(risk_dfs[1]))
    assert risk_dfs[0].where("risk BETWEEN 0 AND 1").count() == risk_dfs[0].count() > 0
