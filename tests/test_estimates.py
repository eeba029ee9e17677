"""Compare approximate results with exact results from DuckDB."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from reelmart.equivalent_sql import equivalent_sql
from reelmart.plans.estimates.sampling import sample_per_genre, sampled_genre_averages
from reelmart.plans.estimates.similar_users import approx_similar_users
from reelmart.plans.estimates.sketches import (
    approx_frequent_tags,
    approx_genre_audience,
    approx_return_gap_quantiles,
)
from tests.support import assert_same_rows, make_dataframe, query, collect_rows, source

RATINGS_BY_GENRE = (
    f"ratings JOIN ({equivalent_sql('genres_of_movies')}) USING (movie_id)"
)


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT genre, year(rated_at) AS y, count(*), count(DISTINCT user_id)
            FROM {RATINGS_BY_GENRE} WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
            GROUP BY genre, ROLLUP (y)""",
    )
    estimates = {
        row[:3]: row[3] for row in collect_rows(approx_genre_audience(spark, data_dir))
    }
    assert estimates.keys() == {row[:3] for row in exact}
    for *key, distinct_users in exact:
        assert abs(estimates[tuple(key)] - distinct_users) <= max(
            2, 0.05 * distinct_users
        )


def test_gap_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    sql = """
        SELECT year(rated_at), list(gap ORDER BY gap)
        FROM (SELECT rated_at, (epoch_us(rated_at) - lag(epoch_us(rated_at))
                     OVER (PARTITION BY user_id ORDER BY rated_at)) // 1000000 AS gap
              FROM (SELECT DISTINCT user_id, rated_at FROM ratings WHERE user_id IS NOT NULL))
        WHERE gap IS NOT NULL GROUP BY 1"""
    gaps = dict(query(data_dir, sql))
    estimates = collect_rows(approx_return_gap_quantiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (y, p) for y in gaps for p in (25, 50, 75, 90, 99)
    }
    for year, percentile, count, gap in estimates:
        min_rank = bisect_left(gaps[year], gap) + 1
        max_rank = bisect_right(gaps[year], gap)
        tolerance = 0.002 * count + 1
        assert count == len(gaps[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_tags_match_exact_counts(spark, data_dir):
    sql = """
        SELECT tags, count(*) AS uses, (SELECT count(tags) FROM tags) AS total
        FROM tags WHERE tags IS NOT NULL GROUP BY tags
        HAVING uses * 200 >= (SELECT count(tags) FROM tags)"""
    assert_same_rows(approx_frequent_tags(spark, data_dir), query(data_dir, sql))


def test_similar_users_have_no_false_positives_and_high_recall(spark, data_dir):
    sql = f"""
        WITH lists AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size
                       FROM ({equivalent_sql("seen_movies")}) QUALIFY size >= 10)
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.size + b.size - count(*)) AS overlap
        FROM lists AS a JOIN lists AS b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.size, b.size HAVING overlap >= 0.5"""
    exact = set(query(data_dir, sql))
    approx = collect_rows(approx_similar_users(spark, data_dir))
    false_negatives = exact - set(approx)
    assert exact and len(approx) == len(exact) - len(false_negatives)
    assert len(false_negatives) <= math.ceil(0.03 * len(exact))
    assert all(similarity < 1 for *_, similarity in false_negatives)


def test_sample_means_are_close_to_population_means(spark, data_dir):
    exact = query(
        data_dir,
        f"""SELECT genre, count(*), avg(rating), stddev_pop(rating)
            FROM {RATINGS_BY_GENRE} WHERE rating IS NOT NULL GROUP BY genre""",
    )
    estimates = {
        genre: stats
        for genre, *stats in collect_rows(sampled_genre_averages(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for genre, population, mean, stddev in exact:
        sample_size = min(population, 1000)
        tolerance = (
            5 * stddev / math.sqrt(sample_size) if sample_size < population else 1e-9
        )
        assert estimates[genre] == [
            population,
            sample_size,
            pytest.approx(mean, abs=tolerance),
        ]


def test_duplicates_are_sampled_as_separate_rows_regardless_of_partitioning(spark):
    rows = [(0, 1, 1, 5, None)] * 3000 + [(i, 1, 1, 1, None) for i in range(1, 6001)]
    genres_df = make_dataframe(spark, "movie_id genre", [(1, "Only")])
    sample = collect_rows(
        sample_per_genre(source(spark, "ratings", rows), genres_df, size=900)
    )
    unique_rows = [row for row in sample if row[1] != 0]
    assert len(sample) == 900 and len(set(unique_rows)) == len(unique_rows)
    assert 540 <= len(unique_rows) <= 660
    repartitioned_df = source(spark, "ratings", rows[::-1]).repartition(5)
    assert_same_rows(sample_per_genre(repartitioned_df, genres_df, size=900), sample)
