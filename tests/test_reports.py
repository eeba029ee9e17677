"""Test every report and audit against hand-computed results covering ties, nulls and boundaries."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from reelmart.jobs import all_jobs
from reelmart.plans.reports.catalogue import build_movie_profiles, movie_profile
from tests.support import assert_same_rows, collect_rows, make_tables, write_sources


class Case(NamedTuple):
    """Source rows by table, and the expected output after applying the ``shown`` SQL filter."""

    site: dict[str, list[tuple]]
    expected: list[tuple]
    shown: str = "true"


def rated(user=1, movie=1, stars=4, at="2024-01-01", id=1) -> tuple:
    return id, user, movie, stars, at


def tagged(text, user=1, movie=1, at="2024-01-01", id=1) -> tuple:
    return id, user, movie, text, at


def person(id, age=30, gender="F", job=0, zip_code=None) -> tuple:
    return id, age, gender, job, zip_code


JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
NEW_YEAR = datetime(2024, 1, 1)
# Movie 1 maps to Caper (through two genre IDs) and Riddle; movie 2 maps only to Riddle.
GENRES = {
    "genres": [(1, "Caper"), (2, "Riddle"), (3, "Caper")],
    "genres_movies": [(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 2)],
}

CASES = {
    "daily_active_users": Case(
        {
            "ratings": [
                rated(),
                rated(),
                rated(user=None, at="2020-01-01"),
                rated(at=None),
            ],
            "tags": [tagged("a", user=2, at="2024-01-29")],
        },
        [
            (JANUARY, 2, 0, 1, 1, 1),
            (date(2024, 1, 7), 0, 0, 0, 1, 1),
            (date(2024, 1, 8), 0, 0, 0, 0, 1),
            (date(2024, 1, 28), 0, 0, 0, 0, 1),
            (date(2024, 1, 29), 0, 1, 1, 1, 1),
        ],
        "dayofmonth(day) IN (1, 7, 8, 28, 29, 30)",
    ),
    "activity_heatmap": Case(
        {
            "users": [person(1, 24), person(1, 18), person(1, None)],
            "ratings": [
                rated(stars=None, at="2024-03-10 02:59:59"),
                rated(user=2),
                rated(at=None),
            ],
        },
        [(band, 2, 0, 0, 0, 0, 0, 0, 1) for band in ("18-24", "Unknown")],
        "monday + sunday > 0",
    ),
    "rating_sessions": Case(
        {
            "ratings": [
                rated(),
                rated(movie=None, stars=1, at="2024-01-01 00:30:00"),
                rated(stars=None, at="2024-01-01 01:00:00.000001"),
            ]
        },
        [
            (1, 1, NEW_YEAR, datetime(2024, 1, 1, 0, 30), 2, 1, 2.5),
            (1, 2, *[datetime(2024, 1, 1, 1, 0, 0, 1)] * 2, 1, 1, None),
        ],
    ),
    "zip_region_rollup": Case(
        {
            "users": [
                person(1, zip_code="90210"),
                person(1, zip_code=" 01234-5678 "),
                person(2, zip_code="01234-56"),
            ],
            "ratings": [rated(), rated(stars=1), rated(stars=None), rated(user=3)],
        },
        [
            (0, "0", "012", 1, 2, 2.5),
            (0, "other", "other", 1, 0, None),
            (1, "0", None, 1, 2, 2.5),
            (1, "other", None, 1, 0, None),
            (2, None, None, 2, 2, 2.5),
        ],
    ),
    "user_profile": Case(
        {
            **GENRES,
            "users": [person(1), person(1), person(2), person(None)],
            "ratings": [
                rated(),
                rated(movie=2, stars=3),
                rated(movie=None, stars=None, at=None),
            ],
            "tags": [tagged(None)],
        },
        [
            (1, 3, 1, 2, 1, 3.5, NEW_YEAR, NEW_YEAR, "Caper"),
            (2, 0, 0, 0, 0, *[None] * 4),
        ],
    ),
    "cohort_retention": Case(
        {
            "ratings": [rated(), rated(2, at="2024-01-31 23:59:59")]
            + [rated(2, at="2025-03-01")] * 2
        },
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 14, 2, 1, 0.5)],
    ),
    "movie_profile": Case(
        {
            **GENRES,
            "movies": [(1, "A", None), (1, "A", None), (None, "B", "")],
            "tags": [
                *map(tagged, ("b", "é", "B", "", "b", None)),
                tagged("x", movie=None),
            ],
        },
        [(1, "A", None, 2, 4, "Caper|Riddle", "|B|b|é"), (None, "B", "", 0, 0, "", "")],
    ),
    "movie_search": Case(
        {
            **GENRES,
            "movies": [(1, "A", ""), (1, "B", ""), (2, "C", "")],
            "tags": [
                *(
                    tagged(" Great\t\ncast"),
                    tagged("WARM", user=None),
                    tagged("lukewarm", user=5),
                ),
                tagged("warm", movie=2),
            ],
            "ratings": [rated(stars=None)],
        },
        [(1, 2, 1, 0, None)],
    ),
    "ratings_cube": Case(
        {
            **GENRES,
            "users": [person(1), person(1, gender=None)],
            "ratings": [
                rated(),
                rated(movie=9, stars=1),
                rated(user=2),
                rated(stars=None),
            ],
        },
        [
            (7, "F", None, None, None, 2, 1, 2.5),
            (7, None, None, None, None, 2, 1, 2.5),
            (13, None, None, "Caper", None, 1, 1, 4.0),
            (13, None, None, "Riddle", None, 1, 1, 4.0),
            (13, None, None, None, None, 1, 1, 1.0),
            (15, None, None, None, None, 2, 1, 2.5),
        ],
        "level IN (7, 13, 15)",
    ),
    "genre_monthly_trend": Case(
        {
            **GENRES,
            "ratings": [rated(movie=9)]
            + [
                rated(movie=2, at=day)
                for day in ("2023-01-31", "2024-01-01", "2024-02-01")
            ],
        },
        [
            ("Riddle", date(2023, 1, 1), 1, 4.0, 1.0, 0, 1),
            ("Riddle", JANUARY, 1, 4.0, 0.5, 1, 2),
            ("Riddle", FEBRUARY, 1, 4.0, 1.0, 0, 3),
        ],
    ),
    "occupation_genre_lift": Case(
        {
            **GENRES,
            "occupations": [(0, "Baker"), (1, "Welder"), (2, "Baker")],
            "users": [person(1), person(1, job=2), person(2, job=1), person(3, job=9)],
            "ratings": [rated(), rated(2, 2, 1), rated(3), rated(stars=None)],
        },
        [
            ("Baker", "Caper", 1, 4.0, 1.5),
            ("Baker", "Riddle", 1, 4.0, 0.75),
            ("Welder", "Riddle", 1, 1.0, 1.5),
        ],
    ),
    "top_movies_by_year": Case(
        {
            "movies": [(movie, None, "") for movie in range(1, 23)]
            + [(22, "Z", ""), (22, "a", "")],
            "ratings": [rated(movie=movie) for movie in (*range(23), 5, 5)]
            + [rated(2, 22, 1)],
        },
        [
            (2024, 1, 22, "a", 2, 2.5),
            (2024, 2, 1, None, 1, 4.0),
            (2024, 20, 19, None, 1, 4.0),
        ],
        "position < 3 OR position > 19",
    ),
    "best_movies_by_genre": Case(
        {
            **GENRES,
            "ratings": [rated(movie=2), rated(), rated(1, 9, 1), rated(stars=None)],
        },
        [
            ("Caper", 1, 1, 1, 4.0, 34 / 11),
            ("Riddle", 1, 1, 1, 4.0, 34 / 11),
            ("Riddle", 2, 2, 1, 4.0, 34 / 11),
        ],
    ),
    "trending_movies": Case(
        {
            "ratings": [rated(movie=2, stars=None), rated(at="2024-01-07 23:59:59")]
            + [rated(movie=movie, at="2024-01-08") for movie in (1, 2, 2, 2)]
            + [rated(movie=2, at="2024-01-22")]
        },
        [
            (JANUARY, 1, 1, 1, 0, 1),
            (JANUARY, 2, 2, 1, 0, 1),
            (date(2024, 1, 8), 1, 2, 3, 1, 2),
            (date(2024, 1, 22), 1, 2, 1, 0, 1),
        ],
    ),
    "movie_rating_spread": Case(
        {
            "ratings": [rated(stars=stars) for stars in (1, 1, 4, 10, None)]
            + [rated(movie=2)]
        },
        [
            (1, 2, 0, 0, 1, 0, 1, 1.0, 2.5, 5.5, math.sqrt(18)),
            (2, 0, 0, 0, 1, 0, 0, 4.0, 4.0, 4.0, None),
        ],
    ),
    "gender_gap_movies": Case(
        {
            "users": [
                person(1),
                person(2, gender="M"),
                person(3),
                person(3, gender="M"),
            ],
            "ratings": [
                rated(stars=3),
                rated(stars=5),
                rated(2, stars=2),
                rated(2, stars=2),
            ]
            * 5
            + [rated(3, movie=2)] * 10
            + [rated(3, movie=3)] * 9,
        },
        [(1, 10, 10, 4.0, 2.0, 6.0), (2, 10, 10, 4.0, 4.0, None)],
    ),
    "rating_by_movie_age": Case(
        {
            "movies": [(1, "", year) for year in ("2030", "2025", "199?")]
            + [(2, "", "2025"), (3, "", "98")],
            "ratings": [rated(), rated(), rated(movie=2, stars=1), rated(movie=3)],
        },
        [(-1, 3, 2, 3.0, 2.5)],
    ),
    "movie_top_tags": Case(
        {
            "tags": [
                tagged("Warm"),
                tagged("warm "),
                tagged("WARM", 2),
                tagged(" ", movie=3),
            ]
            + [tagged(text, movie=movie) for text in "ba" for movie in (1, 2)]
        },
        [(1, 1, "warm", 2, 2 * math.log(2)), (1, 2, "a", 1, 0.0), (1, 3, "b", 1, 0.0)],
        "movie_id = 1",
    ),
    "tag_rating_association": Case(
        {
            "ratings": [rated(stars=1), rated(stars=2), rated(stars=5, at="2024-03-01")]
            + [rated(stars=None, at="2024-04-01")],
            "tags": [tagged("a"), tagged("a", at="2025-01-01"), tagged("a", at=None)]
            + [tagged("A", at="2023-12-31 23:59:59")],
        },
        [("a", 3, 2, 1, 1, 3.5), ("A", 1, 0, 0, 0, None)],
    ),
    "key_audit": Case(
        {
            "users": [person(1, job=None), person(1, job=7), person(None, job=None)],
            "ratings": [rated(2, None), rated(2, None), rated(1, None)],
        },
        [
            ("users", "id", "null_key", 1),
            ("users", "id", "duplicate_key", 1),
            ("users", "occupation_id", "orphan", 1),
            ("ratings", "id", "duplicate_key", 2),
            ("ratings", "user_id", "orphan", 2),
        ],
        "violations > 0",
    ),
    "staging_profile": Case(
        {
            "tags": [
                tagged("", None, at="1969-12-31 23:59:59", id=-4),
                tagged("🎬é", None, at=None),
            ]
        },
        [
            ("tags", "id", 2, 0, 2, -4, 1),
            ("tags", "user_id", 2, 2, 0, None, None),
            ("tags", "movie_id", 2, 0, 1, 1, 1),
            ("tags", "tags", 2, 0, 2, 0, 2),
            ("tags", "created_at", 2, 1, 1, -1_000_000, -1_000_000),
        ],
        "row_count > 0",
    ),
    "fact_loss_funnel": Case(
        {
            **GENRES,
            "occupations": [(0, "Baker")],
            "users": [person(1), person(1)],
            "ratings": [
                rated(),
                rated(2),
                rated(at=None),
                rated(movie=9),
                rated(movie=2, id=5),
            ],
            "tags": [tagged("a"), tagged(None, id=2), tagged("a", id=3)],
        },
        [
            (0, "staged", 5, 5),
            (1, "user", 8, 4),
            (2, "time", 6, 3),
            (3, "genre_link", 8, 2),
            (4, "genre_key", 6, 2),
            (5, "tag_row", 12, 1),
            (6, "tag_key", 8, 1),
        ],
    ),
    "age_band_reconciliation": Case(
        {
            "age_group": [(1, "Young"), (50, "Old")],
            "users": [person(None, age) for age in (0, 45, 49, 50, 50, None)],
        },
        [
            ("Under 18", None, None, 1, 0, 0),
            ("45-54", 1, "Young", 2, 45, 49),
            ("45-54", 50, "Old", 2, 50, 50),
            ("Unknown", None, None, 1, None, None),
        ],
    ),
    "late_ratings_report": Case(
        {
            "ratings": [
                rated(id=1, at="2024-01-31 01:00:00"),
                rated(id=1, at="2030-01-01"),
                rated(id=2, at="2024-01-31 00:00:00"),
                rated(id=3, at="2024-01-30 23:59:59.5"),
                rated(id=4, at="2024-01-01 01:00:00"),
                rated(id=5, at="2024-01-31 01:00:00"),
                rated(id=None, at="2000-01-01"),
            ]
        },
        [
            ("on_time", 2, 0),
            ("hour", 1, 3600),
            ("day", 1, 3600),
            ("month", 1, 30 * 86_400),
        ],
    ),
    "rating_revisions": Case(
        {
            "ratings": [
                rated(),
                rated(stars=2),
                rated(stars=5, at="2024-01-02 12:00:00"),
                rated(2),
            ]
        },
        [(2, 5, 1, 1.5)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Return a future per selected case. Cases run concurrently as small jobs leave cores idle."""

    def run_case(name: str, data_dir) -> list[tuple]:
        tables, _, filter_expr = CASES[name]
        return collect_rows(
            jobs[name](spark, write_sources(data_dir, tables)).where(filter_expr)
        )

    selected_tests = (
        test for test in request.session.items if "results" in test.fixturenames
    )
    jobs = all_jobs()
    case_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in case_names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)


def test_hot_movie_tags_are_stored_in_sorted_chunks(spark, tmp_path, many_partitions):
    tags = [f"tag {i * 7919 % 1000}" for i in range(1000)]
    tables = {"movies": [(1, "A", "")], "tags": [*map(tagged, tags)]}
    chunks = collect_rows(
        build_movie_profiles(make_tables(spark, tables)).select("tags")
    )
    assert max(len(chunk) for (chunk,) in chunks) < 250
    profile = movie_profile(spark, write_sources(tmp_path, tables)).first()
    assert profile.tags == "|".join(sorted(tags))
