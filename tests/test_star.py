"""Tests for the star schema, using a small synthetic dataset with hand-computed results."""

from __future__ import annotations

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from reelmart.cli import main
from reelmart.functions.demographics import age_band
from reelmart.plans.star import dimensions
from reelmart.plans.star.dashboard import build_charts
from reelmart.plans.star.legacy_fact import fact_ratings
from reelmart.plans.star.publish import DIMENSIONS, publish_star, read_star
from reelmart.plans.star.rating_grain import rating_grain_charts_from_star
from reelmart.plans.star.rebuild import RebuildStopped, rebuild
from reelmart.sources.schemas import FEEDS
from reelmart.storage.warehouse import Warehouse
from tests.odd_site import LARGEST, csv_field
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    source,
    make_tables,
    write_sources,
)

SOURCE_ROWS = {
    "age_group": [(50, "50-55")],
    "occupations": [(0, "Unlisted"), (1, "None")],
    "users": [
        (1, 17, "F", 0, "01001"),
        (2, 55, "M", 1, "90210-1234"),
        (3, None, "M", 1, None),
        (4, 30, "F", 99, "00501"),
    ],
    "movies": [
        (1, "Harbor, The", "1999"),
        (2, "Second Wind", "1999"),
        (3, "Unseen", "2001"),
    ],
    "genres": [(1, "Action"), (2, "Drama")],
    "genres_movies": [(1, 1, 1), (2, 1, 2), (3, 2, 2)],
    "tags": [
        (1, 1, 1, "slow", None),
        (2, 2, 1, "funny", None),
        (3, 2, 3, "dark", None),
        (4, 3, 2, "slow", None),
    ],
    "ratings": [
        (1, 1, 1, 5, "2024-01-07 00:00:00"),
        (2, 2, 1, 4, "2024-01-08 11:59:59"),
        (3, 2, 2, 2, "2023-01-07 12:00:00"),
        (4, 4, 1, 1, "2024-02-29 23:30:00"),
        (5, 3, 2, 3, None),
    ],
}
EARLY_TAG = (5, 1, 99, "bleak", None)
EXPECTED_FACTS = [(1, 5, 1, 1, 1, 2, genre, tag) for genre in (1, 2) for tag in (1, 2)]
EXPECTED_FACTS.append((3, 2, 2, 2, 3, 1, 2, 3))
EXPECTED_FACTS_WITH_EARLY_TAG = EXPECTED_FACTS + [
    (2, 4, 2, 1, 2, 3, genre, 4) for genre in (1, 2)
]
EXPECTED_TABLES = {
    "dim_users": [
        (1, "F", "01001", "Under 18", "Unlisted"),
        (2, "M", "90210-1234", "55+", "None"),
        (3, "M", None, "Unknown", "None"),
    ],
    "dim_movies": [
        (1, "Harbor, The", "1999", 3.333333),
        (2, "Second Wind", "1999", 2.5),
        (3, "Unseen", "2001", None),
    ],
    "dim_tags": [(1, "dark"), (2, "funny"), (3, "slow")],
    "dim_time": [
        (1, 0, 0, "AM"),
        (2, 43_199_000_000, 11, "AM"),
        (3, 43_200_000_000, 12, "PM"),
        (4, 84_600_000_000, 23, "PM"),
        (5, None, None, "PM"),
    ],
    "dim_date": [
        (1, date(2023, 1, 7), 2023, 1, 7, 7, "Sunday", "January"),
        (2, date(2024, 1, 7), 2024, 1, 7, 1, "Monday", "January"),
        (3, date(2024, 1, 8), 2024, 1, 8, 2, "Tuesday", "January"),
        (4, date(2024, 2, 29), 2024, 2, 29, 5, "Friday", "February"),
        (5, *[None] * 7),
    ],
    "dim_genres": [(1, "Action"), (2, "Drama")],
    "fact_ratings": EXPECTED_FACTS,
    "rating_grain_fact": [(1, 5, 1, 1, 1, 2), (2, 4, 2, 1, 2, 3), (3, 2, 2, 2, 3, 1)],
    "genre_bridge": [(1, 1, "Action"), (1, 2, "Drama"), (2, 2, "Drama")],
    "tag_bridge": [(1, 3), (2, 2)],
}
EXPECTED_CHARTS = {
    "count_by_gender_genre": [("F", "Action", 2), ("F", "Drama", 2), ("M", "Drama", 1)],
    "avg_by_release_year": [("1999", 2.9166665), ("2001", None)],
    "activity_by_hour": [(0, 4), (12, 1)],
    "avg_by_month": [("January", 4.4)],
    "avg_by_genre_age": [
        ("Action", "Under 18", 5.0),
        ("Drama", "55+", 2.0),
        ("Drama", "Under 18", 5.0),
    ],
}


class SimulatedCrash(BaseException):
    """Aborts a job without triggering its cleanup."""


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    warehouse = Warehouse(spark, "by_hand", str(tmp_path_factory.mktemp("star")))
    publish_star(warehouse, make_tables(spark, SOURCE_ROWS), rating_grain=True)
    return read_star(warehouse)


def write_landing_feeds(landing_dir: Path, rows_by_feed: dict) -> str:
    landing_dir.mkdir(exist_ok=True)
    for feed, rows in rows_by_feed.items():
        records = [[field.name for field in FEEDS[feed]], *rows]
        lines = (
            ",".join(csv_field(value, True) for value in record) + "\n"
            for record in records
        )
        (landing_dir / f"{feed}.csv").write_text("".join(lines))
    return str(landing_dir)


def catalog_table_names(warehouse: Warehouse) -> set[str]:
    return {
        table.name for table in warehouse.spark.catalog.listTables(warehouse.database)
    }


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_table_matches_expected_rows(star, name):
    assert_same_rows(star[name], EXPECTED_TABLES[name])


@pytest.mark.parametrize("name", EXPECTED_CHARTS)
def test_chart_matches_expected_rows(star, name):
    assert_same_rows(
        build_charts(star)[name].ordered(), EXPECTED_CHARTS[name], ordered=True
    )


def test_rating_grain_charts_count_each_rating_once(star):
    assert_same_rows(
        rating_grain_charts_from_star(star),
        [
            ("gender_genre", "F", "Action", 1, 5.0),
            ("gender_genre", "F", "Drama", 1, 5.0),
            ("gender_genre", "M", "Action", 1, 4.0),
            ("gender_genre", "M", "Drama", 2, 3.0),
            ("genre_age", "Action", "Under 18", 1, 5.0),
            ("genre_age", "Action", "55+", 1, 4.0),
            ("genre_age", "Drama", "Under 18", 1, 5.0),
            ("genre_age", "Drama", "55+", 2, 3.0),
            ("hour", "0", None, 1, 5.0),
            ("hour", "11", None, 1, 4.0),
            ("hour", "12", None, 1, 2.0),
            ("month", "January", None, 3, 11 / 3),
        ],
    )


@pytest.mark.parametrize(
    "change, expected",
    [
        pytest.param(
            {"genres": [(2, "Action"), (1, "Drama")]},
            EXPECTED_FACTS,
            id="genre ids are ignored",
        ),
        pytest.param(
            {"movies": []}, EXPECTED_FACTS, id="the catalogue is not consulted"
        ),
        pytest.param(
            {"tags": [*SOURCE_ROWS["tags"], EARLY_TAG]},
            EXPECTED_FACTS_WITH_EARLY_TAG,
            id="a new tag",
        ),
    ],
)
def test_legacy_defects_are_preserved(spark, tmp_path, change, expected):
    assert_same_rows(
        fact_ratings(spark, write_sources(tmp_path, SOURCE_ROWS | change)), expected
    )


def test_age_band_boundaries(spark):
    bands = {
        "Under 18": (-1, 17),
        "18-24": (18, 24),
        "25-34": (25, 34),
        "35-44": (35, 44),
        "45-54": (45, 54),
        "55+": (55, LARGEST),
        "Unknown": (None,),
    }
    expected = [(age, band) for band, ages in bands.items() for age in ages]
    assert (
        collect_rows(
            make_dataframe(spark, "age", expected).select("age", age_band("age"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "ratings, mean",
    [
        ([1] + [0] * 127, 0.007813),
        ([-1] + [0] * 127, -0.007813),
        ([LARGEST] * 3, float(LARGEST)),
    ],
)
def test_movie_averages_round_half_away_from_zero_without_overflow(
    spark, ratings, mean
):
    ratings_df = source(
        spark, "ratings", [(1, 1, 1, rating, None) for rating in ratings]
    )
    movies_df = dimensions.build_movies(
        source(spark, "movies", [(1, "", "")]), ratings_df
    )
    assert movies_df.first()["avg_rating"] == mean


def test_extended_dimensions(spark):
    tables = make_tables(spark, SOURCE_ROWS)
    users_df = dimensions.build_users(tables.users, tables.occupations, extended=True)
    times_df = dimensions.build_times(tables.ratings, extended=True).orderBy(
        "dim_time_id"
    )
    dates_df = dimensions.build_dates(tables.ratings, extended=True).orderBy(
        "dim_date_id"
    )
    assert_same_rows(
        users_df.select("dim_user_id", "age"), [(1, 17), (2, 55), (3, None)]
    )
    assert [row["minute"] for row in times_df.collect()] == [0, 59, 0, 30, None]
    weekdays = [row["weekday"] for row in dates_df.collect()]
    assert weekdays == ["Saturday", "Sunday", "Monday", "Thursday", None]


def test_crashed_rebuild_preserves_previous_star_and_can_be_retried(
    spark, tmp_path, warehouse
):
    def crash_at_dimensions(step: str) -> None:
        if step == "dimensions":
            raise SimulatedCrash

    def read_table(name: str):
        return spark.table(f"{warehouse.database}.{name}")

    spark.range(2).write.saveAsTable(f"{warehouse.database}.unrelated")
    rebuild(warehouse, write_landing_feeds(tmp_path, SOURCE_ROWS), rating_grain=True)
    landing_dir = write_landing_feeds(
        tmp_path, SOURCE_ROWS | {"tags": [*SOURCE_ROWS["tags"], EARLY_TAG]}
    )
    landing_snapshot = {path: path.read_bytes() for path in tmp_path.iterdir()}

    with pytest.raises(SimulatedCrash):
        rebuild(warehouse, landing_dir, progress=crash_at_dimensions)
    assert "ratings_staging" in catalog_table_names(warehouse)
    for name in ("dim_tags", "fact_ratings"):
        assert_same_rows(read_table(name), EXPECTED_TABLES[name])
        assert_same_rows(read_star(warehouse)[name], EXPECTED_TABLES[name])

    rebuild(warehouse, landing_dir)
    assert_same_rows(read_table("fact_ratings"), EXPECTED_FACTS_WITH_EARLY_TAG)
    assert read_table("dim_tags").count() == 4
    assert catalog_table_names(warehouse) == {*DIMENSIONS, "fact_ratings", "unrelated"}
    assert not [folder for folder in warehouse.unused_folders() if "_staging" in folder]
    assert read_table("unrelated").count() == 2
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == landing_snapshot


KILLED_REBUILD_SCRIPT = """
import os, signal, sys
from reelmart.plans.star.rebuild import rebuild
from reelmart.session import build_session
from reelmart.storage.warehouse import Warehouse

def kill(step):
    if step == "dimensions":
        os.kill(os.getpid(), signal.SIGKILL)

landing_dir, location, folder = sys.argv[1:]
settings = {"spark.checkpoint.dir": folder, "spark.sql.warehouse.dir": folder}
spark = build_session("local[2]", settings | {"spark.sql.shuffle.partitions": "2"})
rebuild(Warehouse(spark, "killed", location), landing_dir, progress=kill)
"""


def test_rebuild_after_sigkill_leaves_no_orphaned_files(tmp_path, warehouse):
    landing_dir = write_landing_feeds(tmp_path / "landing", SOURCE_ROWS)
    shared_dir = tmp_path / "shared"
    command = [
        sys.executable,
        "-c",
        KILLED_REBUILD_SCRIPT,
        landing_dir,
        warehouse.location,
        str(shared_dir),
    ]
    # Capturing the subprocess output blocks until the orphaned JVM has also exited.
    repo_root = Path(__file__).parents[1]
    result = subprocess.run(command, cwd=repo_root, capture_output=True, timeout=600)
    assert result.returncode == -9, result.stderr.decode()[-2000:]
    assert_same_rows(rebuild(warehouse, landing_dir)["fact_ratings"], EXPECTED_FACTS)
    assert warehouse.unused_folders() == [] and not list(shared_dir.rglob("*.parquet"))


def test_cli_rebuild_and_dashboard_end_to_end(spark, tmp_path, capsys):
    target_args = ["--database", "from_cli", "--location", str(tmp_path / "warehouse")]
    main(
        [
            "rebuild",
            "--landing",
            write_landing_feeds(tmp_path / "landing", SOURCE_ROWS),
            *target_args,
        ]
    )
    main(["dashboard", *target_args])
    stdout = capsys.readouterr().out
    assert "from_cli.fact_ratings: 5 rows" in stdout
    assert "|January     |4.4" in stdout


def test_cli_enforces_rejection_threshold_only_when_set(spark, tmp_path):
    landing_dir = write_landing_feeds(
        tmp_path / "landing", SOURCE_ROWS | {"ratings": [("too", "few")]}
    )
    location = tmp_path / "warehouse"
    command = [
        "rebuild",
        "--landing",
        landing_dir,
        "--database",
        "bad",
        f"--location={location}",
    ]
    with pytest.raises(RebuildStopped, match="ratings: 1 of 1"):
        main([*command, "--max-rejected", "0.5"])
    assert not (location / "star").exists()
    main(command)
    assert spark.table("bad.fact_ratings").count() == 0


def test_cli_jobs_overwrite_output_in_target_database(spark, tmp_path):
    target_args = ["--database", "named", "--location", str(tmp_path / "warehouse")]
    for row_count in (3, 1):
        data_dir = write_sources(
            tmp_path / str(row_count),
            SOURCE_ROWS | {"ratings": SOURCE_ROWS["ratings"][:row_count]},
        )
        main(["run", "ratings_wide_export", "--data", data_dir, *target_args])
        main(["run", "dim_date", "--data", data_dir, *target_args])
        assert (
            spark.read.parquet(f"{tmp_path}/warehouse/ratings_wide_export").count()
            == row_count
        )
        assert spark.table("named.dim_date").count() == row_count
    assert len(Warehouse(spark, "named").unused_folders()) == 2


def test_cli_passes_parameters_to_job(spark, tmp_path):
    command = [
        "run",
        "ratings_wide_export",
        "--data",
        write_sources(tmp_path, SOURCE_ROWS),
        "--set",
    ]
    main([*command, f"export_dir={tmp_path}/wide"])
    assert {path.name for path in tmp_path.glob("wide/year=*")} == {
        "year=2023",
        "year=2024",
    }
    with pytest.raises(SystemExit, match="can only set: export_dir"):
        main([*command, "folder=elsewhere"])


def test_cli_runs_job_and_exports_output(spark, tmp_path, capsys):
    main(["list"])
    assert "dim_genres" in capsys.readouterr().out
    output_dir = str(tmp_path / "output")
    main(
        [
            "run",
            "dim_genres",
            "--data",
            write_sources(tmp_path, SOURCE_ROWS),
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(spark.read.parquet(output_dir), EXPECTED_TABLES["dim_genres"])
