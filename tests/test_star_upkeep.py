"""Tests for incremental star schema maintenance, using synthetic data and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.cli import main
from reelmart.plans.history.erasure import erase_users
from reelmart.plans.history.star_growth import extend_star
from reelmart.plans.ingest.repairs import (
    load_repairs,
    repairable_staging,
    stage_records,
)
from reelmart.plans.star.changes import compare_builds
from reelmart.plans.star.publish import (
    publish_star,
    read_star,
    refresh_star,
    star_table_set,
)
from reelmart.storage import files
from reelmart.streaming.live_star import fact_overview, start_star_load
from tests.support import (
    assert_same_rows,
    with_injected_failure,
    make_dataframe,
    collect_rows,
    source,
    make_tables,
    write_sources,
)
from tests.test_star import (
    EARLY_TAG,
    EXPECTED_FACTS_WITH_EARLY_TAG,
    SOURCE_ROWS,
    EXPECTED_TABLES,
)
from tests.test_streaming import rewind_checkpoint

INCREMENTAL_ROWS = {
    "ratings": [
        (1, 1, 1, 1, "2025-01-01 00:00:00"),
        (6, 3, 2, 4, "2020-05-05 06:00:00"),
        (7, 99, 2, 4, "2024-01-07 12:00:00"),
    ],
    "tags": [(5, 2, 2, "bleak", None), (6, 1, 1, "slow", None)],
    "movie_deliveries": [
        (1, "Renamed", "2000", "2025-01-01"),
        (4, "New", "2025", "2025-01-01"),
    ],
    "user_snapshots": [(1, 18, "F", 1, "", "2025-01-01", "2025-01-02")],
}


def test_incremental_load_extends_star_and_preserves_keys(spark, tmp_path, warehouse):
    publish_star(warehouse, make_tables(spark, SOURCE_ROWS), rating_grain=True)
    incoming = make_tables(spark, INCREMENTAL_ROWS)
    with pytest.raises(Exception, match="made to fail"):
        extend_star(
            warehouse,
            incoming.replacing(
                user_snapshots=with_injected_failure(incoming.user_snapshots)
            ),
        )
    assert_same_rows(read_star(warehouse)["dim_tags"], EXPECTED_TABLES["dim_tags"])

    target_args = ["--database", warehouse.database, "--location", warehouse.location]
    for _ in range(2):
        main(
            [
                "extend",
                "--data",
                write_sources(tmp_path, INCREMENTAL_ROWS),
                *target_args,
            ]
        )
    expected_inserts = {
        "rating_grain_fact": [(6, 4, 3, 2, 6, 6)],
        "tag_bridge": [(3, 4), (6, 3)],
        "dim_tags": [(4, "bleak")],
        "dim_time": [(6, 21_600_000_000, 6, "AM")],
        "dim_movies": [(4, "New", "2025", None)],
        "scd2_users": [(1, 1, "18-24", "None", date(2025, 1, 1), None, True)],
    }
    for name, rows in expected_inserts.items():
        assert_same_rows(
            spark.table(f"{warehouse.database}.{name}"),
            EXPECTED_TABLES.get(name, []) + rows,
        )


def test_source_change_refreshes_only_dependent_tables(spark, warehouse):
    old_star = publish_star(warehouse, make_tables(spark, SOURCE_ROWS))
    old_folders = star_table_set(warehouse).read().folders
    updated_sources = make_tables(
        spark, SOURCE_ROWS | {"tags": [*SOURCE_ROWS["tags"], EARLY_TAG]}
    )
    assert refresh_star(warehouse, updated_sources, "age_group") == []
    assert refresh_star(warehouse, updated_sources, "tags") == [
        "dim_tags",
        "fact_ratings",
    ]
    new_star = read_star(warehouse)
    rewritten_tables = {
        name for name in new_star if new_star.folders[name] != old_folders[name]
    }
    assert rewritten_tables == {"dim_tags", "fact_ratings"}
    assert_same_rows(new_star["fact_ratings"], EXPECTED_FACTS_WITH_EARLY_TAG)
    diff_df = compare_builds(old_star, new_star).where("unchanged != new_rows")
    expected = [
        ("dim_tags", 3, 4, 0, 3, 0, 1, 0),
        ("fact_ratings", 5, 7, 5, 0, 0, 2, 0),
    ]
    assert_same_rows(diff_df, expected)


def test_compare_builds_matches_rows_one_to_one(spark):
    old_rows = [(1, 2.0), (1, 2.0), (1, 2.0), (None, None), (2, 1.0), (3, 1.0)]
    new_rows = [(1, 2.0), (1, 3.0), (None, None), (2, None), (4, 1.0)]
    builds = (
        {"movies": make_dataframe(spark, "id avg_rating", rows)}
        for rows in (old_rows, new_rows)
    )
    assert collect_rows(compare_builds(*builds)) == [("movies", 6, 5, 2, 0, 2, 1, 2)]


def users_on_disk(location: str) -> set[int]:
    arrow_tables = map(
        pq.read_table, Path(location.removeprefix("file:")).rglob("*.parquet")
    )
    rows = [row for table in arrow_tables for row in table.to_pylist()]
    return {row.get("dim_user_id", row.get("user_id")) for row in rows} - {None}


def test_erasure_purges_user_data_or_reports_unpurged_folders(
    spark, warehouse, monkeypatch
):
    def erase(*user_ids: int | None):
        return erase_users(
            warehouse,
            make_dataframe(spark, "user_id", [(user_id,) for user_id in user_ids]),
        )

    publish_star(warehouse, make_tables(spark, SOURCE_ROWS), rating_grain=True)
    report_df, unpurged_folders = erase(1, 1, None, 99)
    table_names = ("dim_users", "rating_grain_fact", "tag_bridge", "tag_posts")
    single_row_deletions = [(name, 1, 1) for name in table_names]
    assert_same_rows(report_df, [("fact_ratings", 4, 1), *single_row_deletions])
    assert users_on_disk(warehouse.location) == {2, 3} and unpurged_folders == []
    assert collect_rows(read_star(warehouse)["tag_bridge"]) == [(2, 2)]

    monkeypatch.setattr(files, "_own_paths", set())
    report_df, unpurged_folders = erase(1, 3)
    assert_same_rows(
        report_df.where("rows_removed > 0"), [("dim_users", 1, 1), ("tag_posts", 1, 1)]
    )
    assert len(unpurged_folders) == 2 and all(
        3 in users_on_disk(folder) for folder in unpurged_folders
    )


def test_first_valid_repair_is_loaded_exactly_once(spark, warehouse):
    # Records 3 and 4 are intentionally malformed.
    numbered_lines = enumerate(["id,name", "1,good", "x,bad", "y,bad"], start=1)
    records = [
        (line_no, "genres", "g", line_no, text) for line_no, text in numbered_lines
    ]
    stage_records(warehouse, source(spark, "landing_records", records))
    attempts = [
        (1, "0,head"),
        (2, "1,again"),
        (3, "z,"),
        (3, '2,"\\N"'),
        (3, "2,late"),
        (4, '"3\n",'),
    ]
    repairs = [(repair_id, *repair) for repair_id, repair in enumerate(attempts)]
    for _ in range(2):
        load_repairs(warehouse, source(spark, "record_repairs", repairs))
    tables = repairable_staging(warehouse).read()
    assert_same_rows(tables["genres_staging"], [(1, "good", None), (2, "\\N", 3)])
    assert collect_rows(tables["quarantine"].select("record_id")) == [(4,)]


def test_streaming_load_defers_rows_until_dimensions_arrive(spark, tmp_path, warehouse):
    def ingest_feeds(**feeds: list[str]) -> list[tuple]:
        for feed, records in feeds.items():
            (feed_dir := tmp_path / "a landing" / feed).mkdir(
                parents=True, exist_ok=True
            )
            (feed_dir / f"{len([*feed_dir.iterdir()])}.csv").write_text(
                "\n".join(["h", *records, ""])
            )
        start_star_load(warehouse, str(tmp_path / "a landing")).awaitTermination()
        return sorted(collect_rows(fact_overview(read_star(warehouse))))

    rated_at = datetime(2024, 1, 2)
    first_run_rows = ingest_feeds(
        ratings=["1,1,5,3,2024-01-02", "2,2,5,4,2024-01-02", "3,1,6,2,2024-01-02"],
        users=["1,30,F,0,", "2,30,M,1,"],
        occupations=["0,Baker"],
        tags=['1,1,5,"two\nlines",', "2,2,5,warm,"],
        genres_movies=["1,5,9"],
    )
    assert first_run_rows == [
        (1, 3, 1, 5, rated_at, False, 0, 1),
        (3, 2, 1, 6, rated_at, False, 0, 0),
    ]
    rewind_checkpoint(
        Path(star_table_set(warehouse).commits.paths()[0].removeprefix("file:"))
    )
    second_run_rows = ingest_feeds(
        ratings=["1,1,7,5,2024-01-02", "3,1,5,5,2020-01-01"],
        occupations=["1,Welder"],
        genres=["9,Drama"],
        movies=["5,Kiln,1999"],
    )
    assert second_run_rows == [
        (1, 5, 1, 7, rated_at, False, 0, 0),
        (2, 4, 2, 5, rated_at, True, 1, 1),
        first_run_rows[1],
    ]
    dates_df = read_star(warehouse)["dim_date"].select("dim_date_id", "year")
    assert_same_rows(dates_df, [(1, 2024), (2, 2020)])
