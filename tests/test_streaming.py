"""Tests for long-running streams and recovery from a crash between batch write and commit."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from reelmart.session import overridden
from reelmart.sources.schemas import schema_of
from reelmart.storage.stored import StoredTable
from reelmart.streaming.intake import (
    report_by_file,
    start_deduplication,
    start_feed_load,
)
from reelmart.streaming.live_tables import MovieAverages
from reelmart.streaming.matching import start_tag_matching
from reelmart.streaming.summaries import (
    busy_movies,
    hourly_activity,
    start_busy_movies,
    start_hourly_activity,
)
from tests.support import assert_same_rows, before_each_write, collect_rows, source

CURRENT_RATING = (1, 1, 1, 5, "2024-03-10 02:30:00")
LATE_RATING = (2, 1, 1, 2, "2019-01-01 00:00:00")
SAME_HOUR_RATING = (3, 1, 1, 4, "2024-03-10 02:59:59.999999")


class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, source_dir: Path, table_name: str):
        source_dir.mkdir()
        self._spark = spark
        self._folder = str(source_dir)
        self._table = table_name
        self.stream = spark.readStream.schema(schema_of(table_name)).parquet(
            self._folder
        )

    def send(self, *rows: tuple) -> None:
        source(self._spark, self._table, rows).write.parquet(
            self._folder, mode="append"
        )


def rewind_checkpoint(output_dir: Path) -> None:
    """Delete the latest checkpoint commit so that its micro-batch is replayed on restart."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture
def ratings(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path / "ratings", "ratings")


def run_with_replay(
    start_query, ratings: ParquetStreamSource, output_dir: Path
) -> None:
    ratings.send(CURRENT_RATING)
    start_query().awaitTermination()
    ratings.send(LATE_RATING, CURRENT_RATING)
    start_query().awaitTermination()
    rewind_checkpoint(output_dir)
    ratings.send(SAME_HOUR_RATING)
    start_query().awaitTermination()


def test_replayed_batch_is_not_double_counted_in_state(spark, tmp_path, ratings):
    output_dir = tmp_path / "out"
    table = StoredTable(spark, str(output_dir))
    run_with_replay(
        lambda: start_hourly_activity(ratings.stream, table), ratings, output_dir
    )
    expected = [(datetime(2024, 3, 10, 2), 3, 14 / 3), (datetime(2019, 1, 1), 1, 2.0)]
    assert_same_rows(hourly_activity(table).read(), expected)


def test_replayed_batch_is_not_double_counted_in_movie_averages(
    spark, tmp_path, ratings
):
    movies_df = source(spark, "movies", [(1, "Rated", ""), (2, "Unrated", "")])

    def open_averages() -> MovieAverages:
        return MovieAverages(StoredTable(spark, str(tmp_path / "out")), movies_df)

    run_with_replay(
        lambda: open_averages().start(ratings.stream), ratings, tmp_path / "out"
    )
    last_rated_at = datetime.fromisoformat(SAME_HOUR_RATING[-1])
    assert_same_rows(
        open_averages().read(), [(1, 4, 4.0, last_rated_at), (2, 0, None, None)]
    )


def test_overwrite_between_runs_does_not_skip_next_batch(spark, tmp_path, ratings):
    table = StoredTable(spark, str(tmp_path / "out"))
    for row in (CURRENT_RATING, LATE_RATING):
        ratings.send(row)
        start_hourly_activity(ratings.stream, table).awaitTermination()
        table.replace(hourly_activity(table).read())
    assert hourly_activity(table).read().count() == 2


def test_replayed_batch_is_not_appended_twice(spark, tmp_path, ratings):
    output_dir = tmp_path / "out"
    table = StoredTable(spark, str(output_dir))
    run_with_replay(
        lambda: start_deduplication(ratings.stream, table), ratings, output_dir
    )
    assert_same_rows(table.read().select("id"), [(1,), (2,), (3,)])


def test_replayed_batch_is_not_double_counted_in_windows(spark, tmp_path, ratings):
    table = StoredTable(spark, str(tmp_path / "out"))
    start_query = partial(
        start_busy_movies, ratings.stream, table, days=2, min_ratings=3
    )
    run_with_replay(start_query, ratings, tmp_path / "out")
    expected = [(date(2024, 3, day), 1, 3, 14 / 3) for day in (9, 10)]
    assert_same_rows(busy_movies(table).read(), expected)


def test_streaming_join_matches_late_data_on_either_side(spark, tmp_path, ratings):
    tags = ParquetStreamSource(spark, tmp_path / "tags", "tags")
    matches = StoredTable(spark, str(tmp_path / "out"))
    query = start_tag_matching(tags.stream, ratings.stream, matches, every="0 seconds")
    try:
        ratings.send(CURRENT_RATING)
        tags.send((1, 1, 1, "an hour early", "2018-12-31 23:00:00"))
        query.processAllAvailable()
        ratings.send(LATE_RATING)
        tags.send(
            (2, 1, 1, "an hour after", "2024-03-10 03:30:00"),
            (3, 1, 1, "just too late", "2024-03-10 03:30:00.000001"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    rewind_checkpoint(tmp_path / "out")
    start_tag_matching(tags.stream, ratings.stream, matches).awaitTermination()
    assert_same_rows(matches.read().select("tag_id", "rating_id"), [(1, 2), (2, 1)])


def test_deduplication_prunes_stored_files_by_batch_date_range(
    spark, tmp_path, ratings
):
    table = StoredTable(spark, str(tmp_path / "out"))
    scanned_files = []
    ratings.send(CURRENT_RATING, LATE_RATING, (4, 1, 1, 1, None))
    start_deduplication(ratings.stream, table).awaitTermination()
    ratings.send(SAME_HOUR_RATING, CURRENT_RATING)
    with before_each_write(lambda df: scanned_files.extend(df.inputFiles())):
        query = start_deduplication(ratings.stream, table)
        query.awaitTermination()
    assert collect_rows(spark.read.parquet(*scanned_files).select("id")) == [(1,)]
    assert table.read().count() == 4 and not query.lastProgress.stateOperators


def test_feed_load_reads_multiline_records_across_file_splits(spark, tmp_path):
    rows = [(genre_id, f"line\n{genre_id}") for genre_id in range(500)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "h\n" + "".join(f'{genre_id},"{text}"\n' for genre_id, text in rows)
    )
    staging, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        start_feed_load(
            str(tmp_path / "in"), "genres", staging, quarantine
        ).awaitTermination()
    assert_same_rows(staging.read().drop("file_name"), rows)


def test_feed_load_recovers_from_failure_between_staging_and_quarantine_writes(
    spark, tmp_path
):
    class FailingTable(StoredTable):
        def append(self, df, load_no=None):
            raise OSError("made to fail")

    def run_feed_load(quarantine: StoredTable) -> None:
        start_feed_load(
            str(feed_dir), "ratings", staging, quarantine
        ).awaitTermination()

    feed_dir = tmp_path / "landed"
    feed_dir.mkdir()
    staging, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    # The second record is intentionally malformed.
    (feed_dir / "a.csv").write_text("header\n1,1,1,4,2024-01-01\n2,1,1,four,\n")
    with pytest.raises(Exception, match="made to fail"):
        run_feed_load(FailingTable(spark, quarantine.folder))
    (feed_dir / "b.csv").write_text("header\n3,1,1,,\n")
    run_feed_load(quarantine)

    assert_same_rows(
        report_by_file(staging.read(), quarantine.read()),
        [("a.csv", 1, 1, 4, datetime(2024, 1, 1)), ("b.csv", 1, 0, None, None)],
    )
    ((file_name, file_path, *error_details),) = collect_rows(quarantine.read())
    assert file_name == "a.csv" and file_path.endswith(f"{feed_dir}/a.csv")
    assert error_details == [3, "bad_integer", "rating", "2,1,1,four,"]


def test_starting_stream_preserves_session_config(spark, tmp_path, ratings):
    original_conf = spark.conf.getAll
    start_hourly_activity(
        ratings.stream, StoredTable(spark, f"{tmp_path}/out")
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
