"""Scalability tests for sliding windows over daily totals."""

from __future__ import annotations

from datetime import date

from reelmart.streaming.summaries import _changed_windows
from tests.support import assert_same_rows, make_dataframe, count_shuffled_rows


def test_totals_are_shuffled_before_exploding_into_windows(spark):
    columns = "movie_id day rating_count rated stars"
    new_totals = make_dataframe(
        spark, columns, [(movie, date(2024, 1, 10), 1, 1, 5.0) for movie in range(50)]
    )
    old_totals = make_dataframe(
        spark, columns, [(movie, date(2024, 1, 14), 3, 3, 3.0) for movie in range(60)]
    )
    windows = _changed_windows(new_totals, old_totals, 7)
    assert count_shuffled_rows(windows) == 110
    expected = {
        date(2024, 1, day): (1, 5.0) if day < 8 else (4, 2.0) for day in range(4, 11)
    }
    assert_same_rows(
        windows,
        [(day, movie, *expected[day]) for day in expected for movie in range(50)],
    )
