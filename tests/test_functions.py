"""Compare Spark column expressions with plain Python reference values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from reelmart.functions import wall_clock
from reelmart.functions.demographics import postal_area
from reelmart.functions.text import comparable_title, normal_form, words
from reelmart.session import overridden
from tests.support import assert_same_rows, make_dataframe, collect_rows

MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_TIMESTAMPS = [
    datetime.min,
    datetime.max,
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime(2011, 12, 30, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_wall_clock_values_are_independent_of_session_time_zone(spark, zone):
    rng = random.Random(6)
    span_micros = (datetime.max - datetime.min) // MICROSECOND
    timestamps = [
        datetime.min + rng.randrange(span_micros) * MICROSECOND for _ in range(300)
    ]
    expected = [
        (
            ts,
            (ts - datetime.combine(ts, datetime.min.time())) // MICROSECOND,
            (ts - datetime(1970, 1, 1)) // MICROSECOND,
            (ts - datetime(1970, 1, 1)) // timedelta(hours=1),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(days=ts.weekday()),
            wall_clock.WEEKDAYS[ts.weekday()],
        )
        for ts in timestamps + EDGE_CASE_TIMESTAMPS
    ]
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        actual_df = make_dataframe(spark, "at", expected).select(
            wall_clock.timestamp_from_date(
                wall_clock.date_of("at"), wall_clock.time_of_day("at")
            ),
            wall_clock.time_of_day("at"),
            wall_clock.epoch_micros("at"),
            wall_clock.floor_divide(wall_clock.epoch_micros("at"), wall_clock.HOUR),
            wall_clock.hour_start("at"),
            wall_clock.week_start("at"),
            wall_clock.weekday_name("at"),
        )
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            normal_form,
            {" Great\t\r\nCAST ": "great cast", "ŽLTÝ  ": "žltý ", None: None},
        ),
        (
            comparable_title,
            {"Kiln,  THE": "the kiln", "A, B, An": "an a, b", "Oh,a": "oh,a"},
        ),
        (words, {"Not  dull, très 2x!": ["not", "dull", "très", "2x"], "🎬": []}),
        (
            postal_area,
            {" 01002 ": "010", "90210-1234": "902", "90210-12": None, "12345\n": None},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert (
        dict(
            collect_rows(
                make_dataframe(spark, "text", zip(cases)).select(
                    "text", function("text")
                )
            )
        )
        == cases
    )
