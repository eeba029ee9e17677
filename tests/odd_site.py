"""Synthetic edge-case test data for a small movie rating site."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from reelmart.sources.schemas import FEEDS

LARGEST, LEAST = 2**63 - 1, -(2**63)

USER_IDS = [*range(1, 56), 0, -5, LARGEST, LEAST]
MOVIE_IDS = [*range(1, 22), 0, -10, LARGEST]
AGES = [-1, 0, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, 130, LARGEST]
GENDERS = ["F", "F", "F", "M", "M", "M", "f", "", " ", "é"]
ZIP_CODES = [
    *("01001", " 01002 ", "90210-1234"),
    *("90210-12", "9021", "", "K1A 0B1", "12345\n", "١٢٣٤٥"),
]
TITLES = [
    "Kiln, The",
    "the  KILN",
    " The Kiln\t",
    "Owl, An",
    "an owl",
    "Été, A",
    ", the",
    "",
    " ",
]
YEARS = ["1999", "1999", "2030", "199?", "98", "", "0000"]
TEXTS = [
    *(
        "warm",
        "Warm",
        " warm\t",
        "great  cast",
        "gripping",
        "not dull",
        "dull",
        "",
        " ",
        "a|b",
    ),
    *(
        "caf\u00e9",
        "cafe\u0301",
        "ŽLTÝ",
        "žltý",
        "\uff57arm",
        "🎬",
        "no\u00a0break",
        "\\N",
        "NULL",
    ),
    *('so-called "twist"', "first\n\nsecond", "ends in \\", "one, two", "a\rb"),
]
BASE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 30),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 11, 5, 1, 0),
    datetime(2023, 12, 31, 23, 0),
    datetime(2024, 2, 29, 11, 30),
    datetime(2024, 3, 10, 2, 0),
]
DELAYS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (0, 30, 60, 90, 24 * 60, 7 * 24 * 60)
    for micros in (0, 0, 1)
]
DAYS = [
    date(2022, 1, 1),
    date(2022, 6, 1),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2024, 2, 29),
]

# Deliberately malformed CSV fields.
BAD_FIELDS = [
    *("x", " 1", "3.5", "-0.5", "1e3", "9" * 20, "2020", "2023-02-29"),
    *('""', '"1\n2"', '"\\N"'),
]


def _rows(rng: random.Random, num_rows: int, *columns) -> list[tuple]:
    """Generate rows with nulls and duplicates from value lists or functions of the row number."""

    def generate_value(column, row_number):
        if rng.random() < 0.03:
            return None
        return column(row_number) if callable(column) else rng.choice(column)

    rows = [
        tuple(generate_value(column, i) for column in columns)
        for i in range(1, num_rows + 1)
    ]
    return rows + rng.choices(rows, k=num_rows // 10)


def csv_field(value: object, always_quote: bool = False) -> str:
    """Serialize a value as a field in the feeds' CSV dialect."""
    if value is None:
        return "\\N" if always_quote else ""
    text = str(value)
    needs_quotes = text in ("", "\\N") or any(char in text for char in ',"\n')
    return '"' + text.replace('"', '""') + '"' if always_quote or needs_quotes else text


def as_landing_records(
    tables: dict[str, list[tuple]], damage: float = 0.0
) -> list[tuple]:
    """Build landing records for two files per feed, corrupting rows with probability ``damage``."""
    rng, records = random.Random(3), []
    for feed, fields in FEEDS.items():
        for part, file_name in enumerate((f"{feed}.csv", f"_{feed} é*100%.gz+1")):
            csv_rows = [",".join(field.name for field in fields)]
            for row in tables.get(feed, [])[part::2]:
                values = [csv_field(value, always_quote=bool(part)) for value in row]
                if rng.random() < damage:
                    index = rng.randrange(len(values))
                    values[index : index + 1] = rng.choices(
                        BAD_FIELDS, k=rng.choice((0, 1, 1, 2))
                    )
                csv_rows.append(",".join(values) or "\\N")
            records += [
                (feed, file_name, i, text) for i, text in enumerate(csv_rows, start=1)
            ]
    return [(record_id, *record) for record_id, record in enumerate(records)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all source tables, skewed so one user and one movie each have a third of ratings."""
    rng = random.Random(seed)
    rater_ids = USER_IDS + [7] * 30 + [999]
    rated_movie_ids = MOVIE_IDS + [3] * 12 + [888]
    tagged_movie_ids = MOVIE_IDS[:9] + [3] * 4
    occupation_ids = [0, 1, 2, 3, 3, 99]
    scores = [5, 5, 5, 5, 4, 4, 4, 4, 3, 2, 1, 0, -1, 10]

    def random_ts(_: int) -> datetime:
        return rng.choice(BASE_TIMESTAMPS) + rng.choice(DELAYS)

    def non_unique_id(row_number: int) -> int:
        return row_number - (row_number % 9 == 0)

    tables = {
        "age_group": [(1, "Child"), (18, "Adult"), (50, "Senior")],
        "occupations": [
            (0, "NULL"),
            (1, "Clerk, Postal"),
            (2, "Courier"),
            (3, "Courier"),
        ],
        "genres": [
            (1, "Dreamplay"),
            (2, "Caper"),
            (3, "Épopée"),
            (4, "micro"),
            (9, "Caper"),
        ],
        "users": _rows(rng, 110, USER_IDS, AGES, GENDERS, occupation_ids, ZIP_CODES),
        "movies": _rows(rng, 50, MOVIE_IDS + [777], TITLES, YEARS),
        "genres_movies": _rows(
            rng, 50, non_unique_id, rated_movie_ids, [0, 1, 2, 3, 4, 9, 50]
        ),
        "ratings": _rows(
            rng, 3500, non_unique_id, rater_ids, rated_movie_ids, scores, random_ts
        ),
        "tags": _rows(
            rng, 400, non_unique_id, rater_ids[:11], tagged_movie_ids, TEXTS, random_ts
        ),
        "user_snapshots": [
            (*row, rng.choice(DAYS), rng.choice(DAYS))
            for row in _rows(
                rng, 300, rater_ids, AGES[3:7], GENDERS, occupation_ids, ZIP_CODES
            )
        ],
        "movie_deliveries": [
            (*row, rng.choice(DAYS))
            for row in _rows(rng, 80, range(15, 35), TITLES, YEARS)
        ],
    }
    records = as_landing_records(tables, damage=0.1)
    # Each repair reuses a nearby record's text, which may be invalid or from another feed.
    repaired_ids = [
        *rng.choices(range(len(records)), k=3000),
        *[len(records) - 1] * 300,
    ]
    repair_texts = [
        records[record_id - rng.randrange(4)][-1] for record_id in repaired_ids
    ]
    repairs = [*zip(repaired_ids, repair_texts), (None, "1,a"), (-1, "1,a")]
    erasure_user_ids = [7, 7, 2, 3, 999, None, LEAST, 12345]
    return {
        **tables,
        "landing_records": records,
        "record_repairs": [(i, *repair) for i, repair in enumerate(repairs)],
        "erasure_requests": [
            (i, user_id, DAYS[0]) for i, user_id in enumerate(erasure_user_ids)
        ],
    }
