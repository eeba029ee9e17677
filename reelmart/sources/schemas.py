"""Source table schemas: columns, maximum lengths and keys."""

from __future__ import annotations

from dataclasses import dataclass

INTEGER = "bigint"
TEXT = "string"
TIMESTAMP = "timestamp_ntz"
DATE = "date"


@dataclass(frozen=True)
class Field:
    """A column. ``width`` is its maximum character length; ``references`` names a parent table."""

    name: str
    type: str = INTEGER
    width: int | None = None
    references: str | None = None


# The eight feeds, with their fields in file order. Each declares `id` as its primary key.
# Key constraints are informational and are not enforced on load.
PRIMARY_KEY = "id"
FEEDS: dict[str, tuple[Field, ...]] = {
    "age_group": (Field("id"), Field("name", TEXT, 45)),
    "occupations": (Field("id"), Field("name", TEXT, 255)),
    "users": (
        Field("id"),
        Field("age"),
        Field("gender", TEXT, 1),
        Field("occupation_id", references="occupations"),
        Field("zip_code", TEXT, 25),
    ),
    "movies": (Field("id"), Field("title", TEXT, 255), Field("release_year", TEXT, 4)),
    "genres": (Field("id"), Field("name", TEXT, 255)),
    "genres_movies": (
        Field("id"),
        Field("movie_id", references="movies"),
        Field("genre_id", references="genres"),
    ),
    "tags": (
        Field("id"),
        Field("user_id"),
        Field("movie_id"),
        Field("tags", TEXT, 4000),
        Field("created_at", TIMESTAMP),
    ),
    "ratings": (
        Field("id"),
        Field("user_id", references="users"),
        Field("movie_id", references="movies"),
        Field("rating"),
        Field("rated_at", TIMESTAMP),
    ),
}

# All sources available to jobs: the feeds, two change feeds, a record-level export of CSV files,
# repairs to those records, and erasure requests.
SOURCES: dict[str, tuple[Field, ...]] = {
    **FEEDS,
    "user_snapshots": (
        Field("user_id"),
        Field("age"),
        Field("gender", TEXT),
        Field("occupation_id"),
        Field("zip_code", TEXT),
        Field("as_of", DATE),
        Field("delivered_on", DATE),
    ),
    "movie_deliveries": (
        Field("id"),
        Field("title", TEXT),
        Field("release_year", TEXT),
        Field("delivered_on", DATE),
    ),
    "landing_records": (
        Field("record_id"),
        Field("feed", TEXT),
        Field("file_name", TEXT),
        Field("record_no"),
        Field("record_text", TEXT),
    ),
    "record_repairs": (
        Field("repair_id"),
        Field("record_id"),
        Field("record_text", TEXT),
    ),
    "erasure_requests": (
        Field("request_id"),
        Field("user_id"),
        Field("requested_on", DATE),
    ),
}


def schema_of(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{field.name} {field.type}" for field in SOURCES[table])
