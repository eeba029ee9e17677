"""Publish the star schema atomically so facts and dimensions always come from the same build."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.functions.wall_clock import timestamp_from_date
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.plans.star import dimensions, rating_grain
from reelmart.plans.star.legacy_fact import LegacyJoins, build_fact
from reelmart.session import map_concurrently
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.table_set import Transaction, TableSet
from reelmart.storage.warehouse import Warehouse, default_warehouse

# Map each star schema table to the source tables it depends on.
DIMENSIONS = {
    "dim_users": ("users", "occupations"),
    "dim_movies": ("movies", "ratings"),
    "dim_tags": ("tags",),
    "dim_time": ("ratings",),
    "dim_date": ("ratings",),
    "dim_genres": ("genres",),
}
LEGACY_STAR = {
    **DIMENSIONS,
    "fact_ratings": (
        "ratings",
        "users",
        "occupations",
        "genres_movies",
        "genres",
        "tags",
    ),
}
RATING_GRAIN = {
    "rating_grain_fact": ("ratings", "users", "occupations"),
    "genre_bridge": ("genres_movies", "genres"),
    "tag_bridge": ("ratings", "users", "occupations", "tags"),
    # Incremental loads need these two tables to extend the star schema.
    "tag_posts": ("tags",),
    "known_occupations": ("occupations",),
}

Star = Mapping[str, DataFrame]
Progress = Callable[[str], None]

# Maps output table names to a builder that takes the sources and the outputs of earlier steps.
_BuildStep = dict[tuple[str, ...], Callable[[Tables, Star], Collection[DataFrame]]]
_DIMENSION_STEP: _BuildStep = {
    ("dim_users",): lambda t, _: [dimensions.build_users(t.users, t.occupations)],
    ("dim_movies",): lambda t, _: [dimensions.build_movies(t.movies, t.ratings)],
    ("dim_tags",): lambda t, _: [dimensions.build_tags(t.tags)],
    ("dim_time", "dim_date"): lambda t, _: dimensions.build_calendar(t.ratings),
    ("dim_genres",): lambda t, _: [dimensions.build_genres(t.genres)],
    ("known_occupations",): lambda t, _: [t.occupations],
}
_FACT_STEP: _BuildStep = {
    ("fact_ratings",): lambda t, star: [
        build_fact(
            LegacyJoins.from_dimensions(t, star), star["dim_time"], star["dim_date"]
        )
    ],
    ("rating_grain_fact",): lambda t, star: [
        rating_grain.build_rating_grain_fact(t, star["dim_time"], star["dim_date"])
    ],
    ("genre_bridge",): lambda t, star: [
        rating_grain.build_genre_bridge(t, star["dim_genres"])
    ],
    ("tag_posts",): lambda t, star: [
        rating_grain.build_tag_posts(t.tags, star["dim_tags"])
    ],
}
_BRIDGE_STEP: _BuildStep = {
    ("tag_bridge",): lambda _, star: [
        rating_grain.build_tag_bridge(star["rating_grain_fact"], star["tag_posts"])
    ],
}


def star_table_set(warehouse: Warehouse) -> TableSet:
    """Return the table set for the warehouse's star schema, which may not exist yet."""
    return warehouse.table_set("star")


def read_star(warehouse: Warehouse) -> Star:
    """Read the star schema as of the latest committed build or load."""
    star = star_table_set(warehouse).read()
    if not star:
        raise FileNotFoundError(f"no star has been published in {warehouse.location}")
    return star


def build_tables(
    txn: Transaction,
    tables: Tables,
    names: Collection[str],
    progress: Progress = lambda step: None,
) -> None:
    """Rebuild the named star schema tables from ``tables`` within an open transaction."""

    def run_step(step: _BuildStep) -> None:
        def build_outputs(outputs: tuple[str, ...]) -> None:
            output_dfs = dict(zip(outputs, step[outputs](tables, txn)))
            map_concurrently(
                txn.spark, lambda name: txn.replace(name, output_dfs[name]), outputs
            )

        map_concurrently(
            txn.spark,
            build_outputs,
            [outputs for outputs in step if outputs[0] in names],
        )

    run_step(_DIMENSION_STEP)
    progress("dimensions")
    run_step(_FACT_STEP)
    run_step(_BRIDGE_STEP)
    progress("facts")


def publish_star(
    warehouse: Warehouse,
    tables: Tables,
    rating_grain: bool = False,
    progress: Progress = lambda step: None,
) -> Star:
    """Build and write the six dimensions and ``fact_ratings``, and return the published tables.

    All tables are committed atomically, so readers see the previous version until the build is
    complete. ``rating_grain`` adds the rating-grain fact table and its bridge tables. ``progress``
    is called after the ``dimensions`` and ``facts`` steps are written.
    """
    names = LEGACY_STAR | RATING_GRAIN if rating_grain else LEGACY_STAR
    with star_table_set(warehouse).change(afresh=True) as txn:
        build_tables(txn, tables, names, progress)
    return {name: txn[name] for name in names}


def refresh_star(
    warehouse: Warehouse, tables: Tables, changed_source: str
) -> list[str]:
    """Rebuild only the published tables that depend on ``changed_source`` and return their names.

    Other tables' files are untouched. ``tables`` must contain all rows from the initial build and
    any incremental loads. After an incremental load, surrogate keys differ from those of a full
    rebuild but stay consistent: every table that uses a regenerated key is also rebuilt.
    """
    if changed_source not in FEEDS:
        raise ValueError(
            f"no source is called {changed_source!r}; choose from {', '.join(FEEDS)}"
        )
    published = read_star(warehouse)
    dependencies = LEGACY_STAR | RATING_GRAIN
    names = [
        name
        for name, sources in dependencies.items()
        if name in published and changed_source in sources
    ]
    with star_table_set(warehouse).change() as txn:
        build_tables(txn, tables, names)
    return names


def resolve_facts(star: Mapping[str, DataFrame]) -> DataFrame:
    """Resolve the legacy fact table's surrogate keys to timestamp, genre and tag values."""
    dimensions_by_key = {
        "dim_time_id": star["dim_time"].select(
            "dim_time_id", col("timestamp").alias("time")
        ),
        "dim_date_id": star["dim_date"].select(
            "dim_date_id", col("timestamp").alias("date")
        ),
        "dim_genres_id": star["dim_genres"],
        "dim_tags_id": star["dim_tags"],
    }
    facts = star["fact_ratings"]
    for join_key, dimension in dimensions_by_key.items():
        facts = skew_join(facts, dimension, join_key)
    return facts.select(
        "fact_rating_id",
        "rating",
        "dim_user_id",
        "dim_movie_id",
        timestamp_from_date("date", "time").alias("rated_at"),
        "genre",
        "tag",
    )


@job
def star_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven star schema tables and return the facts joined to their dimensions."""
    tables = open_tables(spark, data_dir)
    return resolve_facts(publish_star(default_warehouse(spark, "star"), tables))
