"""Rating-grain model: one fact row per rating, with bridge tables for genres and tags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    hour,
    inline,
    lit,
    minute,
    month,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from reelmart.functions import wall_clock
from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.portions import apply_partitioned, sized_partitions
from reelmart.operators.ranking import max_row_per_id, max_row_per_key, hot_values
from reelmart.plans.common import movie_genres
from reelmart.plans.star import dimensions
from reelmart.plans.star.legacy_fact import fact_columns
from reelmart.session import run_concurrently
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.export import replace_export
from reelmart.storage.scratch import materialize, short_lived
from reelmart.storage.warehouse import default_warehouse

CHART_KEYS = ("chart", "label_1", "label_2")
# When ratings share an id, keep the row that sorts highest by these columns.
PRECEDENCE = ("rated_at", "rating", "user_id", "movie_id")
FACT_NAMES = {
    "id": "fact_rating_id",
    "user_id": "dim_user_id",
    "movie_id": "dim_movie_id",
}


def _eligible_users(tables: Tables) -> DataFrame:
    users = dimensions.build_users(tables.users, tables.occupations, extended=True)
    return users.withColumnRenamed("dim_user_id", "user_id")


def deduplicate_ratings(
    ratings: DataFrame, users: DataFrame, rating_keys: DataFrame | None = None
) -> DataFrame:
    """Deduplicate eligible ratings by id and join ``users``, which must be unique on ``user_id``.

    ``rating_keys`` can supply the same ``id`` and ``user_id`` from a table that is cheaper to scan.
    Unknown users and duplicate ids are detected from those two columns alone. When there are few
    of them, the remaining rows are checked without a shuffle.
    """
    rating_keys = ratings if rating_keys is None else rating_keys
    user_lookup = materialize(users, "accounts")
    unmatched_user_ids = (
        rating_keys.select("user_id")
        .distinct()
        .join(user_lookup, "user_id", "left_anti")
    )
    id_counts = apply_partitioned(
        rating_keys.select("id").dropna(), ["id"], lambda df: df.groupBy("id").count()
    )
    unknown_users, duplicate_ids, hot_ids = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(unmatched_user_ids, "unknown-users"),
        lambda: materialize(id_counts.where("count > 1").select("id"), "repeated-ids"),
        lambda: hot_values(rating_keys, "id"),
    )
    non_null_ratings = ratings.where(all_not_null("id", "user_id", "rated_at"))
    eligible_ratings = skew_join(
        non_null_ratings, unknown_users, "user_id", "left_anti"
    )
    unique_ratings = skew_join(eligible_ratings, duplicate_ids, "id", "left_anti")
    duplicate_ratings = skew_join(eligible_ratings, duplicate_ids, "id", "left_semi")
    deduplicated = unique_ratings.union(
        max_row_per_id(duplicate_ratings, "id", PRECEDENCE, hot_ids)
    )
    return (
        deduplicated
        if user_lookup.columns == ["user_id"]
        else skew_join(deduplicated, user_lookup, "user_id")
    )


def _eligible_user_ids(tables: Tables) -> DataFrame:
    return _eligible_users(tables).select("user_id").distinct()


def latest_eligible_ratings(tables: Tables) -> DataFrame:
    """Return the latest rating per id among those with a timestamp and a user in the dimension."""
    return deduplicate_ratings(tables.ratings, _eligible_user_ids(tables))


def build_rating_grain_fact(
    tables: Tables, dim_time: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build fact rows from deduplicated ratings, with keys from the time and date dimensions."""
    keyed_ratings = dimensions.with_calendar_keys(tables.ratings, dim_time, dim_date)
    return deduplicate_ratings(
        keyed_ratings, _eligible_user_ids(tables), tables.ratings
    ).select(*fact_columns())


def build_genre_bridge(tables: Tables, dim_genres: DataFrame) -> DataFrame:
    """Build the movie-to-genre bridge table, looking up genre keys by name."""
    genre_links = movie_genres(tables).toDF("dim_movie_id", "name")
    keyed_links = genre_links.join(dim_genres, col("name").eqNullSafe(col("genre")))
    return keyed_links.select("dim_movie_id", "dim_genres_id", "genre")


def build_tag_posts(tags: DataFrame, dim_tags: DataFrame) -> DataFrame:
    """Return distinct (user, movie, tag) keys, whether or not the user has rated the movie yet."""
    valid_tags = tags.where(all_not_null("user_id", "movie_id")).withColumnRenamed(
        "tags", "tag"
    )
    keyed_tags = skew_join(valid_tags, dim_tags, "tag").withColumnsRenamed(FACT_NAMES)
    return keyed_tags.select("dim_user_id", "dim_movie_id", "dim_tags_id").distinct()


def build_tag_bridge(facts: DataFrame, tag_posts: DataFrame) -> DataFrame:
    """Link each fact row to the distinct tags its user applied to the same movie."""
    tagged_facts = skew_join(facts, tag_posts, ["dim_user_id", "dim_movie_id"])
    return tagged_facts.select("fact_rating_id", "dim_tags_id")


def _user_demographics(users: DataFrame) -> DataFrame:
    """Collect the distinct ``genders`` and age groups (``bands``) for each ``user_id``."""
    return users.groupBy("user_id").agg(
        # Wrap gender in a struct to preserve nulls, which collect_set would otherwise drop.
        sort_array(collect_set(struct("gender")))["gender"].alias("genders"),
        sort_array(collect_set("age_group")).alias("bands"),
    )


def _aggregate_charts(facts: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate all four charts in one pass over facts with demographics, ``hour`` and ``month``."""
    # Count only a movie's first genre in the hour and month totals to avoid double counting.
    is_extra_genre = (
        row_number().over(Window.partitionBy("movie_id").orderBy("genre")) > 1
    )
    genre_keys = ["genre", "genders", "bands"]
    time_keys = ["hour", "month", "repeat"]
    totals = (
        skew_join(
            facts, genres.withColumn("repeat", is_extra_genre), "movie_id", "left"
        )
        .groupingSets([genre_keys, time_keys], *genre_keys, *time_keys)
        .agg(*rating_totals())
        .where("repeat IS NOT TRUE")
    )

    def chart_cell(
        chart: str, label_1: Column, label_2: Column | None = None
    ) -> Column:
        labels = (lit(label).cast("string") for label in (chart, label_1, label_2))
        return struct(*map(Column.alias, labels, CHART_KEYS))

    genre = col("genre")
    genre_cells = concat(
        transform("genders", lambda gender: chart_cell("gender_genre", gender, genre)),
        transform("bands", lambda age_group: chart_cell("genre_age", genre, age_group)),
    )
    time_cells = array(
        chart_cell("hour", col("hour")),
        chart_cell("month", wall_clock.month_name("month")),
    )
    cells = when(all_not_null("genre"), genre_cells).when(
        all_not_null("hour"), time_cells
    )
    return (
        totals.select(inline(cells), *TOTAL_COLUMNS)
        .groupBy(*CHART_KEYS)
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .select(*CHART_KEYS, "rating_count", mean_rating())
    )


def rating_grain_charts(tables: Tables) -> DataFrame:
    """Compute the four fact-based charts, counting each rating once per label combination."""
    facts = deduplicate_ratings(
        tables.ratings, _user_demographics(_eligible_users(tables))
    )
    time_columns = {"hour": hour("rated_at"), "month": month("rated_at")}
    return _aggregate_charts(facts.withColumns(time_columns), movie_genres(tables))


def rating_grain_charts_from_star(star: Mapping[str, DataFrame]) -> DataFrame:
    """Compute :func:`rating_grain_charts` from a star schema published with rating-grain tables."""
    column_mapping = {"dim_user_id": "user_id", "dim_movie_id": "movie_id"}
    facts, users, genres = (
        star[name].withColumnsRenamed(column_mapping)
        for name in ("rating_grain_fact", "dim_users", "genre_bridge")
    )
    facts = skew_join(
        facts, star["dim_date"].select("dim_date_id", "month"), "dim_date_id"
    )
    facts = skew_join(
        facts, star["dim_time"].select("dim_time_id", "hour"), "dim_time_id"
    )
    return _aggregate_charts(
        skew_join(facts, _user_demographics(users), "user_id"), genres
    )


def denormalize_ratings(tables: Tables) -> DataFrame:
    """Return one wide row per rating. Conflicting user or movie rows resolve to the maximum row."""
    users = max_row_per_key(
        _eligible_users(tables).drop("zip_code"),
        ["user_id"],
        by=["age", "gender", "occupation"],
    )
    movies = max_row_per_key(
        tables.movies.withColumnRenamed("id", "movie_id"),
        ["movie_id"],
        ["title", "release_year"],
    )
    return skew_join(
        deduplicate_ratings(tables.ratings, users), movies, "movie_id", "left"
    ).select(
        col("id").alias("fact_rating_id"),
        "rating",
        "user_id",
        "movie_id",
        "age",
        "age_group",
        "gender",
        "occupation",
        "title",
        "release_year",
        wall_clock.date_of("rated_at").alias("rating_date"),
        wall_clock.year_of("rated_at").alias("year"),
        wall_clock.hour_of("rated_at").alias("hour"),
        minute("rated_at").cast("long").alias("minute"),
        wall_clock.weekday_name("rated_at").alias("weekday"),
    )


@job
def rating_grain_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table with exactly one row per rating."""
    tables = open_tables(spark, data_dir)
    with short_lived(spark):
        fact = build_rating_grain_fact(
            tables, *dimensions.build_calendar(tables.ratings)
        )
        return default_warehouse(spark).replace("rating_grain_fact", fact)


@job
def genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the bridge table from movies to genres."""
    tables = open_tables(spark, data_dir)
    with short_lived(spark):
        bridge = build_genre_bridge(tables, dimensions.build_genres(tables.genres))
        return default_warehouse(spark).replace("genre_bridge", bridge)


@job
def tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the bridge table from ratings to tags with the same user and movie."""
    tables = open_tables(spark, data_dir)
    with short_lived(spark):
        tag_posts = build_tag_posts(tables.tags, dimensions.build_tags(tables.tags))
        facts = latest_eligible_ratings(tables).withColumnsRenamed(FACT_NAMES)
        return default_warehouse(spark).replace(
            "tag_bridge", build_tag_bridge(facts, tag_posts)
        )


@job
def rating_grain_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four fact-based charts at rating grain, including every eligible rating."""
    return rating_grain_charts(open_tables(spark, data_dir))


@job
def extended_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extended dimensions and return each rating's user age, minute and actual weekday."""
    tables = open_tables(spark, data_dir)
    warehouse = default_warehouse(spark, "extended")
    dim_users = dimensions.build_users(tables.users, tables.occupations, extended=True)
    dimension_dfs = (
        dim_users,
        *dimensions.build_calendar(tables.ratings, extended=True),
    )
    dim_users, dim_time, dim_date = map(
        warehouse.replace, ("dim_users", "dim_time", "dim_date"), dimension_dfs
    )
    facts = build_rating_grain_fact(tables, dim_time, dim_date)
    for lookup in (
        dim_users.groupBy("dim_user_id").agg(F.max("age").alias("age")),
        dim_time.select("dim_time_id", "minute"),
        dim_date.select("dim_date_id", "weekday"),
    ):
        facts = skew_join(facts, lookup, lookup.columns[0])
    return facts.select("fact_rating_id", "age", "minute", "weekday")


@job
def ratings_wide_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export one denormalized row per rating for reporting tools, partitioned by year.

    Overwrites any previous export. The path defaults to ``ratings_wide_export`` in the warehouse.
    """
    export_dir = (
        export_dir or f"{default_warehouse(spark).location}/ratings_wide_export"
    )
    tables = open_tables(spark, data_dir)
    with short_lived(spark), sized_partitions(tables.ratings, weight=4):
        return replace_export(denormalize_ratings(tables), export_dir, ["year"])
