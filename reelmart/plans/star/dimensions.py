"""The six dimension tables.

Users and movies keep their source ids. Tags, times, dates and genres get surrogate keys 1 to N in
sort order, so a full rebuild may renumber them and must rebuild the fact table too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    dayofmonth,
    dayofweek,
    lit,
    month,
    pmod,
    posexplode,
    unix_date,
    year,
)

from reelmart.functions import wall_clock
from reelmart.functions.demographics import age_band
from reelmart.functions.measures import rating_totals, rounded_mean_rating
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import assign_dense_keys, with_row_number
from reelmart.plans.common import with_occupation
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import short_lived
from reelmart.storage.warehouse import default_warehouse


def build_users(
    users: DataFrame, occupations: DataFrame, extended: bool = False
) -> DataFrame:
    """Return users with a known occupation, keeping duplicates. ``extended`` adds the raw age."""
    return with_occupation(users, occupations).select(
        col("id").alias("dim_user_id"),
        "gender",
        "zip_code",
        age_band("age").alias("age_group"),
        "occupation",
        *(["age"] if extended else []),
    )


def build_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each distinct catalogue entry with its mean rating, which is null if unrated."""
    mean_ratings = (
        ratings.groupBy(col("movie_id").alias("dim_movie_id"))
        .agg(*rating_totals(exact=True))
        .select("dim_movie_id", rounded_mean_rating())
    )
    catalogue = movies.select(
        col("id").alias("dim_movie_id"), "title", "release_year"
    ).distinct()
    return catalogue.join(mean_ratings, "dim_movie_id", "left")


def build_tags(tags: DataFrame) -> DataFrame:
    """Build the tag dimension from distinct raw tag values, including null if present."""
    return assign_dense_keys(tags.select(col("tags").alias("tag")), "dim_tags_id")


def build_genres(genres: DataFrame) -> DataFrame:
    """Build the genre dimension from distinct genre names, ignoring source ids."""
    names = genres.select(col("name").alias("genre"))
    return assign_dense_keys(names, "dim_genres_id")


def observed_times(ratings: DataFrame) -> DataFrame:
    """Select each rating's time of day, in microseconds since midnight, as ``timestamp``."""
    return ratings.select(wall_clock.time_of_day("rated_at").alias("timestamp"))


def observed_dates(ratings: DataFrame) -> DataFrame:
    """Select each rating's date as ``timestamp``."""
    return ratings.select(wall_clock.date_of("rated_at").alias("timestamp"))


def describe_times(members: DataFrame, extended: bool = False) -> DataFrame:
    """Add the attributes of the time dimension. ``extended`` adds the minute."""
    hour = wall_clock.floor_divide("timestamp", wall_clock.HOUR)
    attributes = {"hour": hour, "am_pm": wall_clock.am_pm(hour)}
    if extended:
        attributes["minute"] = (
            wall_clock.floor_divide("timestamp", wall_clock.MINUTE) - hour * 60
        )
    return members.withColumns(attributes)


def describe_dates(members: DataFrame, extended: bool = False) -> DataFrame:
    """Add the attributes of the date dimension.

    ``day_of_week`` starts on Sunday but the ``day_string`` lookup starts on Monday, so the label is
    the next day's name. Existing reports rely on that; ``extended`` adds the correct ``weekday``.
    """
    day_of_week = dayofweek("timestamp").cast("long")
    attributes = {
        "year": year("timestamp").cast("long"),
        "month": month("timestamp").cast("long"),
        "day": dayofmonth("timestamp").cast("long"),
        "day_of_week": day_of_week,
        "day_string": wall_clock.label_at(wall_clock.WEEKDAYS, day_of_week),
        "month_string": wall_clock.month_name(month("timestamp")),
    }
    if extended:
        attributes["weekday"] = wall_clock.weekday_name("timestamp")
    return members.withColumns(attributes)


def build_times(ratings: DataFrame, extended: bool = False) -> DataFrame:
    """Build the time dimension from distinct rating times of day, at microsecond precision."""
    return describe_times(
        assign_dense_keys(observed_times(ratings), "dim_time_id"), extended
    )


def build_dates(ratings: DataFrame, extended: bool = False) -> DataFrame:
    """Build the date dimension from distinct rating dates; gaps are not filled."""
    return describe_dates(
        assign_dense_keys(observed_dates(ratings), "dim_date_id"), extended
    )


def build_calendar(
    ratings: DataFrame, extended: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Build the time and date dimensions with one scan of ``ratings`` and one sort."""
    day = unix_date(wall_clock.date_of("rated_at")).cast("long")
    vals = posexplode(array(day, wall_clock.time_of_day("rated_at"))).alias(
        "is_time", "value"
    )
    sort_order = ["is_time", asc_nulls_last("value")]
    members = with_row_number(ratings.select(vals).distinct(), sort_order, "place")
    dates = members.where("is_time = 0").selectExpr(
        "place AS dim_date_id", "date_from_unix_date(CAST(value AS int)) AS timestamp"
    )
    times = members.where("is_time = 1").selectExpr(
        f"place - {dates.count()} AS dim_time_id", "value AS timestamp"
    )
    return describe_times(times, extended), describe_dates(dates, extended)


def with_calendar_keys(
    ratings: DataFrame, times: DataFrame, dates: DataFrame
) -> DataFrame:
    """Look up ``dim_time_id`` and ``dim_date_id`` by ``rated_at``, dropping rows where it is null.

    Dates and whole-second times (at most 86,400) have bounded cardinality, so those members are
    broadcast. Only the few ratings with fractional seconds need a shuffle join.
    """
    date_keys = dates.select(col("timestamp").alias("_date"), "dim_date_id")
    time_keys = times.select(col("timestamp").alias("_time"), "dim_time_id")
    events = ratings.withColumns(
        {
            "_date": wall_clock.date_of("rated_at"),
            "_time": wall_clock.time_of_day("rated_at"),
        }
    )
    is_whole_second = pmod("_time", lit(wall_clock.SECOND)) == 0
    whole_second = events.join(broadcast(time_keys.where(is_whole_second)), "_time")
    subsecond = skew_join(
        events.where(~is_whole_second), time_keys.where(~is_whole_second), "_time"
    )
    keyed = whole_second.unionByName(subsecond).join(broadcast(date_keys), "_date")
    return keyed.select(*ratings.columns, "dim_time_id", "dim_date_id")


@job
def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user dimension, with age band and occupation name."""
    tables = open_tables(spark, data_dir)
    users = build_users(tables.users, tables.occupations)
    return default_warehouse(spark).replace("dim_users", users)


@job
def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the movie dimension, with each movie's mean rating."""
    tables = open_tables(spark, data_dir)
    movies = build_movies(tables.movies, tables.ratings)
    return default_warehouse(spark).replace("dim_movies", movies)


@job
def dim_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the tag dimension."""
    with short_lived(spark):
        tags = build_tags(open_tables(spark, data_dir).tags)
        return default_warehouse(spark).replace("dim_tags", tags)


@job
def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the time-of-day dimension."""
    with short_lived(spark):
        times = build_times(open_tables(spark, data_dir).ratings)
        return default_warehouse(spark).replace("dim_time", times)


@job
def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the date dimension."""
    with short_lived(spark):
        dates = build_dates(open_tables(spark, data_dir).ratings)
        return default_warehouse(spark).replace("dim_date", dates)


@job
def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the genre dimension."""
    with short_lived(spark):
        genres = build_genres(open_tables(spark, data_dir).genres)
        return default_warehouse(spark).replace("dim_genres", genres)
