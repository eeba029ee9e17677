"""The five dashboard charts on the legacy star schema.

Facts are pre-aggregated by dimension key before any dimension is joined. Charts computed directly
from the source tables skip building the fact table and the date and time dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, avg, col, desc, lit, row_number

from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    rating_totals,
    rounded_mean_rating,
    sum_columns,
    weighted_rating_totals,
)
from reelmart.functions.wall_clock import hour_of, month_name
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.plans.star.dimensions import build_genres, build_movies
from reelmart.plans.star.legacy_fact import LegacyJoins
from reelmart.sources.tables import open_tables


@dataclass(frozen=True)
class Chart:
    """A chart's rows, sort order and display columns (one or two labels, then the value)."""

    rows: DataFrame
    order: list[Column]
    columns: list[str]

    def ordered(self) -> DataFrame:
        """Return the sorted rows with only the display columns."""
        return self.rows.orderBy(*self.order).select(*self.columns)


def _totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    return facts.groupBy(*keys).agg(*rating_totals(exact=True))


def _totals_by_genre_and_attribute(
    attribute: str, totals: DataFrame, dim_users: DataFrame, dim_genres: DataFrame
) -> DataFrame:
    return (
        skew_join(totals, dim_users.select("dim_user_id", attribute), "dim_user_id")
        .groupBy(attribute, "dim_genres_id")
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .join(dim_genres, "dim_genres_id")
    )


def gender_genre_chart(
    totals: DataFrame, dim_users: DataFrame, dim_genres: DataFrame
) -> Chart:
    """Chart fact row counts by gender and genre, descending, from totals by user and genre key."""
    return Chart(
        _totals_by_genre_and_attribute("gender", totals, dim_users, dim_genres),
        [asc_nulls_last("gender"), desc("rating_count"), asc_nulls_last("genre")],
        ["gender", "genre", "rating_count"],
    )


def genre_age_chart(
    totals: DataFrame, dim_users: DataFrame, dim_genres: DataFrame
) -> Chart:
    """Chart the mean rating by genre and age band. Age bands sort lexicographically."""
    genre_age_totals = _totals_by_genre_and_attribute(
        "age_group", totals, dim_users, dim_genres
    )
    return Chart(
        genre_age_totals.select("*", rounded_mean_rating()),
        [asc_nulls_last("genre"), asc("age_group")],
        ["genre", "age_group", "avg_rating"],
    )


def release_year_chart(dim_movies: DataFrame) -> Chart:
    """Chart the mean of movie means by release year, not weighted by rating count."""
    # Cast to decimal so that the sum does not depend on row order.
    mean = avg(col("avg_rating").cast("decimal(28,8)")).cast("double")
    return Chart(
        dim_movies.groupBy("release_year").agg(mean.alias("avg_rating")),
        [asc_nulls_last("release_year")],
        ["release_year", "avg_rating"],
    )


def hour_chart(totals: DataFrame) -> Chart:
    """Chart fact row counts by hour of day, from totals with an ``hour`` column."""
    counts = totals.groupBy("hour").agg(*sum_columns("rating_count"))
    return Chart(counts, [asc("hour")], ["hour", "rating_count"])


def month_chart(totals: DataFrame) -> Chart:
    """Chart the mean rating by month across all years, from totals with a ``month`` column."""
    by_month = totals.groupBy("month").agg(*sum_columns(*TOTAL_COLUMNS))
    return Chart(
        by_month.select(
            "month", month_name("month").alias("month_string"), rounded_mean_rating()
        ),
        [asc("month")],
        ["month_string", "avg_rating"],
    )


def build_charts(star: Mapping[str, DataFrame]) -> dict[str, Chart]:
    """Build all five charts from the seven star schema tables."""
    facts = star["fact_ratings"]
    users = star["dim_users"]
    genres = star["dim_genres"]
    by_user = _totals(facts, "dim_user_id", "dim_genres_id")
    by_time = _totals(facts, "dim_time_id").join(star["dim_time"], "dim_time_id")
    by_date = _totals(facts, "dim_date_id").join(star["dim_date"], "dim_date_id")
    return {
        "count_by_gender_genre": gender_genre_chart(by_user, users, genres),
        "avg_by_release_year": release_year_chart(star["dim_movies"]),
        "activity_by_hour": hour_chart(by_time),
        "avg_by_month": month_chart(by_date),
        "avg_by_genre_age": genre_age_chart(by_user, users, genres),
    }


def union_charts(charts: Mapping[str, Chart]) -> DataFrame:
    """Union charts into rows of ``chart``, ``position``, ``label_1``, ``label_2`` and ``value``."""

    def to_long_format(name: str, chart: Chart) -> DataFrame:
        first_label, *second_label, value = chart.columns
        # An unpartitioned window is safe: a chart has at most a few hundred rows at any data size.
        return chart.rows.select(
            lit(name).alias("chart"),
            row_number()
            .over(Window.orderBy(*chart.order))
            .cast("long")
            .alias("position"),
            col(first_label).cast("string").alias("label_1"),
            (col(*second_label) if second_label else lit(None))
            .cast("string")
            .alias("label_2"),
            col(value).cast("double").alias("value"),
        )

    return union_by_name(to_long_format(*kv) for kv in charts.items()).orderBy(
        "chart", "position"
    )


class SourceCharts:
    """Builds the four fact-based charts from the source tables, without storing a star schema."""

    def __init__(self, tables: Tables):
        joins = LegacyJoins.from_sources(tables)
        self._totals = joins.weighted_ratings().withColumns(
            {"dim_user_id": col("user_id"), **weighted_rating_totals("copies")}
        )
        self._users = joins.dim_users
        self._genres = tables.genres

    def gender_genre(self) -> Chart:
        """See :func:`gender_genre_chart`."""
        return gender_genre_chart(self._totals, self._users, build_genres(self._genres))

    def genre_age(self) -> Chart:
        """See :func:`genre_age_chart`."""
        return genre_age_chart(self._totals, self._users, build_genres(self._genres))

    def hour(self) -> Chart:
        """See :func:`hour_chart`."""
        return hour_chart(self._totals.withColumn("hour", hour_of("rated_at")))

    def month(self) -> Chart:
        """See :func:`month_chart`."""
        return month_chart(self._totals.withColumn("month", F.month("rated_at")))


@job
def count_by_gender_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the number of legacy fact rows by gender and genre."""
    return SourceCharts(open_tables(spark, data_dir)).gender_genre().ordered()


@job
def avg_by_genre_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the mean rating of legacy fact rows by genre and age band."""
    return SourceCharts(open_tables(spark, data_dir)).genre_age().ordered()


@job
def avg_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the mean of movie averages for each release year."""
    tables = open_tables(spark, data_dir)
    return release_year_chart(build_movies(tables.movies, tables.ratings)).ordered()


@job
def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the number of legacy fact rows by hour of day."""
    return SourceCharts(open_tables(spark, data_dir)).hour().ordered()


@job
def avg_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the mean rating of legacy fact rows by month of the year."""
    return SourceCharts(open_tables(spark, data_dir)).month().ordered()
