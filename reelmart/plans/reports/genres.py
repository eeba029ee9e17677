"""Genre reports by time and demographic. A rating counts once in each genre of its movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    grouping_id,
    lit,
    month,
    year,
    zeroifnull,
)

from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import month_start, year_of
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.plans.common import movie_genres, user_demographics, with_occupation
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import default_warehouse


def build_cube(ratings: DataFrame, users: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute counts and means for all 16 grouping sets of gender, age band, genre and year.

    ``level`` is a bitmask of the rolled-up columns: gender (8), age band (4), genre (2), year (1).
    A plain cube over the joined rows would overcount subtotals, as each rating fans out per genre
    and per users row. Instead, each user's genre-year and gender-age groups are computed separately
    and then joined. This leaves one row per user and group, so ``user_count`` needs no distinct.
    """
    valid_ratings = ratings.where(all_not_null("user_id", "rating", "rated_at")).select(
        "user_id", "movie_id", year_of("rated_at").alias("year"), "rating"
    )
    per_genre = skew_join(valid_ratings, genres, "movie_id", "left").withColumn(
        "level", lit(0)
    )
    base_keys = ["user_id", "level", "genre"]
    user_totals = (
        union_by_name([per_genre, valid_ratings.withColumn("level", lit(2))])
        .groupingSets([[*base_keys, "year"], base_keys], *base_keys, "year")
        .agg(grouping("year").alias("all_years"), *rating_totals())
    )
    subsets = ([], ["gender"], ["age_group"], ["gender", "age_group"])
    demographic_groups = (
        user_demographics(users)
        .groupingSets(
            [["user_id", *cols] for cols in subsets], "user_id", "gender", "age_group"
        )
        .agg((grouping_id() * 4).alias("audience_level"))
    )
    cube_keys = ["level", "gender", "age_group", "genre", "year"]
    return (
        user_totals.join(demographic_groups, "user_id")
        .withColumn("level", col("audience_level") + col("level") + col("all_years"))
        .groupBy(*cube_keys)
        .agg(*sum_columns(*TOTAL_COLUMNS), count("*").alias("user_count"))
        .select(*cube_keys, "rating_count", "user_count", mean_rating())
    )


def monthly_trend(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute monthly rating count, mean and share per genre, with prior-year and running counts."""
    valid_ratings = ratings.where(all_not_null("rating", "rated_at")).withColumn(
        "month_start", month_start("rated_at")
    )
    monthly_totals = valid_ratings.groupBy("month_start").agg(
        count("*").alias("all_ratings")
    )
    genre_totals = (
        valid_ratings.groupBy("movie_id", "month_start")
        .agg(*rating_totals())
        .join(genres, "movie_id")
        .groupBy("genre", "month_start")
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .join(monthly_totals, "month_start")
    )
    month_index = year("month_start") * 12 + month("month_start")
    genre_window = Window.partitionBy("genre").orderBy(month_index)
    volume = F.sum("rating_count")
    return genre_totals.select(
        "genre",
        "month_start",
        "rating_count",
        mean_rating(),
        (col("rating_count") / col("all_ratings")).alias("share"),
        zeroifnull(volume.over(genre_window.rangeBetween(-12, -12))).alias(
            "prior_year_count"
        ),
        volume.over(genre_window).alias("running_count"),
    )


def lift_by_occupation(tables: Tables) -> DataFrame:
    """Compute occupation-genre lift: the observed rating count over that expected if independent."""
    users = with_occupation(tables.users, tables.occupations).withColumnRenamed(
        "id", "user_id"
    )
    occupations = materialize(
        users.select("user_id", "occupation").distinct(), "occupations"
    )
    totals = (
        skew_join(tables.ratings.where(all_not_null("rating")), occupations, "user_id")
        .groupBy("occupation", "movie_id")
        .agg(*rating_totals())
        .join(movie_genres(tables), "movie_id")
        .groupBy("occupation", "genre")
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    # The two lookup tables bound the row count, so windows are safe for the marginal totals.
    observed = col("rating_count").cast("double")
    grand_total, occupation_total, genre_total = (
        F.sum(observed).over(Window.partitionBy(*keys))
        for keys in ([], ["occupation"], ["genre"])
    )
    lift = observed * grand_total / (occupation_total * genre_total)
    return totals.select(
        "occupation", "genre", "rating_count", mean_rating(), lift.alias("lift")
    )


@job
def ratings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store counts and means for every combination of gender, age band, genre and year."""
    tables = open_tables(spark, data_dir)
    cube = build_cube(tables.ratings, tables.users, movie_genres(tables))
    return default_warehouse(spark).replace("ratings_cube", cube)


@job
def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's monthly trend with a year-over-year comparison."""
    tables = open_tables(spark, data_dir)
    return monthly_trend(tables.ratings, movie_genres(tables))


@job
def occupation_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genres each occupation rates more often than users overall."""
    return lift_by_occupation(open_tables(spark, data_dir))
