"""Movie reception reports: rating distributions, gender differences and ratings by movie age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    floor,
    least,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from reelmart.functions.measures import (
    HIGHEST_STARS,
    LOWEST_STARS,
    TOTAL_COLUMNS,
    is_valid_rating,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import year_of
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.sources.tables import open_tables


def describe_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's star counts, exact quartiles and standard deviation.

    All are derived from a histogram with one row per star value, regardless of rating volume.
    """
    window = Window.partitionBy("movie_id")
    rating = col("rating").cast("double")
    count = col("count")
    histogram = (
        ratings.where(all_not_null("movie_id", "rating"))
        .groupBy("movie_id", "rating")
        .count()
        .withColumns(
            {
                "up_to_here": F.sum(count).over(window.orderBy("rating")),
                "size": F.sum(count).over(window),
                "mean": F.sum(rating * count).over(window) / F.sum(count).over(window),
            }
        )
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def quantile(probability: float) -> Column:
        index = probability * (col("size") - 1)
        lower = F.min(when(col("up_to_here") > floor(index), rating))
        upper = F.min(when(col("up_to_here") > ceil(index), rating))
        return lower + (upper - lower) * F.max(index - floor(index))

    sum_of_squares = F.sum(count * F.pow(rating - col("mean"), 2))
    return histogram.groupBy("movie_id").agg(
        *(
            count_where(col("rating") == stars).alias(f"stars_{stars}")
            for stars in range(LOWEST_STARS, HIGHEST_STARS + 1)
        ),
        count_where(~is_valid_rating()).alias("off_scale"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
        sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("stddev"),
    )


def compare_genders(
    ratings: DataFrame, users: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Compute Welch's t statistic between women's and men's ratings of each movie."""
    genders = users.where(col("gender").isin("F", "M")).select(
        col("id").alias("user_id"), "gender"
    )

    def build_aggregates(gender: str) -> list[Column]:
        rating = when(col("gender") == gender, col("rating"))
        suffix = gender.lower()
        return [
            F.count(rating).alias(f"count_{suffix}"),
            avg(rating).alias(f"avg_{suffix}"),
            try_divide(var_samp(rating), F.count(rating)).alias(f"error_{suffix}"),
        ]

    diff = col("avg_f") - col("avg_m")
    std_error = sqrt(col("error_f") + col("error_m"))
    return (
        skew_join(
            ratings.where(all_not_null("movie_id", "rating")),
            genders.distinct(),
            "user_id",
        )
        .groupBy("movie_id")
        .agg(*build_aggregates("F"), *build_aggregates("M"))
        .where(least("count_f", "count_m") >= min_ratings)
        .withColumn("t_value", try_divide(diff, std_error))
        .select("movie_id", "count_f", "count_m", "avg_f", "avg_m", "t_value")
    )


def ratings_by_age_of_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the overall mean rating and the mean of movie means by years since release."""
    release_years = (
        movies.where(col("release_year").rlike(r"^[0-9]{4}\z"))
        .groupBy(col("id").alias("movie_id"))
        .agg(F.min(col("release_year").try_cast("long")).alias("released"))
    )
    return (
        ratings.where(all_not_null("rating", "rated_at"))
        .groupBy("movie_id", year_of("rated_at").alias("year"))
        .agg(*rating_totals())
        .join(release_years, "movie_id")
        .select("*", mean_rating())
        .groupBy((col("year") - col("released")).alias("movie_age"))
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            F.count("*").alias("movie_count"),
            avg("avg_rating").alias("avg_of_movies"),
        )
        .select(
            "movie_age", "rating_count", "movie_count", mean_rating(), "avg_of_movies"
        )
    )


@job
def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each movie's rating distribution to identify polarising movies."""
    return describe_rating_distribution(open_tables(spark, data_dir).ratings)


@job
def gender_gap_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's and men's mean ratings of each movie, with a t statistic for the gap."""
    tables = open_tables(spark, data_dir)
    return compare_genders(tables.ratings, tables.users)


@job
def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by movie age at rating time, to show whether newer movies score lower."""
    tables = open_tables(spark, data_dir)
    return ratings_by_age_of_movie(tables.ratings, tables.movies)
