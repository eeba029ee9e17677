"""Additive rating measures.

Most jobs pre-aggregate ratings into *totals* per key, join the totals, and then roll them up.
Totals have three columns: ``rating_count`` (row count), ``rated`` (non-null rating count) and
``stars`` (sum of the ratings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

# Bounds of the rating scale, and the thresholds for a movie to count as liked or disliked.
LOWEST_STARS, HIGHEST_STARS = 1, 5
MIN_LIKED_RATING = 4
MAX_DISLIKED_RATING = 2

TOTAL_COLUMNS = ("rating_count", "rated", "stars")


def rating_totals(exact: bool = False) -> list[Column]:
    """Return aggregate expressions that compute totals from the ``rating`` column.

    By default ``stars`` is a double, which cannot overflow and is exact up to 2**53. With ``exact``
    it is a decimal, which is slower but loses no precision for any 64-bit ratings.
    """
    stars = col("rating").cast("decimal(28,0)" if exact else "double")
    return [
        count("*").alias("rating_count"),
        count("rating").alias("rated"),
        F.sum(stars).alias("stars"),
    ]


def weighted_rating_totals(count_column: str) -> dict[str, Column]:
    """Return exact per-row totals, weighting ``rating`` by its frequency in ``count_column``."""
    return {
        "rating_count": col(count_column),
        "rated": when(col("rating").isNotNull(), col(count_column)).otherwise(0),
        "stars": col("rating").cast("decimal(19,0)") * col(count_column),
    }


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def mean_rating() -> Column:
    """Compute ``avg_rating`` from totals; null if nothing was rated."""
    return try_divide("stars", "rated").cast("double").alias("avg_rating")


def rounded_mean_rating() -> Column:
    """Compute ``avg_rating`` from exact totals, rounded half away from zero to six decimals."""
    mean = try_divide(col("stars").cast("decimal(38,0)"), col("rated"))
    return mean.cast("decimal(38,6)").cast("double").alias("avg_rating")


def or_zero(name: str) -> Column:
    """Replace nulls in a count column with 0, preserving the column name."""
    return coalesce(col(name), lit(0)).alias(name)


def is_liked() -> Column:
    """Check whether ``rating`` is at least ``MIN_LIKED_RATING``."""
    return col("rating") >= MIN_LIKED_RATING


def is_disliked() -> Column:
    """Check whether ``rating`` is at most ``MAX_DISLIKED_RATING``."""
    return col("rating") <= MAX_DISLIKED_RATING


def is_valid_rating() -> Column:
    """Check whether ``rating`` is within the rating scale."""
    return col("rating").between(LOWEST_STARS, HIGHEST_STARS)
