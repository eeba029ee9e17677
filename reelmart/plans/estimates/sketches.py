"""Distinct counts, quantiles and frequent items from fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from reelmart.functions.measures import sum_columns
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import year_of
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.sequences import consecutive_pairs
from reelmart.plans.common import movie_genres
from reelmart.sources.tables import open_tables
from reelmart.storage.warehouse import default_warehouse


def sketch_audiences(
    ratings: DataFrame, genres: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of users per genre and year (about 0.8% error at precision 14)."""
    return (
        skew_join(
            ratings.where(all_not_null("user_id", "rated_at")), genres, "movie_id"
        )
        .groupBy("genre", year_of("rated_at").alias("year"))
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", precision).alias("sketch"),
        )
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre and year from sketches. Genre totals have a null year."""
    return sketches.groupingSets([["genre", "year"], ["genre"]], "genre", "year").agg(
        *sum_columns("rating_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("audience"),
    )


def return_gap_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate yearly percentiles of the seconds between a user's consecutive ratings.

    The relative rank error is ``1 / accuracy``.
    """
    events = (
        ratings.where(all_not_null("user_id", "rated_at"))
        .select("user_id", "rated_at")
        .distinct()
    )
    gap_seconds = (col("rated_at") - col("previous")).cast("long")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        consecutive_pairs(events, "user_id", "rated_at", "rated_at")
        .groupBy(year_of("rated_at").alias("year"))
        .agg(
            count("*").alias("gap_count"),
            percentile_approx(gap_seconds, probabilities, accuracy).alias(
                "gap_seconds"
            ),
        )
        .withColumn("percent", lit(list(percentiles)).cast("array<long>"))
        .select("year", "gap_count", inline(arrays_zip("percent", "gap_seconds")))
        .select("year", "percent", "gap_count", "gap_seconds")
    )


def frequent_tags(tags: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return tags making up at least ``min_support`` of all uses, without shuffling the long tail.

    The first pass keeps a few hundred counters per task and has no false negatives. The second
    counts only those candidates, which removes false positives and makes the counts exact.
    """
    valid_tags = tags.where(all_not_null("tags")).select("tags")
    (candidates,) = valid_tags.freqItems(["tags"], support=0.8 * min_support).first()
    counts = valid_tags.groupBy(
        when(col("tags").isin(candidates), col("tags")).alias("tag")
    ).agg(count("*").alias("uses"))
    with_total = counts.withColumn("total_uses", counts.agg(F.sum("uses")).scalar())
    return with_total.where(
        all_not_null("tag") & (col("uses") / col("total_uses") >= min_support)
    )


@job
def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users rate each genre, per year and overall, from stored sketches."""
    tables = open_tables(spark, data_dir)
    sketches = sketch_audiences(tables.ratings, movie_genres(tables))
    return estimate_audiences(
        default_warehouse(spark).replace("audience_sketches", sketches)
    )


@job
def approx_return_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per year, the distribution of the time between a user's consecutive ratings."""
    return return_gap_quantiles(open_tables(spark, data_dir).ratings)


@job
def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags in a very large, long-tailed vocabulary."""
    return frequent_tags(open_tables(spark, data_dir).tags)
