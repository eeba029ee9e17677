"""Detection of spikes in a movie's daily rating volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, zeroifnull

from reelmart.functions.measures import mean_rating, rating_totals
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import date_of
from reelmart.jobs import job
from reelmart.sources.tables import open_tables


def find_bursts(
    ratings: DataFrame, min_ratings: int = 10, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a movie has at least ``min_ratings`` and ``factor`` times its usual volume.

    The baseline is the movie's mean daily rating count over the preceding ``lookback_days``.
    """
    daily_totals = (
        ratings.where(all_not_null("movie_id", "rating", "rated_at"))
        .groupBy("movie_id", date_of("rated_at").alias("day"))
        .agg(*rating_totals())
    )
    movie_window = Window.partitionBy("movie_id").orderBy(unix_date("day"))
    lookback_window = movie_window.rangeBetween(-lookback_days, -1)
    prior_count = F.sum("rating_count").over(lookback_window)
    with_baseline = daily_totals.select(
        "movie_id",
        "day",
        "rating_count",
        zeroifnull(prior_count).alias("prior_count"),
        mean_rating(),
        (F.sum("stars").over(lookback_window) / prior_count).alias("prior_avg"),
    )
    return with_baseline.where(
        (col("rating_count") >= min_ratings)
        & (col("rating_count") * lookback_days >= col("prior_count") * factor)
    )


@job
def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a movie's daily rating volume, such as those from premieres and campaigns."""
    return find_bursts(open_tables(spark, data_dir).ratings)
