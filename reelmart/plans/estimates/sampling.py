"""Stratified sampling of ratings with a fixed sample size per genre."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    ln,
    log1p,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.common import movie_genres
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import default_warehouse


def _exponential_sort_key(*cols: Column | str) -> Column:
    """Derive a deterministic, exponentially distributed sort key from a hash of ``cols``."""
    uniform = (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2**52
    return -ln(uniform)


def count_ratings_per_genre(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Count the rating rows in each genre."""
    per_movie = ratings.groupBy("movie_id").count().join(genres, "movie_id")
    return materialize(
        per_movie.groupBy("genre").agg(F.sum("count").alias("population")), "sizes"
    )


def sample_per_genre(
    ratings: DataFrame, genres: DataFrame, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per ``genre`` uniformly without replacement, adding its ``population``.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected. Keys
    come from a hash of the row, so neither partitioning nor retries change the sample. Duplicate
    rows are sampled individually: with ``n`` copies left, the gap to the next key has rate ``n``.
    """
    columns = ["genre", *ratings.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [lit(seed), *columns, *(isnull(name) for name in columns)]
    first_index = lit(0).cast("long")

    def key_increment(copy_index: Column) -> Column:
        return _exponential_sort_key(*hash_inputs, copy_index) / (
            col("count") - copy_index
        )

    # Oversample so that the probability of fewer than `size` rows passing the cutoff is below 1e-30.
    expected_rows = size + 12 * math.sqrt(size) + 144
    fraction = lit(expected_rows) / col("population")
    cutoff = when(fraction < 1, -log1p(-fraction)).otherwise(math.inf)
    candidates = (
        skew_join(ratings.groupBy(*ratings.columns).count(), genres, "movie_id")
        .join(count_ratings_per_genre(ratings, genres), "genre")
        .withColumn("time", key_increment(first_index))
        .where(col("time") <= cutoff)
    )
    exploded = top_k_per_group(candidates, ["genre"], ["time"], size).withColumn(
        "copy", explode(sequence(first_index, least("count", lit(size)) - 1))
    )
    cumulative_window = Window.partitionBy("genre", "position").orderBy("copy")
    keyed = exploded.withColumn(
        "time", F.sum(key_increment(col("copy"))).over(cumulative_window)
    )
    return top_k_per_group(keyed, ["genre"], ["time"], size).select(
        *columns, "population"
    )


@job
def sampled_genre_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's mean rating from a stored sample that covers rare genres equally."""
    tables = open_tables(spark, data_dir)
    sample = sample_per_genre(
        tables.ratings.where(all_not_null("rating")), movie_genres(tables)
    )
    return (
        default_warehouse(spark)
        .replace("genre_sample", sample)
        .groupBy("genre", "population")
        .agg(count("*").alias("sample_size"), avg("rating").alias("avg_estimate"))
    )
