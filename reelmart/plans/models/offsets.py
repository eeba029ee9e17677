"""Baseline rating model: global mean plus movie bias plus user bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from reelmart.functions.measures import (
    HIGHEST_STARS,
    LOWEST_STARS,
    mean_rating,
    rating_totals,
)
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.operators.portions import sized_partitions
from reelmart.operators.propagation import PartitionedEdges
from reelmart.plans.models.holdout import hold_out_latest
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import IterationCheckpointer
from reelmart.storage.warehouse import default_warehouse


@dataclass(frozen=True)
class BiasModel:
    """The global mean and a bias (``offset``) for each ``movie_id`` and each ``user_id``."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def as_table(self) -> DataFrame:
        """Serialize the model as a DataFrame with ``part``, ``id`` and ``value`` columns."""
        mean = self.movies.sparkSession.range(1).withColumn("value", lit(self.mean))
        parts = {"mean": mean, "movie": self.movies, "user": self.users}
        return union_by_name(
            df.toDF("id", "value").withColumn("part", lit(part))
            for part, df in parts.items()
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> BiasModel:
        """Deserialize a model from the output of :meth:`as_table`."""

        def select_part(name: str) -> DataFrame:
            df = table.where(col("part") == name).select("id", "value")
            return df.toDF(f"{name}_id", "offset")

        return cls(
            select_part("mean").first()["offset"],
            select_part("movie"),
            select_part("user"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``prediction`` clipped to the rating scale. Unseen users and movies have bias 0."""
        scored = pairs.withColumn("prediction", lit(self.mean))
        adjusted = col("prediction") + zeroifnull(col("offset"))
        for join_key, biases in (("movie_id", self.movies), ("user_id", self.users)):
            scored = skew_join(scored, biases, join_key, "left")
            scored = scored.withColumn("prediction", adjusted).drop("offset")
        clipped = least(greatest("prediction", lit(LOWEST_STARS)), lit(HIGHEST_STARS))
        return scored.select(*pairs.columns, clipped.alias("prediction"))


def fit_biases(ratings: DataFrame, iterations: int, damping: float) -> BiasModel:
    """Fit movie and user biases with alternating updates.

    Each bias is regularized towards zero as if it had ``damping`` extra ratings with zero residual.
    ``ratings`` must have no nulls in ``user_id``, ``movie_id`` and ``rating``.
    """
    training, (mean,) = IterationCheckpointer("offset-input").keep_and_measure(
        ratings.select("user_id", "movie_id", "rating"), avg("rating")
    )
    if mean is None:
        mean = (LOWEST_STARS + HIGHEST_STARS) / 2
    residual_sum = F.sum(col("rating") - mean - col("offset"))
    bias = (residual_sum / (count("*") + damping)).alias("offset")

    checkpointer = IterationCheckpointer("offsets")
    movie_biases = checkpointer.keep(
        training.withColumn("offset", lit(0.0)).groupBy("movie_id").agg(bias)
    )
    with PartitionedEdges(training) as edges:
        for _ in range(iterations - 1):
            movie_biases = checkpointer.keep(
                edges.send(edges.send(movie_biases, bias), bias)
            )
    user_biases = (
        skew_join(training, movie_biases, "movie_id").groupBy("user_id").agg(bias)
    )
    return BiasModel(mean, movie_biases, user_biases)


def bias_adjusted_scores(
    ratings: DataFrame, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Return each movie's raw mean rating and its score adjusted for user bias."""
    valid_ratings = ratings.where(all_not_null("user_id", "movie_id", "rating"))
    model = fit_biases(valid_ratings, iterations, damping)
    adjusted = (col("offset") + model.mean).alias("adjusted_score")
    totals = valid_ratings.groupBy("movie_id").agg(*rating_totals())
    return totals.join(model.movies, "movie_id").select(
        "movie_id", "rating_count", mean_rating(), adjusted
    )


@job
def rater_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores adjusted for user rating bias."""
    return bias_adjusted_scores(open_tables(spark, data_dir).ratings)


@job
def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a rating model, then predict each user's held-out latest rating."""
    ratings = open_tables(spark, data_dir).ratings
    with sized_partitions(ratings):
        split = hold_out_latest(ratings)
        model = fit_biases(split.training, iterations=3, damping=3)
        model_table = default_warehouse(spark).replace("rating_model", model.as_table())
    return BiasModel.from_table(model_table).predict(split.held_out)
