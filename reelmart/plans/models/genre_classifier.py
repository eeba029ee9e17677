"""Predict a movie's genre from its tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log1p, mode

from reelmart.functions.predicates import in_test_fold, all_not_null
from reelmart.functions.text import normal_form
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.plans.common import movie_genres
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize


def fit_genre_weights(
    terms: DataFrame, labels: DataFrame, damping: float = 3
) -> DataFrame:
    """Compute a ``vote`` weight for each ``term`` and ``genre`` pair in the training data.

    The weight is the square of the genre's share of the term's training labels, which downweights
    terms spread across many genres. ``damping`` downweights rare terms.
    """
    share = col("count") / (F.sum("count").over(Window.partitionBy("term")) + damping)
    counts = skew_join(terms, labels, "movie_id").groupBy("term", "genre").count()
    return counts.select("term", "genre", F.pow(share, 2).alias("vote"))


def predict_genres(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Predict a genre for each unlabelled or held-out movie with tags, training on the rest."""
    tag_counts = materialize(
        tags.where(all_not_null("movie_id", "tags"))
        .groupBy("movie_id", "tags")
        .count(),
        "movie-texts",
    )
    terms = tag_counts.groupBy("movie_id", normal_form("tags").alias("term")).agg(
        log1p(F.sum("count")).alias("emphasis")
    )
    tagged = tag_counts.groupBy("movie_id").agg(count("*").alias("tag_count"))
    labels = genres.where(~in_test_fold("movie_id"))

    unlabelled_terms = skew_join(terms, labels, "movie_id", "left_anti")
    scores = (
        skew_join(unlabelled_terms, fit_genre_weights(terms, labels), "term")
        .groupBy("movie_id", "genre")
        .agg(F.round(F.sum(col("vote") * col("emphasis")), 9).alias("support"))
    )
    predictions = top_k_per_group(scores, ["movie_id"], [desc("support"), "genre"], 1)
    modal_genre = (
        labels.join(tagged, "movie_id").agg(mode("genre", deterministic=True)).scalar()
    )
    labelled_movies = genres.select("movie_id", lit(True).alias("held_out")).distinct()
    return (
        tagged.join(labels, "movie_id", "left_anti")
        .join(labelled_movies, "movie_id", "left")
        .join(predictions, "movie_id", "left")
        .select(
            "movie_id",
            all_not_null("held_out").alias("held_out"),
            "tag_count",
            coalesce("genre", modal_genre).alias("genre"),
        )
    )


@job
def genre_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on tags and predict a genre for unlabelled and held-out movies."""
    tables = open_tables(spark, data_dir)
    return predict_genres(tables.tags, movie_genres(tables))
