"""Topic modelling of tags by non-negative matrix factorization (NMF) of the movie-word matrix."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from reelmart.functions.predicates import all_not_null
from reelmart.functions.text import words
from reelmart.jobs import job
from reelmart.operators.factorization import factorize
from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import default_warehouse


class Topics(NamedTuple):
    """Each topic's top ``words`` with weights, and each movie's topic distribution (``mixes``)."""

    words: DataFrame
    mixes: DataFrame


def _compute_tfidf(tags: DataFrame) -> DataFrame:
    """Compute TF-IDF per movie and word, using the distinct user count as term frequency.

    Each movie's vector is rescaled so that its L2 norm grows slowly with vocabulary size. This
    keeps both heavily tagged movies and the long tail of single-tag movies from dominating topics.
    """
    term_freq = materialize(
        tags.where(all_not_null("movie_id"))
        .select("movie_id", "user_id", explode(words("tags")).alias("word"))
        .distinct()
        .groupBy("movie_id", "word")
        .agg(F.count("*").alias("taggers")),
        "word-usage",
    )
    n_movies = term_freq.agg(count_distinct("movie_id")).scalar()
    doc_freq = term_freq.groupBy("word").count()
    idf = doc_freq.withColumn("rarity", log1p(n_movies / col("count")))
    tfidf = skew_join(term_freq, idf, "word").select(
        "movie_id", "word", (col("taggers") * col("rarity")).alias("weight")
    )
    scales = tfidf.groupBy("movie_id").agg(
        (F.pow(F.count("*"), 0.25) / sqrt(F.sum(F.pow("weight", 2)))).alias("scale")
    )
    return skew_join(tfidf, scales, "movie_id").select(
        "movie_id", "word", (col("weight") * col("scale")).alias("weight")
    )


def _explode_topics(loadings: DataFrame) -> DataFrame:
    exploded = loadings.select("*", posexplode("loadings").alias("topic", "loading"))
    return exploded.withColumn("topic", col("topic").cast("long")).drop("loadings")


def discover_topics(
    tags: DataFrame,
    count: int = 12,
    n_top_words: int = 6,
    iterations: int = 6,
    seed: int = 0,
) -> Topics:
    """Fit ``count`` topics on the full tag vocabulary."""
    factors = factorize(
        materialize(_compute_tfidf(tags), "word-weights"), count, iterations, seed
    )
    movie_loadings = _explode_topics(factors.rows)
    word_loadings = _explode_topics(factors.columns)
    # One row per topic, so it is safe to broadcast.
    topic_totals = broadcast(
        word_loadings.groupBy("topic").agg(F.sum("loading").alias("mass"))
    )

    weights = word_loadings.where(col("loading") > 0).join(topic_totals, "topic")
    top_words = top_k_per_group(
        weights, ["topic"], [desc("loading"), "word"], n_top_words
    ).select(
        "topic", "position", "word", (col("loading") / col("mass")).alias("weight")
    )
    contribution = col("loading") * col("mass")
    share = try_divide(
        contribution, F.sum(contribution).over(Window.partitionBy("movie_id"))
    )
    topic_distributions = movie_loadings.join(topic_totals, "topic").select(
        "movie_id", "topic", coalesce(share, lit(1 / count)).alias("share")
    )
    return Topics(top_words, topic_distributions)


@job
def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store tag topics, and return each tagged movie's topic distribution.

    Returns one row per movie and topic, with the topic's ``share`` and its top words as ``theme``.
    A movie whose words belong to no topic gets a uniform distribution.
    """
    topics = discover_topics(open_tables(spark, data_dir).tags)
    topic_words = default_warehouse(spark).replace("topic_words", topics.words)
    ranked_words = sort_array(collect_list(struct("position", "word")))["word"]
    themes = topic_words.groupBy("topic").agg(
        array_join(ranked_words, " ").alias("theme")
    )
    return topics.mixes.join(themes, "topic", "left").select(
        "movie_id", "topic", "share", "theme"
    )
