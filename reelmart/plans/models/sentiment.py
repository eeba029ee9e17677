"""Tag sentiment analysis, using each tag author's rating as the training label.

The model is naive Bayes over unigrams and bigrams: a table of log-odds per term, trained and
applied with joins. Bigrams distinguish ``not dull`` from ``dull``, and unigrams generalize to tags
that are absent from the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    lit,
    ln,
    sha2,
    size,
    sqrt,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from reelmart.functions.measures import is_disliked, is_liked, sum_columns
from reelmart.functions.predicates import in_test_fold, all_not_null
from reelmart.functions.text import words
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import max_row_per_key
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import default_warehouse

# This term is added to every text, so its weight is the prior log-odds.
_INTERCEPT_TERM = ""


def _with_terms(texts: DataFrame) -> DataFrame:
    """Explode each ``tag`` into one row per distinct ``term``.

    The first bigram pairs a start token with the first word.
    """
    prev_words = F.slice(array_prepend("words", "^"), 1, size("words"))
    bigrams = zip_with(
        prev_words, "words", lambda first, second: concat_ws(" ", first, second)
    )
    terms = array_distinct(concat(array(lit(_INTERCEPT_TERM)), "words", bigrams))
    tokenized = texts.withColumn("words", words("tag"))
    return tokenized.select(*texts.columns, explode(terms).alias("term"))


def label_tags(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each tag to the latest ``rating`` for the same user and movie."""
    join_keys = ["user_id", "movie_id"]
    valid_ratings = ratings.where(all_not_null("rating")).drop("id")
    matched = skew_join(
        valid_ratings, tags.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    return skew_join(
        tags, max_row_per_key(matched, join_keys, ["rated_at", "rating"]), join_keys
    )


def fit_sentiment(labelled: DataFrame, damping: float = 10) -> DataFrame:
    """Fit a ``weight`` per ``term``, smoothed towards the prior with ``damping`` pseudo-counts."""
    tag_counts = labelled.groupBy(col("tags").alias("tag")).agg(
        count_if(is_liked()).alias("positive"),
        count_if(is_disliked()).alias("negative"),
    )
    term_counts = materialize(
        _with_terms(tag_counts)
        .groupBy("term")
        .agg(*sum_columns("positive", "negative")),
        "term-votes",
    )
    totals = term_counts.where(col("term") == _INTERCEPT_TERM).first() or {
        "positive": 0,
        "negative": 0,
    }
    pos_rate = (totals["positive"] + 1) / (totals["positive"] + totals["negative"] + 2)

    def log_odds(positive: Column, negative: Column) -> Column:
        return ln(
            (positive + damping * pos_rate) / (negative + damping * (1 - pos_rate))
        )

    prior = log_odds(lit(0), lit(0))
    log_likelihood_ratio = log_odds(col("positive"), col("negative")) - prior
    weight = when(col("term") == _INTERCEPT_TERM, prior).otherwise(log_likelihood_ratio)
    return term_counts.select("term", weight.alias("weight"))


def score_sentiment(tags: DataFrame, model: DataFrame) -> DataFrame:
    """Return each distinct tag with its usage count and a sentiment score from 0 to 1."""
    tag_counts = tags.groupBy(col("tags").alias("tag")).agg(count("*").alias("uses"))
    # Key terms by a hash of the text to avoid shuffling a copy of a long text for every term.
    hashed = tag_counts.withColumn("digest", unhex(sha2("tag", 256)))
    is_prior = col("term") == _INTERCEPT_TERM
    prior = zeroifnull(F.max(when(is_prior, col("weight"))))
    # Terms within a text are highly correlated, so their summed weight is scaled down.
    term_score = zeroifnull(F.sum(when(~is_prior, col("weight")))) / sqrt(count("*"))
    scores = (
        skew_join(_with_terms(hashed).select("digest", "term"), model, "term", "left")
        .groupBy("digest")
        .agg((1 / (1 + exp(-prior - term_score))).alias("sentiment"))
    )
    return hashed.join(scores, "digest").drop("digest")


@job
def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a sentiment model with 20% of users held out, then score all tags."""
    tables = open_tables(spark, data_dir)
    tags = tables.tags.where(all_not_null("tags"))
    labelled = label_tags(tags.where(~in_test_fold("user_id")), tables.ratings)
    model = default_warehouse(spark).replace("sentiment_model", fit_sentiment(labelled))
    return score_sentiment(tags, model)
