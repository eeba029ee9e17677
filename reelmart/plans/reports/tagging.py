"""Tag reports: top tags per movie and the association between tags and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, ln, try_divide, when

from reelmart.functions.measures import is_disliked, is_liked
from reelmart.functions.predicates import all_not_null
from reelmart.functions.text import normal_form
from reelmart.jobs import job
from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.operators.sequences import as_of_join
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize


def top_tags_by_tfidf(tags: DataFrame, k: int = 5) -> DataFrame:
    """Return each movie's top ``k`` tags by TF-IDF, with distinct taggers as the term frequency."""
    term_freq = materialize(
        tags.where(all_not_null("user_id", "movie_id"))
        .withColumn("tag", normal_form("tags"))
        .where(col("tag") != "")
        .groupBy("movie_id", "tag")
        .agg(count_distinct("user_id").alias("taggers")),
        "tag-usage",
    )
    movie_count = term_freq.agg(count_distinct("movie_id")).scalar()
    doc_freq = term_freq.groupBy("tag").count()
    idf = doc_freq.select("tag", ln(movie_count / col("count")).alias("rarity"))
    tfidf = skew_join(term_freq, idf, "tag").withColumn(
        "score", col("taggers") * col("rarity")
    )
    # Round the score so that floating-point error does not break ties.
    return top_k_per_group(
        tfidf, ["movie_id"], [F.round("score", 9).desc(), "tag"], k
    ).select("movie_id", "position", "tag", "taggers", "score")


def ratings_as_of_tagging(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate, per tag, each tagger's latest rating of the movie as of the tagging time."""
    join_keys = ["user_id", "movie_id"]
    events = tags.where(all_not_null("tags")).withColumnsRenamed(
        {"tags": "tag", "created_at": "moment"}
    )
    tag_counts = events.groupBy(*join_keys, "tag", "moment").agg(
        count("*").alias("uses")
    )
    tagged = skew_join(
        ratings, events.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    rating_history = materialize(
        tagged.withColumnRenamed("rated_at", "moment"), "tagged-ratings"
    )

    def count_uses_where(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    matched_count = count_uses_where(all_not_null("rating"))
    rating_sum = F.sum(col("rating").cast("double") * col("uses"))
    return (
        as_of_join(tag_counts, rating_history, join_keys, "moment", "rating")
        .groupBy("tag")
        .agg(
            F.sum("uses").alias("uses"),
            matched_count.alias("matched"),
            count_uses_where(is_liked()).alias("positive"),
            count_uses_where(is_disliked()).alias("negative"),
            try_divide(rating_sum, matched_count).alias("avg_rating"),
        )
    )


@job
def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each movie's five most distinctive tags by TF-IDF."""
    return top_tags_by_tfidf(open_tables(spark, data_dir).tags)


@job
def tag_rating_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each tag's sentiment from the ratings its users had given at tagging time."""
    tables = open_tables(spark, data_dir)
    return ratings_as_of_tagging(tables.tags, tables.ratings)
