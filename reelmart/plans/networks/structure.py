"""Graph analyses: movie centrality, tag clusters and the user-movie k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from reelmart.functions.measures import or_zero
from reelmart.functions.predicates import all_not_null
from reelmart.jobs import job
from reelmart.operators.cooccurrence import FrequentItemsets, jaccard
from reelmart.operators.graphs import bipartite_core, connected_components, page_rank
from reelmart.operators.joins import skew_join
from reelmart.operators.sequences import consecutive_pairs
from reelmart.plans.common import seen_movies
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize


def rank_by_viewing_paths(ratings: DataFrame, iterations: int = 15) -> DataFrame:
    """Run PageRank over users' transitions from one newly rated movie to the next."""
    first_ratings = materialize(
        ratings.where(all_not_null("user_id", "movie_id", "rated_at"))
        .groupBy("user_id", "movie_id")
        .agg(F.min("rated_at").alias("rated_at")),
        "first-ratings",
    )
    edges = materialize(
        consecutive_pairs(first_ratings, "user_id", "rated_at", "movie_id")
        .groupBy(col("previous").alias("source"), col("movie_id").alias("target"))
        .agg(count("*").alias("weight")),
        "viewing-steps",
    )
    nodes = first_ratings.select(col("movie_id").alias("node")).distinct()
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        page_rank(nodes, edges, iterations)
        .join(in_weights, "node", "left")
        .select(col("node").alias("movie_id"), or_zero("in_weight"), "score")
    )


def cluster_cooccurring_tags(
    tags: DataFrame, min_support: int = 2, min_similarity: float = 0.1
) -> DataFrame:
    """Cluster tags into the connected components of their co-occurrence graph.

    Two tags co-occur when the same user applies both to the same movie.
    """
    pairs = FrequentItemsets(tags, ["user_id", "movie_id"], "tags", min_support).pairs()
    edges = materialize(
        pairs.where(jaccard() >= min_similarity).select("item_1", "item_2"), "links"
    )
    components = connected_components(edges).toDF("tag", "family")
    sizes = components.groupBy("family").agg(count("*").alias("family_size"))
    degrees = (
        edges.select(explode(array("item_1", "item_2")).alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("links"))
    )
    tag_stats = skew_join(components, sizes, "family").join(degrees, "tag")
    return tag_stats.select("tag", "family", "family_size", "links")


def find_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Return the largest user-movie subgraph whose nodes all have at least ``min_degree`` edges."""
    return bipartite_core(seen_movies(ratings), min_degree).select(
        when(col("side") == 0, "user").otherwise("movie").alias("kind"),
        col("node").alias("member_id"),
        col("degree").alias("connections"),
    )


@job
def movie_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by centrality in the graph of transitions between consecutively rated movies."""
    return rank_by_viewing_paths(open_tables(spark, data_dir).ratings)


@job
def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-occurring tags for use as additional movie categories."""
    return cluster_cooccurring_tags(open_tables(spark, data_dir).tags)


@job
def engaged_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the densely connected users and movies that form the k-core of the rating graph."""
    return find_k_core(open_tables(spark, data_dir).ratings)
