"""Iterative graph algorithms, checkpointed so that executor loss costs at most one iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from reelmart.operators.joins import skew_join, union_by_name
from reelmart.operators.propagation import PartitionedEdges
from reelmart.storage.scratch import IterationCheckpointer, materialize


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    stats = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return stats.where((col("end") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the iteration count
    is roughly logarithmic in the path length. Self-loops are ignored.
    """

    def get_min_neighbours(df: DataFrame, key_col: str) -> DataFrame:
        return df.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("least"))

    checkpointer = IterationCheckpointer("components")
    oriented = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "high", "low"
    )
    edges = checkpointer.keep(oriented.where(col("high") != col("low")))
    while not _is_star_forest(edges):
        large_star = skew_join(
            edges, get_min_neighbours(edges, "low"), "low", "left"
        ).select("high", coalesce("least", "low").alias("low"))
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        edges = checkpointer.keep(
            skew_join(large_star, get_min_neighbours(large_star, "high"), "high")
            .select(new_high.alias("high"), col("least").alias("low"))
            .distinct()
        )
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("node", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. The score of a dangling node
    (one without outgoing edges) is redistributed uniformly over all nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = skew_join(edges, out_weights, "source").selectExpr(
        "source AS node", "target", "weight / outgoing AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(0.0).alias("share")
    )
    transitions = materialize(transitions.unionByName(self_loops), "link-shares")

    checkpointer = IterationCheckpointer("page-rank")
    initial_state = nodes.select("node", lit(0.0).alias("received"))
    state, (num_nodes,) = checkpointer.keep_and_measure(initial_state, count("*"))
    if num_nodes == 0:
        return state.toDF("node", "score")

    def compute_scores(contributions: DataFrame, edge_mass: float) -> DataFrame:
        # Scores sum to 1, so any mass not propagated along edges is redistributed uniformly.
        base_score = (1 - edge_mass) / num_nodes
        return contributions.select(
            "node", (col("received") + base_score).alias("score")
        )

    edge_mass = 0.0
    received = (damping * F.sum(col("score") * col("share"))).alias("received")
    with PartitionedEdges(transitions) as graph:
        for _ in range(iterations):
            state = graph.send(compute_scores(state, edge_mass), received).toDF(
                "node", "received"
            )
            state, (edge_mass,) = checkpointer.keep_and_measure(
                state, F.sum("received")
            )
    return compute_scores(state, edge_mass)


def bipartite_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Compute the k-core (k = ``min_degree``) of a bipartite graph given its distinct ``edges``.

    Returns ``side`` (0 or 1, the node's input column), ``node`` and its ``degree`` in the core.
    Edges are materialized once; each iteration only subtracts those of the newly pruned nodes.
    """
    edges = materialize(edges.toDF("end_0", "end_1"), "edges")
    endpoints = edges.select(posexplode(array("end_0", "end_1")).alias("side", "node"))
    degrees = endpoints.groupBy("side", "node").agg(count("*").alias("degree"))
    should_prune = col("degree") < min_degree
    checkpointer = IterationCheckpointer("core")
    while True:
        degrees, (num_to_prune,) = checkpointer.keep_and_measure(
            degrees, count_if(should_prune)
        )
        if not num_to_prune:
            return degrees
        affected_neighbours = union_by_name(
            skew_join(
                edges.withColumnRenamed(f"end_{side}", "node"),
                degrees.where(should_prune & (col("side") == side)),
                "node",
                "left_semi",
            ).select(lit(1 - side).alias("side"), col(f"end_{1 - side}").alias("node"))
            for side in (0, 1)
        )
        decrements = affected_neighbours.groupBy("side", "node").count()
        new_degree = (col("degree") - zeroifnull(col("count"))).alias("degree")
        retained = degrees.where(~should_prune).join(
            decrements, ["side", "node"], "left"
        )
        degrees = retained.select("side", "node", new_degree)
