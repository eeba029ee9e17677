"""Scalability tests for propagating wide values when there are too many keys to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from reelmart.operators.propagation import PartitionedEdges
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows


@pytest.mark.parametrize("on_first_key", [0, 3000])
def test_high_degree_sources_are_not_shuffled_per_edge(
    spark, many_partitions, on_first_key
):
    src_expr = f"CASE WHEN id < {on_first_key} THEN 0 WHEN id % 97 = 0 THEN id ELSE id % 50 END AS a"
    edges = spark.range(10_000).selectExpr(src_expr, "id DIV 10 AS b")
    values = edges.selectExpr("a", "a + 1 AS x", "a * a AS y").distinct()
    sum_expr = expr("sum(x * y)")
    with PartitionedEdges(
        edges, min_links_per_task=100, max_broadcast_values=150
    ) as partitioned:
        sums = partitioned.send(values, sum_expr, width=2)
        assert count_shuffled_rows(sums) < 3000
        assert_same_rows(
            sums, collect_rows(edges.join(values, "a").groupBy("b").agg(sum_expr))
        )
