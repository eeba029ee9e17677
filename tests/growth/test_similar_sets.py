"""Scalability tests for preparing sets for near-duplicate detection."""

from __future__ import annotations

from reelmart.operators.similar_sets import SimilarSets
from tests.support import before_each_write, count_shuffled_rows


def test_each_set_is_fingerprinted_in_one_partition(spark, many_partitions):
    df = spark.range(10_000).selectExpr("id DIV 20 AS owner", "id AS item")
    written = []
    with before_each_write(written.append):
        SimilarSets(df, "owner", "item", 0.8, 10)
    (owners,) = (table for table in written if "original" in table.columns)
    assert count_shuffled_rows(owners) <= 5 * 500
