"""Scalability tests for partition sizing and skew handling in ``distinct_by``."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmart.operators.portions import distinct_by
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("size", [4000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(spark, size):
    df = distinct_by(spark.range(size).selectExpr("id DIV 4 AS key", "id"), ["key"])
    assert (
        max(
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        < 1500
    )


def test_hot_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 9, nullif(id, 3), 9) AS key", "id % 2 AS value"
    )
    deduplicated = distinct_by(df, ["key"])
    assert count_shuffled_rows(deduplicated) < 1000
    assert_same_rows(deduplicated, collect_rows(df.distinct()))
