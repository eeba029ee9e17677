"""Scalability tests for the genre profiles used in user segmentation."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from reelmart.plans.models.segments import segment_users
from reelmart.session import overridden
from reelmart.sources.tables import open_tables
from tests.support import before_each_write, collect_rows


def test_profiles_are_aggregated_in_small_tasks(spark, blockbuster_site, tiny_tasks):
    partition_counts = []

    def record_partition_counts(df) -> None:
        if "profile" in df.columns:
            partition_counts.extend(
                collect_rows(df.groupBy(spark_partition_id()).sum("movie_count"))
            )

    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with overridden(spark, settings), before_each_write(record_partition_counts):
        segment_users(open_tables(spark, blockbuster_site), k=2, restarts=1)
    assert max(movie_count for _, movie_count in partition_counts) < 1500
