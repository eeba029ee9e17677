"""Scalability tests for the wide export when ratings are skewed towards one movie."""

from __future__ import annotations

from pyspark.sql.functions import input_file_name

from reelmart.plans.star.rating_grain import ratings_wide_export
from reelmart.session import overridden
from tests.support import collect_rows


def test_export_splits_hot_movie_across_tasks(
    spark, blockbuster_site, tiny_tasks, tmp_path
):
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        export = ratings_wide_export(spark, blockbuster_site, str(tmp_path / "export"))
    rows_per_file = [
        count for _, count in collect_rows(export.groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 40_000
    assert max(rows_per_file) < 10_000
