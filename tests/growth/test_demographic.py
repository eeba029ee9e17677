"""Scalability tests for recommendations by demographic segment."""

from __future__ import annotations

from reelmart.plans.recommend.demographic import demographic_recommendations
from tests.support import physical_plan, collect_rows


def test_ratings_are_preaggregated_in_small_tasks(spark, blockbuster_site, tiny_tasks):
    result = demographic_recommendations(spark, blockbuster_site)
    assert not [path for path in result.inputFiles() if "/ratings.parquet/" in path]
    assert "Window" not in physical_plan(result)
    assert sorted(collect_rows(result.groupBy("position").count())) == [
        (rank, 2000) for rank in range(1, 6)
    ]
