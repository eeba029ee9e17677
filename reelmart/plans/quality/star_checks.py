"""Star schema checks: key integrity and the error introduced by the legacy joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from reelmart.jobs import job
from reelmart.operators.constraints import ForeignKey, count_key_violations
from reelmart.operators.joins import union_by_name
from reelmart.plans.star.dashboard import SourceCharts, union_charts
from reelmart.plans.star.publish import DIMENSIONS, publish_star
from reelmart.plans.star.rating_grain import CHART_KEYS, rating_grain_charts
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.warehouse import default_warehouse


def audit_star(star: Mapping[str, DataFrame]) -> DataFrame:
    """Count key violations in the legacy star schema. Each table's first column is its key."""
    primary_keys = {
        name: star[name].columns[0] for name in (*DIMENSIONS, "fact_ratings")
    }
    foreign_keys = [
        ForeignKey("fact_ratings", primary_keys[name], name) for name in DIMENSIONS
    ]
    return count_key_violations(star, primary_keys, foreign_keys)


def compare_models(tables: Tables) -> DataFrame:
    """Compare the legacy and rating-grain models at each point of the four fact-based charts.

    The models have different grains, so the two count charts are compared as shares of their
    total. The number of points is bounded by the size of the lookup tables.
    """
    charts = SourceCharts(tables)
    legacy = union_charts(
        {
            "gender_genre": charts.gender_genre(),
            "genre_age": charts.genre_age(),
            "hour": charts.hour(),
            "month": charts.month(),
        }
    )
    is_count_chart = col("chart").isin("gender_genre", "hour")
    chart_value = when(is_count_chart, col("rating_count")).otherwise(col("avg_rating"))
    points = (
        union_by_name(
            [legacy, rating_grain_charts(tables).withColumn("shown", chart_value)]
        )
        .groupBy(*CHART_KEYS)
        .agg(F.max("value").alias("legacy"), F.max("shown").alias("sound"))
    )
    for model in ("legacy", "sound"):
        share = try_divide(model, F.sum(model).over(Window.partitionBy("chart")))
        normalised = when(is_count_chart, zeroifnull(share)).otherwise(col(model))
        points = points.withColumn(model, normalised)
    measure = when(is_count_chart, "share").otherwise("avg_rating").alias("measure")
    error = (col("legacy") - col("sound")).alias("error")
    return points.select(*CHART_KEYS, measure, "legacy", "sound", error)


@job
def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and count null, duplicate and orphaned keys, which distort joins."""
    return audit_star(
        publish_star(default_warehouse(spark, "audit"), open_tables(spark, data_dir))
    )


@job
def legacy_chart_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure legacy chart error against the rating-grain model before migrating consumers."""
    return compare_models(open_tables(spark, data_dir))
