"""Bulk loads from the landing directory into staging tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from reelmart.jobs import job
from reelmart.operators.joins import union_by_name
from reelmart.session import map_concurrently
from reelmart.sources.csv_feeds import read_feed
from reelmart.sources.csv_records import pin_file_splits
from reelmart.sources.landing import feed_paths, landed_files, write_landing_files
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import open_tables
from reelmart.sources.validation import select_valid_records
from reelmart.storage.scratch import short_lived
from reelmart.storage.warehouse import Warehouse, default_warehouse


@dataclass(frozen=True)
class FeedLoadResult:
    """A stored staging table with its source paths and load metrics."""

    table: DataFrame
    paths: list[str]
    records: int
    rejected: int


def load_feed(
    warehouse: Warehouse,
    landing_dir: str,
    feed: str,
    crlf: bool = False,
    temporary: bool = False,
) -> FeedLoadResult:
    """Overwrite the feed's staging table with its valid records, skipping invalid ones."""
    spark = warehouse.spark
    paths = feed_paths(spark, landing_dir, feed)
    observation = Observation()
    metrics = (count("*").alias("all"), count("reason").alias("bad"))
    with pin_file_splits(spark), short_lived(spark):
        validated = read_feed(spark, paths, feed, crlf).observe(observation, *metrics)
        table = warehouse.stage(feed, select_valid_records(validated, feed), temporary)
    return FeedLoadResult(table, paths, observation.get["all"], observation.get["bad"])


def load_feeds(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Iterable[str] = FEEDS,
    crlf: bool = False,
    temporary: bool = False,
) -> dict[str, FeedLoadResult]:
    """Load feeds concurrently. ``temporary`` tables do not outlive the Spark application."""

    def load(feed: str) -> FeedLoadResult:
        return load_feed(warehouse, landing_dir, feed, crlf, temporary)

    with pin_file_splits(warehouse.spark):
        return map_concurrently(warehouse.spark, load, feeds)


def build_load_report(loads: dict[str, FeedLoadResult]) -> DataFrame:
    """Return the file count and the total, loaded and rejected record counts for each feed.

    ``loaded`` is counted from the stored table.
    """

    def build_metrics(load: FeedLoadResult) -> DataFrame:
        spark = load.table.sparkSession
        counts = spark.sql(
            f"SELECT {load.records}L AS records, {load.rejected}L AS rejected"
        )
        return union_by_name(
            [counts, landed_files(spark, load.paths), load.table.selectExpr("1 AS row")]
        )

    metrics = union_by_name(
        build_metrics(load).withColumn("feed", lit(feed))
        for feed, load in loads.items()
    )
    return metrics.groupBy("feed").agg(
        count_distinct("file").alias("files"),
        F.max("records").alias("records"),
        count("row").alias("loaded"),
        F.max("rejected").alias("rejected"),
    )


def land_export(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = FEEDS
) -> str:
    """Write the given feeds from ``landing_records`` to a new directory and return its path."""
    return write_landing_files(
        open_tables(spark, data_dir).landing_records.where(col("feed").isin(*feeds))
    )


def _load_exported_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    landing_dir = land_export(spark, data_dir, [feed])
    return load_feed(default_warehouse(spark), landing_dir, feed).table


@job
def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight CSV feeds into typed staging tables and report the counts."""
    landing_dir = land_export(spark, data_dir)
    return build_load_report(
        load_feeds(default_warehouse(spark, "staging"), landing_dir)
    )


@job
def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings feed, skipping records with invalid numbers or timestamps."""
    return _load_exported_feed(spark, data_dir, "ratings")


@job
def load_tags_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tags feed, preserving embedded commas, quotes and line breaks."""
    return _load_exported_feed(spark, data_dir, "tags")


@job
def load_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the users feed, enforcing string length limits and keeping postal codes as strings."""
    return _load_exported_feed(spark, data_dir, "users")
