"""Quarantine rejected records with their source location and rejection reason for later repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelmart.jobs import job
from reelmart.operators.joins import union_by_name
from reelmart.plans.ingest.staging import land_export
from reelmart.session import map_concurrently
from reelmart.sources.csv_records import assemble_records, read_lines, pin_file_splits
from reelmart.sources.landing import original_file_name, feed_paths
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import open_tables
from reelmart.sources.validation import rejected, validate_records
from reelmart.storage.scratch import short_lived
from reelmart.storage.warehouse import Warehouse, default_warehouse

_REJECT_COLUMNS = ("reason", "column_name", "record_text")


def find_rejects(records: DataFrame, feed: str) -> DataFrame:
    """Return rows whose ``record_text`` fails the feed's validation, with the rejection reason."""
    metadata_cols = [name for name in records.columns if name not in _REJECT_COLUMNS]
    return rejected(validate_records(records, feed)).select(
        *metadata_cols, *_REJECT_COLUMNS
    )


def quarantine_landed(
    warehouse: Warehouse, landing_dir: str, crlf: bool = False
) -> DataFrame:
    """Quarantine invalid records from all landed files, with their ``file`` and line number."""
    spark = warehouse.spark

    def read_rejects(feed: str) -> DataFrame:
        records = assemble_records(
            read_lines(spark, feed_paths(spark, landing_dir, feed)), crlf
        )
        source_cols = (
            lit(feed).alias("feed"),
            original_file_name("file").alias("file_name"),
        )
        return find_rejects(records.select(*source_cols, "*"), feed)

    with pin_file_splits(spark), short_lived(spark):
        rejects = map_concurrently(spark, read_rejects, FEEDS)
        return warehouse.replace("quarantine", union_by_name(rejects.values()))


@job
def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every exported CSV record that fails validation."""
    records = open_tables(spark, data_dir).landing_records.where(col("record_no") != 1)
    rejects = union_by_name(
        find_rejects(records.where(col("feed") == feed), feed) for feed in FEEDS
    )
    return default_warehouse(spark, "staging").replace("quarantine", rejects)


@job
def landed_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by landed file and reason, for reporting to the data provider."""
    rejects = quarantine_landed(default_warehouse(spark), land_export(spark, data_dir))
    grouped = rejects.groupBy("feed", "file_name", "reason", "column_name")
    return grouped.agg(count("*").alias("rejected"))
