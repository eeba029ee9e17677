"""Streaming ratings ingestion: loading landing files and deduplicating redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from reelmart.jobs import job
from reelmart.operators.joins import null_safe_anti_join, union_by_name
from reelmart.sources.csv_records import assemble_records, with_file_metadata
from reelmart.sources.landing import (
    original_file_name,
    split_into_batches,
    write_landing_files,
)
from reelmart.sources.tables import open_tables
from reelmart.sources.validation import select_valid_records, rejected, validate_records
from reelmart.storage import files
from reelmart.storage.dated import DatePartitionedTable, days_around
from reelmart.storage.scratch import materialize, scratch_folder, short_lived
from reelmart.storage.stored import StoredTable, scratch_table
from reelmart.streaming.replay import replay
from reelmart.streaming.sinks import for_each_load

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int
) -> DataFrame:
    """Stream the lines of all files that land under ``folder``, creating the folder if needed."""
    files.make_folder(spark, folder)
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return with_file_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def start_feed_load(
    feed_dir: str,
    feed: str,
    staging: StoredTable,
    quarantine: StoredTable,
    crlf: bool = False,
    max_files_per_batch: int = 1000,
    every: str | None = None,
) -> StreamingQuery:
    """Load each CSV file that lands in ``feed_dir`` exactly once, quarantining invalid records.

    Both tables are created up front and record the source file name. If the job stops between the
    two writes, the batch is replayed and only the missing write is applied.
    """
    spark = staging.spark

    def validate_and_write(records: DataFrame, load_no: int) -> None:
        source_df = records.withColumn("file_name", original_file_name("file"))
        validated_df = materialize(validate_records(source_df, feed), "validated")
        staging.append(select_valid_records(validated_df, feed, "file_name"), load_no)
        quarantine_columns = (
            "file_name",
            "file",
            "line_no",
            "reason",
            "column_name",
            "record_text",
        )
        quarantine.append(rejected(validated_df).select(*quarantine_columns), load_no)

    def process_batch(lines: DataFrame, load_no: int) -> None:
        with short_lived(spark):
            validate_and_write(assemble_records(lines, crlf), load_no)

    if not quarantine.exists():
        validate_and_write(
            spark.range(0).selectExpr(
                "'' AS file", "id AS line_no", "'' AS record_text"
            ),
            0,
        )
    lines = read_line_stream(spark, feed_dir, max_files_per_batch)
    return for_each_load(lines, process_batch, staging.folder, every)


def report_by_file(staged_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Compute load statistics for each ratings file from the staged and quarantined rows."""
    return (
        union_by_name([staged_df, quarantined_df])
        .groupBy("file_name")
        .agg(
            count_if(col("reason").isNull()).alias("loaded"),
            count("reason").alias("rejected"),
            F.sum(col("rating").cast("decimal(38,0)"))
            .try_cast("long")
            .alias("rating_sum"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def start_deduplication(
    stream: DataFrame,
    table: StoredTable,
    time_column: str = "rated_at",
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct row to ``table`` once, no matter how late a duplicate arrives.

    Duplicates share an event time, so a batch is compared only with stored rows from the same days.
    """
    partitioned_table = DatePartitionedTable(table, stream.schema, time_column)

    def process_batch(batch: DataFrame, load_no: int) -> None:
        partitioned_table.append(
            null_safe_anti_join(
                batch, partitioned_table.read_days(days_around(batch, time_column))
            ),
            load_no,
        )

    return for_each_load(stream, process_batch, table.folder, every)


@job
def stream_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings files as they land, restarting the query halfway; return per-file statistics."""
    records = open_tables(spark, data_dir).landing_records.where(
        col("feed") == "ratings"
    )
    landing_dir = scratch_folder(spark, "landing")
    staging = scratch_table(spark, "staging")
    quarantine = scratch_table(spark, "quarantine")
    for batch in split_into_batches(records, 2):
        feed_dir = f"{write_landing_files(batch, landing_dir)}/ratings"
        start_feed_load(feed_dir, "ratings", staging, quarantine).awaitTermination()
    return report_by_file(staging.read(), quarantine.read())


@job
def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered rows in the ratings stream before they reach the warehouse."""
    ratings = open_tables(spark, data_dir).ratings
    table = scratch_table(spark, "distinct_ratings")
    replay(lambda stream: start_deduplication(stream, table), ratings)
    return table.read()
