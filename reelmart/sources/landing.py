"""Manage the landing directory, which holds CSV files before ingestion.

A feed lands as ``<landing>/<feed>.csv``, as files anywhere under ``<landing>/<feed>/``, or both.
"""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    lit,
    pmod,
    regexp_replace,
    replace,
    row_number,
    split,
    struct,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)

from reelmart.session import map_concurrently
from reelmart.sources.schemas import FEEDS
from reelmart.storage import files
from reelmart.storage.scratch import scratch_folder

# Large files are split into parts: `name`, `name+1`, `name+2` and so on.
_PART_SUFFIX = r"\+[0-9]+$"
# An escaped name too long for the file system continues in a subdirectory: `long_na+/+me.csv`.
_NAME_CONTINUATION = "+/+"
_MAX_NAME_LENGTH = 200


def feed_paths(spark: SparkSession, landing_dir: str, feed: str) -> list[str]:
    """Return the feed's existing paths in the landing directory.

    A missing feed raises an error, so a wrong directory cannot overwrite valid tables with empty
    ones. An intentionally empty feed is delivered as an empty directory.
    """
    candidates = (f"{landing_dir}/{feed}.csv", f"{landing_dir}/{feed}")
    paths = [path for path in candidates if files.exists(spark, path)]
    if not paths:
        raise FileNotFoundError(f"found neither {' nor '.join(candidates)}")
    return paths


def _strip_part_suffix(file_uri: Column | str) -> Column:
    return regexp_replace(replace(file_uri, lit(_NAME_CONTINUATION)), _PART_SUFFIX, "")


def landed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per file at ``paths``. Parts of one source file share a ``file`` value."""
    file_listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return file_listing.select(_strip_part_suffix("path").alias("file"))


def original_file_name(file_uri: Column | str) -> Column:
    """Extract a file's original name from the URI that Spark reports for it."""

    def url_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return url_decode(
        url_decode(substring_index(_strip_part_suffix(file_uri), "/", -1))
    )


def feed_name_from_uri(file_uri: Column | str, landing_uri: str) -> Column:
    """Extract the feed name from a file URI, given the full URI of its landing directory."""
    depth = len(re.split("/+", landing_uri.rstrip("/")))
    return regexp_replace(get(split(file_uri, "/+"), depth), r"\.csv$", "")


def _escaped_part_path(file_name: str, part_index: int) -> str:
    """Escape characters that storage may reject or that make Spark skip or decompress the file."""
    encoded_name = quote(file_name, safe="")
    escaped_name = re.sub(
        r"^[_.]|\.(?!csv$)", lambda match: f"%{ord(match[0]):02X}", encoded_name
    )
    path = _NAME_CONTINUATION.join(
        re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", escaped_name)
    )
    return f"{path}+{part_index}" if part_index else path


def _write_parts(
    records: DataFrame, output_dir: str, records_per_piece: int
) -> list[Row]:
    """Write each part to a ``slot=<slot>`` partition and return the slot-to-part mapping."""
    header = lit(None)
    for feed, fields in FEEDS.items():
        header_line = ",".join(field.name for field in fields)
        header = when(col("feed") == feed, header_line).otherwise(header)
    part_keys = ["feed", "file_name", "piece"]
    observation = Observation()
    is_first_in_part = (
        row_number().over(Window.partitionBy("slot").orderBy("record_no")) == 1
    )
    missing_header = when(col("opens") & (col("record_no") != 1), header)
    part_metadata = collect_list(when(col("opens"), struct("slot", *part_keys))).alias(
        "pieces"
    )
    (
        records.where(col("feed").isin(*FEEDS))
        .withColumn("piece", floor((col("record_no") - 1) / records_per_piece))
        .withColumn("slot", concat_ws("_", xxhash64(*part_keys), F.hash(*part_keys)))
        .withColumn("opens", is_first_in_part)
        .observe(observation, part_metadata)
        .sortWithinPartitions("slot", "record_no")
        .select("slot", concat_ws("\n", missing_header, "record_text"))
        .write.partitionBy("slot")
        .option("maxRecordsPerFile", 0)
        .text(output_dir, compression="none")
    )
    return list(set(observation.get["pieces"]))


def write_landing_files(
    records: DataFrame, landing_dir: str | None = None, records_per_piece: int = 500_000
) -> str:
    """Write a record-level export as CSV files in a landing directory and return the directory.

    ``records`` has the columns ``feed``, ``file_name``, ``record_no`` and ``record_text``. Large
    files are split into parts, each written by a single task and starting with a header. Files
    become visible only when complete, and existing files are never overwritten.
    """
    spark = records.sparkSession
    landing_dir = landing_dir or scratch_folder(spark, "landing")
    temp_dir = files.unique_folder_path(landing_dir, "_unpacking")

    def move_to_landing(part: Row) -> None:
        slot_dir = f"{temp_dir}/slot={part.slot}"
        relative_path = _escaped_part_path(part.file_name, part.piece)
        (part_file,) = files.list_names(spark, slot_dir)
        files.move(
            spark,
            f"{slot_dir}/{part_file}",
            f"{landing_dir}/{part.feed}/{relative_path}",
        )

    try:
        map_concurrently(
            spark, move_to_landing, _write_parts(records, temp_dir, records_per_piece)
        )
    finally:
        files.remove_if_own(spark, temp_dir)
    for feed in FEEDS:
        files.make_folder(spark, f"{landing_dir}/{feed}")
    return landing_dir


def split_into_batches(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Hash-partition a record-level export into unordered batches, keeping each file intact."""
    batch_id = pmod(xxhash64("feed", "file_name"), num_batches)
    return [records.where(batch_id == index) for index in range(num_batches)]
