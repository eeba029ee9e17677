"""Read CSV feeds in parallel, even when one file holds most of the data.

CSV dialect: one header record; comma-delimited fields; optional double quotes, which may enclose
commas, line breaks and doubled quotes; an unquoted empty field or ``\\N`` is null.

Spark's CSV reader supports multiline fields only by reading each file in a single task, and it
cannot distinguish ``\\N`` from ``"\\N"``. It is used only when a quick pre-scan shows that a feed
needs neither. Other feeds are read as lines, split by split, and assembled into records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, octet_length

from reelmart.sources.csv_records import assemble_records, read_lines, strip_line_ending
from reelmart.sources.schemas import FEEDS
from reelmart.sources.validation import NULL_MARKER, split_fields, validate

# Matches records Spark's CSV reader can parse: complete, properly quoted, non-blank, no CR or NUL.
_PLAIN_RECORD = (
    r'^(?![\x00-\x20]*+\z)(?:(?:"(?:[^"\r\x00]++|"")*+"|[^,"\r\x00]*+)(?:,|\z))++\z'
)
_READER_MAX_COLUMNS = 20_480


def _needs_fallback_parser(line: Column) -> Column:
    may_exceed_max_columns = octet_length(line) >= _READER_MAX_COLUMNS
    # This cheap pre-filter lets most lines skip the regex.
    needs_regex_check = (
        line.contains('"') | line.contains("\r") | line.contains("\0") | (line < "!")
    )
    return may_exceed_max_columns | needs_regex_check & (
        ~line.rlike(_PLAIN_RECORD) | line.contains(f'"{NULL_MARKER}"')
    )


def read_feed(
    spark: SparkSession, paths: Sequence[str], feed: str, crlf: bool = False
) -> DataFrame:
    """Read all data records from the files or directories at ``paths``, validated as ``feed``.

    Records end in LF, or in either LF or CRLF if ``crlf`` is set. Evaluate the result inside
    ``pin_file_splits``.
    """
    column_names = [field.name for field in FEEDS[feed]]
    # Create this reader first so its file listing cannot include a new file the pre-scan misses.
    csv_df = spark.read.options(columnPruning=False, recursiveFileLookup=True).csv(
        list(paths),
        schema=", ".join(f"{name} string" for name in [*column_names, "_misfit"]),
        header=True,
        lineSep=None if crlf else "\n",
        escape='"',
        nullValue=NULL_MARKER,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="_misfit",
    )
    lines = read_lines(spark, paths)
    unsupported_lines = lines.where(
        _needs_fallback_parser(strip_line_ending("line", crlf))
    )
    # Each task stops at its first unsupported line, and all tasks run in one job.
    if unsupported_lines.limit(1).count():
        fields = split_fields(assemble_records(lines, crlf), feed).select(
            *column_names, "well_formed"
        )
    else:
        fields = csv_df.select(*column_names, isnull("_misfit").alias("well_formed"))
    return validate(fields, feed)
