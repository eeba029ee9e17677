"""Assemble CSV lines into records without having to read a whole file in a single task.

A line with an odd number of quotes is a boundary *mark*; a multiline record runs from one mark to
the next. The first pass collects only the marks and the size of each split, which is enough to
compute the line ranges of multiline records. The second pass shuffles only lines in those ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.ranking import top_k_per_group
from reelmart.session import cores, overridden
from reelmart.sources.schemas import FEEDS
from reelmart.storage.scratch import IterationCheckpointer, materialize

# A record with more line breaks or fields than these limits is invalid in every feed.
MAX_LINE_BREAKS = max(
    sum(field.width or 0 for field in fields) for fields in FEEDS.values()
)
_MAX_FIELDS = max(map(len, FEEDS.values()))

_SPLIT_KEYS = ["file", "split"]
_IS_LAST_MARK = "mark_no = marks - 1"
_SPLIT_SETTING = "spark.sql.files.minPartitionNum"
_LINES_PER_BLOCK = 64
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE_PATTERN = rf'^(?:(?:"{_QUOTED_TEXT}"|[^,"]*+),)*+"{_QUOTED_TEXT}\z'
_CLOSING_QUOTE_PATTERN = rf'^{_QUOTED_TEXT}"(?:,|\r?\z)'


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Keep file splits stable inside a ``with`` block, even if executors are added or removed."""
    is_pinned = spark.conf.get(_SPLIT_SETTING, None)
    return (
        nullcontext()
        if is_pinned
        else overridden(spark, {_SPLIT_SETTING: str(cores(spark))})
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from the files or directories at ``paths``; see :func:`with_file_metadata`."""
    return with_file_metadata(
        spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    )


def with_file_metadata(text_source: DataFrame) -> DataFrame:
    """Select ``line``, ``file`` and ``split`` columns from a batch or streaming text source."""
    return text_source.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )


def strip_line_ending(column_name: str, crlf: bool) -> Column:
    """Strip a trailing CR from the column if ``crlf`` is set. Lines are always split on LF."""
    return regexp_replace(column_name, r"\r\z", "") if crlf else col(column_name)


def _over_earlier_splits(aggregate: Column) -> Column:
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(aggregate.over(preceding_splits))


def _summarize_quote_marks(indexed_lines: DataFrame) -> DataFrame:
    """Summarize each split as one row per mark and one for all other lines, with split totals.

    In a well-formed file, even marks open a record and odd marks close it. An extra or missing
    quote breaks this parity, so it is resynchronized at each mark that can only open or only close.
    ``sure`` is the latest ``mark_no`` at which a record must open. Mark numbers and positions
    (``place``) are local to the split.
    """
    line = col("line")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    quote_flags = (
        line.rlike(_OPENING_QUOTE_PATTERN).alias("can_open"),
        line.rlike(_CLOSING_QUOTE_PATTERN).alias("can_close"),
    )
    mark = when(quote_count % 2 == 1, struct("place", *quote_flags)).alias("mark")
    line_stats = (F.min("place").alias("first"), count("*").alias("lines"))
    summary = (
        indexed_lines.groupBy(*_SPLIT_KEYS, mark)
        .agg(*line_stats)
        .select(*_SPLIT_KEYS, "first", "lines", "mark.*")
    )

    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    full_split_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resync_mark_no = expr(
        "CASE WHEN NOT can_open THEN mark_no + 1 WHEN NOT can_close THEN mark_no END"
    )
    close_position = expr("IF(can_close, place, NULL)")
    return summary.withColumn(
        "mark_no", count("place").over(split_window) - 1
    ).withColumns(
        {
            "sure": F.max(resync_mark_no).over(split_window),
            "next_close": lead(close_position).over(split_window),
            "first_close": min_by(close_position, "place").over(full_split_window),
            "top": F.min("first").over(full_split_window),
            "size": F.sum("lines").over(full_split_window),
            "marks": count("place").over(full_split_window),
        }
    )


def _split_offsets(mark_summary: DataFrame) -> DataFrame:
    """Compute each split's position-to-line-number offset (``shift``) and cross-split quote state.

    ``sure_before`` carries the quote parity from preceding splits. ``close_after`` is the line in
    the next split with a mark that may close this split's last record.
    """
    marks_before = _over_earlier_splits(F.sum("marks"))
    line_offset = _over_earlier_splits(F.sum("size")) + 1 - col("top")
    splits = mark_summary.where(_IS_LAST_MARK).withColumns(
        {"shift": line_offset, "marks_before": marks_before}
    )
    previous_resync_mark_no = _over_earlier_splits(
        expr("max(marks_before + sure)")
    ) - col("marks_before")
    marked_first_window = Window.partitionBy("file").orderBy(col("marks") == 0, "split")
    next_close_line = lead(expr("first_close + shift")).over(marked_first_window)
    boundary_columns = (
        previous_resync_mark_no.alias("sure_before"),
        next_close_line.alias("close_after"),
    )
    return splits.select(*_SPLIT_KEYS, "top", "size", "shift", *boundary_columns)


def _multiline_record_ranges(mark_summary: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record."""
    last_line = f"IF({_IS_LAST_MARK}, close_after, next_close + shift) AS last_line"
    return (
        mark_summary.where("place IS NOT NULL")
        .join(splits, _SPLIT_KEYS)
        .where("(mark_no - coalesce(sure, sure_before)) % 2 = 0")
        .selectExpr("file", "place + shift AS first_line", last_line)
        .where("last_line IS NOT NULL")
    )


def _truncate_oversized_records(record_lines: DataFrame) -> DataFrame:
    """Truncate records too long for any feed to the lines that determine the rejection reason.

    Keeps enough leading lines to overflow a field, lines with field delimiters, and the last line.
    """
    line_no = col("line_no")
    is_leading_line = line_no - col("first_line") <= MAX_LINE_BREAKS + 1
    required_line_no = when(is_leading_line | (line_no == col("last_line")), line_no)
    candidate_lines = record_lines.where(
        required_line_no.isNotNull() | ~col("line").rlike(rf"^{_QUOTED_TEXT}\z")
    )
    group_keys = ["file", "first_line", "needed"]
    return top_k_per_group(
        candidate_lines.withColumn("needed", required_line_no),
        group_keys,
        ["line_no"],
        _MAX_FIELDS,
    )


def assemble_records(lines: DataFrame, crlf: bool = False) -> DataFrame:
    """Assemble lines from :func:`with_file_metadata` into records, dropping headers.

    Returns ``file``, ``line_no`` and ``record_text``. A properly quoted field stays in one record,
    however many lines it spans. A record with too many lines for any feed is truncated so no task
    has to hold it in memory; its rejection reason is unchanged. An unclosed quote does not consume
    subsequent lines: its line becomes a separate record and is rejected downstream. Evaluate the
    result inside :func:`pin_file_splits`.
    """
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    mark_summary = materialize(_summarize_quote_marks(indexed_lines), "csv-outline")
    splits = materialize(_split_offsets(mark_summary), "csv-splits")

    def block_index(column_name: str) -> Column:
        return floor(col(column_name) / _LINES_PER_BLOCK)

    blocks = explode(
        sequence(block_index("first_line"), block_index("last_line"))
    ).alias("block")
    ranges = (
        _multiline_record_ranges(mark_summary, splits)
        .withColumnRenamed("file", "in_file")
        .select("*", blocks)
    )
    ranges, (max_observed_breaks,) = IterationCheckpointer(
        "csv-ranges"
    ).keep_and_measure(ranges, zeroifnull(F.max(col("last_line") - col("first_line"))))

    in_split_bounds = (col("place") - col("top")).between(0, col("size") - 1)
    split_changed_error = raise_error(
        f"a file changed or was cut anew while read; set {_SPLIT_SETTING}"
    )
    line_no = when(in_split_bounds, col("place") + col("shift")).otherwise(
        split_changed_error
    )
    numbered_lines = indexed_lines.join(splits, _SPLIT_KEYS, "left").select(
        "file", line_no.alias("line_no"), "line"
    )
    range_condition = [
        col("file") == col("in_file"),
        block_index("line_no") == col("block"),
        col("line_no").between(col("first_line"), col("last_line")),
    ]
    records = numbered_lines
    if max_observed_breaks:
        record_lines = numbered_lines.join(ranges, range_condition)
        record_lines = (
            _truncate_oversized_records(record_lines)
            if max_observed_breaks > MAX_LINE_BREAKS
            else record_lines
        )
        sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
        multiline_records = record_lines.groupBy("file", "first_line").agg(
            array_join(sorted_lines, "\n")
        )
        records = numbered_lines.join(ranges, range_condition, "left_anti").union(
            multiline_records
        )
    record_text = strip_line_ending("line", crlf).alias("record_text")
    return records.where(col("line_no") > 1).select("file", "line_no", record_text)
