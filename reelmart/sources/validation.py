"""Parsing and validation rules that convert CSV fields to typed values or reject the record.

Casts alone are too lenient: Spark trims spaces and reads ``2020`` as a timestamp. Every value is
therefore matched against its format first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    try_add,
    when,
)

from reelmart.sources.schemas import FEEDS, INTEGER, TEXT, TIMESTAMP, Field

NULL_MARKER = "\\N"

# Rejection reasons: a wrong field count, or a value that is invalid for its field's type.
WRONG_FIELD_COUNT = "field_count"
REASONS = {INTEGER: "bad_integer", TIMESTAMP: "bad_timestamp", TEXT: "too_long"}

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+\.[0-9]+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def parse_integer(text: Column) -> Column:
    """Parse a signed decimal as a long, rounding half away from zero; null if invalid or too large."""
    integer_part = substring_index(text, ".", 1).try_cast("long")
    rounds_away = substring_index(text, ".", -1) >= "5"
    adjustment = when(~rounds_away, 0).when(text.startswith("-"), -1).otherwise(1)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        text.rlike(_DECIMAL_PATTERN), try_add(integer_part, adjustment)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time of up to microsecond precision; null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _parse(field: Field, text: Column) -> Column:
    if field.type == INTEGER:
        return parse_integer(text)
    if field.type == TIMESTAMP:
        return parse_timestamp(text)
    return when(length(text) <= field.width, text)


def _unquote(token: Column) -> Column:
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit('""'), lit('"'))
    return when(token.startswith('"'), unquoted).when(
        ~token.isin("", NULL_MARKER), token
    )


def split_fields(records: DataFrame, feed: str) -> DataFrame:
    """Split ``record_text`` into one string column per feed field and add a ``well_formed`` flag."""
    fields, text = FEEDS[feed], col("record_text")
    regex_tokens = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN), 1)
    tokens = when(text.contains('"'), regex_tokens).otherwise(split(text, ","))
    # Matching stops at a field whose quotes do not close properly.
    fully_parsed = array_join("_tokens", ",") == text
    # Exploding a one-element array keeps later filters from re-evaluating the regex for each field.
    return records.withColumn("_tokens", explode(array(tokens))).select(
        *records.columns,
        *(
            _unquote(get("_tokens", i)).alias(field.name)
            for i, field in enumerate(fields)
        ),
        (fully_parsed & (size("_tokens") == len(fields))).alias("well_formed"),
    )


def validate(raw_df: DataFrame, feed: str) -> DataFrame:
    """Convert the feed's string columns to their declared types and validate each record.

    ``well_formed`` is replaced by ``reason`` and ``column_name``. Both are null for a valid record;
    otherwise they describe the error in the leftmost invalid field. Other columns pass through.
    """
    fields = FEEDS[feed]
    typed = struct(
        *(_parse(field, col(field.name)).alias(field.name) for field in fields)
    )
    reason = when(~col("well_formed"), WRONG_FIELD_COUNT)
    column_name = when(~col("well_formed"), lit(None).cast("string"))
    for field in fields:
        is_invalid = col(field.name).isNotNull() & col(f"_typed.{field.name}").isNull()
        reason = reason.when(is_invalid, REASONS[field.type])
        column_name = column_name.when(is_invalid, field.name)
    replaced_columns = {"well_formed", *(field.name for field in fields)}
    # As above, the explode makes Spark parse each field once, regardless of downstream filters.
    return raw_df.withColumn("_typed", explode(array(typed))).select(
        *(name for name in raw_df.columns if name not in replaced_columns),
        "_typed.*",
        reason.alias("reason"),
        column_name.alias("column_name"),
    )


def validate_records(records: DataFrame, feed: str) -> DataFrame:
    """Split and validate the CSV record in each row's ``record_text`` against the feed's schema."""
    return validate(split_fields(records, feed), feed)


def select_valid_records(
    validated_df: DataFrame, feed: str, *extra_columns: str
) -> DataFrame:
    """Return the valid records with the feed's columns, followed by ``extra_columns``."""
    feed_columns = [field.name for field in FEEDS[feed]]
    return validated_df.where(col("reason").isNull()).select(
        *feed_columns, *extra_columns
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return validated_df.where(col("reason").isNotNull())
