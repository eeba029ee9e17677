"""Column expressions for case- and whitespace-insensitive text matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace, trim


def normal_form(text: Column | str) -> Column:
    """Lowercase the text, collapse runs of space, tab, CR and LF to one space, and trim it."""
    return trim(regexp_replace(lower(text), "[ \t\r\n]+", " "))


def comparable_title(title: Column | str) -> Column:
    """Normalize a title, moving a trailing article to the front: ``Kiln, The`` -> ``the kiln``."""
    return regexp_replace(normal_form(title), r"(?s)^(.*), (the|an|a)\z", "$2 $1")


def words(text: Column | str) -> Column:
    """Split text into lowercase words, in order. A word is a run of letters, marks or digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
