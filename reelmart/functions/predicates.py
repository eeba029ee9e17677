"""Row filters."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod


def all_not_null(*names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def is_before(time_column: str, cutoff: date) -> Column:
    """Check whether a timestamp precedes the start of ``cutoff``. A null timestamp gives false."""
    return all_not_null(time_column) & (
        col(time_column) < lit(str(cutoff)).cast("timestamp_ntz")
    )


def in_test_fold(id_column: str) -> Column:
    """Check whether an id is in the 20% holdout, which models score but must not train on."""
    return pmod(id_column, lit(5)) == 0
