"""Validate unenforced primary key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.joins import union_by_name


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the primary key of ``parent``."""

    table: str
    column: str
    parent: str


def count_key_violations(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Count the rows that violate each primary key and foreign key constraint.

    Primary keys are checked for ``null_key`` rows and ``duplicate_key`` rows (excluding the first
    occurrence), and foreign keys for ``orphan`` rows. All key columns go through a single shuffle
    that groups foreign key values with the primary keys they reference, so no join is needed. Every
    check produces a row, even with 0 ``violations``.
    """
    parents = list(primary_keys)
    key_columns = [
        *((table, key, table) for table, key in primary_keys.items()),
        *foreign_keys,
    ]
    pk_indices = range(len(parents))
    fk_indices = range(len(parents), len(key_columns))
    key_values = union_by_name(
        tables[table].select(
            lit(column_no).alias("column_no"),
            lit(parents.index(parent)).alias("parent_no"),
            col(column).alias("value"),
        )
        for column_no, (table, column, parent) in enumerate(key_columns)
    )
    key_counts = key_values.groupBy("parent_no", "value").agg(
        count_if(col("column_no") < len(parents)).alias("holders"),
        *(count_if(col("column_no") == i).alias(f"references_{i}") for i in fk_indices),
    )

    def build_check(
        column_no: int, kind: str, condition: Column, row_count: Column
    ) -> Column:
        table, column, _ = key_columns[column_no]
        return struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            lit(kind).alias("kind"),
            zeroifnull(F.sum(when(condition, row_count))).alias("violations"),
        )

    pk_count = col("holders")
    is_not_null = col("value").isNotNull()
    checks = []
    for i in pk_indices:
        in_parent = (col("parent_no") == i) & (pk_count > 0)
        checks.append(build_check(i, "null_key", in_parent & ~is_not_null, pk_count))
        checks.append(
            build_check(i, "duplicate_key", in_parent & is_not_null, pk_count - 1)
        )
    for i in fk_indices:
        checks.append(
            build_check(
                i, "orphan", is_not_null & (pk_count == 0), col(f"references_{i}")
            )
        )
    return key_counts.agg(array(*checks).alias("findings")).select(inline("findings"))
