"""Joins that tolerate hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col

from reelmart.functions.predicates import all_not_null

# Supported join types, and whether each keeps unmatched (left, right) rows.
_KEEPS_UNMATCHED_BY_JOIN_TYPE = {
    "inner": (False, False),
    "left_semi": (False, False),
    "left": (True, False),
    "left_anti": (True, False),
    "full": (True, True),
}


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and the
    next operator does not reuse the join's partitioning. Grouping by the join key just before or
    after the join silently leaves the hot key in one task. To rule out both cases, the join gets
    its own partitioning from an equivalent key that Spark does not recognise: the bitwise
    complement of a bigint key, or otherwise the keys plus their hash.

    No join hints are used: Spark still broadcasts a side if and only if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"the join key {key!r} is {left_types[key]} and {right_types[key]}"
            )
    # Null keys never match, but Spark cannot infer that filter through the derived join key.
    keeps_left, keeps_right = _KEEPS_UNMATCHED_BY_JOIN_TYPE[how]
    left = left if keeps_left else left.where(all_not_null(*keys))
    right = right if keeps_right else right.where(all_not_null(*keys))
    if left_types[keys[0]] == "bigint":
        invert = {keys[0]: bitwise_not(keys[0])}
        return (
            left.withColumns(invert)
            .join(right.withColumns(invert), keys, how)
            .withColumns(invert)
        )
    key_hash = {"_key_hash": F.hash(*keys)}
    joined = left.withColumns(key_hash).join(
        right.withColumns(key_hash), [*keys, *key_hash], how
    )
    return joined.drop(*key_hash)


def null_safe_anti_join(df: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using null-safe equality."""
    if existing is None:
        return df.distinct()
    aliased = existing.select(
        *(col(name).alias(f"_known_{name}") for name in df.columns)
    )
    conditions = [col(name).eqNullSafe(col(f"_known_{name}")) for name in df.columns]
    return df.distinct().join(aliased, conditions, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
