"""Message passing over a large edge table for iterative algorithms."""

from __future__ import annotations

import math
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    zeroifnull,
)

from reelmart.operators.joins import skew_join
from reelmart.session import shuffle_partitions
from reelmart.storage.scratch import materialize


class _Endpoint(NamedTuple):
    """An endpoint column's distinct key count, partition count, and ``_salts`` per hot key."""

    keys: int
    partitions: int
    hot: DataFrame | None


class PartitionedEdges:
    """Context manager for a materialized edge table whose first two columns are the endpoints.

    Edges are shuffled once and cached, so each pass transfers only values and aggregates. If there
    are few enough source keys, their values are broadcast to edges partitioned by destination and
    no shuffle is needed. Otherwise the values are shuffled to edges partitioned by source. In
    either layout, keys with too many edges for one partition are salted.

    Wide values are expensive to shuffle once per edge. If the keys that fit in a broadcast cover
    most edges, their values are broadcast and only the rest are shuffled.
    """

    def __init__(
        self,
        edges: DataFrame,
        min_links_per_task: int = 100_000,
        max_broadcast_values: int = 2_000_000,
    ):
        self._links = edges
        self._min_links_per_task = min_links_per_task
        self._max_broadcast_values = max_broadcast_values
        self._ends: dict[str, _Endpoint] = {}
        self._layouts: dict[str, DataFrame] = {}
        self._popular_keys: dict[tuple[str, int], DataFrame | None] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for layout in self._layouts.values():
            layout.unpersist()

    def send(self, values: DataFrame, *aggregates: Column, width: int = 1) -> DataFrame:
        """Join ``values`` to the edges on its first column and aggregate by the other endpoint.

        ``values`` must have at most one row per source key, each holding ``width`` numbers.
        """
        src_col = values.columns[0]
        (dst_col,) = set(self._links.columns[:2]) - {src_col}
        max_keys = self._max_broadcast_values // (width + 1)
        if self._end(src_col).keys <= max_keys:
            joined = self._layout(dst_col).join(broadcast(values), src_col)
        elif width > 1 and (top_keys := self._popular(src_col, max_keys)) is not None:
            top, rest = (
                values.join(top_keys, src_col, how)
                for how in ("left_semi", "left_anti")
            )
            broadcast_joined = (
                self._layout(dst_col).join(broadcast(top), src_col).drop("_salt")
            )
            joined = broadcast_joined.unionByName(
                self._at_sender(rest).drop("_salt", "_salts")
            )
        else:
            joined = self._at_sender(values)
        return joined.groupBy(dst_col).agg(*aggregates)

    def _at_sender(self, values: DataFrame) -> DataFrame:
        src_col = values.columns[0]
        if (hot_keys := self._end(src_col).hot) is None:
            return self._layout(src_col).join(values, src_col)
        all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        replicated = values.join(hot_keys, src_col, "left").withColumn(
            "_salt", all_salts
        )
        return self._layout(src_col).join(replicated, [src_col, "_salt"])

    def _popular(self, column: str, k: int) -> DataFrame | None:
        """Return the top ``k`` keys by degree if they cover over half of all edges, else None."""
        if (column, k) not in self._popular_keys:
            top = (
                self._links.groupBy(column)
                .count()
                .orderBy(desc("count"), column)
                .limit(k)
            )
            top = materialize(top, "popular-keys")
            (num_covered,) = top.agg(zeroifnull(F.sum("count"))).first()
            is_majority = 2 * num_covered > self._links.count()
            self._popular_keys[column, k] = (
                broadcast(top.select(column)) if is_majority else None
            )
        return self._popular_keys[column, k]

    def _end(self, column: str) -> _Endpoint:
        if column not in self._ends:
            degrees = self._links.groupBy(column).count()
            degree = col("count")
            num_keys, num_edges, max_degree = degrees.agg(
                count("*"), F.sum(degree), F.max(degree)
            ).first()
            avg_size = math.ceil(
                (num_edges or 0) / shuffle_partitions(degrees.sparkSession)
            )
            task_size = max(avg_size, self._min_links_per_task)
            hot_keys = None
            if num_keys and max_degree > task_size:
                num_salts = ceil(4 * degree / task_size).alias("_salts")
                hot_keys = materialize(
                    degrees.where(degree > task_size).select(column, num_salts),
                    "hot-keys",
                )
            self._ends[column] = _Endpoint(
                num_keys, math.ceil((num_edges or 1) / task_size), hot_keys
            )
        return self._ends[column]

    def _layout(self, column: str) -> DataFrame:
        if column not in self._layouts:
            _, num_partitions, hot_keys = self._end(column)
            edges, keys = self._links, [column]
            if hot_keys is not None:
                # Salt by row position so that identical rows are distributed too. Materialize the
                # result because lost cache partitions must be rebuilt with the same salts.
                salt = pmod(monotonically_increasing_id(), coalesce("_salts", lit(1)))
                salted = skew_join(edges, hot_keys, column, "left").withColumn(
                    "_salt", salt
                )
                edges = materialize(salted.drop("_salts"), "salted-links")
                keys = [column, "_salt"]
            partitioned = edges.repartition(num_partitions, *keys).sortWithinPartitions(
                *keys
            )
            self._layouts[column] = partitioned.persist()
        return self._layouts[column]
