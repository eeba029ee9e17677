"""Exact co-occurrence counts for items in baskets.

Baskets are never truncated, sampled or self-joined. The following optimizations limit cost and skew
without changing the result:

* Items below the minimum support are pruned first. The rest are encoded as compact integer IDs,
  ordered from rare to common. An itemset is counted under its first item, so common items have few
  partners (co-occurring items with a higher ID).
* Large duplicate baskets are collapsed to ``min_support`` copies. All their itemsets are frequent
  anyway, and the surplus copies are added back to the support as a weight.
* The smallest of ``n`` baskets containing an itemset is not among the ``n - 1`` largest baskets of
  any of its items. Each item is therefore excluded ("spared") from its ``n - 1`` largest giant
  baskets, whose contribution to the candidate itemsets is added afterwards. This yields many more
  candidates, so it is enabled only when giant baskets account for over a third of all pairs.
* The rest of each basket is split into tiles of bounded size, distributed across all tasks.
* Partners are shuffled as arrays and sorted to detect repeats. Only recurring partners become rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_position,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import with_row_number
from reelmart.operators.portions import distinct_by, estimate_num_partitions
from reelmart.operators.ranking import hot_values, top_k_per_group
from reelmart.session import shuffle_partitions
from reelmart.storage.scratch import IterationCheckpointer, materialize

TILE_SIDE = 256


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without letting Spark coalesce small partitions that are about to grow."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys)


def _build_tiles(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    tile_side: int,
    large_sizes: DataFrame | None,
) -> DataFrame:
    """Hash each group's items into blocks and build one tile per pair of blocks.

    ``_sides`` holds the sorted items of the tile's ``_row`` and ``_column`` blocks, and ``_merged``
    their union. Most groups fit in one block and so produce a single tile with identical sides.
    Pass ``large_sizes``, the ``count`` of every multi-block group, to avoid recounting.
    """
    if large_sizes is None:
        sizes = df.groupBy(*keys).count().where(col("count") > 1)
        with_sizes = skew_join(df.select(*keys, item_col), sizes, keys)
    else:
        with_sizes = skew_join(df.select(*keys, item_col), large_sizes, keys, "left")
    num_blocks = ceil(coalesce("count", lit(1)) / tile_side)
    block = col("_own_block")
    other_block = col("_other_block")
    tiled_items = (
        with_sizes.withColumn("_own_block", pmod(xxhash64(item_col), num_blocks))
        .withColumn("_other_block", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"_row": least(block, other_block), "_column": greatest(block, other_block)}
        )
    )
    row_items, column_items = (
        sort_array(collect_list(when(block == col(axis), col(item_col))))
        for axis in ("_row", "_column")
    )
    return _repartition_and_group(tiled_items, *keys, "_row", "_column").agg(
        array(row_items, column_items).alias("_sides"),
        sort_array(collect_list(item_col)).alias("_merged"),
    )


def _build_partner_lists(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``item_1`` with the greater items in its group, as one array per tile."""
    side, pos = col("_side"), col("_at") + 1
    off_diagonal = col("_row") != col("_column")
    other_side = col("_sides")[1 - side]
    # Merged position minus own-side position is the number of smaller items on the other side.
    offset = when(off_diagonal, array_position("_merged", col("item_1")) - pos)
    partners = F.slice(
        other_side, offset.otherwise(pos).cast("int") + 1, size(other_side)
    )
    return (
        tiles.withColumn("_side", explode(sequence(lit(0), off_diagonal.cast("int"))))
        .select("*", posexplode(col("_sides")[side]).alias("_at", "item_1"))
        .select(*keys, "item_1", partners.alias("partners"))
    )


def tiled_pairs(
    df: DataFrame, keys: Sequence[str], item_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Generate all pairs ``item_1 < item_2`` of each group's distinct items using bounded tiles."""
    partner_lists = _build_partner_lists(
        _build_tiles(df, keys, item_col, tile_side, None), keys
    )
    return partner_lists.select(*keys, "item_1", explode("partners").alias("item_2"))


def _frequent_partners(grouped_lists: GroupedData, keys: Sequence[str]) -> DataFrame:
    """Return each ``item_2`` in more than ``lead`` of a group's partner lists, with ``support``.

    A value occurs that often if and only if it repeats at offset ``lead`` in the sorted array.
    """
    return (
        grouped_lists.agg(
            sort_array(flatten(collect_list("partners"))).alias("partners")
        )
        .select("*", posexplode("partners").alias("at", "item_2"))
        .where(get("partners", col("at") + col("lead")) == col("item_2"))
        .groupBy(*keys, col("item_2").cast("long").alias("item_2"))
        .agg((count("*") + F.max("lead")).alias("support"))
    )


def _collapse_duplicate_baskets(
    members: DataFrame, large_baskets: DataFrame, basket_cols: Sequence[str], keep: int
) -> tuple[DataFrame, DataFrame | None]:
    """Reduce each group of identical ``large_baskets`` in ``members`` to ``keep`` copies.

    Also returns the ``content``, ``surplus`` and each ``item`` of the collapsed groups, if any.
    The ``content`` hash can collide, so a group is collapsed only if its baskets match exactly.
    """
    groups = large_baskets.groupBy("content").agg((count("*") - keep).alias("surplus"))
    groups = groups.where(col("surplus") > 0)
    if groups.isEmpty():
        return members, None
    duplicates = materialize(
        skew_join(large_baskets.select(*basket_cols, "content"), groups, "content"),
        "copies",
    )
    counts = (
        skew_join(members, duplicates, basket_cols)
        .groupBy("content", "surplus", "item")
        .count()
    )
    counts = materialize(counts, "copied-items")
    collisions = (
        counts.where(col("count") != col("surplus") + keep).select("content").distinct()
    )
    duplicates, counts = (
        skew_join(df, collisions, "content", "left_anti") for df in (duplicates, counts)
    )
    retained = top_k_per_group(duplicates, ["content"], basket_cols, keep).select(
        *basket_cols
    )
    dropped = skew_join(
        duplicates.select(*basket_cols), retained, basket_cols, "left_anti"
    )
    collapsed = materialize(
        skew_join(members, dropped, basket_cols, "left_anti"), "folded-baskets"
    )
    return collapsed, materialize(counts.drop("count"), "surplus")


class FrequentItemsets:
    """Itemsets of size one, two and three that occur in at least ``min_support`` baskets."""

    def __init__(
        self,
        rows: DataFrame,
        basket_cols: Sequence[str],
        item_col: str,
        min_support: int,
        tile_side: int = TILE_SIDE,
    ):
        """Index the basket-item pairs in ``rows``, ignoring duplicates and pairs with nulls."""
        self._basket = list(basket_cols)
        self._min_support = min_support
        self._tile_side = tile_side
        giant_threshold = 4 * tile_side
        partners_per_array = 4 * tile_side**2
        basket_items = rows.select(*basket_cols, col(item_col).alias("item")).dropna()
        self.members = materialize(distinct_by(basket_items, basket_cols), "baskets")
        content_hash = bit_xor(xxhash64("item")).alias("content")
        size_squared = F.pow("count", 2)
        sizes, (total_pairs, giant_pairs) = IterationCheckpointer(
            "basket-sizes"
        ).keep_and_measure(
            self.members.groupBy(*basket_cols).agg(
                count("*").alias("count"), content_hash
            ),
            zeroifnull(F.sum(size_squared)),
            zeroifnull(F.sum(when(col("count") > giant_threshold, size_squared))),
        )
        large_baskets = sizes.where(col("count") > tile_side // 4)
        members, surplus = _collapse_duplicate_baskets(
            self.members, large_baskets, basket_cols, max(min_support, 1)
        )
        sizes = sizes.drop("content")
        self._large = materialize(
            sizes.where(col("count") > tile_side), "large-baskets"
        )

        with_sizes = skew_join(members, sizes, basket_cols)
        giant_baskets = self._large.where(col("count") > giant_threshold)
        giant_members = skew_join(members, giant_baskets, basket_cols)
        self._spares = min_support > 1 and 3 * giant_pairs > total_pairs
        size_key = struct("count", *basket_cols)
        if self._spares:
            excluded = top_k_per_group(
                giant_members, ["item"], [size_key.desc()], min_support - 1
            )
            excluded = materialize(excluded.drop("count"), "spared")
            with_sizes = skew_join(with_sizes, excluded, ["item", *basket_cols], "left")
        is_excluded = col("position").isNotNull() if self._spares else lit(False)

        num_partners = F.sum(when(~is_excluded, col("count")))
        num_salts = ceil(num_partners / partners_per_array)
        lead = min_support - 1 - count_if(is_excluded)
        frequent_items = materialize(
            with_sizes.groupBy("item")
            .agg(
                count("*").alias("support"),
                sort_array(collect_list(when(is_excluded, size_key))).alias("spared"),
                when(num_salts > 1, ceil(log2(num_salts)))
                .otherwise(-lead)
                .alias("level"),
            )
            .where(col("support") >= min_support)
            .withColumnRenamed("item", "_name"),
            "frequent-items",
        )
        self._items = with_row_number(
            frequent_items, ["level", "support", "_name"], "item"
        )
        self._level_ends = sorted(
            self._items.groupBy("level").agg(F.max("item")).collect()
        )
        self._short = (
            "int" if all(max_id < 2**31 for _, max_id in self._level_ends) else "long"
        )

        self._in_giants = self._numbered(giant_members, "item")
        if self._spares:
            self._in_giants = materialize(self._in_giants, "giant-baskets")
            members = skew_join(members, excluded, ["item", *basket_cols], "left_anti")
        self.expanded = self._numbered(members, "item")
        self._surplus, self._named = None, self._items.select(
            "item", "_name", "support"
        )
        if surplus is not None:
            self._surplus = self._numbered(surplus, "item")
            supports = self._with_surplus(self._items.select("item", "support"))
            self._named = self._named.drop("support").join(supports, "item")
        self.items = self._named.selectExpr("_name AS item", "support")

    def _numbered(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the items in ``column`` with their IDs, dropping rows with infrequent items."""
        item_ids = self._items.select("_name", "item").toDF(column, "_number")
        return skew_join(rows, item_ids, column).withColumn(column, col("_number"))[
            rows.columns
        ]

    def _partners(self, members: DataFrame) -> DataFrame:
        downcast = members.withColumn("item", col("item").cast(self._short))
        tiles = _build_tiles(
            downcast, self._basket, "item", self._tile_side, self._large
        )
        return _build_partner_lists(tiles, self._basket).withColumn(
            "item_1", expr("bigint(item_1)")
        )

    def _with_surplus(self, counts: DataFrame) -> DataFrame:
        """Add the dropped duplicate baskets back to the ``support`` of each frequent itemset."""
        if self._surplus is None:
            return counts
        item_cols = counts.columns[:-1]
        itemsets = self._surplus
        for i in range(1, len(item_cols)):
            keys = itemsets.columns[:-1]
            itemsets = tiled_pairs(itemsets, keys, "item", self._tile_side).toDF(
                *keys, f"_{i}", "item"
            )
        combined = counts.union(
            itemsets.select(*itemsets.columns[-len(item_cols) :], "surplus")
        )
        return combined.groupBy(*item_cols).agg(F.sum("support").alias("support"))

    def _frequent(self, counts: DataFrame) -> DataFrame:
        """Add the excluded baskets to each partial ``support`` and return the frequent itemsets.

        An itemset's uncounted baskets were all excluded for the same item as the smallest of them.
        """
        *item_cols, _ = counts.columns
        if self._spares:
            excluded = [col(f"spared_{name}") for name in item_cols]
            for name in item_cols:
                exclusions = self._items.select("item", "spared").toDF(
                    name, f"spared_{name}"
                )
                counts = skew_join(counts, exclusions, name)
            is_candidate = (
                col("support") + least(*map(size, excluded)) >= self._min_support
            )
            counts = counts.where(is_candidate).withColumn("spared", least(*excluded))
            counts = materialize(
                counts.select(*item_cols, "support", "spared"), "candidate-sets"
            )
            uncounted = counts.select(*item_cols, inline("spared"))
            for name in item_cols:
                giant_members = self._in_giants.withColumnRenamed("item", name)
                uncounted = skew_join(
                    uncounted, giant_members, [name, *self._basket], "left_semi"
                )
            combined = counts.drop("spared").union(uncounted.select(*item_cols, lit(1)))
            counts = combined.groupBy(*item_cols).agg(F.sum("support").alias("support"))
        return self._with_surplus(counts.where(col("support") >= self._min_support))

    def _recurring_pairs(self) -> DataFrame:
        """Return candidate pairs with their ``support`` in baskets where neither item is excluded.

        Each excluded basket lowers the item's threshold by one. An item with too many partners for
        one array is salted; its arrays hold only partial counts, so they are not pruned. An item's
        ID determines its level: either its negated lead, or log2 of its number of salts.
        """
        cases = "".join(
            f"WHEN item_1 <= {max_id} THEN {level} "
            for level, max_id in self._level_ends
        )
        level = expr(f"CASE {cases}END" if cases else "0")
        num_salts = F.pow(lit(2), greatest(level, lit(0))).cast("long")
        partner_lists = self._partners(self.expanded).withColumns(
            {
                "salt": pmod(xxhash64(*self._basket, array_min("partners")), num_salts),
                "lead": greatest(-level, lit(0)),
            }
        )
        return _frequent_partners(
            _repartition_and_group(partner_lists, "item_1", "salt", "lead"), ["item_1"]
        )

    def pairs(self) -> DataFrame:
        """Return frequent pairs ``item_1 < item_2`` with their joint and per-item support."""
        pairs = self._frequent(self._recurring_pairs())
        for i in (1, 2):
            lookup = self._named.selectExpr(
                f"item AS item_{i}", f"(_name, support) AS end_{i}"
            )
            pairs = skew_join(pairs, lookup, f"item_{i}")
        low = least("end_1", "end_2")
        high = greatest("end_1", "end_2")
        pairs = pairs.select(
            low["_name"], high["_name"], "support", low.support, high.support
        )
        return pairs.toDF("item_1", "item_2", "support", "support_1", "support_2")

    def triples(self, pairs: DataFrame) -> DataFrame:
        """Return frequent triples ``item_1 < item_2 < item_3`` with their ``support``.

        Takes the result of :meth:`pairs`. Candidates are built only from two frequent pairs that
        share the triple's rarest item, which avoids combining the many partners of a very common
        item. Baskets are partitioned by the rarest item and its triples are counted locally, so
        infrequent triples are never shuffled.
        """
        cols = ["item_1", "item_2"]
        pairs = self._numbered(self._numbered(pairs[cols], "item_1"), "item_2")
        pairs = materialize(
            pairs.select(least(*cols), greatest(*cols)).toDF(*cols), "pairs"
        )
        paired_items = pairs.select(explode(array(*cols)).alias("item")).distinct()
        members = skew_join(
            self.expanded, materialize(paired_items, "paired"), "item", "left_semi"
        )
        partners = collect_list(col("item_2").cast(self._short))
        frequent = pairs.groupBy("item_1").agg(partners.alias("frequent"))
        joined = skew_join(
            self._partners(members), materialize(frequent, "partners"), "item_1"
        )
        intersection = array_intersect("frequent", "partners").alias("partners")
        projected = joined.select(
            *self._basket, col("item_1").alias("rarest"), intersection
        )
        projected = materialize(
            projected.where("size(partners) > 0"), "frequent-pairs-per-basket"
        )
        hot_items = hot_values(projected, "rarest")
        is_hot = col("rarest").isin(hot_items)
        keys = [*self._basket, "rarest"]

        partner_lists = (
            projected.where(~is_hot)
            .repartition(estimate_num_partitions(projected, weight=16), "rarest")
            .groupBy(*keys)
            .agg(sort_array(flatten(collect_list("partners"))).alias("held"))
            .select("rarest", "held", posexplode("held").alias("at", "item"))
            .selectExpr(
                "rarest",
                "bigint(item) item_1",
                "slice(held, at + 2, size(held)) partners",
            )
            .withColumn(
                "lead", lit(0 if self._spares else max(self._min_support - 1, 0))
            )
        )
        counts = _frequent_partners(
            partner_lists.groupBy("rarest", "item_1", "lead"), ["rarest", "item_1"]
        )
        if hot_items:
            # Hot items occur in too many baskets for one task, so generate their triples in tiles.
            exploded = projected.where(is_hot).select(
                *keys, explode("partners").alias("partner")
            )
            hot_triples = tiled_pairs(exploded, keys, "partner", self._tile_side)
            counts = counts.union(hot_triples.groupBy("rarest", *cols).count())
        if self._spares:
            counts = skew_join(counts, pairs, cols, "left_semi")[counts.columns]
        triples = self._frequent(counts)
        for i, column in enumerate(["rarest", *cols]):
            names = self._items.select("item", "_name").toDF(column, f"name_{i}")
            triples = skew_join(triples, names, column)
        sorted_names = sort_array(array("name_0", "name_1", "name_2"))
        return triples.select(
            *(sorted_names[i].alias(f"item_{i + 1}") for i in range(3)), "support"
        )


def jaccard() -> Column:
    """Return the Jaccard similarity for a row of :meth:`FrequentItemsets.pairs`."""
    return col("support") / (col("support_1") + col("support_2") - col("support"))
