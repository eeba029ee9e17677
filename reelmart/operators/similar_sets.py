"""Set similarity join using locality-sensitive hashing (LSH) to avoid comparing all pairs.

In each band, sets are bucketed by their three smallest item hashes (a bottom-k MinHash). Two sets
collide only if they share three distinct items, so a single very common item cannot create an
oversized bucket. When several common items do, a prefix filter also requires a shared rare item,
which adds no false negatives. Candidate pairs are then verified exactly.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.operators.cooccurrence import tiled_pairs
from reelmart.operators.joins import skew_join
from reelmart.operators.portions import distinct_by
from reelmart.session import shuffle_partitions
from reelmart.storage.scratch import materialize

SKETCH_ITEMS = 3
CROWDED_BUCKET = 64
_EPSILON = 1e-9


def _set_fingerprint(item_col: str) -> Column:
    """Aggregate distinct items into a fingerprint: the set size and a 128-bit hash."""
    halves = (
        bit_xor(xxhash64(lit(seed), item_col)).alias(f"half_{seed}") for seed in (1, 2)
    )
    return struct(count("*").alias("size"), *halves)


def _min_overlap(threshold: float) -> float:
    """Return the minimum fraction of its items a set shares with a similar set at least as large."""
    return 2 * threshold / (1 + threshold)


def bands_needed(threshold: float, min_size: int, miss_rate: float) -> int:
    """Return the LSH band count that limits the worst-case false negative rate to ``miss_rate``."""
    overlap = math.ceil(min_size * _min_overlap(threshold) - _EPSILON)
    if overlap < SKETCH_ITEMS:
        raise ValueError(f"similar sets must be certain to share {SKETCH_ITEMS} items")
    union_size = overlap / threshold
    p_collision = math.prod(
        (overlap - i) / (union_size - i) for i in range(SKETCH_ITEMS)
    )
    return (
        1
        if p_collision >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - p_collision))
    )


def _assign_lsh_buckets(
    members: DataFrame, num_bands: int, chunk_size: int
) -> DataFrame:
    """Assign a ``bucket`` per ``owner`` and band. Large sets are sketched in chunks, then merged."""

    def bottom_k(hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, SKETCH_ITEMS).alias("sketch")

    num_chunks = ceil(col("size") / chunk_size)
    item_hashes = transform("items", lambda item: xxhash64("band", item))
    chunk_sketches = (
        members.withColumn("chunk", pmod(xxhash64("item"), num_chunks))
        .repartition(shuffle_partitions(members.sparkSession), "owner", "chunk")
        .groupBy("owner", "size", "chunk")
        .agg(collect_list("item").alias("items"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select("owner", "size", "band", bottom_k(item_hashes))
    )
    merged = (
        chunk_sketches.where(num_chunks > 1)
        .groupBy("owner", "size", "band")
        .agg(bottom_k(flatten(collect_list("sketch"))))
    )
    set_sketches = chunk_sketches.where(num_chunks == 1).unionByName(merged)
    return set_sketches.select("owner", xxhash64("sketch").alias("bucket"))


def _with_rarer_count(members: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the items of ``owners``, each with the count of ``rarer`` items in the same set."""
    frequencies = members.groupBy("item").agg(count("*").alias("holders"))
    items = skew_join(
        skew_join(members, owners, "owner", "left_semi"), frequencies, "item"
    )
    num_rarer = F.sum("count").over(
        Window.partitionBy("owner").orderBy("holders")
    ) - col("count")
    ranks = items.groupBy("owner", "holders").count().withColumn("rarer", num_rarer)
    return skew_join(items, ranks, ["owner", "holders"]).select(
        "owner", "size", "item", "rarer"
    )


def _prefix_filter_pairs(
    buckets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Generate candidate pairs per bucket using the prefix filter of Bayardo et al. (2007).

    With items ordered rarest first, similar sets must share an item in their prefixes, because the
    threshold limits the number of unshared items. The smaller set of a pair can use a shorter
    prefix. At least one of the two sets must be marked as ``wanted``.
    """

    def is_in_prefix(min_overlap: float) -> Column:
        return col("size") - col("rarer") >= col("size") * min_overlap - _EPSILON

    def join_prefixes(smaller: DataFrame, larger: DataFrame) -> DataFrame:
        sides = (
            side.selectExpr(
                "bucket", "item", f"owner AS {name}", f"size AS size_{name}"
            )
            for name, side in (("x", smaller), ("y", larger))
        )
        joined = skew_join(*sides, ["bucket", "item"]).where(
            "x != y AND size_x <= size_y"
        )
        return joined.select(least("x", "y"), greatest("x", "y"))

    items = _with_rarer_count(members, buckets.select("owner").distinct())
    prefix_items = materialize(items.where(is_in_prefix(threshold)), "rare-items")
    prefixes = skew_join(buckets, prefix_items, "owner")
    is_wanted = col("wanted")
    short_prefixes = prefixes.where(is_in_prefix(_min_overlap(threshold)))
    pairs = join_prefixes(short_prefixes.where(is_wanted), prefixes)
    return pairs.union(
        join_prefixes(short_prefixes.where(~is_wanted), prefixes.where(is_wanted))
    )


def _pairs_in_first_bucket(small_buckets: DataFrame) -> DataFrame:
    """Return owner pairs ``a < b``, emitting each only from its lowest shared bucket."""
    owner_buckets = (
        collect_list("bucket").over(Window.partitionBy("owner")).alias("buckets")
    )
    entries = small_buckets.select("bucket", "owner", owner_buckets)
    pairs = entries.toDF("bucket", "a", "of_a").join(
        entries.toDF("bucket", "b", "of_b"), "bucket"
    )
    return pairs.where(
        "a < b AND bucket = array_min(array_intersect(of_a, of_b))"
    ).select("a", "b")


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float, chunk_size: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``threshold``.

    Sets of up to ``chunk_size`` items are intersected as arrays, and larger ones with a join.
    """
    small_set_items = collect_list(when(col("size") <= chunk_size, col("item")))
    sets = members.groupBy("owner", "size").agg(small_set_items)
    for side in "ab":
        candidates = skew_join(
            candidates, sets.toDF(side, f"size_{side}", f"items_{side}"), side
        )
    smaller = least("size_a", "size_b")
    larger = greatest("size_a", "size_b")
    overlap = when(larger <= chunk_size, size(array_intersect("items_a", "items_b")))
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    pair_cols = ["a", "b", "size_a", "size_b"]
    pairs = candidates.where(smaller / larger >= threshold).select(
        *pair_cols, overlap.alias("shared")
    )
    remaining = materialize(
        pairs.where(isnull("shared") | (similarity >= threshold)), "compared"
    )

    items = members.select("owner", "item")
    items_a = skew_join(remaining.where(isnull("shared")), items.toDF("a", "item"), "a")
    shared_items = skew_join(
        items_a, items.toDF("b", "item"), ["b", "item"], "left_semi"
    )
    overlaps = (
        shared_items.groupBy(*pair_cols)
        .agg(count("*").alias("shared"))
        .union(remaining)
    )
    similar_pairs = overlaps.where(similarity >= threshold)
    return similar_pairs.select("a", "b", "shared", similarity.alias("similarity"))


class SimilarSets:
    """Find sets of at least ``min_size`` items with a Jaccard similarity of at least ``threshold``.

    All reported values are exact. A pair is missed with probability at most ``miss_rate``.
    Identical sets are never missed, as they are deduplicated to one representative for the search.
    """

    def __init__(
        self,
        rows: DataFrame,
        owner_col: str,
        item_col: str,
        threshold: float,
        min_size: int,
        miss_rate: float = 0.01,
        chunk_size: int = 1024,
    ):
        """Index the set of ``item_col`` values per ``owner_col``, ignoring duplicates and nulls."""
        valid = rows.select(
            col(owner_col).alias("owner"), col(item_col).alias("item")
        ).dropna()
        members = materialize(distinct_by(valid, ["owner"]), "sets")
        fingerprints = members.groupBy("owner").agg(
            _set_fingerprint("item").alias("print")
        )
        fingerprints = fingerprints.where(col("print.size") >= min_size)
        canonical = fingerprints.groupBy("print").agg(F.min("owner").alias("original"))
        owners = skew_join(fingerprints, canonical, "print").select(
            "owner", "original", "print.size"
        )
        self._owners = materialize(owners, "owners")

        self._threshold = threshold
        self._chunk_size = chunk_size
        sizes = self._owners.where("owner = original").select("owner", "size")
        self._searched = materialize(
            skew_join(members, sizes, "owner"), "searched-sets"
        )
        num_bands = bands_needed(threshold, min_size, miss_rate)
        buckets = materialize(
            _assign_lsh_buckets(self._searched, num_bands, chunk_size), "buckets"
        )
        collisions = buckets.groupBy("bucket").count().where(col("count") > 1)
        shared_buckets = materialize(
            skew_join(buckets, collisions, "bucket"), "shared-buckets"
        )
        is_oversized = col("count") > CROWDED_BUCKET
        self._crowd = shared_buckets.where(is_oversized)
        self._quiet = shared_buckets.where(~is_oversized)
        self._has_crowd = not self._crowd.isEmpty()

    def _candidates(self, resolved: DataFrame | None = None) -> DataFrame:
        pairs = _pairs_in_first_bucket(self._quiet)
        if self._has_crowd:
            oversized = self._crowd.withColumn("wanted", lit(True))
            if resolved is not None:
                flagged = skew_join(
                    oversized, resolved.withColumn("done", lit(True)), "owner", "left"
                )
                oversized = flagged.withColumn("wanted", isnull("done"))
            prefix_pairs = _prefix_filter_pairs(
                oversized, self._searched, self._threshold
            )
            pairs = pairs.union(prefix_pairs).distinct()
        return pairs

    def _similar(self, candidates: DataFrame) -> DataFrame:
        return _verify_candidates(
            candidates, self._searched, self._threshold, self._chunk_size
        )

    def _matched(self, candidates: DataFrame) -> DataFrame:
        return self._similar(candidates).select(explode(array("a", "b")).alias("owner"))

    @cached_property
    def candidates(self) -> DataFrame:
        """Owner pairs ``a < b`` that share a bucket and, if it is oversized, a prefix item."""
        return self._candidates()

    def pairs(self) -> DataFrame:
        """Return owner pairs ``a < b`` with their ``shared`` item count and ``similarity``."""
        similar_pairs = self._similar(self.candidates)
        for side in "ab":
            owner_mapping = self._owners.select("original", "owner").toDF(
                side, f"copy_{side}"
            )
            similar_pairs = skew_join(similar_pairs, owner_mapping, side)
        near_duplicates = similar_pairs.select(
            least("copy_a", "copy_b"),
            greatest("copy_a", "copy_b"),
            "shared",
            "similarity",
        )
        exact_duplicates = tiled_pairs(
            self._owners, ["original", "size"], "owner"
        ).select("item_1", "item_2", "size", lit(1.0))
        return near_duplicates.union(exact_duplicates).toDF(
            "a", "b", "shared", "similarity"
        )

    def owners_with_a_match(self) -> DataFrame:
        """Return each ``owner`` that occurs in :meth:`pairs`, without enumerating all pairs.

        Sets in an oversized bucket are first compared with one representative, which resolves
        clusters of near-duplicates. Only the sets still unmatched go through the full search.
        """
        duplicated = self._owners.where("owner != original").selectExpr(
            "original AS owner"
        )
        resolved = duplicated.distinct()
        if self._has_crowd:
            representatives = self._crowd.groupBy("bucket").agg(
                F.min("owner").alias("a")
            )
            pairs = skew_join(self._crowd, representatives, "bucket").selectExpr(
                "a", "owner AS b"
            )
            clustered = self._matched(pairs.where("a != b").distinct())
            resolved = materialize(duplicated.union(clustered).distinct(), "settled")
        canonical = resolved.union(self._matched(self._candidates(resolved))).distinct()
        matched = skew_join(
            self._owners, canonical.toDF("original"), "original", "left_semi"
        )
        return matched.select("owner")
