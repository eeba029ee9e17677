"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

The 64 bits are split into blocks. Two fingerprints within Hamming distance ``d`` differ in at most
``d`` blocks, so they share a bucket for at least one combination of the remaining blocks (Manku et
al., 2007). Only fingerprints in the same bucket are compared, and each task emits only a spanning
forest of the matching pairs. Exact duplicates share a fingerprint and are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelmart.llm.batches import per_text, ship_library_to_executors
from reelmart.llm.corpus import join_documents, row_key, materialize_step
from reelmart.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    join_with_spaces,
)
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import skew_join

BITS = 64
HASH_SEED = 42

_BUCKET_KEYS = ["choice", "bits"]


def fingerprints_of(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half the XXH64 hashes of its shingles."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    shingle_starts = ranges(words.offsets[:-1], n_shingles)
    shingle_stops = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    text, space_offsets = join_with_spaces(words.all)
    spans = zip(
        memoryview(space_offsets[shingle_starts] + 1),
        memoryview(space_offsets[shingle_stops]),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(text[a:b], HASH_SEED) for a, b in spans), np.uint64
    )

    nonempty = np.flatnonzero(n_shingles)
    starts = sizes_to_offsets(n_shingles)[nonempty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        fingerprints[nonempty] |= (2 * votes > n_shingles[nonempty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any ``max_distance`` bits are cleared by at least one mask.

    Larger inputs use more, narrower blocks, so unrelated fingerprints rarely share a bucket.
    """
    for n_blocks in range(max_distance + 2, BITS + 1):
        if 2 ** (BITS // n_blocks * (n_blocks - max_distance)) >= n_fingerprints:
            break
    bounds = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing all paths to each set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning edges for the matching pairs between the ``left`` and ``right`` lists."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch[side].flatten().to_numpy() for side in ("left", "right")]
            values, value_indices = np.unique(
                np.concatenate(sides), return_inverse=True
            )
            left, right = np.split(value_indices, [len(sides[0])])
            tile_ids = offsets_to_segment_ids(
                sizes_to_offsets(batch["left"].value_lengths().to_numpy())
            )
            bounds = sizes_to_offsets(batch["right"].value_lengths().to_numpy())
            cursors = bounds[tile_ids]
            stops = bounds[tile_ids + 1]
            bits = values.view(np.uint64)
            roots = np.arange(len(values))
            while len(left):
                is_match = (
                    np.bitwise_count(bits[left] ^ bits[right[cursors]]) <= max_distance
                )
                _union_sets(roots, left[is_match], right[cursors[is_match]])
                has_next = cursors + 1 < stops
                left = left[has_next]
                cursors = cursors[has_next] + 1
                stops = stops[has_next]
            has_parent = roots != np.arange(len(values))
            yield pa.record_batch(
                {"node": values[has_parent], "component": values[roots[has_parent]]}
            )

    ship_library_to_executors(tiles.sparkSession)
    return (
        tiles.select("left", "right")
        .mapInArrow(verify_candidates, "node long, component long")
        .distinct()
    )


def _pieces(
    members: DataFrame, bucket_size: Column, piece_size: int, output_col: str
) -> DataFrame:
    """Salt each bucket's ``bucket_size`` members into lists of about ``piece_size``."""
    salt = pmod(xxhash64("node", "choice"), ceil(bucket_size / piece_size)).alias(
        "salt"
    )
    return (
        members.groupBy(*_BUCKET_KEYS, salt)
        .agg(collect_list("node").alias(output_col))
        .drop("salt")
    )


def _unresolved_tiles(
    skewed_members: DataFrame, components: DataFrame, piece_size: int
) -> DataFrame:
    """Return the list pairs left to compare in salted buckets, given the known ``components``.

    Pairs within a component are redundant, so only members outside a bucket's largest component
    are compared across its salted lists. A bucket dominated by near-duplicates has few of these.
    """
    labeled = skew_join(skewed_members, components, "node", "left")
    labeled = materialize_step(
        labeled.withColumn("component", coalesce("component", "node")), "crowds"
    )
    component_sizes = labeled.groupBy(*_BUCKET_KEYS, "component").count()
    largest = component_sizes.groupBy(*_BUCKET_KEYS).agg(
        F.max(struct("count", "component")).alias("largest")
    )
    outside_largest = skew_join(labeled, largest, _BUCKET_KEYS).where(
        "component != largest.component"
    )
    left = _pieces(
        outside_largest, col("size") - col("largest.count"), piece_size, "left"
    )
    return skew_join(
        left, _pieces(labeled, col("size"), piece_size, "right"), _BUCKET_KEYS
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, piece_size: int = 1024
) -> DataFrame:
    """Map each matched ``fingerprint`` to its ``root``, the smallest in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``; unmatched ones are
    omitted. ``piece_size`` limits the size of the lists compared and does not affect the result.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    nodes = materialize_step(
        fingerprints.select(col("fingerprint").alias("node")).distinct(), "nodes"
    )
    masked = (
        col("node").bitwiseAND(mask)
        for mask in block_masks(max_distance, nodes.count())
    )
    entries = nodes.select("node", posexplode(array(*masked)).alias(*_BUCKET_KEYS))
    shared_buckets = (
        entries.groupBy(*_BUCKET_KEYS).agg(count("*").alias("size")).where("size > 1")
    )
    members = materialize_step(
        skew_join(entries, shared_buckets, _BUCKET_KEYS), "buckets"
    )

    tiles = _pieces(members, col("size"), piece_size, "left").withColumn(
        "right", col("left")
    )
    components = connected_components(_spanning_edges(tiles, max_distance))
    skewed_members = members.where(col("size") > piece_size)
    if not skewed_members.isEmpty():
        tiles = _unresolved_tiles(skewed_members, components, piece_size)
        edges = components.unionByName(_spanning_edges(tiles, max_distance))
        components = connected_components(edges)
    return components.toDF("fingerprint", "root")


def _assign_clusters(
    docs: DataFrame, id_col: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    compute_fingerprints = partial(fingerprints_of, shingle_words=shingle_words)
    fingerprint_col = per_text(docs.sparkSession, compute_fingerprints, "long").alias(
        "fingerprint"
    )
    fingerprints = materialize_step(
        docs.select(id_col, fingerprint_col), "fingerprints"
    )
    clustered = skew_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
    )
    return clustered.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and cluster ``component_id``.

    A cluster is a connected component of matching documents, identified by its smallest ``doc_id``.
    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle. Null,
    empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows each
    produce an output row; ``component_id`` is null only if every id in the cluster is null. Other
    columns are ignored, and empty input produces an empty result.
    """
    clustered = materialize_step(
        _assign_clusters(docs, col("doc_id"), shingle_words, max_distance), "groups"
    )
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return skew_join(clustered, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` cluster.

    Keeps the smallest ``doc_id``, with nulls last. Ties between equal ids are broken by row hash.
    """
    clustered = _assign_clusters(docs, row_key(docs), shingle_words, max_distance)
    retained_keys = materialize_step(
        clustered.groupBy("root").agg(F.min("key").alias("key")), "staying"
    )
    return join_documents(retained_keys, docs).select("row.*")
