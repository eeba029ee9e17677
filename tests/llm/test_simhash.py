"""Tests for SimHash fingerprints and clustering against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from reelmart.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    fingerprints_of,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def expected_cluster_roots(
    fingerprints: set[int], max_distance: int = 4
) -> dict[int, int]:
    clusters = {value: {value} for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and clusters[
            a
        ] is not clusters[b]:
            clusters[a].update(clusters[b])
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return {value: min(cluster) for value, cluster in clusters.items()}


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(25)]
    near_duplicates = [
        text + generate_text(rng, n_extra)
        for text in originals[:6]
        for n_extra in (0, 1, 3, 8, 20)
    ]
    return with_edge_case_rows(
        [*originals, *near_duplicates, originals[9].upper().replace(" ", "\t ")]
    )


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS[1:], ["", " "], ["a b c d", "a b c d e", "a a a a a"]]
)
def test_fingerprints_match_reference(texts):
    assert fingerprints_of(pa.array(texts), 4).to_pylist() == [*map(fingerprint, texts)]


@pytest.mark.parametrize("count, least_bits", [(0, 20), (10**7, 24), (3 * 10**10, 35)])
def test_block_masks_tolerate_four_bit_flips_across_corpus_sizes(count, least_bits):
    masks = np.array(block_masks(4, count)).view(np.uint64)
    rng = random.Random(count)
    bit_flips = [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5000)]
    assert (np.array(bit_flips, np.uint64)[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= least_bits


def test_clusters_match_all_pairs_comparison(spark, corpus):
    fingerprints = [fingerprint(text) for _, text in corpus]
    roots = expected_cluster_roots(set(fingerprints))
    doc_roots = [
        (doc_id, roots[value])
        for (doc_id, _), value in zip(corpus, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            value,
            min(other_id for other_id, root in doc_roots if root == roots[value]),
        )
        for (doc_id, _), value in zip(corpus, fingerprints)
    ]
    assert len(set(roots.values())) < len(roots)
    assert_same_rows(near_duplicate_groups(documents(spark, corpus)), expected)


def test_clustering_handles_skewed_buckets_and_transitive_matches(spark):
    rng, values = random.Random(2), set()
    centre = rng.getrandbits(64)
    for n_flips in [3] * 150 + [9] * 150:
        values.add(centre ^ sum(1 << bit for bit in rng.sample(range(34), n_flips)))
    chain_node = rng.getrandbits(64)
    for _ in range(12):
        values.add(
            chain_node := chain_node ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        )
    expected = expected_cluster_roots({to_signed_int64(value) for value in values})
    fingerprints_df = make_dataframe(
        spark, "fingerprint", [(value,) for value in expected]
    )
    actual = dict(collect_rows(cluster_fingerprints(fingerprints_df, piece_size=8)))
    assert {value: actual.get(value, value) for value in expected} == expected


def test_deduplication_keeps_lowest_id_row_per_cluster(spark, corpus):
    docs = documents(spark, corpus)
    roots = expected_cluster_roots({fingerprint(text) for _, text in corpus})
    expected_by_root = {}
    for doc_id, text in sorted(
        (row for row in corpus if row[0] is not None), key=lambda r: r[0]
    ):
        expected_by_root.setdefault(roots[fingerprint(text)], (doc_id, text))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), expected_by_root.values()
    )


def test_empty_corpus_produces_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
