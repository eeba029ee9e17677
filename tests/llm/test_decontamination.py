"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    normalise_texts,
)
from reelmart.llm.edit_distance import substring_edit_distance, substring_edit_distances
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, physical_plan


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    symbols = np.frombuffer(text, np.uint8)
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (symbols != symbol))
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def matches(docs: list[tuple], items: list[tuple], error_rate: float) -> list[tuple]:
    def normalise_rows(rows: list[tuple]) -> list[tuple]:
        return [(key, normalise_texts(pa.array([text or ""]))[0]) for key, text in rows]

    min_distances = {}
    for item_id, item in normalise_rows(items):
        for doc_id, text in normalise_rows(docs) if len(item) >= 20 else []:
            distance = reference_edit_distance(item, text)
            if distance <= min_distances.get(
                (doc_id, item_id), int(len(item) * error_rate)
            ):
                min_distances[doc_id, item_id] = distance
    return [(*pair, distance) for pair, distance in min_distances.items()]


@pytest.fixture(scope="module")
def planted() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(3)
    texts = [generate_text(rng, size) for size in (5, 8, 12, 20, 35, 70)] + [
        "x" * 40,
        "ab " * 20,
    ]
    docs = [
        generate_text(rng, prefix_size)
        + apply_random_edits(rng, text, len(text) * edit_percent // 100)
        + generate_text(rng, suffix_size)
        for text in texts
        for edit_percent, prefix_size, suffix_size in [
            (0, 0, 0),
            (5, 9, 0),
            (9, 0, 9),
            (11, 30, 30),
            (25, 3, 3),
        ]
    ]
    docs += [
        texts[3].upper().replace(" ", " ,\n"),
        texts[4][:100],
        texts[4][100:],
        "".join(texts),
    ]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (20, None),
        (21, ""),
        (22, "one"),
    ]
    return with_edge_case_rows(docs), items


def benchmark(spark, items):
    return (
        documents(spark, items).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


def test_bit_parallel_edit_distances_match_reference():
    rng = random.Random(4)
    for _ in range(150):
        pattern = bytes(rng.choices(range(3), k=rng.choice([1, 7, 63, 64, 65, 150])))
        text = bytes(rng.choices(range(3), k=rng.randint(1, 120)))
        assert substring_edit_distance(pattern, text) == (
            expected := reference_edit_distance(pattern, text)
        )
        if len(pattern) <= 64:
            bits = [
                sum(1 << pos for pos, s in enumerate(pattern) if s == k)
                for k in range(3)
            ]
            zeros = np.zeros(1, int)
            lengths = np.array([len(pattern)])
            masks = np.array([bits], np.uint64)
            symbols = np.frombuffer(text, np.uint8)
            assert (
                substring_edit_distances(
                    masks, zeros, lengths, symbols, zeros, len(text)
                )
                == expected
            )


def test_normalises_case_punctuation_and_whitespace():
    assert normalise_texts(pa.array([" It's\tÉTÉ -- 2!\n"])) == ["it s été 2".encode()]


@pytest.mark.parametrize(
    "error_rate, shard_bytes", [(0.1, 1 << 20), (0.0, 1 << 20), (0.2, 500)]
)
def test_finds_exactly_the_matches_within_error_rate(
    spark, planted, error_rate, shard_bytes
):
    docs, items = planted
    matches_df = find_contamination(
        documents(spark, docs),
        benchmark(spark, items),
        error_rate,
        shard_bytes=shard_bytes,
    )
    assert_same_rows(matches_df, matches(docs, items, error_rate))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_preserves_uncontaminated_rows(spark, planted, shard_bytes):
    docs, items = planted
    input_df = documents(spark, docs)
    clean_df = drop_contaminated(
        input_df, benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert clean_df.dtypes == input_df.dtypes and "Join" not in physical_plan(clean_df)
    expected = [row for row in docs if not matches([row], items, 0.1)]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_empty_corpus_or_benchmark_produces_no_matches(spark, planted):
    docs, items = planted
    assert (
        find_contamination(documents(spark, []), benchmark(spark, items)).count() == 0
    )
    assert drop_contaminated(
        documents(spark, docs), benchmark(spark, [])
    ).count() == len(docs)
