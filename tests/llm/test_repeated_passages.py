"""Tests for repeated passage removal against an in-memory index of all word n-grams."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow as pa
import pytest

from reelmart.llm.repeated_passages import (
    build_chunk_requests,
    remove_repeated_passages,
)
from reelmart.session import overridden
from tests.llm.corpora import documents, generate_text, with_edge_case_rows, split_words
from tests.support import assert_same_rows


def expected_cleaned_rows(rows: list[tuple], width: int) -> list[tuple]:
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram, result = {}, []
    for rank, doc_id, words in sorted(ranked, key=lambda row: row[0]):
        removed = set()
        for pos in range(len(words) - width + 1):
            if (
                min_rank_by_ngram.setdefault(tuple(words[pos : pos + width]), rank)
                < rank
            ):
                removed.update(range(pos, pos + width))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), len(removed), spans, cleaned_text))
    return result


def test_passage_removal_matches_hand_computed_example(spark):
    rows = [
        (3, "x b\tc d e y"),
        (1, "a b c d a b c"),
        (2, "c d e B c d"),
        (4, "xa b c"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 3).select("doc_id", "text"),
        [(1, "a b c d a b c"), (2, "c d e B c d"), (3, "x y"), (4, "xa b c")],
    )


@pytest.mark.parametrize("shard_bytes, passes", [(1 << 22, 1), (3000, 3)])
def test_removes_only_repeated_passages(spark, shard_bytes, passes):
    rng = random.Random(19)
    passages = [generate_text(rng, size) for size in (12, 13, 14, 31, 44, 45, 200)] + [
        "la " * 60
    ]
    texts = []
    for _ in range(120):
        words = split_words(rng.choice(passages))
        excerpt = words[rng.randrange(3) : len(words) - rng.randrange(len(words) // 3)]
        texts.append(
            generate_text(rng, rng.randrange(70))
            + " ".join(excerpt)
            + " "
            + passages[3]
        )
    rows = with_edge_case_rows([*texts, *passages, *[texts[0]] * 60])
    result = remove_repeated_passages(documents(spark, rows), 13, shard_bytes, passes)
    assert_same_rows(result, expected_cleaned_rows(rows, 13))


@pytest.mark.parametrize("width", [1, 9])
def test_finds_all_densely_overlapping_repeats(spark, width):
    rng = random.Random(width)
    words = ["a", "aa", "é"]
    texts = (" ".join(rng.choices(words, k=rng.randrange(150))) for _ in range(200))
    rows = [(rng.choice([None, *range(150)]), text) for text in texts]
    result = remove_repeated_passages(documents(spark, rows), width, shard_bytes=2000)
    assert_same_rows(result, expected_cleaned_rows(rows, width))


def test_passage_in_every_shard_is_processed_in_bounded_batches():
    doc_ids = random.Random(3).sample(range(1000), 1000)
    bucket = (
        pa.record_batch(
            {"shard": [doc_id], "hash": [[7]], "doc_id": [[doc_id]], "stretch": [[0]]}
        )
        for doc_id in doc_ids
    )
    batches = list(build_chunk_requests(bucket, at_once=30))
    requests = pa.Table.from_batches(batches).to_pylist()
    assert max(map(len, batches)) <= 30
    assert sorted(request["shard"] for request in requests) == list(range(1, 1000))
    assert all(request["doc_id"] < request["shard"] for request in requests)


def test_finds_repeats_across_arrow_batches(spark):
    rng = random.Random(4)
    doc_ids = [None, 0, 0, *range(150)] * 2
    rows = [
        (doc_id, "a b c " + generate_text(rng, 2))
        for doc_id in rng.sample(doc_ids, len(doc_ids))
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = remove_repeated_passages(
            documents(spark, rows), 3, shard_bytes=60, passes=1
        )
        assert_same_rows(result, expected_cleaned_rows(rows, 3))


def test_deduplicates_very_long_text_with_very_long_word(spark):
    text = " ".join(map(str, range(300_000))) + " " + "y" * 2_000_000
    result = remove_repeated_passages(documents(spark, [(1, text), (2, f"new {text}")]))
    assert_same_rows(result.select("doc_id", "n_removed"), [(1, 0), (2, 300_001)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_or_blank_corpus(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        expected_cleaned_rows(rows, 13),
    )
