"""Tests for curriculum mixing: source targets, repeat limits, weight schedules and output order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from reelmart.llm.curriculum import (
    per_source_schedule,
    round_robin_schedule,
    mix_sources,
    plan_curriculum,
)
from tests.llm.corpora import documents, with_edge_case_rows, split_words
from tests.support import assert_same_rows, physical_plan, collect_rows


def expected_source_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(18)
    rows = with_edge_case_rows("w " * rng.randint(1, 400) for _ in range(400))
    source_weights = {"hot": 40, "B": 9, "a": 1, "é": 5, "🎬": 2, "": 8, None: 3}
    sources = rng.choices([*source_weights], [*source_weights.values()], k=len(rows))
    return [
        *((*row, source) for row, source in zip(rows, sources)),
        (-9, None, "silent"),
    ] * 2


def test_sources_reach_targets_within_repeat_limit(spark, corpus, many_partitions):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_source_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert (
        1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )

    summary = plan_curriculum(
        documents(spark, corpus), round_robin_schedule((3, 7), (2,), (2, 1, 0))
    ).summary()
    assert "Python" not in physical_plan(summary) and "Arrow" not in physical_plan(
        summary
    )
    rows = summary.collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in rows],
        [
            (doc_id, len(split_words(text)), sizes[s], float(targets[s]))
            for doc_id, text, s in corpus
        ],
    )
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.taken == len(row.positions) * row.size <= 3 * row.size
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    spans = sorted((position, row.size) for row in rows for position in row.positions)
    assert [start for start, _ in spans] == [
        *accumulate((size for _, size in spans[:-1]), initial=0)
    ]


def test_source_proportions_follow_weight_schedules(spark, many_partitions):
    rows = [
        (i, "one", ("early", "middle", "late", "unused")[i % 4]) for i in range(4000)
    ]
    schedule = per_source_schedule(
        {"early": (1, 0, 0), "middle": (0, 1, 0), "late": (0, 0, 1)}
    )
    sources = [
        row.source for row in mix_sources(documents(spark, rows), schedule).collect()
    ]
    quarter_counts = [
        Counter(sources[start : start + 1000]) for start in range(0, 4000, 1000)
    ]
    assert quarter_counts == [
        {"early": 750, "middle": 250},
        {"early": 250, "middle": 750},
        {"middle": 750, "late": 250},
        {"middle": 250, "late": 750},
    ]


def test_mix_preserves_rows_and_ignores_input_order_and_partitioning(spark, corpus):
    docs = documents(spark, corpus)
    schedule = round_robin_schedule((3, 7), (2,), (1,))
    mixed_df = mix_sources(docs, schedule)
    assert mixed_df.dtypes == docs.dtypes
    rows = collect_rows(mixed_df.select("doc_id", "text", "source"))
    remixed_df = mix_sources(documents(spark, corpus[::-1], partitions=5), schedule)
    assert rows == collect_rows(remixed_df.select("doc_id", "text", "source"))
    assert Counter(rows) <= Counter(corpus * 3) and Counter(rows) != Counter(corpus)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_samples_nothing_from_empty_or_blank_corpus(spark, rows):
    summary = plan_curriculum(
        documents(spark, rows), round_robin_schedule((1,))
    ).summary()
    assert_same_rows(
        summary.select("doc_id", "target", "taken"), [(r[0], 0.0, 0) for r in rows]
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        round_robin_schedule((1, -1))


def test_hot_key_is_spread_across_partitions(spark, many_partitions, monkeypatch):
    monkeypatch.setattr("reelmart.llm.curriculum.HOT_KEY_USES", 100)
    rows = [(i if i % 4 == 0 else 1, "two words", "a") for i in range(800)]
    mixed_df = mix_sources(
        documents(spark, rows, partitions=16), round_robin_schedule((1,))
    )
    assignments = mixed_df.selectExpr(
        "doc_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(row[0] for row in rows)
    assert max(Counter(row.task for row in assignments).values()) < 250
