"""Scalability tests for counting item triples."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from reelmart.operators import cooccurrence
from reelmart.storage.scratch import materialize
from tests.support import assert_same_rows, make_dataframe, count_shuffled_rows


@pytest.mark.parametrize("hot", [[], [33, 35]])
def test_infrequent_triples_are_not_shuffled(spark, monkeypatch, hot):
    monkeypatch.setattr(
        cooccurrence, "hot_values", lambda df, column: hot, raising=False
    )
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(40), 16)) for _ in range(100)]
    counts = Counter(triple for items in baskets for triple in combinations(items, 3))
    df = make_dataframe(
        spark,
        "basket thing",
        [(i, x) for i, items in enumerate(baskets) for x in items],
    )
    itemsets = cooccurrence.FrequentItemsets(df, ["basket"], "thing", min_support=12)
    triples = itemsets.triples(materialize(itemsets.pairs(), "pairs"))
    assert count_shuffled_rows(triples) < len(counts) / 3
    assert_same_rows(triples, [(*triple, n) for triple, n in counts.items() if n >= 12])
