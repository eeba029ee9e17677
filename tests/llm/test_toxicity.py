"""Tests for Kneser-Ney language models and toxicity scoring of unseen documents."""

from __future__ import annotations

import random

import pytest

from reelmart.llm.toxicity import KneserNey, drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    generate_abusive_text,
    documents,
    labels,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def copied() -> str:
    return generate_text(random.Random(5), 300)


@pytest.fixture(scope="module")
def model(spark, copied):
    rng = random.Random(6)
    examples = [(generate_text(rng, rng.randint(5, 400)), 0) for _ in range(250)]
    examples += [
        (generate_abusive_text(rng, rng.randint(5, 400)), 1) for _ in range(40)
    ]
    examples += [(f"{copied} zorx grumvex {i}", 1) for i in range(140)] + [
        (None, 0),
        ("", 1),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    label_rows += [(0, 0), (None, 1), (1, None), (2, 7), (10**6, 1)]
    return fit_toxicity(
        documents(spark, [*rows, rows[3], (None, "zorx")]), labels(spark, label_rows)
    )


def test_kneser_ney_matches_hand_computed_example():
    model = KneserNey({(1, 2): 3, (1, 3): 1, (3, 2): 1}, lambda _: 1 / 4, discount=0.5)
    continuation_prob = (2 - 0.5 + 0.5 * 2 / 4) / 3
    assert model.probability(9, 2) == pytest.approx(continuation_prob)
    assert model.probability(1, 2) == pytest.approx(
        (3 - 0.5 + 0.5 * 2 * continuation_prob) / 4
    )


def test_language_model_probabilities_are_positive_and_sum_to_one(model):
    symbols = range(1, len(model.symbols.terms) + 2)
    for language_model in (model.toxic, model.ordinary):
        for context in (0, 1, 2, symbols[-1]):
            probabilities = [
                language_model.probability(context, symbol) for symbol in symbols
            ]
            assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)


def test_classifies_unseen_documents_of_varying_length(spark, model):
    rng = random.Random(7)
    sizes = [3, 20, 100, 1000, 8000] * 6
    texts = [generate_text(rng, size) for size in sizes] + [
        generate_abusive_text(rng, size) for size in sizes
    ]
    texts.append(generate_abusive_text(rng, 100, ["Grumvexed,"]))
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    assert [doc_id for doc_id in sorted(scores) if scores[doc_id] >= 0.5] == [
        *range(len(sizes), len(texts))
    ]


def test_benign_text_from_duplicated_toxic_documents_is_not_flagged(
    spark, model, copied
):
    assert score_toxicity(documents(spark, [(1, copied)]), model).first().score < 0.5


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    rng = random.Random(8)
    rows = with_edge_case_rows(generate_text(rng, 50) for _ in range(5))
    docs = documents(spark, [*rows, (7, "zorx zorx"), (None, "zorx zorx")])
    clean_df = drop_toxic(docs, model)
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), rows)
    blank_scores_df = score_toxicity(documents(spark, [(1, None), (1, " ")]), model)
    assert_same_rows(blank_scores_df, [(1, model.prior, 0.0, 0.0)] * 2)


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_drops_nothing_without_toxic_training_examples(spark, marks):
    docs = documents(spark, [(1, "zorx"), (2, None)])
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, marks))).count() == 2
