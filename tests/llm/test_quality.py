"""Tests for the quality classifier, line rules and line-level conditional random field (CRF)."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.chain_crf import UNKNOWN_LABEL, ChainCrf
from reelmart.llm.line_rules import RULE_MODEL, fit_line_model, classify_lines
from reelmart.llm.quality_classifier import (
    extract_document_features,
    extract_text_features,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    documents,
    labels,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

# Transformations that turn synthetic prose into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: "### ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(len(words) // 8)),
]


@pytest.fixture(scope="module")
def examples() -> list[tuple[str, int]]:
    rng = random.Random(13)
    positives = [(generate_text(rng, rng.randint(60, 500)), 1) for _ in range(160)]
    negatives = [
        (corrupt(split_words(generate_text(rng, 200))), 0)
        for corrupt in TEXT_CORRUPTIONS
        for _ in range(12)
    ]
    return rng.sample(positives + negatives, 208)


def test_scores_match_reference_quadratic_discriminant_and_generalise(spark, examples):
    texts, true_labels = map(np.array, zip(*examples))
    features = extract_document_features(documents(spark, enumerate(texts.tolist())))
    label_rows = [
        *enumerate(true_labels[:140].tolist()),
        (None, 0),
        (141, None),
        (142, 5),
        (0, int(true_labels[0])),
    ]
    scored_rows = collect_rows(
        score_quality(features, fit_quality(features, labels(spark, label_rows), 0.3))
    )

    vectors = extract_text_features(pa.array(texts))
    log_densities = []
    for label in (0, 1):
        class_vectors = vectors[:140][true_labels[:140] == label]
        shrinkage_target = np.diag(np.maximum(vectors[:140].var(axis=0), 1e-4))
        covariance = 0.7 * np.cov(class_vectors.T, bias=True) + 0.3 * shrinkage_target
        centred = vectors - class_vectors.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        log_densities.append(
            np.log(len(class_vectors) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    scores = np.array([score for _, score in sorted(scored_rows)])
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), rel=1e-5
    )
    assert ((scores >= 0.3) == true_labels)[140:].all()


@pytest.mark.parametrize("known, score", [([], 0.5), ([(2**62, 1)], 2 / 3)])
def test_edge_case_rows_fall_back_to_prior_when_class_is_missing(spark, known, score):
    rows = with_edge_case_rows("abcde")
    features = extract_document_features(documents(spark, rows))
    scores = score_quality(features, fit_quality(features, labels(spark, known)))
    assert_same_rows(scores, [(doc_id, score) for doc_id, _ in rows])


def path_score(model: ChainCrf, features: np.ndarray, path: tuple[int, ...]) -> float:
    transition_score = sum(model.transitions[pair] for pair in pairwise(path))
    return float(features @ model.weights @ path + transition_score)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(14)
    for _ in range(20):
        model = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
        offsets, features = np.array([0, 0, 1, 8, 8, 11]), rng.normal(size=(11, 3))
        best_paths = [
            max(
                product((0, 1), repeat=stop - start),
                key=lambda p: path_score(model, features[start:stop], p),
            )
            for start, stop in pairwise(offsets)
        ]
        assert model.decode(features, offsets).tolist() == [
            bool(x) for path in best_paths for x in path
        ]


def test_fitting_maximises_regularised_likelihood_of_observed_labels():
    rng = np.random.default_rng(15)
    lengths = np.array([1, 5, 3, 4])
    features = rng.normal(size=(13, 2))
    observed = rng.choice([0, 1, UNKNOWN_LABEL], 13)

    def objective(parameters: np.ndarray) -> float:
        model = ChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
        log_likelihood = 0.0
        for start, stop in pairwise([0, *np.cumsum(lengths)]):
            paths = np.array([*product((0, 1), repeat=stop - start)])
            weights = np.exp(
                [path_score(model, features[start:stop], tuple(path)) for path in paths]
            )
            is_consistent = (
                (paths == observed[start:stop])
                | (observed[start:stop] == UNKNOWN_LABEL)
            ).all(axis=1)
            log_likelihood += np.log(weights[is_consistent].sum() / weights.sum())
        return log_likelihood - parameters @ parameters / 2

    fitted = ChainCrf(np.zeros(2), np.zeros((2, 2))).fitted(
        features, observed, lengths, steps=300
    )
    optimum = np.append(fitted.weights, fitted.transitions)
    perturbations = 0.01 * np.vstack([np.eye(6), -np.eye(6)])
    assert all(
        objective(optimum + delta) < objective(optimum) for delta in perturbations
    )


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        pos for pos, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeat_positions = {pos + offset for pos in repeat_starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    )


def test_base_counts_match_reference(spark):
    rng = random.Random(16)
    fragments = ["a", "b", "é#", "<>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150))
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows)
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    classified_df = classify_lines(docs, fit_line_model(docs))
    assert_same_rows(
        classified_df.select("doc_id", *columns),
        [(k, *base_counts(t)) for k, t in rows],
    )
    assert classified_df.where("kept AND base_failed").isEmpty()


def test_fitted_model_keeps_prose_and_strips_boilerplate(spark, examples):
    docs = documents(spark, enumerate(text for text, _ in examples))
    model = fit_line_model(docs)
    assert not np.allclose(model.weights, RULE_MODEL.weights)
    classified_df = classify_lines(docs, model).select("doc_id", "kept")
    assert_same_rows(
        classified_df,
        [(doc_id, bool(label)) for doc_id, (_, label) in enumerate(examples)],
    )

    rng = random.Random(17)
    first, second = (generate_text(rng, 36).replace("\n", " ") for _ in range(2))
    menu = "HOME | NEWS | SHOP\nMore\nLog in"
    page = f"{menu}\n{first}\nPart two\n{second}\n{first}\nAll rights reserved."
    result = classify_lines(documents(spark, [(1, page)]), model).first()
    assert result.content == f"{first}\nPart two\n{second}"


def test_empty_corpus_produces_no_scores_or_classifications(spark):
    docs = documents(spark, [])
    features = extract_document_features(docs)
    assert (
        score_quality(features, fit_quality(features, labels(spark, []))).count() == 0
    )
    assert classify_lines(docs, fit_line_model(docs)).count() == 0
