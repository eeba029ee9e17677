"""Tests for lattice likelihoods against brute-force enumeration of segmentations."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelmart.llm.corpus import resolve_tokenizer_path
from reelmart.llm.likelihood import score_likelihood
from reelmart.llm.subword_lattice import Lattice, UnigramModel
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows

PIECES = [
    " ",
    " k",
    " ka",
    "a",
    "k",
    "ka",
    "kal",
    "lo",
    "alo",
    "o",
    "é",
    "sé",
    "xx",
    "xxx",
    "a k",
]
MODEL = UnigramModel.of({piece.encode(): 1.0 + i for i, piece in enumerate(PIECES)})


def enumerate_segmentations(text: bytes) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for piece_id, piece in enumerate(MODEL.pieces):
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def test_forward_backward_matches_brute_force():
    words = ["ka", "kalo", "kakalosé", "x" * 9, "?", "漢a"]
    counts = np.array([1, 2, 3, 4, 5, 6])
    marginals = []
    piece_counts = np.zeros(len(MODEL.probabilities))
    for word, count in zip(words, counts):
        segmentations = enumerate_segmentations(f" {word}".encode())
        path_probs = {
            path: MODEL.probabilities[[*path]].prod() for path in segmentations
        }
        marginals.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            np.add.at(piece_counts, [*path], count * probability / marginals[-1])
    lattice = Lattice(pa.array(words), MODEL)
    assert lattice.log_probabilities() == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(counts) == pytest.approx(piece_counts)


def test_very_long_word_does_not_underflow():
    words = pa.array(["x" * 2000 * repeats for repeats in (1, 2, 3)])
    short, medium, long = Lattice(words, MODEL).log_probabilities()
    assert long - medium == pytest.approx(medium - short) and long < -5000


def test_pretrained_vocabulary_scores_real_word_above_scrambled_word():
    model = UnigramModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    real, scrambled = Lattice(
        pa.array(["because", "ebcuaes"]), model
    ).log_probabilities()
    assert model.probabilities.sum() == pytest.approx(1) and scrambled + 5 < real < 0


def expected_scores(rows: list[tuple], is_train) -> list[tuple]:
    doc_words = [split_words(ascii_lower(text)) for _, text in rows]
    counts = Counter(
        w
        for (doc_id, _), words in zip(rows, doc_words)
        if is_train(doc_id)
        for w in words
    )
    n_eos = sum(is_train(doc_id) for doc_id, _ in rows)
    model = MODEL
    total = counts.total() + n_eos
    vocab_size = len(counts) + bool(n_eos)
    if n_eos:
        lattice = Lattice(pa.array([*counts], pa.string()), MODEL)
        piece_counts = np.append(
            lattice.expected_counts(np.array([*counts.values()]))[:-1], n_eos
        )
        model = UnigramModel(
            MODEL.pieces,
            0.1 * MODEL.probabilities + 0.9 * piece_counts / piece_counts.sum(),
        )
    result = []
    for (doc_id, _), words in zip(rows, doc_words):
        freqs = [*(counts[word] for word in words), n_eos]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (vocab_size + 1)))
            for count in freqs
        )
        log_probs = Lattice(pa.array(words, pa.string()), model).log_probabilities()
        score = float(log_probs.sum() + np.log(model.probabilities[-1])) / math.log(10)
        result.append(
            (
                doc_id,
                not is_train(doc_id),
                len(freqs),
                sum(map(bool, freqs)),
                total,
                base_score,
                score,
            )
        )
    return result


@pytest.mark.parametrize("max_broadcast_words", [1, 500, 1 << 21])
def test_document_scores_match_reference(spark, max_broadcast_words):
    rng = random.Random(20)
    rows = with_edge_case_rows(
        generate_text(rng, rng.randrange(200)) for _ in range(50)
    )
    docs = documents(spark, rows)
    is_train = col("doc_id") % 3 != 0
    result = score_likelihood(
        docs, MODEL, is_train, max_broadcast_words=max_broadcast_words
    )
    assert_same_rows(
        result,
        expected_scores(rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, "held out")], [(0, "held out"), (1, None)], [(1, "")]]
)
def test_scores_are_defined_without_training_words(spark, rows):
    result = score_likelihood(documents(spark, rows), MODEL, col("doc_id") > 0)
    assert_same_rows(result, expected_scores(rows, lambda doc_id: doc_id > 0))
