"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

A document's score increases with the difference between its two per-word log-likelihoods. Both
models back off to counts pooled over the two classes, so an n-gram unseen in one class still gets
a small nonzero probability there.

Abusive terms make up only 1-2% of words and toxic examples are scarce, so sampling noise in the
remaining words would dominate the signal. The vocabulary is therefore limited to words and stems
that clearly discriminate between the classes. All other words map to one out-of-vocabulary symbol.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    sqrt,
    when,
    xxhash64,
)

from reelmart.llm.batches import to_struct_array, map_slices, per_text
from reelmart.llm.corpus import materialize_step
from reelmart.llm.words import TokenizedTexts
from reelmart.storage.scratch import short_lived

STEM_LENGTHS = (4, 5, 6, 7)
START, OTHER = 0, 1

# Punctuation to strip from both ends of a word.
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
# Suffix that marks a stem. Words never contain spaces, so stems cannot collide with words.
_STEM_MARKER = " "
_NUM_MINHASHES = 4
_CONFIDENCE_Z_SCORE = 3.0

NGram = tuple[int, ...]


class KneserNey:
    """An interpolated Kneser-Ney model (Chen and Goodman, 1999) with base distribution ``base``."""

    def __init__(
        self,
        counts: Mapping[NGram, int],
        base: Callable[[int], float],
        discount: float = 0.75,
    ):
        self._base, self._discount = base, discount
        self._counts = Counter(counts)
        # Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
        while counts := Counter(ngram[1:] for ngram in counts if len(ngram) > 1):
            self._counts.update(counts)
        self._totals = Counter()
        self._followers = Counter()
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._followers[ngram[:-1]] += 1

    def probability(self, *ngram: int) -> float:
        """Return the probability of the last symbol given the preceding symbols."""
        context = ngram[:-1]
        backoff_prob = self.probability(*ngram[1:]) if context else self._base(ngram[0])
        if not self._totals[context]:
            return backoff_prob
        discounted = max(self._counts[ngram] - self._discount, 0)
        return (
            discounted + self._discount * self._followers[context] * backoff_prob
        ) / self._totals[context]


def _normalise_terms(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


@dataclass(frozen=True)
class SymbolEncoder:
    """Encodes words as symbols by exact vocabulary match, falling back to the longest known stem."""

    terms: pa.Array
    order: int

    @property
    def shape(self) -> tuple[int, ...]:
        """The shape of an array of all possible n-grams, whose flat indices are the n-gram codes."""
        return (len(self.terms) + 2,) * self.order

    def ngram_codes(self, words: TokenizedTexts) -> np.ndarray:
        """Return the code of the n-gram ending at each word."""
        terms = _normalise_terms(words.vocabulary)
        stems = (
            pc.utf8_slice_codeunits(terms, 0, length)
            for length in reversed(STEM_LENGTHS)
        )
        candidates = [
            terms,
            *(pc.binary_join_element_wise(stem, _STEM_MARKER, "") for stem in stems),
        ]
        term_ids = pc.coalesce(
            *(pc.index_in(candidate, self.terms) for candidate in candidates)
        )
        symbols = pc.add(term_ids, 2).fill_null(OTHER).to_numpy()[words.ids]
        positions = np.arange(len(words)) - words.offsets[words.text_nos]
        history = [
            np.where(positions >= n, np.roll(symbols, n), START)
            for n in range(self.order)
        ]
        return np.ravel_multi_index(history[::-1], self.shape)

    def ngrams(self, codes: Sequence[int]) -> list[NGram]:
        """Decode ``codes`` into n-grams."""
        indices = np.unravel_index(np.asarray(codes, np.int64), self.shape)
        return list(zip(*(symbols.tolist() for symbols in indices)))


class ToxicityModel:
    """The toxic and non-toxic language models, with the toxic class prior from the training data."""

    def __init__(
        self,
        symbols: SymbolEncoder,
        toxic: Counter[NGram],
        ordinary: Counter[NGram],
        prior: float,
    ):
        self.symbols, self.prior = symbols, prior
        uniform_prob = 1 / (len(symbols.terms) + 1)
        pooled_model = KneserNey(toxic + ordinary, lambda _: uniform_prob)
        self.toxic = KneserNey(toxic, pooled_model.probability)
        self.ordinary = KneserNey(ordinary, pooled_model.probability)

    def log_likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's per-word natural log-likelihood under both models; 0 if it has no words."""
        words = TokenizedTexts(texts)
        inverse, codes = pd.factorize(self.symbols.ngram_codes(words))
        ngrams = self.symbols.ngrams(codes)
        lengths = np.maximum(np.diff(words.offsets), 1)

        def mean_log_prob(model: KneserNey) -> np.ndarray:
            log_probs = np.log([model.probability(*ngram) for ngram in ngrams])
            return np.bincount(words.text_nos, log_probs[inverse], len(texts)) / lengths

        return to_struct_array(
            toxic=mean_log_prob(self.toxic), ordinary=mean_log_prob(self.ordinary)
        )


def _compute_minhashes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield MinHashes of each document's word trigrams; near-duplicates likely share at least one."""
    words = TokenizedTexts(pc.binary_join_element_wise("^ ^", batch["text"], "$", " "))
    hashes = words.window_hashes(3)
    doc_starts = words.offsets[:-1] - 2 * np.arange(len(batch))
    for i in range(_NUM_MINHASHES):
        minhashes = np.minimum.reduceat(hashes << np.uint64(8 * i), doc_starts).view(
            np.int64
        )
        yield batch.select(["doc_id", "label"]).append_column(
            "sketch", pa.array(minhashes)
        )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample at most ``max_docs`` labelled documents, keeping one per group of near-duplicates.

    Without deduplication, every rare word in a heavily duplicated document would look typical of
    its class.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    sample = materialize_step(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
        "sample",
    )
    schema = f"doc_id {dict(sample.dtypes)['doc_id']}, label int, sketch long"
    buckets = map_slices(sample, _compute_minhashes, schema).groupBy("label", "sketch")
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    deduped_ids = materialize_step(
        min_id_counts.where(col("count") >= _NUM_MINHASHES).select("doc_id"),
        "originals",
    )
    return sample.join(broadcast(deduped_ids), "doc_id")


def _count_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(batch["text"])
    terms = _normalise_terms(words.vocabulary).dictionary_encode()
    vocab_size = max(len(terms.dictionary), 1)
    doc_term_pairs = pd.unique(
        words.text_nos * vocab_size + terms.indices.to_numpy()[words.ids]
    )
    is_toxic = batch["label"].to_numpy()[doc_term_pairs // vocab_size] == 1
    toxic, ordinary = (
        np.bincount(doc_term_pairs[mask] % vocab_size, minlength=len(terms.dictionary))
        for mask in (is_toxic, ~is_toxic)
    )
    yield pa.record_batch(
        {"term": terms.dictionary, "toxic": toxic, "ordinary": ordinary}
    )


def _wilson_lower_odds(successes: Column, failures: Column) -> Column:
    """Return the odds at the lower bound of the Wilson score interval for a proportion."""
    margin = _CONFIDENCE_Z_SCORE * sqrt(
        successes / (successes + failures) * failures + _CONFIDENCE_Z_SCORE**2 / 4
    )
    return (successes + _CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
        failures + _CONFIDENCE_Z_SCORE**2 / 2 + margin
    )


def _select_discriminative_terms(
    sample: DataFrame, min_lift: float, max_terms: int
) -> pa.Array:
    """Select the words and stems at least ``min_lift`` times as frequent in one class as the other.

    Lift is measured at the lower bound of its confidence interval.
    """
    sums = [F.sum(name).alias(name) for name in ("toxic", "ordinary")]
    counts = map_slices(
        sample, _count_terms, "term string, toxic long, ordinary long", 8 << 20
    )
    counts = materialize_step(
        counts.where(F.length("term") <= 64).groupBy("term").agg(*sums), "terms"
    )
    total_toxic, total_ordinary = counts.agg(*sums).first()
    if not total_toxic or not total_ordinary:
        return pa.array([], pa.string())
    stems = (
        when(F.length("term") >= n, concat(left("term", lit(n)), lit(_STEM_MARKER)))
        for n in STEM_LENGTHS
    )
    candidates = explode(array("term", *stems)).alias("term")
    counts = (
        counts.select(candidates, "toxic", "ordinary")
        .dropna()
        .groupBy("term")
        .agg(*sums)
    )
    toxic = col("toxic")
    ordinary = col("ordinary")
    base_odds = total_toxic / total_ordinary
    lift = greatest(
        _wilson_lower_odds(toxic, ordinary) / base_odds,
        _wilson_lower_odds(ordinary, toxic) * base_odds,
    )
    top_terms = (
        counts.where(lift >= min_lift).orderBy(lift.desc(), "term").limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    min_lift: float = 5.0,
    max_terms: int = 2000,
    max_docs: int = 200_000,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 1 (toxic) or 0 in ``labels``.

    At most ``max_docs`` labelled ids are used, sampled by hash. The vocabulary holds at most
    ``max_terms`` words and stems, which together with ``order`` bounds the model size. Null ids and
    other labels are ignored, and an id with conflicting labels counts as toxic. If either class has
    no examples, the model scores every text by the class prior alone.
    """
    with short_lived(docs.sparkSession):
        sample = _sample_training_docs(docs, labels, max_docs)
        encoder = SymbolEncoder(
            _select_discriminative_terms(sample, min_lift, max_terms), order
        )

        def count_ngrams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            words = TokenizedTexts(batch["text"])
            label_column = {"label": batch["label"].take(words.text_nos)}
            table = pa.table({**label_column, "code": encoder.ngram_codes(words)})
            counts = table.group_by(["label", "code"], False).aggregate(
                [([], "count_all")]
            )
            yield from counts.to_batches()

        ngrams = map_slices(
            sample, count_ngrams, "label int, code long, count_all long"
        )
        ngrams = ngrams.groupBy("label", "code").agg(F.sum("count_all")).collect()
        class_sizes = Counter(dict(sample.groupBy("label").count().collect()))

    counts = {0: Counter(), 1: Counter()}
    for (label, _, count), ngram in zip(
        ngrams, encoder.ngrams([row.code for row in ngrams])
    ):
        counts[label][ngram] = count
    return ToxicityModel(
        encoder, counts[1], counts[0], (class_sizes[1] + 1) / (class_sizes.total() + 3)
    )


def _score_column(docs: DataFrame, model: ToxicityModel, typical_words: int) -> Column:
    def score_texts(texts: pa.Array) -> pa.StructArray:
        toxic, ordinary = (
            field.to_numpy() for field in model.log_likelihoods(texts).flatten()
        )
        log_odds = math.log(model.prior / (1 - model.prior)) + typical_words * (
            toxic - ordinary
        )
        score = np.exp(-np.logaddexp(0, -log_odds))
        return to_struct_array(
            score=score, toxic_likelihood=toxic, ordinary_likelihood=ordinary
        )

    schema = "score double, toxic_likelihood double, ordinary_likelihood double"
    return per_text(docs.sparkSession, score_texts, schema)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, typical_words: int = 200
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and both per-word log-likelihoods for each row.

    The score is the probability that a text of ``typical_words`` words with the same per-word
    likelihoods is toxic, so it does not grow with length. Null, empty and blank texts get the
    model's prior. Duplicate rows and null ids each produce an output row, other columns are
    ignored, and empty input gives an empty result.
    """
    scored = docs.select(
        "doc_id", _score_column(docs, model, typical_words).alias("scores")
    )
    return scored.select("doc_id", "scores.*")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    typical_words: int = 200,
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    return docs.where(_score_column(docs, model, typical_words)["score"] < threshold)
