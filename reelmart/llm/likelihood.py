"""Score documents by their marginal probability under a subword unigram model.

A text's probability is the sum over all its segmentations into the pieces of an existing
vocabulary, computed with the forward algorithm in log space. No piece spans two words, so the sum
factorises over words, and the lattice of each distinct word in the corpus is evaluated only once.

Piece probabilities are initialised from the vocabulary's scores. One expectation step over all
training words adapts them to the corpus; the vocabulary itself never changes. A word unigram model
with additive smoothing is also computed as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from reelmart.llm.batches import to_list_array, to_struct_array, map_slices
from reelmart.llm.corpus import materialize_step
from reelmart.llm.subword_lattice import Lattice, UnigramModel
from reelmart.llm.words import TokenizedTexts
from reelmart.operators.joins import skew_join

_TEXT_BATCH_BYTES = 6 << 20
_LATTICE_BATCH_BYTES = 128 << 10
_MAX_BROADCAST_WORD_LENGTH = 32
_WORD_VALUE_COLUMNS = ("known", "base_score", "score")


def _count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    is_training = batch["trains"].to_numpy(zero_copy_only=False)[words.text_nos]
    vocab_size = len(words.vocabulary)
    counts = {"uses": words.ids, "training_uses": words.ids[is_training]}
    counts = {
        name: np.bincount(ids, minlength=vocab_size) for name, ids in counts.items()
    }
    yield pa.record_batch({"text": words.vocabulary, **counts})


def _adapt_model(
    model: UnigramModel, word_counts: DataFrame, n_docs: int, weight: float
) -> UnigramModel:
    """Interpolate the model with expected training piece frequencies, weighted by ``weight``."""
    if not n_docs or not weight:
        return model

    def compute_expected_counts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        counts = Lattice(batch["text"], model).expected_counts(
            batch["training_uses"].to_numpy()
        )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    train_words = word_counts.where("training_uses > 0")
    expected = map_slices(
        train_words,
        compute_expected_counts,
        "piece long, uses double",
        _LATTICE_BATCH_BYTES,
    )
    expected = expected.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.append(np.zeros(len(model.pieces)), n_docs)
    counts[expected["piece"].to_numpy()] = expected["uses"].to_numpy()
    return UnigramModel(
        model.pieces,
        (1 - weight) * model.probabilities + weight * counts / counts.sum(),
    )


def _compute_lattice_scores(word_counts: DataFrame, model: UnigramModel) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        log_probs = Lattice(batch["text"], model).log_probabilities()
        yield batch.append_column("score", pa.array(log_probs / math.log(10)))

    schema = "text string, uses long, training_uses long, score double"
    return map_slices(word_counts, score_batch, schema, _LATTICE_BATCH_BYTES)


def _sum_over_words(
    docs: DataFrame, word_scores: DataFrame, is_common: Column
) -> DataFrame:
    """Compute ``n_words`` and sum ``_WORD_VALUE_COLUMNS`` over the words of each row in ``docs``.

    Common words are looked up in a broadcast table, so only the remaining words are joined.
    """
    lookup_table = (
        word_scores.where(is_common)
        .select("text", *_WORD_VALUE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(lookup_table)

    def sum_common_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        lookup_indices = (
            pc.index_in(words.vocabulary, lookup_bc.value["text"])
            .fill_null(-1)
            .to_numpy()
        )
        text_indices, word_ids, counts = words.counts_per_text()
        matched = lookup_indices[word_ids] >= 0
        sums = {
            name: np.bincount(
                text_indices[matched],
                lookup_bc.value[name].to_numpy()[lookup_indices[word_ids[matched]]]
                * counts[matched],
                len(batch),
            ).astype(float)
            for name in _WORD_VALUE_COLUMNS
        }
        rare_words = to_struct_array(
            text=words.vocabulary.take(word_ids[~matched]), n=counts[~matched]
        )
        rare_words = to_list_array(
            rare_words,
            np.searchsorted(text_indices[~matched], np.arange(len(batch) + 1)),
        )
        passthrough = {name: batch[name] for name in ("doc_id", "trains")}
        yield pa.record_batch(
            {
                **passthrough,
                "n_words": np.diff(words.offsets),
                **sums,
                "rare": rare_words,
            }
        )

    schema = (
        f"doc_id {dict(docs.dtypes)['doc_id']}, trains boolean, n_words long, known double, "
        "base_score double, score double, rare array<struct<text: string, n: long>>"
    )
    partial_sums = map_slices(docs, sum_common_words, schema, _TEXT_BATCH_BYTES)
    partial_sums = materialize_step(
        partial_sums.withColumn("row", monotonically_increasing_id()), "common-words"
    )
    lookup_bc.destroy()

    rare_words = skew_join(
        partial_sums.select("row", inline("rare")),
        word_scores.where(~is_common),
        "text",
    )
    sums = (
        F.sum(col("n") * col(name)).alias(f"rare_{name}")
        for name in _WORD_VALUE_COLUMNS
    )
    rare_sums = materialize_step(rare_words.groupBy("row").agg(*sums), "rare-words")
    totals = {
        name: col(name) + zeroifnull(f"rare_{name}") for name in _WORD_VALUE_COLUMNS
    }
    return partial_sums.join(rare_sums, "row", "left").withColumns(totals)


def score_likelihood(
    docs: DataFrame,
    vocabulary: UnigramModel,
    is_training: Column,
    adaptation: float = 0.9,
    smoothing: float = 0.1,
    max_broadcast_words: int = 1 << 21,
) -> DataFrame:
    """Score the full text of every document, training on the rows where ``is_training`` is true.

    ASCII letters are lowercased. A text's tokens are its words plus one end token. Each output row
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens), and the log10 probability under the word model
    (``base_score``) and the subword model (``score``). An ``adaptation`` of 0 leaves the
    vocabulary's scores unchanged.

    A null or empty text consists of the end token only, and a null ``is_training`` is treated as
    false. Duplicate rows and null ids are each counted and scored. Other columns are ignored.
    Without training rows all training counts are 0, and empty input produces an empty result.

    A word is broadcast only if its relative frequency is at least ``1 / max_broadcast_words``,
    which caps the broadcast table at ``max_broadcast_words`` rows. This keeps hot keys out of the
    join and does not affect the result.
    """
    if not 0 <= adaptation < 1 or smoothing <= 0:
        raise ValueError(
            "adaptation must be at least 0 and below 1, and smoothing above 0"
        )
    docs = docs.select("doc_id", "text", is_training.eqNullSafe(True).alias("trains"))
    schema = "text string, uses long, training_uses long"
    sums = [F.sum(name).alias(name) for name in ("uses", "training_uses")]
    word_counts = map_slices(
        docs.drop("doc_id"), _count_words, schema, _TEXT_BATCH_BYTES
    )
    word_counts = materialize_step(
        word_counts.groupBy("text").agg(*sums), "word-counts"
    )

    is_known = col("training_uses") > 0
    n_train_docs = docs.where("trains").count()
    totals = word_counts.agg(*sums, count_if(is_known)).first()
    n_words, n_train_words, n_known = (total or 0 for total in totals)
    n_train_tokens = n_train_words + n_train_docs
    vocab_size = n_known + bool(n_train_docs)
    model = _adapt_model(vocabulary, word_counts, n_train_docs, adaptation)

    def compute_base_score(count: Column) -> Column:
        return log10(
            (count + smoothing) / (n_train_tokens + smoothing * (vocab_size + 1))
        )

    word_scores = _compute_lattice_scores(word_counts, model).withColumns(
        {
            "known": is_known.cast("double"),
            "base_score": compute_base_score(col("training_uses")),
        }
    )
    is_frequent = col("uses") >= n_words / max_broadcast_words
    is_common = is_frequent & (octet_length("text") <= _MAX_BROADCAST_WORD_LENGTH)
    return _sum_over_words(
        docs, materialize_step(word_scores, "word-scores"), is_common
    ).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        (col("n_words") + 1).alias("n_tokens"),
        (col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + compute_base_score(lit(n_train_docs))).alias("base_score"),
        (col("score") + math.log10(model.probabilities[-1])).alias("score"),
    )
