"""Queries that run each corpus operator on its full input table in a Parquet data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from reelmart.llm.corpus import is_held_out, read_table, resolve_tokenizer_path
from reelmart.llm.curriculum import round_robin_schedule, plan_curriculum
from reelmart.llm.decontamination import find_contamination
from reelmart.llm.likelihood import score_likelihood
from reelmart.llm.line_rules import fit_line_model, classify_lines
from reelmart.llm.quality_classifier import (
    extract_document_features,
    fit_quality,
    score_quality,
)
from reelmart.llm.repeated_passages import remove_repeated_passages
from reelmart.llm.simhash import near_duplicate_groups
from reelmart.llm.subword_lattice import UnigramModel
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.toxicity import fit_toxicity, score_toxicity
from reelmart.llm.warc import read_warc, write_warc
from reelmart.storage.scratch import scratch_folder

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
TOKENIZER, END_ID = "word_bpe_49k.json", 1
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
# Source weights at the start and end of training. Their means (5, 2 and 1) set the mixing ratios.
SCHEDULES = ((3, 7), (2, 2), (1.5, 0.5))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(CLASSIFIER_FOLDS))
    return labels.select("doc_id", col(label_col).alias("label"))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = is_held_out(CLASSIFIER_FOLDS).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)


def write_and_check_tokens(
    docs: DataFrame,
    folder: str | None = None,
    order_by: Sequence[Column] | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    spark = docs.sparkSession
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    folder = folder or scratch_folder(spark, "tokens")
    write_token_files(docs, folder, tokenizer_path, END_ID, order_by, word_by_word=True)
    stored_tokens = read_token_files(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing one edit per ten bytes."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    folder = folder or scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of five folds and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(docs, model), threshold=0.5)


def token_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, ordered by id, and read them back."""
    docs = read_table(spark, data_dir, "documents")
    return write_and_check_tokens(docs, folder, tokenizer_dir=tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on four of five folds and score every document."""
    features = extract_document_features(read_table(spark, data_dir, "documents"))
    model = fit_quality(features, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(features, model), threshold=0.3)


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's lines and flag whether it has enough content to keep."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified_docs = classify_lines(docs, fit_line_model(docs))
    return classified_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to ``SCHEDULES`` and report each document's usage and position."""
    docs = read_table(spark, data_dir, "documents")
    return plan_curriculum(docs, round_robin_schedule(*SCHEDULES)).summary()


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Adapt a subword unigram model on nine of ten folds and score every document's likelihood."""
    vocabulary = UnigramModel.load(
        resolve_tokenizer_path(SUBWORD_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return score_likelihood(docs, vocabulary, ~is_held_out(LANGUAGE_MODEL_FOLDS))
