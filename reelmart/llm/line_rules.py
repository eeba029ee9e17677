"""Classify lines as content or boilerplate, and flag documents with enough content to keep.

A linear-chain conditional random field combines each line's features with its neighbours' labels,
so the same short line can be content within prose and boilerplate within a menu. Its weights are
initialised from heuristics. :func:`fit_line_model` refines them on the corpus with weak
supervision: high-confidence rules label some lines, and the rest are left unlabelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from reelmart.llm.batches import to_list_array, to_struct_array, map_slices, per_text
from reelmart.llm.chain_crf import UNKNOWN_LABEL, ChainCrf
from reelmart.llm.text_statistics import TextStatistics
from reelmart.llm.words import offsets_to_segment_ids, segment_sums

# Initial feature weights, before fitting. Positive values favour the content label.
RULE_WEIGHTS = {
    "bias": -0.5,
    "log_words": 0.6,
    "ends_sentence": 1.5,
    "notice": -6.0,
    "copy": -6.0,
    "symbols": -30.0,
    "marks": -2.0,
    "capitals": -6.0,
    "digits": -3.0,
    "echoes": -6.0,
    "repeats": -1.0,
}
RULE_MODEL = ChainCrf(
    np.array([*RULE_WEIGHTS.values()]), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Patterns for legal and navigation boilerplate, and for sentence-ending punctuation.
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|(licensed|released) under|copyright|©|privacy policy"
    r"|terms of (use|service)|cookies|javascript|sign (in|up)|log in|subscribe|read more"
)
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]”’»]*\s*$"""
_MAX_CHAIN_LINES = 16
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_content_lines long, content_share double, content string"
)


def extract_line_features(stats: TextStatistics) -> dict[str, np.ndarray]:
    """Return per-line features in the same order as ``RULE_WEIGHTS``."""
    counts = stats.per_line
    n_words = counts["words"]
    smoothed_chars = counts["chars"] + 5
    return {
        "bias": np.ones(len(n_words)),
        "log_words": np.log(np.minimum(n_words, 30)),
        "ends_sentence": stats.lines_matching(_SENTENCE_END_PATTERN),
        "notice": stats.lines_matching(_NOTICE_PATTERN) & (n_words <= 20),
        "copy": counts["copies"],
        **{
            name: counts[name] / smoothed_chars
            for name in ("symbols", "marks", "capitals", "digits")
        },
        **{name: counts[name] / n_words for name in ("echoes", "repeats")},
    }


def _heuristic_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Label clear sentences 1, clear boilerplate 0, and all other lines ``UNKNOWN_LABEL``."""
    is_noisy = (
        (features["symbols"] > 0.08)
        | (features["capitals"] > 0.5)
        | (features["echoes"] > 0.5)
    )
    is_clean = (
        (features["marks"] < 0.1)
        & (features["capitals"] < 0.1)
        & (features["echoes"] < 0.1)
    )
    is_sentence = is_clean & features["ends_sentence"] & (features["log_words"] > 1.5)
    return np.select(
        [is_noisy | features["notice"] | features["copy"], is_sentence],
        [0, 1],
        UNKNOWN_LABEL,
    )


def _build_training_chains(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    stats = TextStatistics(batch["text"])
    line_features = extract_line_features(stats)
    offsets = stats.line_offsets
    positions = np.arange(offsets[-1]) - offsets[offsets_to_segment_ids(offsets)]
    bounds = np.append(
        np.flatnonzero(positions % _MAX_CHAIN_LINES == 0), len(positions)
    )
    features = to_list_array(
        np.column_stack([*line_features.values()]).ravel(), bounds * len(line_features)
    )
    yield pa.record_batch(
        {
            "features": features,
            "labels": to_list_array(_heuristic_labels(line_features), bounds),
        }
    )


def fit_line_model(docs: DataFrame, max_chains: int = 2000) -> ChainCrf:
    """Refine ``RULE_MODEL`` on at most ``max_chains`` hash-sampled sequences of up to 16 lines.

    Texts are deduplicated before fitting. If there are no lines, the model is unchanged.
    """
    n_buckets = max(docs.count() // max_chains, 1)
    texts = docs.select("text").where(pmod(xxhash64("text"), n_buckets) == 0).distinct()
    chains = map_slices(
        texts, _build_training_chains, "features array<double>, labels array<long>"
    )
    sample = chains.orderBy(xxhash64("features")).limit(max_chains).toArrow()
    features, labels = (pc.list_flatten(column).to_numpy() for column in sample.columns)
    lengths = pc.list_value_length(sample["labels"]).to_numpy()
    return RULE_MODEL.fitted(features.reshape(-1, len(RULE_WEIGHTS)), labels, lengths)


def _classify_texts(texts: pa.Array, model: ChainCrf) -> pa.StructArray:
    stats = TextStatistics(texts)
    offsets = stats.line_offsets
    n_chars = stats.per_text("chars")
    is_content = model.decode(
        np.column_stack([*extract_line_features(stats).values()]), offsets
    )
    n_content = segment_sums(is_content, offsets)
    content = to_list_array(
        stats.lines.filter(is_content), np.append(0, np.cumsum(n_content))
    )
    content_chars = segment_sums(stats.per_line["chars"] * is_content, offsets)
    return to_struct_array(
        n_words=stats.per_text("words"),
        word_chars=n_chars,
        n_symbols=stats.per_text("symbols"),
        n_dup_lines=stats.per_text("copies"),
        n_repeat_words=stats.per_text("repeats"),
        n_lines=np.diff(offsets),
        n_content_lines=n_content,
        content_share=content_chars / np.maximum(n_chars, 1),
        content=pc.binary_join(content, "\n"),
    )


def classify_lines(
    docs: DataFrame,
    model: ChainCrf = RULE_MODEL,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, full-text counts, ``content`` lines and quality flags.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words in repeated trigrams. A text is ``base_failed`` if it has fewer
    than ``min_words`` words or more than ``max_repeat_percent`` percent repeated words. Otherwise
    it is ``kept`` if content lines hold at least ``min_content_share`` of its word characters.

    Null, empty and blank texts have no lines, and all their counts are 0. Duplicate rows and null
    ids each produce an output row. Other columns are ignored, and empty input produces an empty
    result.
    """
    result_col = per_text(
        docs.sparkSession, lambda texts: _classify_texts(texts, model), _RESULT_SCHEMA
    )
    doc_stats = docs.select("doc_id", result_col.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (col("content_share") >= min_content_share)
    return doc_stats.withColumns({"base_failed": base_failed, "kept": passes_filter})
