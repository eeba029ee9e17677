"""Detect benchmark contamination in documents using approximate substring matching.

An item that allows ``k`` edits is split into ``k + 1`` seeds, so any match contains at least one
seed exactly. An Aho-Corasick automaton finds exact seed hits, and Myers' bit-parallel edit distance
verifies them. Verification has two stages (Navarro and Baeza-Yates, 1999), neither of which has
false negatives: by the same pigeonhole argument, some run of ``j`` seeds around an exact hit has
fewer than ``j`` edits. A vectorised prefilter checks runs that fit in a machine word, and full
items are verified only for the hits that pass.

Documents are never shuffled. The benchmark is sent to the executors in shards of bounded size.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length, pmod, size, xxhash64

from reelmart.llm.batches import to_list_array, to_struct_array, per_text, sanitize_text
from reelmart.llm.corpus import materialize_step
from reelmart.llm.edit_distance import (
    WORD_BITS,
    substring_edit_distance,
    substring_edit_distances,
)
from reelmart.llm.words import sizes_to_offsets, ranges
from reelmart.operators.joins import union_by_name
from reelmart.storage.scratch import IterationCheckpointer

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_HITS_PER_BATCH = 8192
# The prefilter compares only the low bits of each byte, so it never overestimates a distance.
_REDUCED_ALPHABET_SIZE = 64


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Convert texts to lowercase UTF-8, collapsing ASCII punctuation and whitespace to one space."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join(text.translate(_PUNCTUATION_TO_SPACE).split()) for text in lowercased
    ]


class _BenchmarkMatcher:
    """Approximate substring matcher for the items in one benchmark shard."""

    def __init__(self, items: pa.Table, error_rate: float, min_bytes: int):
        self._item_ids = items["item_id"].combine_chunks()
        self._items = normalise_texts(items["text"])
        self._budgets = [int(len(item) * error_rate) for item in self._items]
        postings, runs = defaultdict(list), []
        for item_idx, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            if len(item) < max(min_bytes, 1):
                continue
            bounds = [len(item) * i // (max_edits + 1) for i in range(max_edits + 2)]
            seeds_per_run = max(WORD_BITS // math.ceil(len(item) / (max_edits + 1)), 1)
            for seeds in np.array_split(
                range(max_edits + 1), math.ceil((max_edits + 1) / seeds_per_run)
            ):
                start = bounds[seeds[0]]
                stop = bounds[seeds[-1] + 1]
                for i in seeds:
                    # Indexing only the prefix of a long seed still finds all of its occurrences.
                    seed_start = bounds[i]
                    seed_end = min(bounds[i + 1], bounds[i] + WORD_BITS)
                    postings[item[seed_start:seed_end]].append((len(runs), seed_end))
                runs.append(
                    (item_idx, start, min(stop - start, WORD_BITS), len(seeds) - 1)
                )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed.decode("latin-1"), seed_id)
        self._automaton.make_automaton()
        self._use_offsets = sizes_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self._uses = np.array(
            [*chain.from_iterable(postings.values())], np.int64
        ).reshape(-1, 2)
        self._runs = np.array(runs, np.int64).reshape(-1, 4)
        self._places = np.zeros((len(runs), _REDUCED_ALPHABET_SIZE), np.uint64)
        for masks, (item_idx, start, length, _) in zip(self._places, runs):
            symbols = (
                np.frombuffer(self._items[item_idx], np.uint8, length, start)
                % _REDUCED_ALPHABET_SIZE
            )
            np.bitwise_or.at(
                masks, symbols, np.uint64(1) << np.arange(length, dtype=np.uint64)
            )

    def _piece_hits(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and posting indices of seed hits, in batches of bounded size."""
        hits = (
            self._automaton.iter(text.decode("latin-1"))
            if len(self._runs)
            else iter(())
        )
        while batch := list(islice(hits, _HITS_PER_BATCH)):
            last_offsets, seed_ids = np.array(batch).T
            n_postings = self._use_offsets[seed_ids + 1] - self._use_offsets[seed_ids]
            splits = (
                np.flatnonzero(np.diff(np.cumsum(n_postings) // (2 * _HITS_PER_BATCH)))
                + 1
            )
            for chunk in np.split(np.arange(len(seed_ids)), splits):
                posting_indices = ranges(
                    self._use_offsets[seed_ids[chunk]], n_postings[chunk]
                )
                yield np.repeat(
                    last_offsets[chunk] + 1, n_postings[chunk]
                ), posting_indices

    def _candidates(self, texts: list[bytes]) -> set[tuple[int, int, int]]:
        """Return (text index, item index, approximate start) for hits that pass the prefilter.

        Start offsets are rounded down to a multiple of the item length.
        """
        joined = b"\n".join(texts)
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        symbols = np.frombuffer(joined, np.uint8) % _REDUCED_ALPHABET_SIZE
        candidates = set()
        for hit_ends, posting_indices in self._piece_hits(joined):
            runs, seed_ends = self._uses[posting_indices].T
            item_indices, run_starts, lengths, max_edits = self._runs[runs].T
            item_starts = hit_ends - seed_ends
            width = (lengths + 2 * max_edits).max()
            window_starts = item_starts + run_starts - max_edits
            passed = (
                substring_edit_distances(
                    self._places, runs, lengths, symbols, window_starts, width
                )
                <= max_edits
            )
            text_indices = np.searchsorted(offsets, hit_ends[passed]) - 1
            starts = np.maximum(item_starts[passed] - offsets[text_indices], 0)
            for text_idx, item_idx, start in np.column_stack(
                (text_indices, item_indices[passed], starts)
            ).tolist():
                candidates.add(
                    (text_idx, item_idx, start - start % len(self._items[item_idx]))
                )
        return candidates

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the ``item_id`` and edit ``distance`` of every item found in each text."""
        texts, min_distances = normalise_texts(texts), {}
        for text_idx, item_idx, start in self._candidates(texts):
            item = self._items[item_idx]
            max_edits = self._budgets[item_idx]
            window = texts[text_idx][
                max(start - max_edits, 0) : start + 2 * len(item) + max_edits
            ]
            distance = substring_edit_distance(item, window)
            if distance <= min_distances.get((text_idx, item_idx), max_edits):
                min_distances[text_idx, item_idx] = distance
        match_rows = [
            (*pair, distance) for pair, distance in sorted(min_distances.items())
        ]
        text_indices, item_indices, distances = (
            np.array(match_rows, np.int64).reshape(-1, 3).T
        )
        matches = to_struct_array(
            item_id=self._item_ids.take(item_indices), distance=distances
        )
        return to_list_array(
            matches, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )


def _shard_match_columns(
    benchmark: DataFrame, error_rate: float, min_bytes: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing the items found in a document's ``text``."""
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = materialize_step(items, "benchmark")
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    return_type = (
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, distance: long>>"
    )
    for shard_idx in range(n_shards):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), n_shards) == shard_idx
        )
        matcher = _BenchmarkMatcher(shard_items.toArrow(), error_rate, min_bytes)
        yield per_text(benchmark.sparkSession, matcher, return_type)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_bytes: int = 20,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each matching (``doc_id``, ``item_id``) pair with its minimum edit ``distance``.

    Texts are compared after :func:`normalise_texts`, allowing ``error_rate`` edits per byte of item
    length. Items shorter than ``min_bytes``, including null and empty ones, are skipped because
    they would match by chance. Null and empty documents never match. Duplicate rows produce one
    output row, and null ids are reported like any other id. Other columns are ignored. If either
    input is empty, the result is empty. Documents are scanned once per ``shard_bytes`` of
    benchmark data.
    """
    shard_matches = [
        materialize_step(docs.select("doc_id", inline(matches_col)), "matches")
        for matches_col in _shard_match_columns(
            benchmark, error_rate, min_bytes, shard_bytes
        )
    ]
    return (
        union_by_name(shard_matches)
        .groupBy("doc_id", "item_id")
        .agg(F.min("distance").alias("distance"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_bytes: int = 20,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop rows whose text :func:`find_contamination` would flag, preserving all columns."""
    checkpointer = IterationCheckpointer("decontaminated")
    for shard_idx, matches_col in enumerate(
        _shard_match_columns(benchmark, error_rate, min_bytes, shard_bytes)
    ):
        docs = (checkpointer.keep(docs) if shard_idx else docs).where(
            size(matches_col) == 0
        )
    return docs
