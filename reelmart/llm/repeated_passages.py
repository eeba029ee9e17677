"""Cross-document passage deduplication with sharded Aho-Corasick automata.

1. Materialize the corpus in shards of a few megabytes, without reordering it.
2. Emit each distinct window hash once per shard. Grouping by hash identifies, for each shard, the
   earlier documents that contain its windows.
3. Send the chunk of text around the earlier occurrence to the other shards containing the window.
4. In each shard, find the passages repeated across its documents and the received chunks, compile
   them into an automaton, and scan the shard's documents to locate every occurrence.

Each automaton holds only passages relevant to its shard, and each document is scanned by just one.
Compute and shuffle volume therefore scale linearly with the corpus. Even a passage that appears in
a third of all documents costs one entry per shard, and no task holds all those entries at once.
Hashes only generate candidates; every removed passage is verified by an exact word-level match.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length

from reelmart.llm.batches import (
    to_list_array,
    to_struct_array,
    map_slices,
    ship_library_to_executors,
    sanitize_text,
)
from reelmart.llm.corpus import materialize_step
from reelmart.llm.words import (
    TokenizedTexts,
    interval_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.session import shuffle_partitions

_NULL_RANK = np.iinfo(np.int64).max
_ROW_BYTES = 64
_WINDOWS_PER_CHUNK = 32
_SHARDS_PER_BUCKET = 2
# An automaton frees its nodes recursively, so a very long pattern would overflow the stack.
_WINDOWS_PER_PASSAGE = 1024
_BITS_PER_LETTER = 5
_OCCURRENCE_SCHEMA = (
    "bucket int, shard long, hash array<long>, doc_id array<long>, stretch array<int>"
)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, "
    "text string"
)


def _doc_ranks(doc_ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return doc_ids.fill_null(_NULL_RANK).to_numpy()


def _group_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=~sorted_values[:1]))


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + sizes_to_offsets(batch["bytes"].to_numpy())
            bytes_seen = offsets[-1]
            yield batch.append_column(
                "shard", pa.array(first_shard + offsets[:-1] // shard_bytes)
            )

    ship_library_to_executors(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    docs = docs.withColumn("bytes", octet_length("text") + _ROW_BYTES)
    sharded = docs.mapInArrow(
        add_shard_ids, "doc_id long, text string, bytes int, shard long"
    )
    return materialize_step(sharded, "shards")


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch],
    width: int,
    n_buckets: int,
    passes: int,
    pass_no: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's first occurrence of every window hash in this pass, one row per bucket."""
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, stop in pairwise([*_group_starts(shards), len(batch)]):
            docs = batch[start:stop].sort_by("doc_id")
            words = TokenizedTexts(docs["text"])
            hashes = words.window_hashes(width)
            buckets = ((hashes >> np.uint64(24)) % np.uint64(n_buckets)).astype(
                np.int64
            )
            selected = np.flatnonzero(buckets % passes == pass_no)
            selected = selected[~pd.Index(hashes[selected]).duplicated()]
            selected = np.sort(buckets[selected] * len(hashes) + selected) % max(
                len(hashes), 1
            )
            starts = words.window_starts(width)[selected]
            text_indices = words.text_nos[starts]
            bucket_starts = _group_starts(buckets[selected])
            chunk_ids = (starts - words.offsets[text_indices]) // _WINDOWS_PER_CHUNK
            bounds = np.append(bucket_starts, len(selected))
            yield pa.record_batch(
                {
                    "bucket": (buckets[selected[bucket_starts]] // passes).astype(
                        np.int32
                    ),
                    "shard": np.full(len(bucket_starts), shards[start]),
                    "hash": to_list_array(hashes[selected].view(np.int64), bounds),
                    "doc_id": to_list_array(
                        _doc_ranks(docs["doc_id"])[text_indices], bounds
                    ),
                    "stretch": to_list_array(chunk_ids.astype(np.int32), bounds),
                }
            )


def _resolve_occurrences(occurrences: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """Return chunk requests for cross-shard repeats, and the occurrences with no earlier match."""
    hashes, doc_ids, chunk_ids, shards = (
        column.to_numpy() for column in occurrences.columns
    )
    repeats = np.flatnonzero(pd.Index(hashes).duplicated(keep=False))
    repeats = repeats[np.lexsort((doc_ids[repeats], hashes[repeats]))]
    group_starts = _group_starts(hashes[repeats])
    earliest = repeats[group_starts][
        offsets_to_segment_ids(np.append(group_starts, len(repeats)))
    ]
    is_resolved = doc_ids[repeats] > doc_ids[earliest]
    is_pending = np.ones(len(hashes), bool)
    is_pending[repeats[is_resolved]] = False
    needs_chunk = is_resolved & (shards[repeats] != shards[earliest])
    repeats = repeats[needs_chunk]
    earliest = earliest[needs_chunk]
    requests = {
        "doc_id": doc_ids[earliest],
        "stretch": chunk_ids[earliest],
        "shard": shards[repeats],
    }
    return pa.record_batch(requests), occurrences.filter(is_pending)


def build_chunk_requests(
    bucket: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks (``doc_id``, ``stretch``) that each ``shard`` needs for one hash bucket.

    Any earlier document is enough to establish a duplicate, so occurrences are resolved in batches
    of about ``at_once`` and only the earliest ones for each hash are carried over.
    """
    buffered, n_new = [], 0
    for batch in bucket:
        columns = {
            name: batch[name].flatten() for name in ("hash", "doc_id", "stretch")
        }
        shards = np.repeat(
            batch["shard"].to_numpy(), batch["hash"].value_lengths().to_numpy()
        )
        buffered.append(pa.table({**columns, "shard": shards}))
        n_new += len(shards)
        if n_new >= at_once:
            requests, pending = _resolve_occurrences(pa.concat_tables(buffered))
            buffered, n_new = [pending], 0
            yield requests
    if n_new:
        yield _resolve_occurrences(pa.concat_tables(buffered))[0]


def _extract_chunk_texts(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(batch["text"])
    chunk_ids = batch["stretches"].flatten()
    text_indices = offsets_to_segment_ids(
        sizes_to_offsets(batch["stretches"].value_lengths().to_numpy())
    )
    starts = (
        words.offsets[text_indices]
        + chunk_ids.to_numpy().astype(np.int64) * _WINDOWS_PER_CHUNK
    )
    sizes = np.clip(
        words.offsets[text_indices + 1] - starts, 0, _WINDOWS_PER_CHUNK + width - 1
    )
    texts = pc.binary_join(
        to_list_array(words.all.take(ranges(starts, sizes)), sizes_to_offsets(sizes)),
        " ",
    )
    doc_ids = batch["doc_id"].take(text_indices)
    yield pa.record_batch({"doc_id": doc_ids, "stretch": chunk_ids, "text": texts})


def _fetch_earlier_chunks(
    shards: DataFrame, width: int, shard_bytes: int, passes: int
) -> DataFrame:
    """Return, per ``shard``, the ``doc_id`` and ``text`` of each shared window's source chunk."""
    total_bytes = shards.agg(F.sum("bytes")).first()[0] or 1
    n_buckets = passes * math.ceil(
        total_bytes / (shard_bytes * _SHARDS_PER_BUCKET * passes)
    )
    # Buckets are few and equally sized, so round-robin balances them better than hash partitioning.
    n_partitions = min(n_buckets // passes, shuffle_partitions(shards.sparkSession))
    requests = []

    def request_chunks(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from build_chunk_requests(bucket, at_once=shard_bytes // 2)

    for pass_no in range(passes):
        find_occurrences = partial(
            _find_first_occurrences,
            width=width,
            n_buckets=n_buckets,
            passes=passes,
            pass_no=pass_no,
        )
        occurrences = shards.mapInArrow(find_occurrences, _OCCURRENCE_SCHEMA)
        buckets = occurrences.repartitionById(n_partitions, "bucket").groupBy("bucket")
        pass_requests = buckets.applyInArrow(
            request_chunks, "doc_id long, stretch int, shard long"
        )
        requests.append(materialize_step(pass_requests.distinct(), "requests"))
    requests = union_by_name(requests).distinct()

    requests_by_doc = requests.groupBy("doc_id").agg(
        collect_set("stretch").alias("stretches")
    )
    source_docs = skew_join(shards.select("doc_id", "text"), requests_by_doc, "doc_id")
    extract_chunks = partial(_extract_chunk_texts, width=width)
    chunks = map_slices(
        source_docs, extract_chunks, "doc_id long, stretch int, text string"
    ).distinct()
    shard_chunks = skew_join(requests, chunks, ["doc_id", "stretch"])
    return materialize_step(shard_chunks.drop("stretch"), "stretches")


def _find_repeated_passages(
    words: TokenizedTexts, ranks: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return start and stop offsets of the first occurrence of each passage a later text repeats.

    Texts must be sorted by ``ranks``. Passages are split wherever a match in a later text starts or
    ends, so every repeated window belongs to exactly one passage, which is repeated in full.
    """
    starts = words.window_starts(width)
    hash_ids = pd.factorize(words.window_hashes(width))[0]
    sources = starts[_group_starts(np.maximum.accumulate(hash_ids))][hash_ids]
    is_later = ranks[words.text_nos[starts]] > ranks[words.text_nos[sources]]
    starts = starts[is_later]
    sources = sources[is_later]
    is_run_start = (np.diff(starts, prepend=-2) != 1) | (
        np.diff(sources, prepend=-2) != 1
    )
    is_run_start |= sources % _WINDOWS_PER_PASSAGE == 0
    bounds = np.union1d(sources[is_run_start], sources[np.roll(is_run_start, -1)] + 1)
    is_repeated = np.isin(bounds[:-1], sources)
    return bounds[:-1][is_repeated], bounds[1:][is_repeated] + width - 1


def _encode_fixed_width(words: TokenizedTexts) -> tuple[str, int]:
    """Encode all words as one string of fixed-width codes; return the string and the code width.

    Each character is one digit of the word id. Leading digits use a separate character range, so a
    match cannot begin inside a word.
    """
    shifts = range(0, len(words.vocabulary).bit_length(), _BITS_PER_LETTER)
    digits = [
        (words.ids >> shift).astype(np.uint8) % (1 << _BITS_PER_LETTER)
        for shift in shifts
    ]
    digits[0] += 1 << _BITS_PER_LETTER
    return np.column_stack(digits).tobytes().decode("ascii"), len(digits)


def _repeated_word_mask(
    words: TokenizedTexts, ranks: np.ndarray, scan_indices: np.ndarray, width: int
) -> np.ndarray:
    """Flag words of the texts at ``scan_indices`` that repeat a passage of a lower-ranked text."""
    starts, stops = _find_repeated_passages(words, ranks, width)
    if not len(starts):
        return np.zeros(len(words), bool)
    encoded, code_width = _encode_fixed_width(words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
        automaton.add_word(encoded[start * code_width : stop * code_width], passage_id)
    automaton.make_automaton()

    matches = [np.empty((0, 2), np.int64)]
    for text_index in scan_indices:
        start, stop = words.offsets[text_index : text_index + 2] * code_width
        text_matches = np.fromiter(
            chain.from_iterable(automaton.iter(encoded[start:stop])), np.int64
        )
        matches.append(text_matches.reshape(-1, 2) + (start, 0))
    last_char_offsets, passage_ids = np.concatenate(matches).T
    ends = last_char_offsets // code_width + 1
    is_later = (
        ranks[words.text_nos[ends - 1]] > ranks[words.text_nos[starts[passage_ids]]]
    )
    ends = ends[is_later]
    lengths = (stops - starts)[passage_ids[is_later]]
    return interval_mask(ends - lengths, ends, len(words))


def _deduplicate_shard(rows: pa.Table, width: int) -> pa.Table:
    """Deduplicate a shard's documents, given those documents and the chunks from other shards."""
    rows = rows.sort_by("doc_id")
    words = TokenizedTexts(rows["text"].combine_chunks())
    is_shard_doc = rows["bytes"].is_valid().to_numpy()
    is_removed = _repeated_word_mask(
        words, _doc_ranks(rows["doc_id"]), np.flatnonzero(is_shard_doc), width
    )

    positions = np.flatnonzero(is_removed)
    is_span_start = np.diff(positions + words.text_nos[positions], prepend=-2) != 1
    span_starts = positions[is_span_start]
    span_ends = positions[np.roll(is_span_start, -1)]
    doc_starts = words.offsets[words.text_nos[span_starts]]
    spans = to_struct_array(
        start=span_starts - doc_starts, stop=span_ends + 1 - doc_starts
    )
    retained_words = to_list_array(
        words.all.filter(~is_removed), sizes_to_offsets(~is_removed)[words.offsets]
    )
    columns = {
        "doc_id": rows["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": segment_sums(is_removed, words.offsets),
        "removed": to_list_array(spans, np.searchsorted(span_starts, words.offsets)),
        "text": pc.binary_join(retained_words, " "),
    }
    return pa.table(columns).filter(is_shard_doc)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, shard_bytes: int = 4 << 20, passes: int = 2
) -> DataFrame:
    """Remove every run of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    spans (zero-based, ``stop`` exclusive), and ``text``, the remaining words joined by single
    spaces. Windows are matched against the original input, and words are compared exactly. A
    duplicate can be missed only through a 64-bit hash collision.

    Null and empty texts have no words, and nothing is removed from texts shorter than a window.
    Rows with equal ids, including duplicate rows, are not deduplicated against each other, and null
    ids sort last. Other columns are ignored, and empty input produces an empty result.

    ``shard_bytes`` controls memory use per task. Hashes are shuffled in ``passes`` rounds, which
    reduces peak disk usage by that factor. Neither affects the result.
    """
    if min(window_words, shard_bytes, passes) < 1:
        raise ValueError("window_words, shard_bytes and passes must be positive")

    def deduplicate(rows: pa.Table) -> pa.Table:
        return _deduplicate_shard(rows, window_words)

    shards = _assign_shards(docs, shard_bytes)
    chunks = _fetch_earlier_chunks(shards, window_words, shard_bytes, passes)
    return (
        union_by_name([shards, chunks])
        .groupBy("shard")
        .applyInArrow(deduplicate, _RESULT_SCHEMA)
    )
