"""Read and write token ids as flat binary files that can be memory-mapped for training.

A folder holds a manifest and three little-endian files for each shard:

* ``<name>.tokens``: the token ids of all its documents, as unsigned integers of ``id_bytes`` bytes;
* ``<name>.offsets``: the unsigned 64-bit token offset of each document, plus the final end offset;
* ``<name>.doc_ids``: the signed 64-bit id of each document, with the minimum value for null.

The manifest's ``base`` is the token count of all preceding shards, so ``base`` plus an offset is a
global position in the corpus. Texts are shuffled once and encoded by the task that writes them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from reelmart.llm.batches import ship_library_to_executors, slice_bounds, sanitize_text
from reelmart.llm.corpus import materialize_step
from reelmart.llm.encoding import encoder_for, is_whitespace_invariant
from reelmart.llm.shards import (
    ShardFolder,
    resolve_uri,
    read_manifest,
    repartition_shards,
)
from reelmart.operators.ordering import with_preceding_sum
from reelmart.storage import files

NULL_DOC_ID = np.iinfo(np.int64).min
SUFFIXES = (".tokens", ".offsets", ".doc_ids")

_TEXT_BATCH_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20


def stored_order() -> list[Column]:
    """Return sort keys that restore Spark's write order for rows read directly from files."""
    part_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    return [
        part_number,
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    order: Sequence[Column] | None = None,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, write a new ``folder``; return its manifest.

    Documents are sorted ascending by the expressions in ``order``. The default is ``doc_id``, nulls
    last, with ties broken by text hash. Token ids use two bytes if they all fit, otherwise four.
    Null or empty texts produce only ``end_id``, and duplicate rows are all written. Other columns
    are ignored; empty input produces an empty manifest. Set ``word_by_word`` for a tokenizer that
    splits on whitespace and discards it: the ids are the same, with far less repeated encoding.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if word_by_word and not is_whitespace_invariant(tokenizer):
        raise ValueError(
            "this tokenizer encodes white space, so it cannot work word by word"
        )
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4

    order = order or [isnull("doc_id"), col("doc_id"), xxhash64("text")]
    # Lets range partitioning split equal keys. Unlike a random salt, it is stable across retries.
    order = [*order, spark_partition_id()]
    sort_keys = [key.alias(f"key_{i}") for i, key in enumerate(order)]
    keyed_docs = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text"), *sort_keys
    )
    sort_cols = keyed_docs.columns[2:]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*sort_cols)
    )

    with ShardFolder.begin(spark, folder) as target:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[start:stop]
                for batch in batches
                for start, stop in slice_bounds(batch["text"], _TEXT_BATCH_BYTES)
            )
            if (first_chunk := next(chunks, None)) is None:
                return
            encoder = encoder_for(tokenizer_json, word_by_word)
            attempt = target.new_attempt()
            name = f"part-{TaskContext.get().partitionId():07d}"
            n_docs = 0
            n_tokens = 0
            token_file, offset_file, doc_id_file = (
                attempt.create(name + suffix) for suffix in SUFFIXES
            )
            with token_file, offset_file, doc_id_file:
                offset_file.write(np.zeros(1, "<u8"))
                for chunk in chain([first_chunk], chunks):
                    token_ids, bounds = encoder.encode(chunk["text"])
                    end_offsets = n_tokens + bounds[1:] + np.arange(1, len(chunk) + 1)
                    token_file.write(
                        np.insert(token_ids, bounds[1:], end_id).astype(f"<u{id_bytes}")
                    )
                    offset_file.write(end_offsets.astype("<u8"))
                    doc_id_file.write(
                        chunk["doc_id"].fill_null(NULL_DOC_ID).to_numpy().astype("<i8")
                    )
                    n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
            shard = {
                "attempt": attempt.name,
                "name": name,
                "docs": n_docs,
                "tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([shard])

        shards = sorted_docs.mapInArrow(
            write_partition, "attempt string, name string, docs long, tokens long"
        )
        shards = materialize_step(
            shards.withColumn("id_bytes", lit(id_bytes)), "token-shards"
        )
        shards_with_base = materialize_step(
            with_preceding_sum(shards, ["name"], "tokens", "base"), "token-bases"
        )
        return target.commit(shards_with_base, SUFFIXES)


def _open_file(uri: str, expected_size: int) -> pa.NativeFile:
    """Memory-map a local file or open a remote one for ranged reads, and validate its size."""
    filesystem, path = resolve_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    file = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    if file.size() != expected_size:
        raise ValueError(
            f"{uri} has {file.size()} bytes, but its manifest says {expected_size}"
        )
    return file


def _read_shard(path_prefix: str, shard: dict) -> Iterator[pa.RecordBatch]:
    id_bytes = shard["id_bytes"]
    with (
        _open_file(f"{path_prefix}.tokens", id_bytes * shard["tokens"]) as token_file,
        _open_file(f"{path_prefix}.offsets", 8 * (shard["docs"] + 1)) as offset_file,
        _open_file(f"{path_prefix}.doc_ids", 8 * shard["docs"]) as doc_id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_id_file.read_buffer(), "<i8")
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _IDS_PER_BATCH, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(doc_ids)]):
            bounds, batch_doc_ids = offsets[start : stop + 1], doc_ids[start:stop]
            token_buffer = token_file.read_buffer(id_bytes * (bounds[-1] - bounds[0]))
            token_ids = np.frombuffer(token_buffer, f"<u{id_bytes}").astype("<u4")
            packed = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(token_ids, bounds[1:-1] - bounds[0])
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        batch_doc_ids.copy(), mask=batch_doc_ids == NULL_DOC_ID
                    ),
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.array(packed, pa.binary()),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of the stored
    width, and includes the end id. The read fails if a file's size does not match the manifest.
    """
    folder = files.qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{folder}/{shard['name']}", shard)

    ship_library_to_executors(spark)
    shards = repartition_shards(read_manifest(spark, folder))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
