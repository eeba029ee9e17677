"""Tests for token files against direct tokenization of each full document."""

from __future__ import annotations

import random
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from reelmart.llm import encoding
from reelmart.llm.corpus import resolve_tokenizer_path
from reelmart.llm.token_files import read_token_files, stored_order, write_token_files
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_rows

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BY_WORD))
    rng = random.Random(10)
    encoder = encoding.WordEncoder(tokenizer.to_str())
    fragments = [
        *"  \t\n\x0b\x0c\r\x1c\x85\xa0\u2003\u0301\0aAsS'1.<Σİ漢🎬",
        "'ll",
        "<|endoftext|>",
    ]
    for max_size in [40, 0, 3, 40, 1, 40] * 5:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_size)))
            for _ in range(20)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize(
    "name, end_id, width", [(BY_WORD, 1, 2), (BY_BYTE, 2**32 - 1, 4)]
)
def test_files_contain_all_token_ids_in_order(
    spark, tmp_path, many_partitions, name, end_id, width
):
    rng = random.Random(11)
    path = resolve_tokenizer_path(name)
    rows = with_edge_case_rows(generate_text(rng, 40) for _ in range(60))
    manifest = write_token_files(
        documents(spark, rows),
        str(tmp_path),
        path,
        end_id,
        word_by_word=name == BY_WORD,
    )
    stored_rows = collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
    doc_ids, starts, sizes, packed = map(list, zip(*stored_rows))
    token_ids = [np.frombuffer(p, "<u4").tolist() for p in packed]
    tokenizer = Tokenizer.from_file(path)
    assert_same_rows(
        zip(doc_ids, token_ids),
        [(k, [*encode_token_ids(tokenizer, t), end_id]) for k, t in rows],
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert sizes == [*map(len, token_ids)] and starts == [
        *accumulate(sizes[:-1], initial=0)
    ]

    shards = manifest.orderBy("name").collect()
    shard_tokens = [
        np.memmap(tmp_path / f"{shard.name}.tokens", f"<u{width}", "r")
        for shard in shards
    ]
    offsets = [
        np.fromfile(tmp_path / f"{s.name}.offsets", "<u8")[:-1] + s.base for s in shards
    ]
    assert len(shards) > 1 and np.concatenate(shard_tokens).tolist() == [
        *chain(*token_ids)
    ]
    assert np.concatenate(offsets).tolist() == starts


def test_stored_order_preserves_input_row_order(spark, tmp_path, many_partitions):
    doc_ids = random.Random(12).choices(range(50), k=200)
    docs = documents(
        spark, [(doc_id, "a", f"{pos:03d}") for pos, doc_id in enumerate(doc_ids)]
    )
    docs.orderBy("source").write.option("maxRecordsPerFile", 9).parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BY_WORD), 1, stored_order()
    )
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == doc_ids


def test_read_fails_on_truncated_file(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a b")]),
        str(tmp_path),
        resolve_tokenizer_path(BY_WORD),
        1,
    )
    (token_file,) = tmp_path.glob("*.tokens")
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(PySparkException, match="its manifest says"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BY_WORD), 1
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_word_by_word_encoding_rejects_tokenizer_that_encodes_whitespace(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="white space"):
        docs = documents(spark, [])
        path = resolve_tokenizer_path(BY_BYTE)
        write_token_files(docs, str(tmp_path), path, 1, word_by_word=True)


def test_hot_key_is_spread_across_shards(spark, tmp_path, many_partitions):
    doc_ids = [i if i % 4 == 0 else 1 for i in range(800)]
    docs = documents(
        spark, [(doc_id, "two words") for doc_id in doc_ids], partitions=16
    )
    manifest = write_token_files(
        docs, str(tmp_path), resolve_tokenizer_path("word_bpe_49k.json"), 1
    )
    assert max(shard.docs for shard in manifest.collect()) < 250
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.start, row.doc_id) for row in stored_rows] == [
        *zip(range(0, 2400, 3), sorted(doc_ids))
    ]
