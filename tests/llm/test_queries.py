"""Integration tests for the corpus queries and pipeline on sample tables."""

from __future__ import annotations

import random
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from reelmart.equivalent_sql import equivalent_sql
from reelmart.llm import queries
from reelmart.llm.corpus import read_table, resolve_tokenizer_path
from reelmart.storage.scratch import materialize
from tests.llm.corpora import (
    generate_abusive_text,
    documents,
    labels,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, with_injected_failure, collect_rows

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.warc_round_trip: "page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint",
    queries.simhash_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.token_round_trip: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.line_quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols "
    "bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.curriculum_mix: "doc_id bigint, size bigint, source_size bigint, target double, "
    "taken bigint",
    queries.lattice_likelihood: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
}


def schema_text(df) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_query_returns_one_row_per_input_row(spark, small_data, query):
    result = query(spark, small_data)
    key_column = result.columns[0]
    input_df = read_table(
        spark, small_data, "pages" if key_column == "page_id" else "documents"
    )
    assert schema_text(result).startswith(LEADING_COLUMNS[query])
    assert_same_rows(
        result.select(key_column), collect_rows(input_df.select(key_column))
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, medium_data, query, label
):
    result = query(spark, medium_data)
    assert schema_text(result) == SCORES_SCHEMA
    rows = result.join(read_table(spark, medium_data, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for value in (0, 1):
        is_correct = [
            row.predicted == value
            for row in rows
            if row.held_out and row[label] == value
        ]
        assert np.mean(is_correct) >= 0.9


def test_training_labels_exclude_held_out_documents(spark, small_data):
    training_labels = collect_rows(
        queries.read_training_labels(spark, small_data, "toxic")
    )
    assert training_labels and all(
        zlib.crc32(b"%d" % doc_id) % 5 for doc_id, _ in training_labels
    )


def run_duckdb_query(spark, data_dir: str, statement: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(name, read_table(spark, data_dir, name).toArrow())
    return connection.sql(statement).fetchall()


def test_passage_removal_matches_equivalent_sql(spark, small_data):
    expected = run_duckdb_query(
        spark, small_data, equivalent_sql("repeated_passage_removal")
    )
    assert_same_rows(queries.repeated_passage_removal(spark, small_data), expected)


def test_finds_all_verbatim_benchmark_matches(spark, medium_data):
    statement = """SELECT doc_id, item_id, 0 FROM documents, benchmark
                   WHERE contains(documents.text, benchmark.text)"""
    verbatim_matches = set(run_duckdb_query(spark, medium_data, statement))
    actual_matches = set(
        collect_rows(queries.benchmark_contamination(spark, medium_data))
    )
    assert verbatim_matches and verbatim_matches <= actual_matches


def write_tables(spark, data_dir, doc_rows, label_rows, benchmark_rows) -> str:
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows).toDF("doc_id", "toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = documents(spark, benchmark_rows).select(
        col("doc_id").alias("item_id"), "text"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_pipeline_stage_removes_expected_rows(spark, tmp_path):
    rng = random.Random(21)
    item = generate_text(random.Random(22), 30)
    clean = [(i, generate_text(rng, 300), "abc"[i % 3]) for i in range(150)]
    toxic = [(1000 + i, generate_abusive_text(rng, 200), "a") for i in range(30)]
    duplicates = [
        (2000 + i, clean[i % 2][1].replace(" ", "  "), None) for i in range(90)
    ]
    contaminated = [
        (3000 + i, generate_text(rng, 200) + item.replace("a", "e", i), "b")
        for i in range(4)
    ]
    rows = [*clean, *toxic, *duplicates, *contaminated, clean[7]]
    label_rows = [(row[0], int(row in toxic)) for row in clean + toxic]
    data_dir = write_tables(spark, tmp_path, rows, label_rows, [(1, item)])

    docs = input_df = read_table(spark, data_dir, "documents")
    expected_by_stage = [
        [*clean, *duplicates, *contaminated, clean[7]],
        [*clean, *contaminated],
        clean,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(docs.select("doc_id", "text", "source"), expected)

    mixed_rows = collect_rows(
        corpus_pipeline.mix(spark, docs, data_dir).select("doc_id", "text")
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for _, text in mixed_rows
    ]
    output_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens")).orderBy(
        "start"
    )
    assert collect_rows(output_df.select("doc_id", "ids_crc32")) == [
        (doc_id, zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), token_ids in zip(mixed_rows, encoded_docs)
    ]


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = write_tables(
        spark, tmp_path, [(doc_id, "some words") for doc_id in range(6)], [], []
    )
    work_dir, calls = tmp_path / "work", []

    def keep_even_ids(spark, docs, sf_dir):
        calls.append(sf_dir)
        return docs.where("doc_id % 2 = 0")

    def patch_stages(mixing_stage):
        stages = [
            ("even", keep_even_ids),
            ("mixing", mixing_stage),
            corpus_pipeline.STAGES[-1],
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    patch_stages(lambda spark, docs, sf_dir: with_injected_failure(docs))
    with pytest.raises(PySparkException, match="made to fail"):
        corpus_pipeline.resume_pipeline(spark, data_dir, str(work_dir))
    assert [path.parent.name for path in work_dir.glob("*/*/_SUCCESS")] == ["even"]

    patch_stages(lambda spark, docs, sf_dir: docs)
    corpus_pipeline.main(
        [data_dir, str(tmp_path / "tokens"), "--work-dir", str(work_dir)]
    )
    assert len(calls) == 1
    assert capsys.readouterr().out.splitlines() == [
        "documents: 6 rows",
        "even: 3 rows",
        "mixing: 3 rows",
        "token_files: 3 rows, 9 tokens",
    ]

    documents(spark, [(8, "new")]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert (
        corpus_pipeline.resume_pipeline(spark, data_dir, str(work_dir))[
            "mixing"
        ].count()
        == 4
    )


@pytest.mark.parametrize(
    "rows", [[], with_edge_case_rows("abcde")], ids=["empty", "odd"]
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, rows):
    output_rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [], [])
    ).collect()
    assert {row.doc_id for row in output_rows} <= {row[0] for row in rows}
    assert bool(output_rows) == bool(rows)
