"""Tests for WARC round trips, revisit records, file rolling, determinism and corruption."""

from __future__ import annotations

import gzip
import random
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from reelmart.llm.warc import read_warc, restore_pages, write_warc
from tests.llm.corpora import documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, with_injected_failure, collect_rows

SMALL_FILE_OPTIONS = {"max_file_bytes": 6000, "range_bytes": 30_000}


def pages(spark, rows, partitions=3):
    df = documents(
        spark, [(page_id, html, url) for page_id, url, html in rows], partitions
    )
    return df.withColumnsRenamed({"doc_id": "page_id", "text": "html", "source": "url"})


def archives(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def site() -> list[tuple]:
    rng = random.Random(9)
    bodies = [f"<p>{generate_text(rng, 150)}</p>" for _ in range(60)]
    # The last body is crafted to look like a WARC record boundary.
    bodies += [bodies[5]] * 30 + ["\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    rows = enumerate(with_edge_case_rows(bodies))
    return [
        (key, f"https://example.org/{key}" if i % 7 else None, html)
        for i, (key, html) in rows
    ]


@pytest.fixture(scope="module")
def written(spark, site, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("warc") / "a folder"
    write_warc(pages(spark, site), str(output_dir), **SMALL_FILE_OPTIONS)
    return output_dir


def test_round_trip_restores_all_pages(spark, site, written):
    restored_df = restore_pages(read_warc(spark, str(written)))
    assert_same_rows(
        restored_df, [(page_id, url, html or "") for page_id, url, html in site]
    )


def test_payloads_of_at_least_100_bytes_are_deduplicated_to_lowest_id(spark, tmp_path):
    large, small = "é" * 50, "y" * 99
    rows = [
        (7, "a b\r\nX: y", large),
        (3, "u", large),
        (None, "u", large),
        (3, "u", large),
    ]
    rows += [(1, "u", small), (2, "", small), (4, "u", None)]
    write_warc(pages(spark, rows), str(tmp_path))
    digests = {text: sha256(text.encode()).hexdigest() for text in (large, small, "")}
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select(columns),
        [
            (1, "u", "response", None, 99, digests[small]),
            (2, None, "response", None, 99, digests[small]),
            (3, "u", "response", None, 100, digests[large]),
            (3, "u", "revisit", 3, 100, digests[large]),
            (4, "u", "response", None, 0, digests[""]),
            (7, "a%20b%0D%0AX:%20y", "revisit", 3, 100, digests[large]),
            (None, "u", "revisit", 3, 100, digests[large]),
        ],
        ordered=True,
    )
    (content,) = archives(tmp_path).values()
    assert gzip.decompress(content).count(large.encode()) == 1


def test_files_are_sorted_rolled_and_listed_in_manifest(spark, site, written):
    manifest = spark.read.parquet(str(written / "manifest")).orderBy("name").collect()
    files = archives(written)
    assert {path.name for path in written.iterdir()} == {*files, "manifest"}
    assert [(row.name, row.bytes, row.sha256) for row in manifest] == [
        (name, len(content), sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert all(
        row.bytes <= SMALL_FILE_OPTIONS["max_file_bytes"] or row.records == 1
        for row in manifest
    )
    boundary_ids = [
        key for row in manifest for key in (row.first_page_id, row.last_page_id)
    ]
    assert boundary_ids == sorted(boundary_ids, key=lambda key: (key is None, key))
    assert sum(row.records for row in manifest) == len(site)


def test_output_is_independent_of_input_partitioning(spark, site, written, tmp_path):
    write_warc(
        pages(spark, site[::-1], partitions=7), str(tmp_path), **SMALL_FILE_OPTIONS
    )
    assert archives(tmp_path) == archives(written)


@pytest.mark.parametrize("hot_id", [None, 5])
def test_skewed_page_id_is_split_across_ranges(spark, tmp_path, hot_id):
    rows = [(hot_id if i % 3 else i, f"u{i}", f"{i % 40} " * 60) for i in range(900)]
    manifest_df = write_warc(pages(spark, rows), str(tmp_path), range_bytes=30_000)
    assert max(row.records for row in manifest_df.collect()) < 100
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.where("record_type = 'response'").count() == 40
    assert_same_rows(restore_pages(records_df), rows)


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    write_warc(pages(spark, [(1, "u", "original")]), str(tmp_path))
    ((name, content),) = archives(tmp_path).items()
    # Corrupt the payload while keeping the gzip stream valid.
    corrupted = gzip.decompress(content).replace(b"original", b"replaced")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PySparkException, match="wrong warc-block-digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_write_is_atomic_and_never_overwrites(spark, site, tmp_path):
    with pytest.raises(PySparkException, match="made to fail"):
        write_warc(with_injected_failure(pages(spark, site)), str(tmp_path))
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert write_warc(pages(spark, []), str(tmp_path)).count() == 0
    assert collect_rows(read_warc(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, site), str(tmp_path))
