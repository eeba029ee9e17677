"""Tests for committing shard files when tasks fail or are retried."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from reelmart.llm.shards import ShardFolder, resolve_uri
from tests.support import make_dataframe, collect_rows


def write(attempt, name: str, content: bytes) -> None:
    with attempt.create(name) as output:
        output.write(content)


def test_commit_keeps_only_files_from_successful_attempts(spark, tmp_path):
    with ShardFolder.begin(spark, str(tmp_path)) as shard_folder:
        failed_attempt = shard_folder.new_attempt()
        retry_attempt = shard_folder.new_attempt()
        write(failed_attempt, "a", b"ha")
        write(failed_attempt, "c", b"lost")
        write(retry_attempt, "a", b"half and whole")
        write(retry_attempt, "b", b"renamed by a task that was then lost")
        filesystem, path = resolve_uri(retry_attempt.path("b"))
        filesystem.move(path, str(tmp_path / "b"))
        manifest = shard_folder.commit(
            make_dataframe(
                spark, "attempt name", [(retry_attempt.name, n) for n in "ab"]
            )
        )
    assert sorted(collect_rows(manifest)) == [("a",), ("b",)]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b", "manifest"]
    assert (tmp_path / "a").read_bytes() == b"half and whole"


def test_commit_fails_when_file_is_missing(spark, tmp_path):
    with pytest.raises(PySparkException), ShardFolder.begin(
        spark, str(tmp_path)
    ) as shard_folder:
        shard_folder.commit(make_dataframe(spark, "attempt name", [("gone", "a")]))
    assert not (tmp_path / "manifest").exists()
