"""Tests for stored tables, the warehouse catalog, exports and scratch space."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.storage import files
from reelmart.storage.export import replace_export
from reelmart.storage.scratch import (
    IterationCheckpointer,
    application_folder,
    materialize,
    short_lived,
)
from reelmart.storage.stored import StoredTable, UpsertTable
from reelmart.storage.warehouse import Warehouse
from tests.support import assert_same_rows, with_injected_failure, physical_plan


def ids(df) -> list[int]:
    return sorted(row["id"] for row in df.collect())


def is_on_disk(spark, df) -> bool:
    return all(files.exists(spark, path) for path in df.inputFiles())


def test_replace_supports_reading_from_same_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(3))
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert ids(StoredTable(spark, str(tmp_path)).read()) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_is_rolled_back(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        write(table, with_injected_failure(spark.range(5)))
    assert ids(table.read()) == [0, 1, 2]
    assert table.commits.unused_folders() == []


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), load_no=1)
    spark.range(5, 9).write.parquet(f"{tmp_path}/000000000002-1-3-killed")
    table.append(spark.range(1, 2), load_no=2)
    assert ids(table.read()) == [0, 1]
    assert table.commits.unused_folders() == [f"{tmp_path}/000000000002-1-3-killed"]


def test_append_is_idempotent_per_load_number(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for load_no in (0, 1, 1, 0, 2):
        table.append(spark.range(load_no, load_no + 1), load_no)
    assert ids(table.read()) == [0, 1, 2]


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = StoredTable(spark, str(tmp_path))
    counts = UpsertTable(table, ["id"], sum_counts, max_folders=2)
    counts.upsert(spark.range(20_000).selectExpr("nullif(id, 1) AS id", "1L AS n"))
    (base_path,) = table.commits.paths()
    for load_no in (1, 2, 3, 3, 4):
        counts.upsert(
            spark.range(2).selectExpr("nullif(id, 1) AS id", "1L AS n"), load_no
        )
    assert table.commits.paths()[0] == base_path and len(table.commits.paths()) == 2
    assert len(table.commits.unused_folders()) == 2

    for _ in range(2):
        assert_same_rows(counts.read().where("n > 1"), [(0, 5), (None, 5)])
        assert counts.read().count() == 20_000
        counts.compact()
    assert "Exchange" not in physical_plan(counts.read())


def test_appends_are_compacted_to_stay_within_max_folders(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for load_no in range(9):
        table.append(
            spark.range(load_no, load_no + 1, numPartitions=1), load_no, max_folders=3
        )
        assert len(table.commits.paths()) <= 3
    assert ids(StoredTable(spark, str(tmp_path)).read()) == list(range(9))


def test_table_set_changes_are_atomic_and_visible_to_sql(spark, warehouse):
    def read_committed_ids(name: str) -> list[int]:
        assert ids(tables.read()[name]) == ids(
            spark.table(f"{warehouse.database}.{name}")
        )
        return ids(tables.read()[name])

    tables = warehouse.table_set("pair")
    with tables.change() as transaction:
        transaction.replace("left", spark.range(2))
        transaction.replace("right", spark.range(1))
    with pytest.raises(Exception, match="made to fail"), tables.change() as transaction:
        transaction.append("left", spark.range(9))
        transaction.replace("right", with_injected_failure(spark.range(9)))
    (original_folder,) = tables.read().folders["left"]
    with tables.change() as transaction:
        transaction.append("left", spark.range(5, 8))
        transaction.delete("left", spark.range(6, 7))
    assert (read_committed_ids("left"), read_committed_ids("right")) == (
        [0, 1, 5, 7],
        [0],
    )
    assert (
        tables.read().folders["left"][0] == original_folder
        and len(warehouse.unused_folders()) == 1
    )
    tables.remove_own_unused()
    assert (
        read_committed_ids("left") == [0, 1, 5, 7] and warehouse.unused_folders() == []
    )


def test_only_folders_owned_by_process_are_removed(spark, tmp_path):
    owned_dir = files.unique_folder_path(str(tmp_path), "own")
    files.create(spark, f"{owned_dir}/file")
    files.remove_if_own(spark, str(tmp_path))
    assert Path(owned_dir, "file").exists()
    files.remove_if_own(spark, owned_dir)
    assert list(tmp_path.iterdir()) == []


def test_replaced_tables_are_visible_to_sql(spark, warehouse):
    for row_count in (3, 2):
        warehouse.replace("numbers", spark.range(row_count))
        assert ids(spark.sql(f"SELECT * FROM {warehouse.database}.numbers")) == list(
            range(row_count)
        )
    assert len(warehouse.unused_folders()) == 1


def test_unused_folders_excludes_active_staging_files(spark, warehouse):
    superseded_df = warehouse.stage("genres", spark.range(1))
    warehouse.stage("genres", spark.range(2))
    (unused_folder,) = warehouse.unused_folders()
    assert all(Path(unused_folder).name in path for path in superseded_df.inputFiles())


def test_relative_warehouse_location_resolves_in_sql(spark, tmp_path):
    Warehouse(spark, "relative", os.path.relpath(tmp_path)).replace(
        "numbers", spark.range(2)
    )
    assert ids(spark.table("relative.numbers")) == [0, 1]


def test_replace_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.range(4).write.saveAsTable(f"{warehouse.database}.precious")
    with pytest.raises(ValueError, match="drop or rename"):
        warehouse.replace("precious", spark.range(1))
    spark.catalog.refreshTable(f"{warehouse.database}.precious")
    assert ids(spark.table(f"{warehouse.database}.precious")) == [0, 1, 2, 3]


def test_invalid_database_name_is_rejected(spark):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "two words")


def test_export_is_replaced_only_after_successful_write(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    replace_export(spark.range(3), export_dir)
    with pytest.raises(Exception, match="made to fail"):
        replace_export(with_injected_failure(spark.range(9)), export_dir)
    assert ids(spark.read.parquet(export_dir)) == [0, 1, 2]
    assert ids(replace_export(spark.range(1), export_dir)) == [0]


def test_export_is_restored_when_swap_fails(spark, tmp_path, monkeypatch):
    def fail_incoming_move(spark, source: str, target: str) -> None:
        if ".incoming" in source:
            raise OSError("made to fail")
        original_move(spark, source, target)

    export_dir = str(tmp_path / "export")
    original_move = files.move
    replace_export(spark.range(3), export_dir)
    monkeypatch.setattr(files, "move", fail_incoming_move)
    with pytest.raises(OSError, match="made to fail"):
        replace_export(spark.range(9), export_dir)
    assert ids(spark.read.parquet(export_dir)) == [0, 1, 2]
    assert os.listdir(tmp_path) == ["export"]


def test_scratch_files_use_configured_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        application_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_iterations_and_batches_clean_up_scratch_files(spark):
    checkpointer = IterationCheckpointer("loop")
    with short_lived(spark):
        checkpoints = [checkpointer.keep(spark.range(1)) for _ in range(3)]
        assert [is_on_disk(spark, df) for df in checkpoints] == [False, True, True]
    assert not is_on_disk(spark, checkpoints[-1])
