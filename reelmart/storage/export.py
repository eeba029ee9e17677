"""Plain Parquet exports for tools outside the warehouse."""

from __future__ import annotations

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from reelmart.storage import files


def is_stale_export(name: str) -> bool:
    """Return whether the folder name belongs to a replaced or incomplete export."""
    return bool(re.fullmatch(r".+\.(replaced|incoming)-[0-9a-f]{16}", name))


def replace_export(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of ``folder`` with ``df`` and return the exported data.

    The data is written to a sibling folder and swapped in once complete, so a failed export leaves
    the previous one in place. The previous export is kept as ``<folder>.replaced-<id>``.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    parent, separator, name = folder.rpartition("/")
    parent = parent + separator or "."
    staging_path = files.unique_folder_path(parent, f"{name}.incoming")
    backup_path = f"{folder}.replaced-{uuid4().hex[:16]}"
    try:
        df.write.partitionBy(*partition_by).parquet(staging_path)
        if files.exists(spark, folder):
            files.move(spark, folder, backup_path)
        files.move(spark, staging_path, folder)
    except Exception:
        if files.exists(spark, backup_path):
            files.move(spark, backup_path, folder)
        files.remove_if_own(spark, staging_path)
        raise
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)
