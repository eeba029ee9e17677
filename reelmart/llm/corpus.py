"""Corpus helpers for reading tables, holdout splits, materialization and row keys."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    crc32,
    format_string,
    isnull,
    struct,
    xxhash64,
    zeroifnull,
)

from reelmart.operators.joins import skew_join
from reelmart.operators.ranking import top_k_per_group
from reelmart.session import overridden
from reelmart.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    file_listing = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return file_listing.agg(format_string("%016x", zeroifnull(digest))).first()[0]


def materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    with overridden(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df, label)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def is_held_out(n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as text is divisible by ``n_folds``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(0)


def _quoted_columns(docs: DataFrame) -> list[Column]:
    return [col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def row_key(docs: DataFrame) -> Column:
    """Build a composite ``key`` from ``doc_id`` and a row hash. Keys sort by id, nulls last.

    Unlike the id alone, the key is never null and is shared only by exact duplicate rows.
    """
    columns = _quoted_columns(docs)
    row_hash = xxhash64(
        *(c.cast("string") for c in columns), *(c.isNull() for c in columns)
    )
    # Match the type of a key read back from storage; a mismatch adds a cast and another shuffle.
    fields = f"unnamed: boolean, doc_id: {dict(docs.dtypes)['doc_id']}, content: long"
    return (
        struct(isnull("doc_id"), "doc_id", row_hash)
        .cast(f"struct<{fields}>")
        .alias("key")
    )


def join_documents(
    df: DataFrame, docs: DataFrame, has_hot_keys: bool = False
) -> DataFrame:
    """Join ``df`` to the deduplicated ``docs`` on :func:`row_key`, adding a ``row`` struct.

    Nesting the document columns in a struct avoids name collisions with ``df``. With
    ``has_hot_keys`` the texts are shuffled twice so that Spark can split skewed partitions.
    """
    keyed_docs = docs.select(row_key(docs), struct(*_quoted_columns(docs)).alias("row"))
    deduped_docs = top_k_per_group(keyed_docs, ["key"], ["key"], 1).select("key", "row")
    return (
        skew_join(df, deduped_docs, "key")
        if has_hot_keys
        else df.join(deduped_docs, "key")
    )
