"""Helpers for vectorized text processing on executors, in Arrow slices of a few megabytes."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import reelmart
from reelmart.storage import files
from reelmart.storage.scratch import application_scratch_folder

SLICE_BYTES = 2 << 20

_applications_with_library: set[str] = set()


def ship_library_to_executors(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(reelmart.__file__).parent
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer := BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualified_uri(
        spark, f"{application_scratch_folder(spark, 'library')}.zip"
    )
    files.create(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _applications_with_library.add(sc.applicationId)


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 so Python can decode the text."""
    return make_valid_utf8(coalesce(column, lit("")))


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return row ranges of about ``target_bytes``. Texts are not split, so ranges may be larger."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def per_text(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF with SQL type ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[start:stop]) for start, stop in slice_bounds(texts)]
            )

    ship_library_to_executors(spark)
    # Mark the UDF nondeterministic, or Spark copies it into inferred filters and runs it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(sanitize_text())


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch slice of ``df``, which must have a ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slice_bounds(batch["text"], target_bytes):
                yield from func(batch[start:stop])

    ship_library_to_executors(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(process_batches, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
