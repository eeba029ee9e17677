"""Write web pages as sharded WARC archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning: range boundaries come from
hashes instead of a random sample, and no header depends on the current time or on randomness.
Payloads are shuffled only once, because duplicates are identified from their digests beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.batches import SLICE_BYTES, ship_library_to_executors, slice_bounds
from reelmart.llm.corpus import materialize_step
from reelmart.llm.shards import (
    TaskAttempt,
    ShardFolder,
    resolve_uri,
    read_manifest,
    repartition_shards,
)
from reelmart.llm.warc_records import (
    Capture,
    build_info_record,
    build_page_record,
    read_pages,
)
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.storage import files

MAX_RANGES = 100_000

_SAMPLES_PER_RANGE = 32
_HEADER_BYTES = 500
_MANIFEST_SCHEMA = pa.schema(
    {
        "attempt": pa.string(),
        "name": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file_name": pa.string(),
    }
)


def _tiebreaker() -> Column:
    """Return a secondary sort key that lets pages with the same id be split across ranges."""
    return xxhash64("url", "digest")


def _sort_keys(page_ids: pa.Array, tiebreakers: pa.Array) -> np.ndarray:
    """Build composite keys that sort pages by id (nulls last), then by :func:`_tiebreaker`."""
    fields = (page_ids.is_null(), page_ids.fill_null(0), tiebreakers)
    return np.rec.fromarrays([field.to_numpy(zero_copy_only=False) for field in fields])


def _find_duplicate_payloads(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with a duplicated payload, and the ``original`` page that will store it."""
    candidates = index.where(col("bytes") >= min_revisit_bytes).drop("bytes")
    first_page = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", _tiebreaker(), "url")
    )
    groups = candidates.groupBy("digest").agg(
        first_page.alias("original"), count("*").alias("pages")
    )
    return skew_join(
        candidates, groups.where("pages > 1").drop("pages"), "digest"
    ).distinct()


def _assign_ranges(index: DataFrame, range_bytes: int) -> tuple[Column, int]:
    """Split pages into ranges of about ``range_bytes``; return the range id column and range count."""
    record_bytes = col("bytes") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    bytes_per_sample = (
        max(range_bytes, total_bytes // MAX_RANGES) // _SAMPLES_PER_RANGE + 1
    )
    sample = index.where(
        pmod(xxhash64("page_id", _tiebreaker()), bytes_per_sample) < record_bytes
    )
    sample_keys = _sort_keys(
        *sample.select("page_id", _tiebreaker()).distinct().toArrow().columns
    )
    bounds = np.sort(sample_keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def find_range(page_ids: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, _sort_keys(page_ids, tiebreakers), "right"),
            pa.int32(),
        )

    return arrow_udf(find_range, "int")("page_id", _tiebreaker()), len(bounds) + 1


def _build_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield the page id and WARC record for each page.

    ``rows`` must be sorted, with each duplicate marker row preceding the pages it applies to.
    """
    for key, group in groupby(rows, itemgetter("page_id", "url", "digest")):
        original, copy_no = None, 0
        for row in group:
            if marker := row["original"]:
                original = Capture(marker["page_id"], marker["url"], row["digest"])
                continue
            capture = Capture(*key, copy_no)
            copy_no = copy_no + 1
            refers_to = None if capture == original else original
            yield capture.page_id, build_page_record(
                capture, row["payload"], refers_to, date
            )


def _write_rolling_files(
    records: Iterator[tuple[int | None, bytes]],
    attempt: TaskAttempt,
    prefix: str,
    max_bytes: int,
    date: str,
) -> Iterator[dict]:
    """Write numbered files, rolling over at ``max_bytes``, and yield a manifest entry for each."""
    pending, file_no = next(records, None), 0
    while pending:
        name = f"{prefix}-{file_no:05d}.warc.gz"
        file_no = file_no + 1
        entry = {
            "attempt": attempt.name,
            "name": name,
            "first_page_id": pending[0],
            "records": 0,
        }
        with attempt.create(name) as output:
            info_record = build_info_record(name, date)
            size, checksum = output.write(info_record), sha256(info_record)
            while pending and (
                not entry["records"] or size + len(pending[1]) <= max_bytes
            ):
                entry["last_page_id"], record = pending
                entry["records"] += 1
                size += output.write(record)
                checksum.update(record)
                pending = next(records, None)
        yield entry | {"bytes": size, "sha256": checksum.hexdigest()}


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 1_000_000_000,
    range_bytes: int = 16 << 20,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a new ``folder``; return its manifest.

    Records are globally sorted by ``page_id`` (nulls last) across files in file name order. One
    task writes each range of about ``range_bytes`` of payload; ranges are enlarged as needed to cap
    their count at roughly ``MAX_RANGES``. A file rolls over before its compressed size would exceed
    ``max_file_bytes``, but always holds at least one page. All records are stamped with ``date``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first in sort order is written
    as a response record and the rest as revisit records. A hash of url and payload breaks ties, so
    pages with duplicate or null ids are distributed across tasks like any others. Every row
    produces a record, including duplicate rows. Null html becomes an empty payload, and an empty
    url is read back as null. Other columns are ignored, and empty input gives an empty manifest.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    url = make_valid_utf8("url").alias("url")
    pages = pages.select(col("page_id").cast("long"), url, payload)
    pages = pages.withColumn("digest", sha2("payload", 256))

    with ShardFolder.begin(pages.sparkSession, folder) as target:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[a:b]
                for batch in batches
                for a, b in slice_bounds(batch["payload"])
            )
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            attempt = target.new_attempt()
            for range_no, range_rows in groupby(rows, itemgetter("range_no")):
                records = _build_records(range_rows, date)
                prefix = f"part-{range_no:06d}"
                entries = _write_rolling_files(
                    records, attempt, prefix, max_file_bytes, date
                )
                yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST_SCHEMA)

        index = pages.withColumn("bytes", length("payload")).drop("payload")
        index = materialize_step(index, "page-index")
        # Union and sort the duplicate markers with the pages; a join would shuffle payloads again.
        markers = _find_duplicate_payloads(index, min_revisit_bytes).withColumn(
            "payload", lit(b"")
        )
        range_no, n_ranges = _assign_ranges(index, range_bytes)
        with_ranges = union_by_name([pages, markers]).withColumn("range_no", range_no)
        sorted_rows = with_ranges.repartitionById(
            n_ranges, "range_no"
        ).sortWithinPartitions(
            "range_no",
            asc_nulls_last("page_id"),
            _tiebreaker(),
            "url",
            "digest",
            isnull("original"),
        )
        manifest = sorted_rows.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        )
        return target.commit(materialize_step(manifest, "archives"))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files listed in a folder's manifest, returning one row per page record.

    A revisit record has a null ``payload`` but keeps the payload size and digest, and references
    its response through ``refers_to`` (the page id) and ``refers_to_record``. A corrupt file or
    missing records raise an error. Files are streamed, so memory use is independent of file size.
    """
    folder = files.qualified_uri(spark, folder)

    def read_file(name: str, remaining: int) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_uri(f"{folder}/{name}")
        rows, size = [], 0
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in read_pages(stream):
                rows.append(record | {"file_name": name})
                size, remaining = (
                    size + _HEADER_BYTES + len(record["payload"] or b""),
                    remaining - 1,
                )
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, size = [], 0
        if remaining:
            raise ValueError(
                f"{name} does not hold the records that the manifest lists"
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_file(shard["name"], shard["records"])

    ship_library_to_executors(spark)
    return repartition_shards(read_manifest(spark, folder)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from :func:`read_warc` output, resolving revisits."""
    response_id = coalesce("refers_to_record", "record_id").alias("record_id")
    responses = records.where("record_type = 'response'").select("record_id", "payload")
    resolved = skew_join(
        records.select("page_id", "url", response_id), responses, "record_id"
    )
    return resolved.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )
