"""Replay stored tables through streaming jobs, for backfills and restart testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from reelmart.storage import files
from reelmart.storage.scratch import scratch_folder


class _ReplaySource:
    """A file source that emits a table's rows in random batches, so many arrive out of order."""

    def __init__(self, rows: DataFrame, num_batches: int):
        self._rows, self._spark = rows, rows.sparkSession
        self._folder = scratch_folder(self._spark, "replay")
        batch_index = floor(rand(seed=0) * num_batches)
        rows.withColumn("_delivery", batch_index).write.parquet(
            f"{self._folder}/waiting", partitionBy="_delivery"
        )

    def deliver(self, batch_index: int) -> DataFrame:
        """Move one staged batch into the source directory and return a stream of that directory."""
        staged_dir = f"{self._folder}/waiting/_delivery={batch_index}"
        source_dir = f"{self._folder}/arrived"
        if files.exists(self._spark, staged_dir):
            files.move(self._spark, staged_dir, f"{source_dir}/{batch_index}")
        else:
            self._rows.limit(0).write.parquet(f"{source_dir}/{batch_index}")
        reader = self._spark.readStream.schema(self._rows.schema)
        return reader.parquet(source_dir, recursiveFileLookup=True)


def replay(
    start_query: Callable[..., StreamingQuery], *tables: DataFrame, num_batches: int = 3
) -> None:
    """Stream all rows of ``tables`` through ``start_query``, which takes one stream per table.

    The query is restarted for every batch and resumes from its checkpoint each time.
    """
    sources = [_ReplaySource(table, num_batches) for table in tables]
    for batch_index in range(num_batches):
        start_query(
            *(source.deliver(batch_index) for source in sources)
        ).awaitTermination()
