"""Exactly-once sinks. Each checkpoint is stored inside its target, so both are deleted together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.storage.stored import StoredTable, UpsertTable


def state_table(target: StoredTable, name: str) -> StoredTable:
    """Return a table for the state that a stream needs to maintain ``target``."""
    return StoredTable(target.spark, f"{target.folder}/kept_{name}")


def for_each_load(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its load number (from 1; 0 is for seed rows).

    ``every`` is the trigger interval; without it, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").trigger(**trigger)
    writer = writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id + 1)
    )
    return writer.start(checkpointLocation=f"{target_dir}/_checkpoint")


def upsert_into(
    stream: DataFrame,
    target: UpsertTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert ``transform(batch)`` for each batch. A replayed batch leaves the table unchanged."""

    def upsert_batch(batch: DataFrame, load_no: int) -> None:
        if target.table.commits.has_load(load_no):
            # Stateful operators commit their state only if the batch is fully evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            target.upsert(transform(batch), load_no)

    return for_each_load(stream, upsert_batch, target.table.folder, every)
