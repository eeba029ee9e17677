"""Curriculum data mixing with source weights that vary during training.

Training time runs from 0 to 1. A source's schedule lists its weight at evenly spaced times, with
linear interpolation in between. The schedule's integral sets the source's share of the word budget,
and its cumulative integral gives the words consumed so far. Each source's documents are shuffled
and repeated for each epoch; a document is scheduled when consumption reaches its midpoint. Sorting
by that time interleaves the sources. Only built-in Spark functions are used, and no source has to
be collected to the driver or a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.corpus import WORD_PATTERN, join_documents, row_key, materialize_step
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import with_row_number, with_preceding_sum

HOT_KEY_USES = 10_000


def _weights_array(schedule: Sequence[float]) -> Column:
    if not schedule or min(schedule) < 0:
        raise ValueError(
            "a schedule needs at least one weight, and none may be negative"
        )
    weights = [*schedule, *schedule] if len(schedule) == 1 else schedule
    return array(*(lit(float(weight)) for weight in weights))


def round_robin_schedule(*schedules: Sequence[float]) -> Column:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    schedule_index = (col("source_no") % len(schedules)).cast("int")
    return get(array(*map(_weights_array, schedules)), schedule_index)


def per_source_schedule(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> Column:
    """Look up each source's schedule by name, falling back to ``default``."""
    cases = (
        when(col("source").eqNullSafe(source), _weights_array(schedule))
        for source, schedule in schedules.items()
    )
    return coalesce(*cases, _weights_array(default))


def _cumulative_integral(weights: Column) -> Column:
    """Compute the cumulative integral at each schedule point using the trapezoidal rule."""
    n_segments = size(weights) - 1
    areas = transform(
        F.slice(weights, 1, n_segments),
        lambda w, i: (w + weights[i + 1]) / 2 / n_segments,
    )
    return aggregate(
        areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )


def _inverse_cumulative_integral(fraction: Column) -> Column:
    """Invert the cumulative integral to find when a source reaches ``fraction`` of its target."""
    weights = col("schedule")
    integral = col("integral")
    n_segments = size(weights) - 1
    area = fraction * col("weight")
    segment = size(
        F.filter(F.slice(integral, 2, n_segments - 1), lambda bound: bound <= area)
    )
    w0 = get(weights, segment)
    w1 = get(weights, segment + 1)
    remainder = (area - get(integral, segment)) * n_segments
    root = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remainder, lit(0.0)))
    return (segment + zeroifnull(try_divide(2 * remainder, w0 + root))) / n_segments


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by ``weight``, redistributing any excess over a source's cap."""
    weight = col("weight")
    cap = col("source_size") * max_epochs
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(~is_capped, weight.cast("decimal(28,14)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = (budget * total_words - capped_words) / float(uncapped_weight)
        prev_n_capped = n_capped


class Curriculum(NamedTuple):
    """The sampling plan and document order for a training run.

    ``documents`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, its
    source's ``source_size`` and ``target``, and its row ``key``.
    ``sequence`` has one row per sampled occurrence of a document: its ``key``, ``epoch``, ``size``,
    scheduled ``time``, and ``position``, its word offset in the training sequence. ``slot`` is the
    join key between the two tables.
    """

    documents: DataFrame
    sequence: DataFrame

    def summary(self) -> DataFrame:
        """Return ``documents`` with each one's total sampled words (``taken``) and ``positions``."""
        usage = self.sequence.groupBy("slot").agg(
            F.sum("size").alias("taken"),
            array_sort(collect_list("position")).alias("positions"),
        )
        return self.documents.join(usage, "slot", "left").select(
            *("doc_id", "size", "source_size", "target"),
            zeroifnull("taken").alias("taken"),
            "source",
            coalesce("positions", array()).alias("positions"),
        )


_TRAINING_ORDER = ("time", "key", "epoch", "slot")


def plan_curriculum(
    docs: DataFrame,
    schedule: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Curriculum:
    """Plan a training run of ``budget`` times the corpus word count.

    Build ``schedule`` with :func:`round_robin_schedule` or :func:`per_source_schedule`.

    Each document is sampled at most ``max_epochs`` times; a source's shortfall is redistributed to
    the others by weight. Documents are never split, so a source misses its target by at most half a
    document. The plan is deterministic for the same rows and ``seed``.

    A null source is treated as a separate source. Null and blank texts have size 0, and sources
    with no words are skipped. Duplicate rows and rows with a null id are treated as ordinary
    documents. Other columns only break ties between equal ids. Empty input gives an empty plan.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    word_count = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    # Wrap the source in a struct to get a null-safe join and sort key.
    source_key = struct(isnull("source").alias("unnamed"), "source").alias("origin")
    # Duplicate rows are interchangeable. Sorting by partition id lets range partitioning split them.
    partition_id = spark_partition_id().alias("part")
    doc_sizes = materialize_step(
        docs.select(row_key(docs), source_key, word_count, partition_id), "sizes"
    )
    sort_keys = ["origin", xxhash64("key.doc_id", lit(seed)), "key", "part"]
    doc_offsets = with_preceding_sum(doc_sizes, sort_keys, "size", "offset")
    doc_offsets = materialize_step(
        doc_offsets.withColumn("slot", monotonically_increasing_id()), "queues"
    )

    sources = doc_offsets.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    sources = with_row_number(sources, ["origin"], "source_no", start=0)
    sources = sources.withColumn("source", col("origin.source")).withColumn(
        "schedule", schedule
    )
    sources = sources.withColumn("integral", _cumulative_integral(col("schedule")))
    sources = materialize_step(
        sources.withColumn("weight", element_at("integral", -1)), "sources"
    )
    documents = skew_join(
        doc_offsets, _allocate_targets(sources, budget, max_epochs), "origin"
    )

    doc_epochs = documents.withColumn(
        "epoch", explode(F.sequence(lit(0), lit(max_epochs - 1)))
    )
    midpoint = expr("epoch * source_size + (offset - source_offset) + size / 2")
    samples = doc_epochs.where(midpoint < col("target")).select(
        "slot",
        "key",
        "epoch",
        "size",
        _inverse_cumulative_integral(midpoint / col("target")).alias("time"),
    )
    return Curriculum(
        documents.select(
            "slot", "key", "key.doc_id", "source", "size", "source_size", "target"
        ),
        with_preceding_sum(samples, _TRAINING_ORDER, "size", "position"),
    )


def mix_sources(
    docs: DataFrame,
    schedule: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_curriculum`, preserving all columns.

    The result is range-sorted into training order, which is preserved when it is written to files.
    """
    samples = plan_curriculum(docs, schedule, budget, max_epochs, seed).sequence
    hot_keys = samples.groupBy("key").count().where(col("count") > HOT_KEY_USES)
    mixed_docs = join_documents(samples, docs, has_hot_keys=hot_keys.count() > 0)
    return mixed_docs.orderBy("position", *_TRAINING_ORDER).select("row.*")
