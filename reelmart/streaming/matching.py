"""Stream-stream join of tags and ratings, with no limit on how late either side arrives.

Each batch is joined to the relevant date partitions of the other side. Rows are buffered in Parquet
instead of streaming state, and the cost of a batch does not grow with the streams' history.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import DAY, MINUTE, epoch_micros, floor_divide
from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.session import run_concurrently
from reelmart.sources.tables import open_tables
from reelmart.storage.dated import DatePartitionedTable, days_around
from reelmart.storage.stored import StoredTable, scratch_table
from reelmart.streaming.replay import replay
from reelmart.streaming.sinks import for_each_load, state_table


def match_tags(
    tags: DataFrame, ratings: DataFrame, within_minutes: int = 60
) -> DataFrame:
    """Join tags to ratings with the same user and movie, at most ``within_minutes`` apart.

    The join key includes a time bucket, so even for a user-movie pair with a long history only rows
    close in time are compared. Buckets are twice as wide as the tolerance, so each tag (the smaller
    side) is replicated to exactly two.
    """
    join_keys = ["user_id", "movie_id"]
    tolerance = within_minutes * MINUTE
    first_bucket = floor_divide(epoch_micros("created_at") - tolerance, 2 * tolerance)
    bucketed_tags = tags.withColumnsRenamed({"id": "tag_id", "tags": "tag"}).withColumn(
        "slot", explode(array(first_bucket, first_bucket + 1))
    )
    bucketed_ratings = ratings.withColumnRenamed("id", "rating_id").withColumn(
        "slot", floor_divide(epoch_micros("rated_at"), 2 * tolerance)
    )
    time_diff = F.abs(col("created_at") - col("rated_at"))
    within_tolerance = time_diff <= make_dt_interval(mins=lit(within_minutes))
    pairs = skew_join(bucketed_tags, bucketed_ratings, [*join_keys, "slot"]).where(
        within_tolerance
    )
    return pairs.select(
        "tag_id", "rating_id", *join_keys, "tag", "rating", "created_at", "rated_at"
    )


def start_tag_matching(
    tags: DataFrame,
    ratings: DataFrame,
    target: StoredTable,
    within_minutes: int = 60,
    every: str | None = None,
) -> StreamingQuery:
    """Append each match exactly once, whichever side arrives first; see :func:`match_tags`."""
    tag_state = DatePartitionedTable(
        state_table(target, "tags"), tags.schema, "created_at"
    )
    rating_state = DatePartitionedTable(
        state_table(target, "ratings"), ratings.schema, "rated_at"
    )
    tolerance_days = math.ceil(within_minutes * MINUTE / DAY)

    def process_batch(batch: DataFrame, load_no: int) -> None:
        new_tags = batch.where(all_not_null("created_at")).select(tags.columns)
        new_ratings = batch.where(all_not_null("rated_at")).select(ratings.columns)
        old_tags = tag_state.read_days(
            days_around(new_ratings, "rated_at", tolerance_days)
        )
        old_ratings = rating_state.read_days(
            days_around(new_tags, "created_at", tolerance_days)
        )
        join_inputs = (
            (new_tags, old_ratings.union(new_ratings)),
            (old_tags, new_ratings),
        )
        # Commit matches before state, so a replayed batch is never joined to its own stored rows.
        target.append(
            union_by_name(match_tags(*pair, within_minutes) for pair in join_inputs),
            load_no,
        )
        run_concurrently(
            target.spark,
            lambda: tag_state.append(new_tags, load_no),
            lambda: rating_state.append(new_ratings, load_no),
        )

    events = union_by_name([tags, ratings]).where(all_not_null("user_id", "movie_id"))
    return for_each_load(events, process_batch, target.folder, every)


@job
def stream_tag_rating_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed tags to the streamed ratings submitted within an hour of them."""
    tables = open_tables(spark, data_dir)
    target = scratch_table(spark, "tag_matches")
    replay(
        lambda *streams: start_tag_matching(*streams, target),
        tables.tags,
        tables.ratings,
    )
    return target.read()
