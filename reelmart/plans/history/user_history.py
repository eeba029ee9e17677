"""SCD Type 2 history of each user's age band and occupation.

Snapshots are first deduplicated to one per user and day, so the size of each user's window
partition is bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from reelmart.functions.demographics import age_band
from reelmart.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelmart.functions.predicates import all_not_null
from reelmart.functions.wall_clock import date_of
from reelmart.jobs import job
from reelmart.operators.joins import union_by_name
from reelmart.operators.ranking import max_row_per_key
from reelmart.plans.common import with_occupation
from reelmart.sources.tables import open_tables
from reelmart.storage.stored import StoredTable, UpsertTable
from reelmart.storage.warehouse import default_warehouse, incremental_table

TRACKED_COLUMNS = ("age_group", "occupation")


def winning_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by user and ``as_of``, keeping the latest delivery."""
    keys = ["user_id", "as_of"]
    order_cols = ["delivered_on", "age", "occupation_id"]
    valid_snapshots = snapshots.where(all_not_null("user_id")).select(
        *keys, *order_cols
    )
    return max_row_per_key(valid_snapshots, keys, order_cols)


def build_scd2_history(snapshots: DataFrame, occupations: DataFrame) -> DataFrame:
    """Collapse consecutive snapshots with the same tracked values into one version.

    ``valid_to`` is exclusive, and null for the current version.
    """
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    state = struct(*TRACKED_COLUMNS)
    valid_to = lead("valid_from").over(user_window)
    return (
        with_occupation(winning_snapshots(snapshots), occupations, "left")
        .withColumns({"age_group": age_band("age"), "valid_from": col("as_of")})
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(user_window)))
        .where("changed")
        .select(
            "user_id",
            row_number().over(user_window).cast("long").alias("version"),
            *TRACKED_COLUMNS,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _filter_latest_revision(versions: DataFrame) -> DataFrame:
    latest = F.max("revision").over(Window.partitionBy("user_id"))
    return (
        versions.withColumn("latest", latest).where("revision = latest").drop("latest")
    )


class StoredHistory:
    """Persisted SCD Type 2 versions and their source snapshots.

    Snapshots are retained to handle late-arriving data: a late snapshot's validity period depends
    on the snapshots after it, including those that did not originally create a version.
    """

    def __init__(self, versions: StoredTable, snapshots: StoredTable):
        self._versions = UpsertTable(versions, ["user_id"], _filter_latest_revision)
        self._snapshots = UpsertTable(
            snapshots, ["user_id", "as_of"], winning_snapshots
        )

    def read(self) -> DataFrame:
        """Return the full history, with exactly one current version per user."""
        return self._versions.read().drop("revision")

    def merge(self, new_snapshots: DataFrame, occupations: DataFrame) -> DataFrame:
        """Upsert snapshots, including late-arriving ones, and return the updated history.

        Only affected users are rewritten. The merge is idempotent, and the previous history stays
        readable if it fails.
        """
        self._snapshots.upsert(new_snapshots)
        affected_users = new_snapshots.select("user_id").distinct()
        user_snapshots = self._snapshots.table.read().join(
            affected_users, "user_id", "left_semi"
        )
        versions = build_scd2_history(user_snapshots, occupations)
        revision = self._versions.table.commits.latest().version + 1
        self._versions.upsert(
            versions.withColumn("revision", lit(revision).cast("long"))
        )
        return self.read()


def diff_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each version as ``inserted``, ``deleted``, ``updated`` or ``unchanged``."""
    keys = ["user_id", "valid_from"]
    payload = struct(*TRACKED_COLUMNS, "valid_to")
    joined = before.select(*keys, payload.alias("old")).join(
        after.select(*keys, payload.alias("new")), keys, "full"
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    diff = joined.select(
        *keys, action.alias("action"), coalesce("new", "old").alias("shown")
    )
    return diff.select(*keys, "action", "shown.*")


def ratings_by_version(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate ratings by the user's age band and occupation as of the rating date."""
    daily = ratings.groupBy("user_id", date_of("rated_at").alias("day")).agg(
        *rating_totals()
    )
    version_starts = history.select(
        "user_id",
        col("valid_from").alias("day"),
        struct(*TRACKED_COLUMNS).alias("state"),
    )
    # Null dates sort before any version; a version sorts before the totals for its start date.
    user_window = Window.partitionBy("user_id").orderBy("day", col("state").isNull())
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        union_by_name([daily, version_starts])
        .withColumn("state", last("state", ignorenulls=True).over(running_window))
        .where(all_not_null("rating_count"))
        .select(
            col("state").isNotNull().alias("matched"),
            "state.*",
            "user_id",
            *TOTAL_COLUMNS,
        )
        .groupBy("matched", *TRACKED_COLUMNS)
        .agg(
            *sum_columns(*TOTAL_COLUMNS), count_distinct("user_id").alias("user_count")
        )
        .select(
            "matched", *TRACKED_COLUMNS, "rating_count", "user_count", mean_rating()
        )
    )


@job
def scd2_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of each user's age band and occupation."""
    tables = open_tables(spark, data_dir)
    history = build_scd2_history(tables.user_snapshots, tables.occupations)
    return default_warehouse(spark).replace("user_history", history)


@job
def scd2_users_merge(
    spark: SparkSession, data_dir: str, new_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Merge snapshots delivered on or after a cutoff into the prior history and return the diff."""
    tables = open_tables(spark, data_dir)
    stores = (
        incremental_table(spark, name) for name in ("user_versions", "merged_snapshots")
    )
    history = StoredHistory(*stores)
    is_new = col("delivered_on") >= new_from
    before = history.merge(tables.user_snapshots.where(~is_new), tables.occupations)
    after = history.merge(tables.user_snapshots.where(is_new), tables.occupations)
    return diff_histories(before, after)


@job
def ratings_by_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by each user's point-in-time age band and occupation."""
    tables = open_tables(spark, data_dir)
    history = build_scd2_history(tables.user_snapshots, tables.occupations)
    return ratings_by_version(tables.ratings, history)
