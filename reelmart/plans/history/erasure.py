"""Apply user erasure requests to a stored star schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.plans.history.star_growth import FACT_TABLE, merge_snapshots
from reelmart.plans.star.publish import (
    LEGACY_STAR,
    RATING_GRAIN,
    Star,
    build_tables,
    read_star,
    star_table_set,
)
from reelmart.session import map_concurrently
from reelmart.sources.tables import open_tables
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Warehouse, default_warehouse

# Reporting tables, each mapped to the id column summed as a checksum of the remaining rows.
CHECKED_IDS = {
    "dim_users": "dim_user_id",
    "fact_ratings": "fact_rating_id",
    FACT_TABLE: "fact_rating_id",
    "tag_bridge": "fact_rating_id",
    "scd2_users": "user_id",
}


class ErasureResult(NamedTuple):
    """Deletion counts per table, and the superseded directories that were not cleaned up.

    The library deletes only what it wrote in the same run. The ``leftovers`` from earlier runs are
    unreferenced but may contain erased rows, so the erasure is complete only once they are deleted.
    """

    removed: DataFrame
    leftovers: list[str]


def _find_keys_to_delete(star: Star, requests: DataFrame) -> dict[str, DataFrame]:
    """Return the keys to delete from each table with personal data, with the user as ``person``."""
    user_ids = materialize(requests.select("user_id").dropna().distinct(), "people")
    keys_to_delete = {
        name: user_ids.select(
            col("user_id").alias(column), col("user_id").alias("person")
        )
        for name, table in star.items()
        for column in {"user_id", "dim_user_id"}.intersection(table.columns)
    }
    if "tag_bridge" in star:
        facts = skew_join(star[FACT_TABLE], keys_to_delete[FACT_TABLE], "dim_user_id")
        keys_to_delete["tag_bridge"] = materialize(
            facts.select("fact_rating_id", "person"), "their-facts"
        )
    return keys_to_delete


def erase_users(warehouse: Warehouse, requests: DataFrame) -> ErasureResult:
    """Delete all rows for each requested ``user_id`` from every star schema table in one commit.

    Remaining keys are unchanged, and deleted ratings are not replaced by other ratings. Null,
    duplicate and unknown user ids are ignored. Rerun an interrupted erasure to complete it.
    """
    snapshot = read_star(warehouse)
    table_set = star_table_set(warehouse)
    keys_to_delete = _find_keys_to_delete(snapshot, requests)
    counts = (
        count("*").alias("rows_removed"),
        count_distinct("person").alias("users_removed"),
    )
    removed = union_by_name(
        skew_join(snapshot[name], keys, keys.columns[0]).select(
            lit(name).alias("table_name"), *counts
        )
        for name, keys in keys_to_delete.items()
    )
    removed = materialize(removed, "erased")
    with table_set.change() as txn:
        keys = {name: df.drop("person") for name, df in keys_to_delete.items()}
        map_concurrently(txn.spark, lambda name: txn.delete(name, keys[name]), keys)
    table_set.remove_own_unused()
    return ErasureResult(removed, table_set.unused_folders())


@job
def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, apply erasure requests, and report deleted and remaining rows."""
    tables = open_tables(spark, data_dir)
    warehouse = default_warehouse(spark, "erasure")
    with star_table_set(warehouse).change(afresh=True) as star:
        build_tables(star, tables, (LEGACY_STAR | RATING_GRAIN).keys() - {"dim_movies"})
        merge_snapshots(star, tables.user_snapshots)
    removed, star = erase_users(warehouse, tables.erasure_requests).removed, read_star(
        warehouse
    )
    remaining = union_by_name(
        star[name].select(
            lit(name).alias("table_name"),
            count("*").alias("rows_left"),
            F.sum(col(column).cast("decimal(38,0)")).alias("id_total"),
        )
        for name, column in CHECKED_IDS.items()
    )
    return materialize(removed.join(remaining, "table_name"), "erasure-report")
