"""Load manually repaired records so that each record is either staged once or quarantined.

The staging and quarantine tables are updated in one atomic commit, so an interrupted load changes
nothing. Reruns are idempotent because repaired records are no longer in quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from reelmart.jobs import job
from reelmart.operators.joins import skew_join, union_by_name
from reelmart.operators.ranking import top_k_per_group
from reelmart.session import map_concurrently
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import open_tables
from reelmart.sources.validation import select_valid_records, rejected, validate_records
from reelmart.storage.scratch import materialize
from reelmart.storage.table_set import TableSet
from reelmart.storage.warehouse import Warehouse, default_warehouse

_ALL_FIELDS = (
    *(
        "id",
        "name",
        "age",
        "gender",
        "occupation_id",
        "zip_code",
        "title",
        "release_year",
    ),
    *("user_id", "movie_id", "genre_id", "tags", "created_at", "rating", "rated_at"),
)


def repairable_staging(warehouse: Warehouse) -> TableSet:
    """Return the ``<feed>_staging`` tables, each with a ``repair_id``, and ``quarantine``."""
    return warehouse.table_set("repairable_staging")


def stage_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite staging with the valid exported records and quarantine with the invalid ones."""
    with repairable_staging(warehouse).change(afresh=True) as tables:

        def stage(feed: str) -> DataFrame:
            feed_records = records.where(
                (col("feed") == feed) & (col("record_no") != 1)
            )
            validated = materialize(validate_records(feed_records, feed), "validated")
            valid = select_valid_records(validated, feed).withColumn(
                "repair_id", lit(None).cast("long")
            )
            tables.replace(f"{feed}_staging", valid)
            return rejected(validated).select(*records.columns, "reason", "column_name")

        tables.replace(
            "quarantine",
            union_by_name(map_concurrently(tables.spark, stage, FEEDS).values()),
        )


def load_repairs(warehouse: Warehouse, repairs: DataFrame) -> None:
    """Stage each quarantined record's first valid repair and delete the record from quarantine.

    Repairs that do not match a quarantined record are ignored.
    """
    with repairable_staging(warehouse).change() as tables:
        quarantined = tables["quarantine"].select("record_id", "feed")
        matched_repairs = materialize(
            skew_join(repairs, quarantined, "record_id"), "repairs"
        )

        def load(feed: str) -> DataFrame:
            validated = validate_records(
                matched_repairs.where(col("feed") == feed), feed
            )
            valid = select_valid_records(validated, feed, "repair_id", "record_id")
            repaired = materialize(
                top_k_per_group(valid, ["record_id"], ["repair_id"], 1), "repaired"
            )
            tables.append(f"{feed}_staging", repaired.drop("record_id", "position"))
            return repaired.select("record_id")

        if feeds := [
            feed for (feed,) in matched_repairs.select("feed").distinct().collect()
        ]:
            tables.delete(
                "quarantine",
                union_by_name(map_concurrently(tables.spark, load, feeds).values()),
            )


def union_staging_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all staging tables, adding a ``feed`` column and filling missing columns with null."""
    rows = union_by_name(
        tables[f"{feed}_staging"].withColumn("feed", lit(feed)) for feed in FEEDS
    )
    return rows.select("feed", "repair_id", *_ALL_FIELDS)


@job
def repaired_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exported records, apply repairs in two batches, and return all staged rows."""
    tables = open_tables(spark, data_dir)
    warehouse = default_warehouse(spark, "repaired")
    stage_records(warehouse, tables.landing_records)
    (median_id,) = tables.record_repairs.agg(
        percentile_approx("repair_id", 0.5)
    ).first()
    in_first_batch = col("repair_id") <= median_id
    for batch_filter in (in_first_batch, ~in_first_batch):
        load_repairs(warehouse, tables.record_repairs.where(batch_filter))
    return union_staging_tables(repairable_staging(warehouse).read())
