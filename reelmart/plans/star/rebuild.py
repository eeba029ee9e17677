"""Full rebuild of the star schema from CSV files in the landing directory."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from reelmart.jobs import job
from reelmart.operators.profiling import profile_columns
from reelmart.plans.ingest.staging import land_export, load_feeds
from reelmart.plans.star.dashboard import union_charts, build_charts
from reelmart.plans.star.publish import Progress, Star, publish_star
from reelmart.sources.landing import write_landing_files
from reelmart.sources.schemas import FEEDS
from reelmart.sources.tables import Tables, open_tables
from reelmart.storage.warehouse import Warehouse, default_warehouse


class RebuildStopped(Exception):
    """Raised when a rebuild is deliberately aborted before anything is published."""


def rebuild(
    warehouse: Warehouse,
    landing_dir: str,
    crlf: bool = False,
    rating_grain: bool = False,
    max_rejected_ratio: float = 1.0,
    progress: Progress = lambda step: None,
) -> Star:
    """Stage the eight feeds, publish a new star schema, and only then drop the staging tables.

    An aborted rebuild leaves the previous version in use and can be rerun without cleanup: staging
    files are in scratch space, and uncommitted tables are removed when the application exits.
    Landing files and unrelated tables are never modified. The rebuild aborts if any feed's
    fraction of rejected records exceeds ``max_rejected_ratio``. ``progress`` is called after the
    ``staging``, ``dimensions`` and ``facts`` steps are written.
    """
    load_results = load_feeds(warehouse, landing_dir, crlf=crlf, temporary=True)
    progress("staging")
    for feed, result in load_results.items():
        if result.rejected > max_rejected_ratio * result.records:
            raise RebuildStopped(
                f"{feed}: {result.rejected} of {result.records} records were rejected"
            )
    staging_tables = Tables.of(
        {feed: result.table for feed, result in load_results.items()}
    )
    star = publish_star(warehouse, staging_tables, rating_grain, progress)
    for feed in FEEDS:
        warehouse.drop_staging(feed)
    return star


def manifest(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return counts and checksums of every stored column, for comparing builds."""
    return profile_columns(star).drop("low", "high")


@job
def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full star schema from the exported CSV feeds and return its manifest."""
    return manifest(
        rebuild(default_warehouse(spark, "rebuilt"), land_export(spark, data_dir))
    )


@job
def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from the exported CSV feeds and return the five ordered charts from that build."""
    star = rebuild(default_warehouse(spark, "dashboard"), land_export(spark, data_dir))
    return union_charts(build_charts(star))


def _stop_before_facts(step: str) -> None:
    if step == "dimensions":
        raise RebuildStopped(step)


@job
def warehouse_rebuild_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: abort a rebuild, rerun it, and return the published fact table.

    The initial build uses only each feed's first file, so the aborted rebuild has written
    dimensions with new surrogate keys while the previous fact table is still in use.
    """
    warehouse = default_warehouse(spark, "rehearsal")
    records = open_tables(spark, data_dir).landing_records.where(
        col("feed").isin(*FEEDS)
    )
    # At most one row per feed, so it is safe to broadcast.
    first_files = broadcast(
        records.groupBy("feed").agg(F.min("file_name").alias("file_name"))
    )

    landing_dir = write_landing_files(
        records.join(first_files, ["feed", "file_name"], "left_semi")
    )
    rebuild(warehouse, landing_dir)
    write_landing_files(
        records.join(first_files, ["feed", "file_name"], "left_anti"), landing_dir
    )
    with suppress(RebuildStopped):
        rebuild(warehouse, landing_dir, progress=_stop_before_facts)
    return rebuild(warehouse, landing_dir)["fact_ratings"]
