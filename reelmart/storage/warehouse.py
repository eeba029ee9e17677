"""A database of stored tables, visible to SQL users through Spark's catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.storage import files
from reelmart.storage.export import is_stale_export
from reelmart.storage.scratch import application_folder, scratch_root, write_and_read
from reelmart.storage.stored import StoredTable, scratch_table
from reelmart.storage.table_set import Snapshot, TableSet

# Session config keys for the target warehouse, since jobs do not take it as an argument.
DATABASE_SETTING = "spark.reelmart.database"
LOCATION_SETTING = "spark.reelmart.location"


class Warehouse:
    """The target database for loads and builds, created if it does not exist.

    Catalog entries are external tables under ``location``, which defaults to the database's own
    folder. Replacing or dropping an entry therefore never deletes data, and a session without a
    persistent catalog can still find the tables by their location.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark = spark
        self.database = database
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
        if location:
            location = files.qualified_uri(spark, location)
            spark.sql(f"{create_sql} LOCATION :location", args={"location": location})
        else:
            spark.sql(create_sql)
        self.location = (
            location or spark.catalog.getDatabase(database).locationUri
        ).rstrip("/")

    def table(self, name: str) -> StoredTable:
        """Return the stored table with this name, which need not exist yet."""
        return StoredTable(self.spark, f"{self.location}/{name}")

    def table_set(self, name: str) -> TableSet:
        """Return the named table set. Each table is registered in the catalog under its own name."""
        return TableSet(self.spark, f"{self.location}/{name}", self._announce)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, register it, and return the stored rows."""
        table = self.table(name)
        stored_df = table.replace(df)
        self.register(name, table.commits.latest().path, stored_df.schema)
        return stored_df

    def register(self, name: str, folder: str, schema: StructType) -> None:
        """Register the Parquet files in ``folder`` as the external table ``<database>.<name>``."""
        self.unregister(name)
        self.spark.catalog.createTable(self._qualified(name), folder, "parquet", schema)

    def unregister(self, name: str) -> None:
        """Drop a table from the catalog. Managed tables are rejected to prevent data loss."""
        catalog = self.spark.catalog
        qualified_name = self._qualified(name)
        if not catalog.tableExists(qualified_name):
            return
        if catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} was not made by this library; drop or rename it first"
            )
        self.spark.sql(f"DROP TABLE {qualified_name}")

    def stage(self, feed: str, df: DataFrame, temporary: bool = False) -> DataFrame:
        """Overwrite the table ``<feed>_staging`` and return the stored rows.

        If ``temporary``, the files are written to scratch space and deleted on application exit.
        """
        folder = files.unique_folder_path(self._staging_area(temporary), feed)
        stored_df = write_and_read(df, folder)
        self.register(f"{feed}_staging", folder, stored_df.schema)
        return stored_df

    def drop_staging(self, feed: str) -> None:
        """Drop ``<feed>_staging`` together with all files that this process wrote for it."""
        self.unregister(f"{feed}_staging")
        for folder, staged_feed in (self._staged(False) | self._staged(True)).items():
            if staged_feed == feed:
                files.remove_if_own(self.spark, folder)

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders, which a retention job may delete while nothing is running."""
        staged = self._staged(temporary=False).items()
        unused = [
            folder
            for folder, feed in staged
            if not self._reads(f"{feed}_staging", folder)
        ]
        for name in files.list_names(self.spark, self.location):
            if is_stale_export(name):
                unused.append(f"{self.location}/{name}")
            elif self.table(name).exists():
                unused += self.table_set(name).unused_folders()
        return unused

    def _announce(self, before: Snapshot, after: Snapshot) -> None:
        # The catalog updates one table at a time. Unregister all changed tables before registering
        # any, so that SQL users never see fact and dimension tables from different builds.
        changed = [
            n
            for n in {*before, *after}
            if before.folders.get(n) != after.folders.get(n)
        ]
        for name in changed:
            self.unregister(name)
        for name in filter(after.__contains__, changed):
            rel_paths = [
                path.removeprefix(f"{self.location}/") for path in after.folders[name]
            ]
            pattern = (
                rel_paths[0] if len(rel_paths) == 1 else "{" + ",".join(rel_paths) + "}"
            )
            self.register(name, f"{self.location}/{pattern}", after.schemas[name])

    def _staging_area(self, temporary: bool) -> str:
        parent = (
            f"{scratch_root(self.spark)}/{self.database}"
            if temporary
            else self.location
        )
        return f"{parent}/_staging"

    def _staged(self, temporary: bool) -> dict[str, str]:
        root = self._staging_area(temporary)
        return {
            f"{root}/{name}": name.split("-")[0]
            for name in files.list_names(self.spark, root)
        }

    def _reads(self, name: str, folder: str) -> bool:
        table = self._qualified(name)
        folder_name = folder.rpartition("/")[2]
        if not self.spark.catalog.tableExists(table):
            return False
        return any(folder_name in path for path in self.spark.table(table).inputFiles())

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def configured_warehouse(spark: SparkSession) -> Warehouse | None:
    """Return the warehouse set in the session config, or ``None`` if there is none."""
    database = spark.conf.get(DATABASE_SETTING, None)
    return (
        Warehouse(spark, database, spark.conf.get(LOCATION_SETTING, None))
        if database
        else None
    )


def default_warehouse(spark: SparkSession, purpose: str = "tables") -> Warehouse:
    """Return the configured warehouse for job output, falling back to ``reelmart_<purpose>``."""
    default_location = f"{application_folder(spark)}/{purpose}"
    return configured_warehouse(spark) or Warehouse(
        spark, f"reelmart_{purpose}", default_location
    )


def incremental_table(spark: SparkSession, name: str) -> StoredTable:
    """Return a job's append target: a persistent warehouse table if configured, else a scratch one."""
    warehouse = configured_warehouse(spark)
    return warehouse.table(name) if warehouse else scratch_table(spark, name)
