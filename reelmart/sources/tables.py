"""Access to typed source tables by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.schemas import SOURCES, schema_of
from reelmart.storage import files


class Tables:
    """Lazily opened source tables, exposed as attributes such as ``tables.ratings``."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> Tables:
        """Create an instance from a mapping of table names to DataFrames."""
        return cls(dataframes.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a new instance with the named tables replaced by the given DataFrames."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCES:
            raise AttributeError(f"no source table is called {name!r}")
        return self[name]


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables at ``<data_dir>/<name>.parquet`` with their declared schemas."""
    return Tables(
        lambda name: spark.read.schema(schema_of(name)).parquet(
            f"{data_dir}/{name}.parquet"
        )
    )


def empty_tables(spark: SparkSession) -> Tables:
    """Return empty source tables with their declared schemas."""
    return Tables(
        lambda name: spark.sql("SELECT 1 LIMIT 0").selectExpr(
            *(f"CAST(NULL AS {field.type}) AS {field.name}" for field in SOURCES[name])
        )
    )


def open_incremental_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open an incremental batch like :func:`open_tables`, treating missing tables as empty."""
    tables = open_tables(spark, data_dir)
    file_names = files.list_names(spark, data_dir)
    available_tables = {
        name: tables[name] for name in SOURCES if f"{name}.parquet" in file_names
    }
    if not available_tables:
        raise FileNotFoundError(f"{data_dir} holds no source table")
    return empty_tables(spark).replacing(**available_tables)
