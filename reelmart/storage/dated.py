"""Date-partitioned tables that support reading selected days without a full scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, isnull, lit, unix_date
from pyspark.sql.types import StructType

from reelmart.storage import files
from reelmart.storage.stored import StoredTable

DAYS_PER_PARTITION = 64

_NULL_DATE_PARTITION = "none"


def epoch_day(column: str) -> Column:
    """Convert a timestamp or date column to the number of days since 1970-01-01."""
    return unix_date(col(column).cast("date"))


def days_around(df: DataFrame, column: str, margin_days: int = 0) -> set[int | None]:
    """Collect the epoch days within ``margin_days`` of any row. The date range bounds their count."""
    days = {day for (day,) in df.select(epoch_day(column)).distinct().collect()}
    return days | {
        day + offset
        for day in days - {None}
        for offset in range(-margin_days, margin_days + 1)
    }


class DatePartitionedTable(StoredTable):
    """A table whose loads are partitioned by date range and sorted by time within each partition."""

    def __init__(self, table: StoredTable, schema: StructType, column: str):
        """Partition ``table`` by the date or timestamp ``column``, which may contain nulls."""
        super().__init__(table.spark, table.folder, schema)
        self._column = column

    def read_days(self, days: Iterable[int | None]) -> DataFrame:
        """Read the rows for the given epoch days, scanning only the partitions that cover them."""
        days = set(days)
        partitions = {
            f"run={_NULL_DATE_PARTITION if day is None else day // DAYS_PER_PARTITION}"
            for day in days
        }
        paths = [
            f"{path}/{partition}"
            for path in self.commits.paths()
            for partition in sorted(
                partitions.intersection(files.list_names(self.spark, path))
            )
        ]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self.spark.range(1).where("false").select(*null_columns)
        days_sql = ", ".join(map(str, days - {None})) or "NULL"
        day_filter = expr(f"unix_date(CAST(`{self._column}` AS date)) IN ({days_sql})")
        return self.read_folders(paths).where(day_filter | isnull(self._column))

    def _write(self, df: DataFrame, path: str) -> None:
        partition = floor(epoch_day(self._column) / DAYS_PER_PARTITION).cast("string")
        partitioned_df = df.withColumn(
            "run", coalesce(partition, lit(_NULL_DATE_PARTITION))
        ).hint("rebalance", "run")
        partitioned_df.sortWithinPartitions("run", self._column).write.parquet(
            path, partitionBy="run"
        )
        if not any(
            name.startswith("run=") for name in files.list_names(self.spark, path)
        ):
            # Schema inference needs a file, but an empty partitioned write does not produce one.
            df.limit(0).write.parquet(f"{path}/empty")
