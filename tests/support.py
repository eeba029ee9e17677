"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.sources.schemas import DATE, INTEGER, SOURCES, TEXT, TIMESTAMP, schema_of
from reelmart.sources.tables import Tables

ARROW_TYPES = {
    INTEGER: pa.int64(),
    TEXT: pa.string(),
    TIMESTAMP: pa.timestamp("us"),
    DATE: pa.date32(),
}
TEXT_PARSERS = {TIMESTAMP: datetime.fromisoformat, DATE: date.fromisoformat}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

Rows = Sequence[tuple]


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table for a source. Dates and timestamps may be given as ISO strings."""
    columns = {}
    for i, field in enumerate(SOURCES[name]):
        parse = TEXT_PARSERS.get(field.type, str)
        values = [parse(row[i]) if isinstance(row[i], str) else row[i] for row in rows]
        columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
    return pa.table(columns)


def source(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with the schema of the named source table."""
    return spark.createDataFrame(arrow_table(name, rows), schema=schema_of(name))


def make_tables(spark: SparkSession, rows: Mapping[str, Rows]) -> Tables:
    """Build source tables from ``rows``; omitted tables are empty."""
    return Tables(lambda name: source(spark, name, rows.get(name, [])))


def make_dataframe(
    spark: SparkSession, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the space-separated ``columns``, inferring types from the values."""
    table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def with_injected_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that raises a ``made to fail`` error when the DataFrame is evaluated."""
    return rows.where("assert_true(rand() < 0, 'made to fail') IS NULL")


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        is_shuffle = node.nodeName() == "Exchange"
        children = node.children()
        written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return written + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    rows.collect()
    return count_in_subtree(rows._jdf.queryExecution().executedPlan())


def assert_scalable(rows: DataFrame) -> None:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs."""
    plan = physical_plan(rows)
    assert not (
        found := [op for op in UNSCALABLE_OPERATORS if op in plan]
    ), f"plan has {found}"


@contextmanager
def before_each_write(inspect) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame before any thread writes it as a table or scratch data."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


def write_sources(data_dir: Path, rows: Mapping[str, Rows]) -> str:
    """Write all source tables to ``data_dir`` and return its path; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCES:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the source tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Rows, expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that rows match, including duplicates, within floating-point tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
