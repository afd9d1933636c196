"""Helpers for inspecting Spark results and comparing them with DuckDB results."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from zonecast.session import session_settings


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows in any order. Reject empty results as vacuous."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows > 0
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def evaluate(
    spark: SparkSession, expression: Column, sql_type: str, values: Iterable
) -> dict:
    """Evaluate an expression on the ``value`` column and map each input to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return dict(df.select("value", expression).collect())


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as text, without truncating its metadata."""
    with session_settings(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        with redirect_stdout(StringIO()) as buffer:
            rows.explain()
    return buffer.getvalue()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sorted_rows((rows.select(*columns) if columns else rows).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
