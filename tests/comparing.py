"""Helpers for running reference SQL in DuckDB and comparing the results with Spark output."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.schemas import TABLE_SCHEMAS

# Maps DuckDB type names to Spark type names where they differ by more than case.
_SPARK_TYPES = {"integer": "int", "varchar": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each archive table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run `sql` against the archive in `data_dir` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_row_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` and `sql` have the same column names, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        schema = [
            (name, _to_spark_type(dtype))
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    assert df.dtypes == schema
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, allowing for floating-point summation error."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _to_spark_type(duckdb_type: object) -> str:
    type_name = str(duckdb_type).lower()
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name[:-2])}>"
    return _SPARK_TYPES.get(type_name, type_name)


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
