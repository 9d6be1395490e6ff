"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starmill.plans import get_reference_sql
from starmill.retail.tables import SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def rows(table: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order, with nulls last."""
    records = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, records), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(job: Callable, spark: SparkSession, data_dir: str) -> None:
    """Assert that a job's output matches the schema and rows of its reference SQL."""
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the schema and rows of a DuckDB query over the input tables."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"{result.dtypes} != {expected.columns} {types}"
        assert_same_rows(result, expected.fetchall())


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (value is None, type(value).__name__, 0 if value is None else value)
        for value in floats_last
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
