"""Helpers for comparing results with each other and with SQL definitions run in DuckDB."""

import itertools
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from waylake.definitions import steps
from waylake.schemas import INPUT_TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[][]": "array<array<double>>",
}


def checks_jobs(*job_names: str):
    """Parametrize a test to check the ``result`` of each named job on every input dataset."""
    return pytest.mark.parametrize("query", job_names)


class Result(list):
    """Collected DataFrame rows, with their column names and types."""

    dtypes: list[tuple[str, str]]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        result = cls(df.collect())
        result.dtypes = df.dtypes
        return result


class SqlDefinitionEvaluator:
    """Evaluates SQL definitions against a directory of input tables, caching each step."""

    def __init__(self, input_dir: str):
        self.db = duckdb.connect()
        for name in INPUT_TABLES:
            path = Path(input_dir, f"{name}.parquet")
            self.db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def table(self, name: str) -> duckdb.DuckDBPyRelation:
        for step, sql in steps(name).items():
            self.db.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return self.db.table(name)

    def rows(self, name: str) -> list[Row]:
        table = self.db.table(name) if name in INPUT_TABLES else self.table(name)
        row_factory = Row(*table.columns)
        return [row_factory(*values) for values in table.fetchall()]

    def assert_matches(self, name: str, result: Result) -> None:
        table = self.table(name)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in table.types
        ]
        assert result.dtypes == list(zip(table.columns, expected_types))
        assert_same_rows(result, table.fetchall())


def get_route_vertices(sql: SqlDefinitionEvaluator) -> dict[str, list[tuple]]:
    """Return vertices by route ID, skipping routes with no coordinates."""
    valid_routes = (
        route for route in sql.rows("route_geometries") if route.coordinates
    )
    return {
        route.route_id: list(map(tuple, route.coordinates)) for route in valid_routes
    }


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
