"""Compare results as multisets of rows, tolerating floating-point differences caused by summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cropledger import plain_sql

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def _sort_key(row: tuple) -> tuple:
    floats = [round(value, 4) for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
        assert (
            rows_match
        ), f"{left} != {right} ({len(actual_rows)} rows against {len(expected_rows)})"
    assert len(actual_rows) == len(expected_rows)


def _columns(relation) -> list[tuple[str, str]]:
    dtypes = [str(dtype).lower() for dtype in relation.types]
    return [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, dtypes)
    ]


class DuckDbReference:
    """Run reference queries in DuckDB over an archive's tables, using the library's shared SQL definitions."""

    def __init__(self, folder: Path | str):
        self.connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            self.connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")

    def rows(self, query: str, uses: str = "") -> list[tuple]:
        return self.connection.sql(
            plain_sql.compose_statement(f"-- uses: {uses}\n{query}\n")
        ).fetchall()

    def job(self, name: str) -> list[tuple]:
        return self.rows(f"FROM {name}", uses=name)

    def columns(self, name: str) -> list[tuple[str, str]]:
        return _columns(self.connection.sql(plain_sql.load_job_statements()[name]))

    def assert_matches(self, actual_df: DataFrame, statement: str) -> None:
        """Assert that ``actual_df`` has the same columns, types and rows as the result of ``statement``."""
        expected = self.connection.sql(statement)
        assert actual_df.dtypes == _columns(expected)
        expected_rows = expected.fetchall()
        assert expected_rows, "the archive gives this job nothing to do"
        assert_same_rows(actual_df, expected_rows)
