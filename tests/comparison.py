"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwise.sources.tables import SCHEMAS, table_path


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on the standard tables found in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as DuckDB's result for ``sql``."""
    columns, rows = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the ``expected`` rows. ``tolerance`` applies only to doubles."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and return the total row count across its shuffle stages."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), .*rowCount=([^)]+)", get_physical_plan(df)
    )
    return sum(map(float, counts))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [value for value in row if isinstance(value, float)], repr(row)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
