"""Compare Spark results with DuckDB results or with each other, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from capstrata.sources.inputs import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC and lists as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(
        *(
            [_normalise_value(value) for value in column.to_pylist()]
            for column in table.columns
        ),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, with a tolerance for floating-point summation order."""
    column_names = [
        result.columns if isinstance(result, DataFrame) else result.column_names
        for result in (actual, expected)
    ]
    assert column_names[0] == column_names[1]
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"


def _normalise_value(value):
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return type(got) is type(wanted) and got == wanted
