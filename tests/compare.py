"""Compare a job's result with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stintworks.sources.schemas import FEED_TABLES, STORE_TABLES


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (*STORE_TABLES, *FEED_TABLES):
            if (path := Path(folder, f"{table}.parquet")).exists():
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, tolerating float error from summation order."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_comparable_rows(actual), _to_comparable_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(folder, query))


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_comparable_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with float columns last, so rounding error cannot change the order."""
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
