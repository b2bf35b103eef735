"""Helpers for comparing a job's output with a reference DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pyarrow.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual = result_df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
