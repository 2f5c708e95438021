"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.sources.schemas import TABLES


def run_sql(sql: str, data_dir) -> pa.Table:
    """Register the tables in ``data_dir`` as DuckDB views and run a query against them."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).arrow().read_all()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir, key: list[str] | None = None
) -> None:
    """Assert that column names, types and rows match the query result, and that ``key`` is unique if given.

    Row order is ignored, and doubles are compared with a tolerance for rounding error.
    """
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert not key or len(set(_sorted_rows(actual.select(key)))) == len(actual)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for found, wanted in zip(actual_rows, expected_rows):
        assert all(map(_is_close, found, wanted)), f"{found} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
