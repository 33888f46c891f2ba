"""Compare Spark results with DuckDB results computed from the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from salesloom.sources.schema import SOURCE_TABLES

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES.values():
        path = Path(folder) / f"{table.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view {table.name} as from read_parquet('{files}')")
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats approximately and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match ``sql`` run on the tables in ``folder``."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        types = (str(duckdb_type).lower() for duckdb_type in expected.types)
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPE_NAMES.get(name, name) for name in types))
        )
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        _assert_same_table(result.toArrow(), expected.to_arrow_table())


def _assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    sort_keys = [(name, "ascending") for name in actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, pair in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_equal(
                    *pair
                ), f"{name} is not {pair[1]} in {actual.take([i]).to_pylist()}"


def _row_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
