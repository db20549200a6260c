"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftlens.queries.definitions import build_sql_definition
from draftlens.sources.schemas import TABLE_SCHEMAS


def day(day_number: int) -> date:
    """Return the given day of March 2020. Out-of-range days roll over into other months."""
    return date(2020, 2, 29) + timedelta(day_number)


def utc_timestamp(day_number: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp at ``hour`` on the date given by :func:`day`."""
    return datetime(2020, 2, 29, tzinfo=timezone.utc) + timedelta(
        day_number, hours=hour
    )


def make_arrow_table(schema: str, rows: list[dict], **defaults) -> pa.Table:
    """Build an Arrow table from dict rows, filling omitted columns from ``defaults``."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    decimal_cols = [
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    ]
    filled_rows = [{**defaults, **row} for row in rows]
    for row in filled_rows:
        row |= {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
    return pa.Table.from_pylist(filled_rows, arrow_schema)


def table(spark: SparkSession, schema: str, rows: list[dict], **defaults) -> DataFrame:
    """Build a DataFrame for an input table name or a DDL schema. Missing values are null."""
    data = make_arrow_table(schema, rows, **defaults)
    return spark.createDataFrame(
        data if rows else [], TABLE_SCHEMAS.get(schema, schema)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting ``columns``."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_queries_concurrently(
    request, test_func: Callable, run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Run the queries selected for ``test_func`` concurrently, since planning dominates runtime."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    # PySpark cannot start its first two streaming queries concurrently.
    with ThreadPoolExecutor(4) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_query, name
            )
            for name in query_names
        }


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files on purpose, so that a job fails if it opens one."""
    sizes = [file.write_bytes(b"?" * file.stat().st_size) for file in files]
    assert sizes, "There is no such file."


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(build_sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(left.type) or left.type.id == right.type.id, (
            left,
            right,
        )
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def sort_key(row: dict):
        exact_values = [
            str(value) for name, value in row.items() if name not in float_cols
        ]
        return exact_values, [
            math.inf if row[name] is None else round(row[name], 4)
            for name in float_cols
        ]

    for left, right in zip(
        *(sorted(side.to_pylist(), key=sort_key) for side in (actual, expected))
    ):
        for name, value in left.items():
            if name in float_cols and None not in (value, right[name]):
                assert math.isclose(value, right[name], rel_tol=1e-9, abs_tol=1e-9), (
                    left,
                    right,
                )
            else:
                assert value == right[name], (name, left, right)
