"""Compare Spark results with DuckDB results."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from promptmeter.plans.statements import load_statements, with_shared_ctes

TABLES = (
    "log_entries",
    "trace_spans",
    "archive_lines",
    "shard_rows",
    "stream_assist_rows",
    "legacy_search_rows",
    "agent_directory",
    "method_routes",
)
BODY_COLUMNS = ("request", "response")


def run_sql(statement: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB statement against the tables in `input_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(query: str, input_dir: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs in scope and return its rows as tuples."""
    return list(
        zip(
            *[
                column.to_pylist()
                for column in run_sql(with_shared_ctes(query), input_dir).columns
            ]
        )
    )


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    json_columns=BODY_COLUMNS,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Compare `json_columns` as parsed JSON."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    actual_rows = _sorted_rows(actual, json_columns)
    expected_rows = _sorted_rows(expected, json_columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{str(actual_row)[:1500]} != {str(expected_row)[:1500]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_statement(
    actual: DataFrame | pa.Table, job: str, input_dir: str
) -> None:
    """Assert that `actual` matches the reference SQL for `job`, run against the tables in `input_dir`."""
    rewrites_payload = job in ("archive_entries_hourly", "stream_archive_entries")
    assert_same_table(
        actual,
        run_sql(load_statements()[job], input_dir),
        ("json_payload",) if rewrites_payload else BODY_COLUMNS,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order. Timestamps are in UTC."""
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_type_name(dtype.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _sorted_rows(table: pa.Table, json_columns) -> list[tuple]:
    columns = [
        map(_canonicalize_json, values) if name in json_columns else values
        for name, values in table.to_pydict().items()
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [(v is None, str(v)) for v in row if not isinstance(v, float)],
    )


def _canonicalize_json(text: str | None) -> str | None:
    return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
