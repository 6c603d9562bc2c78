"""Compare a job's result with expected rows, or with a DuckDB statement over the same tables."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from advertide.sources.tables import SCHEMAS, table_path
from advertide.statements import prepend_definitions


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def _normalise_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples with UTC timestamps.

    Nulls sort last, and float columns come last in the sort key.
    """
    table = _as_arrow(table)
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(
        *(map(_normalise_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_columns]
    )


def collect_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query with the shared SQL definitions prepended and return its sorted rows."""
    return collect_sorted_rows(run_sql(prepend_definitions(query), data_dir))


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(
    actual: pa.Table | DataFrame, statement: str, data_dir: str
) -> None:
    actual = _as_arrow(actual)
    expected = run_sql(statement, data_dir)
    assert expected.num_rows, "the data gives this job nothing to do"
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
