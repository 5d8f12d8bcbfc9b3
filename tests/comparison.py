"""Compare query results with reference SQL, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa

from tallylake.sources.dataset import TABLE_SCHEMAS, table_path


def run_sql(sql: str, dataset: str) -> pa.Table:
    """Run a SQL query against the dataset's tables in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(dataset, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: pa.Table, sql: str, dataset: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query's output."""
    expected = run_sql(sql, dataset)
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (result, expected)
    ]
    assert columns[0] == columns[1], set(columns[0]) ^ set(columns[1])
    assert_same_rows(to_tuples(result), to_tuples(expected))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the table's rows as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        exact_key,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        str(row),
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
