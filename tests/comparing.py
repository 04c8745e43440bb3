"""Comparing results, whichever engine they come from and in whatever order their rows are."""

import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetwake.plain_sql import prepend_shared_ctes
from fleetwake.schemas import TABLE_SCHEMAS


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """The result of ``sql`` in an in-process DuckDB session that has the tables of a data folder as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def select(data_dir: Path, sql: str) -> list[SimpleNamespace]:
    """The :func:`records` of a DuckDB query, which may use the shared steps of the plain definitions."""
    return records(query(data_dir, prepend_shared_ctes(sql)))


def records(result: DataFrame | pa.Table) -> list[SimpleNamespace]:
    """A result's rows with their columns as attributes, and timestamps as UTC microseconds."""
    return [
        SimpleNamespace(**dict(zip(result.schema.names, row)))
        for row in collect_rows(result)
    ]


def group_records(
    rows: Iterable[SimpleNamespace], *key: str
) -> dict[object, list[SimpleNamespace]]:
    """Records by one column or by a tuple of several, each group in the given order."""
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*key)(row)].append(row)
    return groups


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """A result's rows, with timestamps as UTC microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """The same rows, repeats included, allowing only for floating-point error."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The same column names, types and rows."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_physical_plan(frame: DataFrame) -> str:
    """What ``frame.explain("formatted")`` prints."""
    with redirect_stdout(StringIO()) as printed:
        frame.explain("formatted")
    return printed.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    exact = ["float" if isinstance(value, float) else repr(value) for value in row]
    return exact, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
