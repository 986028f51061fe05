"""Helpers for building small inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from touchpoint.definitions import load_definition
from touchpoint.sources.raw import RAW_TABLES, RawTable

BASE_DATE = date(2025, 3, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def timestamp_at(offset: int, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp relative to midnight on ``day(offset)``, e.g. ``timestamp_at(2, hours=9)``."""
    return datetime.combine(day(offset), datetime.min.time()) + timedelta(
        **timedelta_kwargs
    )


def write_table(path: Path, table: RawTable, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    unknown_columns = {name for row in rows for name in row} - set(table.schema.names)
    assert not unknown_columns, f"{table.name} has no columns {unknown_columns}"
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.schema.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables, empty by default. A leading ``line_id`` or ``file_id`` defaults to the row number."""
    assert set(tables) <= {table.name for table in RAW_TABLES}
    for table in RAW_TABLES:
        rows = tables.get(table.name, [])
        if (id_column := table.schema.names[0]) in ("line_id", "file_id"):
            rows = [
                {id_column: row_number, **row}
                for row_number, row in enumerate(rows, start=1)
            ]
        write_table(folder / f"{table.name}.parquet", table, rows)
    return str(folder)


def read_source(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_sql(source: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            connection.read_parquet(f"{source}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def get_reference_rows(source: str, name: str) -> list[dict]:
    return run_sql(source, load_definition(name)).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    if len(actual) == len(expected) and all(map(_is_same_row, actual, expected)):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"{len(actual)} rows, expected {len(expected)}\n"
        f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    )


def assert_matches_reference_sql(df: DataFrame, source: str, name: str) -> None:
    """Assert that the column names, types and rows match those of the named reference SQL query."""
    actual = df.toArrow()
    expected = run_sql(source, load_definition(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_iter_row_tuples(actual), _iter_row_tuples(expected))


def _iter_row_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
    return [
        (index, value is not None, _sortable(value)) for index, value in floats_last
    ]


def _sortable(value):
    if isinstance(value, float) and math.isnan(value):
        return math.inf
    return 0 if value is None else value


def _is_same_row(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_is_same_value, left, right))


def _is_same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
