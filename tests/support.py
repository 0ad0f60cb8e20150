"""Shared test helpers."""

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from quakesift.settings import BROADCAST_BYTES, ROWS_PER_TASK
from quakesift.sources.files import touch
from quakesift.sources.store import HISTORY_DIR, Store

# Thresholds low enough to force every operator to use its large-table strategy.
_LARGE_TABLE_CONFIG = {
    ROWS_PER_TASK.name: 60,
    BROADCAST_BYTES.name: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
with_both_strategies = pytest.mark.parametrize(
    "spark", [{}, _LARGE_TABLE_CONFIG], ids=["small", "large"], indirect=True
)
with_large_table_strategy = pytest.mark.parametrize(
    "spark", [_LARGE_TABLE_CONFIG], ids=["large"], indirect=True
)


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list)) or value is None
    ]
    return repr(exact), [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return (
            actual == expected
            or len(actual) == len(expected)
            and all(map(_is_close, actual, expected))
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits.

    If ``expected`` is a DataFrame or Arrow table, the column names must also match.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        expected_rows = sorted(map(tuple, expected), key=_sort_key)
    else:
        expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
        expected_rows = to_sorted_rows(expected)
    assert actual.num_rows == len(
        expected_rows
    ), f"{actual.num_rows} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(to_sorted_rows(actual), expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def new_session_with_config(
    spark: SparkSession, config: dict[str, object]
) -> SparkSession:
    """Create a session that shares the SparkContext and applies the given config overrides."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


_injected_failures: dict[str, Iterator[int]] = {}


def touch_or_stop(spark: SparkSession, marker: str) -> None:
    """Test double for the store's ``touch``: write the commit marker, or raise if an injected failure is due."""
    countdown = _injected_failures.get(
        str(Path(marker).parents[2]).replace(f"/{HISTORY_DIR}/", "/")
    )
    if countdown is not None and next(countdown) <= 0:
        raise RuntimeError("stopped on purpose")
    touch(spark, marker)


@contextmanager
def stopped_while_writing(store: Store, table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing a version of ``table`` and committing it, and expect the block to raise."""
    table_dir = str(Path(store.folder, table))
    _injected_failures[table_dir] = itertools.count(after, -1)
    try:
        with pytest.raises(Exception, match="on purpose"):
            yield
    finally:
        del _injected_failures[table_dir]
