"""Helpers for order-insensitive table comparison with floating-point tolerance."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from framewise.sources.tables import TABLE_SCHEMAS


def run_sql(
    statement: str, data_dir: str | Path, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(value: object) -> tuple[str, str]:
    """Build a sort key with non-float values first, so rounding errors rarely reorder rows."""
    if isinstance(value, float):
        return "", f"{round(value, 7) + 0.0:.7g}"
    if isinstance(value, list | tuple):
        keys = [_sort_key(item) for item in value]
        return "\0".join(exact for exact, _ in keys), " ".join(
            approx for _, approx in keys
        )
    return str(value.timestamp()) if hasattr(value, "timestamp") else repr(value), ""


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that a table has exactly the expected rows, including duplicates."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(_to_tuples(table), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, column types and rows."""
    table = actual.toArrow()
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (table, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got {actual_schema}, expected {expected_schema}"
    assert_rows_equal(table, _to_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` is collected, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans() -> Iterator[dict[SparkSession, list[str]]]:
    """Record the physical plan of every Parquet write by session, including staging writes."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[writer._spark].append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
