"""Helpers for building small, synthetic test inputs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framewise.schema import REPORT_HEADERS
from framewise.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
JIT_MODULE = "[Compiled Java code]"
HEADER = "|||".join(REPORT_HEADERS.values())


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon UTC on 19 August 2021."""
    return datetime(2021, 8, 19, 12, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_table(rows: Iterable[Sequence | Mapping], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of a known table."""
    return spark.createDataFrame(arrow_table(rows, TABLE_SCHEMAS.get(schema, schema)))


def entry(function: str | None, cpu_time: float | None, **overrides) -> dict:
    """Build a function entry with all CPU time in the Poor tier unless overridden."""
    tiers = {
        "t_idle": 0.0,
        "t_poor": cpu_time,
        "t_ok": 0.0,
        "t_ideal": 0.0,
        "t_over": 0.0,
    }
    return {
        "function_full": function,
        "module_name": JIT_MODULE,
        "cpu_time": cpu_time,
        **tiers,
        **overrides,
    }


def line(
    query: str, test: int, iteration: int, function, cpu_time, **overrides
) -> dict:
    keys = {"query_name": query, "test_id": test, "iteration": iteration}
    return {**keys, **entry(function, cpu_time, **overrides)}


def make_series_lines(
    query: str, test: int, cpu_times: Mapping[str | None, Sequence]
) -> list[dict]:
    """Build a series' lines from each function's CPU time per iteration, skipping None values."""
    return [
        line(query, test, iteration, function, cpu_time)
        for function, values in cpu_times.items()
        for iteration, cpu_time in enumerate(values, 1)
        if cpu_time is not None
    ]


def sample(
    run: str, domain, frame_no, offset_seconds, cpu_time=1.0, function="f", **overrides
) -> dict:
    return {
        "run_name": run,
        "frame_domain": domain,
        "frame": frame_no,
        "thread_id": 1,
        "sampled_at": None if offset_seconds is None else at(offset_seconds),
        "received_at": at((offset_seconds or 0) + 1),
        **entry(function, cpu_time, **overrides),
    }


def make_export(
    export_id: int,
    offset_seconds: float,
    query: str,
    test: int,
    iteration: int,
    entries,
) -> tuple:
    return export_id, at(offset_seconds), query, test, iteration, entries


def report(*cpu_times: tuple[str, object]) -> str:
    """Build report text with one line per (function, CPU time) pair, both written verbatim."""
    body = (
        f"f|||{time}|||0|||{time}|||0|||0|||0|||{JIT_MODULE}|||{name}"
        for name, time in cpu_times
    )
    return "\n".join([HEADER, *body]) + "\n"


def write_tree(root: Path, files: Mapping[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def read_tree(root: Path, pattern: str = "**/*.csv") -> dict[str, str]:
    files = (path for path in root.glob(pattern) if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def modification_times(root: Path, pattern: str = "**/*") -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in root.glob(pattern) if path.is_file()
    }
