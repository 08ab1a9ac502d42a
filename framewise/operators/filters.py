"""Row filters and column selection, using simple predicates that can be pushed down to the scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from framewise.functions.metrics import is_measured
from framewise.schema import (
    FUNCTION_COLUMN,
    JVM_MODULES,
    METRICS,
    MIN_CPU_TIME,
    REPORT_KEYS,
)


def filter_queries(
    df: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column: str = "query_name",
) -> DataFrame:
    """Keep the included queries, or all if ``include`` is empty. ``exclude`` takes precedence."""
    query = col(column)
    if include:
        df = df.filter(query.isin(*include))
    return df.filter(~query.isin(*exclude)) if exclude else df


def filter_runs(df: DataFrame, pattern: str) -> DataFrame:
    """Keep rows whose run name contains a match for the regex ``pattern``, usually a date."""
    return df.filter(col("run_name").rlike(pattern))


def filter_modules(
    samples: DataFrame, modules: Sequence[str] = JVM_MODULES
) -> DataFrame:
    """Keep samples from the listed modules."""
    return samples.filter(col("module_name").isin(*modules))


def above_min_cpu(threshold: float = MIN_CPU_TIME) -> Column:
    """Return a predicate for CPU time above the threshold, excluding NaN, which sorts highest."""
    return is_measured("cpu_time") & (col("cpu_time") > threshold)


def filter_min_cpu(samples: DataFrame, threshold: float = MIN_CPU_TIME) -> DataFrame:
    """Keep rows with CPU time above the threshold. Apply before any aggregation."""
    return samples.filter(above_min_cpu(threshold))


def require_columns(
    available: Sequence[str], required: Sequence[str], context: str
) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    if missing := [column for column in required if column not in available]:
        raise ValueError(f"{context} needs {', '.join(missing)}")


def select_metrics(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = (*REPORT_KEYS, FUNCTION_COLUMN),
) -> DataFrame:
    """Select the key and metric columns, raising a ValueError if any are missing."""
    require_columns(samples.columns, [*keys, *metrics], "The analysis")
    return samples.select(*keys, *metrics)
