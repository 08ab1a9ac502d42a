"""Wide format: one column per metric and iteration, named as in the result files.

A DataFrame has a single schema, so the longest series determines its width. Values beyond a series'
iteration count are null. Result files are not built from this format; each has its own width.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, when

from framewise.functions.metrics import or_zero
from framewise.functions.vectors import array_mean, array_skewness
from framewise.operators.iterations import highest
from framewise.operators.relational import null_safe_join
from framewise.schema import (
    FUNCTION_COLUMN,
    METRICS,
    RESULT_HEADERS,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
    TIERS,
)

FUNCTION_HEADER = RESULT_HEADERS[FUNCTION_COLUMN]
PREVIEW_ROWS = 20
MAX_ITERATIONS = 1000


def iteration_header(metric: str, iteration: int | str) -> str:
    """Return the column name for a metric in the given iteration."""
    return f"{RESULT_HEADERS[metric]}_{iteration}"


def statistic_headers(metrics: Sequence[str]) -> dict[str, str]:
    """Map each ``avg_<metric>`` and ``skew_<metric>`` column to its result header."""
    return {
        f"{statistic}_{metric}": f"{label}_of_{RESULT_HEADERS[metric]}"
        for metric in metrics
        for statistic, label in (("avg", "Average"), ("skew", "Skewness"))
    }


def normalize_columns(report: DataFrame, iteration: int | None = None) -> DataFrame:
    """Replace spaces in column names with underscores.

    If ``iteration`` is given, append it to every column name that does not contain "Function".
    """
    suffix = "" if iteration is None else f"_{iteration}"
    names = (name if "Function" in name else name + suffix for name in report.columns)
    return report.toDF(*(name.replace(" ", "_") for name in names))


def _iteration_range(counts: DataFrame) -> range:
    last_iteration = highest(counts, "n_iterations")
    if last_iteration > MAX_ITERATIONS:
        raise ValueError(
            f"A series of {last_iteration} iterations is too wide for one table. "
            "Leave it out, or use the iteration vectors or the result files, which have any width"
        )
    return range(1, last_iteration + 1)


def align_iterations(
    totals: DataFrame, counts: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Pivot each function's totals by iteration, leaving missing values null.

    This is equivalent to chaining full outer joins on the function, but uses a single aggregation.
    """
    iteration_cols = [
        F.max(when(col("iteration") == i, col(metric))).alias(
            iteration_header(metric, i)
        )
        for i in _iteration_range(counts)
        for metric in metrics
    ]
    return (
        null_safe_join(totals, counts, SERIES_KEYS)
        .repartition(*SERIES_FUNCTION_KEYS)
        .groupBy(*SERIES_FUNCTION_KEYS)
        .agg(F.max("n_iterations").alias("n_iterations"), *iteration_cols)
        .withColumnRenamed(FUNCTION_COLUMN, FUNCTION_HEADER)
    )


def fill_missing(aligned: DataFrame) -> DataFrame:
    """Replace null and NaN values with 0, up to each series' iteration count."""
    fill_exprs = {}
    for name in aligned.columns:
        header, _, iteration = name.rpartition("_")
        if header in RESULT_HEADERS.values() and iteration.isdigit():
            fill_exprs[name] = when(
                col("n_iterations") >= int(iteration), or_zero(name)
            )
    return aligned.withColumns(fill_exprs)


def add_statistics(filled: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Add each metric's mean and skewness to a zero-filled wide DataFrame and drop n_iterations.

    Each column depends only on its own metric, so column pruning lets Spark skip reading and
    summing any metric whose columns are dropped later.
    """

    def build_vector(metric: str) -> Column:
        iteration_cols = [
            name
            for name in filled.columns
            if name.startswith(iteration_header(metric, ""))
        ]
        return F.slice(
            array(*iteration_cols).cast("array<double>"), 1, col("n_iterations")
        )

    headers = statistic_headers(metrics)
    statistics = {
        headers[f"{statistic}_{metric}"]: stat_func(metric)
        for metric in metrics
        for statistic, stat_func in (("avg", array_mean), ("skew", array_skewness))
    }
    vectors = filled.withColumns({metric: build_vector(metric) for metric in metrics})
    return vectors.withColumns(statistics).drop("n_iterations", *metrics)


def drop_tier_columns(result: DataFrame) -> DataFrame:
    """Drop the columns of the five utilisation tiers, including their statistics."""
    tiers = [RESULT_HEADERS[tier] for tier in TIERS]
    return result.drop(
        *(name for name in result.columns if any(tier in name for tier in tiers))
    )


def order_columns(result: DataFrame) -> DataFrame:
    """Sort the columns by name in code point order, which puts ``_10`` before ``_2``."""
    return result.select(*sorted(result.columns))


def side_by_side(
    result: DataFrame, counts: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Expand summarised iteration vectors into one column per metric and iteration."""
    iteration_cols = [
        get(metric, i - 1).alias(iteration_header(metric, i))
        for i in _iteration_range(counts)
        for metric in metrics
    ]
    statistics = [
        col(name).alias(header) for name, header in statistic_headers(metrics).items()
    ]
    return result.select(
        *SERIES_KEYS,
        col(FUNCTION_COLUMN).alias(FUNCTION_HEADER),
        *iteration_cols,
        *statistics,
    )


def preview(result: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows of a wide result, ordered by series and function."""
    return result.orderBy(*SERIES_KEYS, FUNCTION_HEADER).limit(n)
