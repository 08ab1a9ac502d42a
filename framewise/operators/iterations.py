"""Core analysis: sum metrics per function and iteration, align iterations, and compute statistics.

Data stays in long format. Query, test and iteration are columns, so one plan with a fixed number of
shuffles handles every series, regardless of its iteration count. A function's missing values are
treated as 0, so statistics are always computed over all N iterations of the series.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from framewise.functions.metrics import or_zero, snap_to_zero, total, wall_time
from framewise.functions.vectors import array_mean, array_skewness, sample_skewness
from framewise.operators.filters import require_columns
from framewise.operators.relational import null_safe_join, with_computed_columns
from framewise.schema import METRICS, SERIES_KEYS, SERIES_FUNCTION_KEYS, TIER_DIVISORS

# Maximum number of iterations to pivot into one aggregation buffer. Beyond this, the
# generated code would grow too large for the JIT compiler.
MAX_PIVOT_WIDTH = 32


def sum_by_function(
    samples: DataFrame,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = SERIES_FUNCTION_KEYS,
) -> DataFrame:
    """Sum each metric per function and iteration. All-null groups yield null; NaN propagates."""
    return samples.groupBy(*keys, "iteration").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def iteration_counts(df: DataFrame) -> DataFrame:
    """Return the maximum iteration number of each series as n_iterations."""
    return df.groupBy(*SERIES_KEYS).agg(F.max("iteration").alias("n_iterations"))


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.max(column)).collect()[0][0] or 0


def add_wall_time(
    totals: DataFrame, divisors: Mapping[str, float] = TIER_DIVISORS
) -> DataFrame:
    """Add the wall time estimate. It is null if any tier is null, and treated as 0 downstream."""
    require_columns(totals.columns, list(divisors), "Wall time")
    return totals.withColumn("wall_time", wall_time(divisors))


def _aggregate_across_iterations(
    totals: DataFrame, counts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the totals per key (at most N rows each) and join in the series' n_iterations.

    The totals are spread across partitions by iteration, so partial aggregation would barely reduce
    the row count and would shuffle wide buffers. Repartitioning by key first is cheaper.
    """
    return null_safe_join(
        totals.repartition(*keys).groupBy(*keys).agg(*aggregates), counts, SERIES_KEYS
    )


def _collect_cells(metrics: Sequence[str]) -> Column:
    """Build an aggregate that collects (iteration, metrics) structs, sorted by iteration."""
    cell = struct("iteration", *(or_zero(metric).alias(metric) for metric in metrics))
    return sort_array(collect_list(cell)).alias("cells")


def _zero_filled_cells(metrics: Sequence[str]) -> Column:
    """Expand the output of `_collect_cells` to all N iterations, zero-filling the missing ones."""
    cells, n = col("cells"), col("n_iterations")
    zero_cell = struct(
        lit(0).alias("iteration"), *(lit(0.0).alias(metric) for metric in metrics)
    )

    def prepend_zeros(cell: Column, index: Column) -> Column:
        previous = coalesce(get(cells, index - 1)["iteration"], lit(0))
        return concat(
            array_repeat(zero_cell, cell["iteration"] - previous - 1), array(cell)
        )

    trailing_zeros = array_repeat(zero_cell, n - element_at(cells, -1)["iteration"])
    filled = concat(flatten(transform(cells, prepend_zeros)), trailing_zeros)
    return when(size(cells) == n, cells).otherwise(filled)


def iteration_vectors(
    totals: DataFrame,
    counts: DataFrame,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = SERIES_FUNCTION_KEYS,
) -> DataFrame:
    """Collect each metric into an array of N totals, using 0 for missing, null or NaN values.

    Series that are not in ``counts`` are dropped.
    """
    sparse = _aggregate_across_iterations(totals, counts, keys, _collect_cells(metrics))
    dense = with_computed_columns(sparse, cells=_zero_filled_cells(metrics))
    return dense.select(
        *keys, "n_iterations", *(f"cells.{metric}" for metric in metrics)
    )


def summarize_vectors(
    vectors: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Add ``avg_<metric>`` and ``skew_<metric>`` to iteration vectors."""
    statistics = transform(
        array(*metrics),
        lambda x: struct(array_mean(x).alias("avg"), array_skewness(x).alias("skew")),
    )
    stat_exprs = (
        f"statistics[{index}].{statistic} AS {statistic}_{metric}"
        for index, metric in enumerate(metrics)
        for statistic in ("avg", "skew")
    )
    return with_computed_columns(vectors, statistics=statistics).selectExpr(
        *vectors.columns, *stat_exprs
    )


def _moments(metric: str) -> Column:
    """Aggregate the observed totals into [sum, population variance, skewness, min, max]."""
    value = or_zero(metric)
    moments = (
        agg_func(value) for agg_func in (F.sum, var_pop, F.skewness, F.min, F.max)
    )
    return array(*moments).alias(f"moments_of_{metric}")


def _zero_filled_statistics(moments: Column) -> Column:
    """Compute mean and skewness of a mixture of observed totals (weight p) and zeros (weight q)."""
    value_sum, variance, skewness, min_value, max_value = (
        moments[index] for index in range(5)
    )
    n_present = col("n_present")
    n = col("n_iterations")
    mean = value_sum / n_present
    p = n_present / n
    q = (n - n_present) / n
    m2 = p * (variance + q * mean * mean)
    observed_m3 = coalesce(skewness, lit(0.0)) * variance * sqrt(variance)
    m3 = p * (observed_m3 + q * mean * (3 * variance + (q - p) * mean * mean))
    fill_value = when(n_present < n, 0.0)
    value_range = greatest(max_value, fill_value) - least(min_value, fill_value)
    return struct(value_sum / n, sample_skewness(n, m3 * F.pow(m2, -1.5), value_range))


def summarize_iterations(
    totals: DataFrame, counts: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute ``avg_<metric>`` and ``skew_<metric>`` per function over all N iterations.

    This is a faster equivalent of `summarize_vectors` for callers that do not need the vectors.
    Missing iterations are handled in closed form, so everything runs in generated code.
    """
    aggregates = (count("*").alias("n_present"), *map(_moments, metrics))
    df = _aggregate_across_iterations(totals, counts, SERIES_FUNCTION_KEYS, *aggregates)

    # Use one generator per metric so codegen emits a separate method for each copy of the formula.
    statistics = inline(array(_zero_filled_statistics(col("moments"))))
    columns = [*SERIES_FUNCTION_KEYS, "n_iterations"]
    for metric in metrics:
        avg_col = f"avg_{metric}"
        skew_col = f"skew_{metric}"
        df = df.withColumnRenamed(f"moments_of_{metric}", "moments")
        df = df.select("*", statistics.alias(avg_col, skew_col)).drop("moments")
        columns += [avg_col, snap_to_zero(col(skew_col)).alias(skew_col)]
    return df.select(*columns)


def profile_report(samples: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Compute the mean and skewness of the six metrics and wall time per series and function.

    Pass ``counts`` if N is known from a catalog, since trailing empty iterations cannot be inferred
    from the samples.
    """
    counts = iteration_counts(samples) if counts is None else counts
    totals = add_wall_time(sum_by_function(samples))
    return summarize_iterations(totals, counts, [*METRICS, "wall_time"])


def _pivot_cpu_time(samples: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    columns = [f"iteration_{i}" for i in range(1, width + 1)]
    sums = (
        expr(
            f"coalesce(nanvl(sum(cpu_time) FILTER (WHERE iteration = {i}), 0D), 0D) AS {column}"
        )
        for i, column in enumerate(columns, 1)
    )
    vector_expr = f"array({', '.join(columns)}) AS cpu_times"
    total_expr = f"{' + '.join(columns)} AS cpu_time"
    return samples.groupBy(*keys).agg(*sums).selectExpr(*keys, vector_expr, total_expr)


def cpu_vectors(
    samples: DataFrame,
    keys: Sequence[str] = SERIES_FUNCTION_KEYS,
    min_iterations: int = 1,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return n_iterations, the zero-filled cpu_times vector, its sum cpu_time and average per key.

    Pass ``counts`` if N cannot be inferred from the samples, for example after filtering.

    If the series are short enough, iterations are pivoted into the aggregation buffer. This needs
    a single shuffle, with one row per function instead of one per function and iteration. In both
    cases, the vector is built only if the caller uses it.
    """
    if counts is None:
        counts = iteration_counts(samples)
        max_iterations = highest(samples, "iteration")
    else:
        max_iterations = highest(counts, "n_iterations")
    counts = counts.filter(col("n_iterations") >= min_iterations)
    if 0 < max_iterations <= MAX_PIVOT_WIDTH:
        vectors = null_safe_join(
            _pivot_cpu_time(samples, keys, max_iterations), counts, SERIES_KEYS
        )
        vectors = vectors.withColumn(
            "cpu_times", F.slice("cpu_times", 1, "n_iterations")
        )
    else:
        totals = sum_by_function(samples, ["cpu_time"], keys)
        aggregates = (_collect_cells(["cpu_time"]), total("cpu_time").alias("cpu_time"))
        vectors = _aggregate_across_iterations(totals, counts, keys, *aggregates)
        vectors = vectors.withColumn(
            "cpu_times", _zero_filled_cells(["cpu_time"])["cpu_time"]
        )
    return vectors.selectExpr(
        *keys,
        "n_iterations",
        "cpu_times",
        "cpu_time",
        "cpu_time / n_iterations AS average",
    )


def series_vectors(samples: DataFrame, min_iterations: int = 1) -> DataFrame:
    """Return each series' CPU time per iteration (totals) and avg_total. Null and NaN count as 0."""
    filled = samples.withColumn("cpu_time", or_zero("cpu_time"))
    return cpu_vectors(filled, SERIES_KEYS, min_iterations).selectExpr(
        *SERIES_KEYS, "n_iterations", "cpu_times AS totals", "average AS avg_total"
    )


def series_costs(samples: DataFrame) -> DataFrame:
    """Compute each series' cost (mean CPU time per iteration), keeping only positive costs."""
    cost = total("cpu_time") / F.max("iteration")
    return samples.groupBy(*SERIES_KEYS).agg(cost.alias("cost")).filter(col("cost") > 0)
