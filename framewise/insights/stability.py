"""Series repeatability metrics based on total CPU time per iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    reverse,
    struct,
    transform,
    try_divide,
    when,
)

from framewise.functions.metrics import round_for_ranking, snap_to_zero
from framewise.functions.vectors import (
    array_mean,
    array_median,
    array_skewness,
    array_std,
    let,
)
from framewise.operators.iterations import series_vectors
from framewise.operators.relational import with_computed_columns
from framewise.schema import SERIES_KEYS, TOLERANCE

# The 97.5% and 75% quantiles of the standard normal distribution.
Z_95 = 1.96
Z_QUARTILE = 0.6745

MIN_STEADY_ITERATIONS = 3


def series_stability(samples: DataFrame, precision: float = 0.05) -> DataFrame:
    """Return each series' coefficient of variation and required number of iterations.

    ``precision`` is the target relative margin of error of the mean, at 95% confidence.
    """
    variation = col("variation")
    series_stats = with_computed_columns(
        series_vectors(samples),
        skew=array_skewness("totals"),
        variation=let(try_divide(array_std("totals"), "avg_total"), snap_to_zero),
    )
    iterations_needed = greatest(
        ceil(round_for_ranking((Z_95 * variation / precision) ** 2)), lit(2)
    )
    iterations_needed = when(variation.isNotNull(), iterations_needed).alias(
        "iterations_needed"
    )
    return series_stats.select(
        *SERIES_KEYS, "totals", "avg_total", "skew", variation, iterations_needed
    )


def outlier_iterations(samples: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find outliers by modified z-score of total CPU time, in series of five or more iterations."""
    median, mad = col("median_total"), col("mad")
    series = series_vectors(samples, min_iterations=5)
    series = with_computed_columns(series, median_total=array_median("totals"))
    abs_deviations = transform("totals", lambda cpu_time: F.abs(cpu_time - median))
    series = with_computed_columns(series, mad=array_median(abs_deviations)).filter(
        mad >= TOLERANCE
    )
    scored = series.select("*", posexplode("totals").alias("place", "cpu_time")).select(
        *SERIES_KEYS,
        (col("place") + 1).alias("iteration"),
        "cpu_time",
        median,
        mad,
        (Z_QUARTILE * (col("cpu_time") - median) / mad).alias("score"),
    )
    return scored.filter(F.abs("score") > threshold)


def _steady_state_length(totals: str, max_ratio: float) -> Column:
    """Count the trailing totals that are positive and within a factor ``max_ratio`` of each other."""

    def extend_suffix(acc: Column, cpu_time: Column) -> Column:
        low = least(acc["low"], cpu_time)
        high = greatest(acc["high"], cpu_time)
        is_steady = (low > 0) & (high <= max_ratio * low + TOLERANCE)
        length = acc["length"] + is_steady.cast("int")
        return struct(low.alias("low"), high.alias("high"), length.alias("length"))

    initial_state = expr("struct(double('Infinity') AS low, 0D AS high, 0 AS length)")
    return aggregate(reverse(totals), initial_state, extend_suffix)["length"]


def steady_state_start(samples: DataFrame, max_ratio: float = 1.25) -> DataFrame:
    """Return each series' first steady-state iteration and its mean CPU time from that point.

    In steady state, iteration totals stay within a factor ``max_ratio`` of each other.
    """
    length, n = col("length"), col("n_iterations")
    start = when(length >= MIN_STEADY_ITERATIONS, n - length + 1)
    return with_computed_columns(
        series_vectors(samples), length=_steady_state_length("totals", max_ratio)
    ).select(
        *SERIES_KEYS,
        n,
        start.alias("steady_from"),
        array_mean(F.slice("totals", start, length)).alias("steady_cpu_time"),
        col("avg_total").alias("overall_cpu_time"),
    )
