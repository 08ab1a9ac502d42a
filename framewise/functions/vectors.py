"""Statistics over iteration vectors: arrays of one metric's values for iterations 1..N."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    floor,
    get,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from framewise.functions.metrics import snap_to_zero
from framewise.schema import TOLERANCE

SQL_FUNCTIONS = {
    "array_mean": "try_divide(aggregate(xs, 0D, (total, x) -> total + x), size(xs))",
    "array_skewness": f"""
        CASE WHEN size(xs) >= 3 AND array_max(xs) - array_min(xs) >= {TOLERANCE} THEN
          aggregate(
            xs,
            named_struct('mean', aggregate(xs, 0D, (total, x) -> total + x) / size(xs),
                         'm2', 0D, 'm3', 0D),
            (s, x) -> named_struct('mean', s.mean, 'm2', s.m2 + pow(x - s.mean, 2),
                                   'm3', s.m3 + pow(x - s.mean, 3)),
            s -> transform(
              array(size(xs) * sqrt(size(xs) - 1) / (size(xs) - 2) * s.m3 / pow(s.m2, 1.5D)),
              skew -> if(abs(skew) <= {TOLERANCE}, 0D, skew))[0])
        END""",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if the body uses it per element."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def one_to(n: Column | str) -> Column:
    """Return the array 1..n. Unlike ``sequence(1, n)``, it is empty for n = 0."""
    return F.slice(sequence(lit(0), n), 2, n)


def array_sum(
    values: Column | str, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Return the sum of ``func(x)`` over the values; 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def array_value_range(values: Column | str) -> Column:
    """Return the maximum value minus the minimum."""
    return array_max(values) - array_min(values)


def array_mean(values: Column | str) -> Column:
    """Return the arithmetic mean; null if the array is empty or contains a null."""
    return try_divide(array_sum(values), size(values))


def deviations(values: Column | str) -> Column:
    """Subtract the array's mean from each value."""
    return let(array_mean(values), lambda mean: transform(values, lambda x: x - mean))


def array_std(values: Column | str) -> Column:
    """Return the sample standard deviation; null for a single value."""
    sum_squares = array_sum(deviations(values), lambda d: d * d)
    return sqrt(try_divide(sum_squares, size(values) - 1))


def sample_skewness(
    n: Column, population_skewness: Column, value_range: Column
) -> Column:
    """Return the bias-corrected skewness of ``n`` values; null if n < 3 or they are constant.

    Spark's built-in ``skewness`` is the population statistic, which is much smaller at typical
    benchmark iteration counts. Constant input is detected by its range, because the computed
    variance of equal values may not be exactly 0.
    """
    corrected = population_skewness * sqrt(n * (n - 1.0)) / (n - 2.0)
    return when((n >= 3) & (value_range >= TOLERANCE), corrected)


def array_skewness(values: Column | str) -> Column:
    """Return an array's `sample_skewness`, e.g. 1.457863 for [1, 2, 6]; exactly 0 if symmetric."""

    def compute_population_skewness(centered: Column) -> Column:
        sum_squares = array_sum(centered, lambda d: d * d)
        sum_cubes = array_sum(centered, lambda d: d * d * d)
        return sqrt(size(centered)) * sum_cubes * F.pow(sum_squares, -1.5)

    skewness = let(deviations(values), compute_population_skewness)
    return let(
        sample_skewness(size(values), skewness, array_value_range(values)), snap_to_zero
    )


def sorted_quantile(sorted_values: Column, p: float) -> Column:
    """Return the exact quantile of an array sorted ascending, using linear interpolation."""
    position = (size(sorted_values) - 1) * p
    lower = get(sorted_values, floor(position).cast("int"))
    upper = get(sorted_values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))


def array_median(values: Column | str) -> Column:
    """Return the exact median, averaging the two middle values of an even-length array."""
    return let(
        sort_array(values), lambda sorted_values: sorted_quantile(sorted_values, 0.5)
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda x, y: x * y))


def register_sql_functions(spark: SparkSession) -> None:
    """Register `array_mean` and `array_skewness` in SQL; ``avg`` and ``skewness`` are unchanged."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(xs ARRAY<DOUBLE>) "
            f"RETURNS DOUBLE RETURN {body}"
        )
