"""Arithmetic on CPU metrics, which may be null or NaN."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    isnan,
    isnotnull,
    lit,
    min_by,
    nanvl,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from framewise.schema import TIER_DIVISORS, TOLERANCE

SECONDS_PER_DAY = 86_400


def is_measured(metric: str) -> Column:
    """Return true where the metric is neither null nor NaN."""
    return isnotnull(metric) & ~isnan(metric)


def or_zero(metric: Column | str) -> Column:
    """Replace null and NaN metric values with 0."""
    return coalesce(nanvl(metric, lit(0.0)), lit(0.0))


def total(metric: Column | str) -> Column:
    """Sum a metric over a group, treating null and NaN as 0."""
    return F.sum(or_zero(metric))


def totals(metrics: Sequence[str]) -> list[Column]:
    """Return a `total` aggregate for each metric, aliased to the metric name."""
    return [total(metric).alias(metric) for metric in metrics]


def wall_time(divisors: Mapping[str, float] = TIER_DIVISORS) -> Column:
    """Estimate wall time by summing each tier's CPU time divided by its assumed busy core count."""
    return reduce(add, (col(tier) / cores for tier, cores in divisors.items()))


def parallelism() -> Column:
    """Return the mean number of busy cores: non-idle CPU time divided by wall time."""
    return try_divide(reduce(add, map(col, TIER_DIVISORS)), wall_time())


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def round_for_ranking(value: Column | str, decimals: int = 6) -> Column:
    """Round half up so that floating-point summation order does not break ties in rankings.

    Spark's ``round`` uses BigDecimal, which is too slow for a sort key.
    """
    scale = 10.0**decimals
    return (
        floor((col(value) if isinstance(value, str) else value) * scale + 0.5) / scale
    )


def top_by_score(name_col: str, score_col: str) -> Column:
    """Return a group's highest-scoring (name, score) struct, breaking ties by ascending name."""
    return min_by(
        struct(name_col, score_col), struct(-round_for_ranking(score_col), name_col)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed between two timestamps, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
