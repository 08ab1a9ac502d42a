"""Mean CPU times with outliers removed by iterative sigma clipping."""

import itertools
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    stddev_samp,
)

from framewise.functions.metrics import totals
from framewise.operators.relational import null_safe_join, split_by_group_size
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS, TOLERANCE
from framewise.sources.scratch import stage

KEYS = ("query_name", FUNCTION_COLUMN)
MAX_VALUES_PER_TASK = 250_000


def _sigma_clip_batch(groups: pd.Series, sigmas: float) -> pd.DataFrame:
    """Sigma-clip all groups in a batch at once. A group converges when it has no outliers left."""
    n_groups = len(groups)
    n_values = groups.map(len).to_numpy()
    values = np.concatenate(groups.to_list())
    group_ids = np.repeat(np.arange(n_groups), n_values)
    n_kept = n_values.copy()
    n_rounds = np.zeros(n_groups, np.int32)
    means = np.zeros(n_groups)
    while len(values):
        counts = np.bincount(group_ids, minlength=n_groups)
        np.copyto(n_kept, counts, where=counts > 0)
        np.divide(
            np.bincount(group_ids, values, n_groups),
            counts,
            out=means,
            where=counts > 0,
        )
        deviations = np.abs(values - means[group_ids])
        stds = np.sqrt(
            np.bincount(group_ids, deviations**2, n_groups) / np.maximum(counts - 1, 1)
        )
        is_outlier = deviations > sigmas * stds[group_ids] + TOLERANCE
        has_outliers = np.bincount(group_ids[is_outlier], minlength=n_groups) > 0
        n_rounds += has_outliers
        is_active = has_outliers[group_ids] & ~is_outlier
        values = values[is_active]
        group_ids = group_ids[is_active]
    return pd.DataFrame(
        {
            "n_values": n_values,
            "n_kept": n_kept,
            "n_rounds": n_rounds,
            "clipped_mean": means,
        }
    )


def _sigma_clip_local(values: DataFrame, sigmas: float) -> DataFrame:
    @pandas_udf("n_values bigint, n_kept bigint, n_rounds int, clipped_mean double")
    def sigma_clip_udf(groups: pd.Series) -> pd.DataFrame:
        return _sigma_clip_batch(groups, sigmas)

    grouped = (
        values.repartition(*KEYS)
        .groupBy(*KEYS)
        .agg(collect_list("cpu_time").alias("values"))
    )
    return grouped.withColumn("clipped", sigma_clip_udf("values")).select(
        *KEYS, "clipped.*"
    )


def _sigma_clip_distributed(values: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip by repeated aggregation. Inliers form a range, so only its bounds are tracked."""
    value, lower_bound, upper_bound = map(col, ("cpu_time", "low", "high"))
    max_deviation = sigmas * coalesce(stddev_samp(value), lit(0.0)) + TOLERANCE
    values = stage(values)
    active_groups = values.groupBy(*KEYS).agg(
        count("*").alias("n_values"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    converged_groups = []
    for n_rounds in itertools.count():
        inliers = null_safe_join(values, active_groups, KEYS).where(
            value.between(lower_bound, upper_bound)
        )
        group_stats = stage(
            inliers.groupBy(*KEYS, "n_values").agg(
                count("*").alias("n_kept"),
                lit(n_rounds).alias("n_rounds"),
                avg(value).alias("clipped_mean"),
                greatest(F.min(value), avg(value) - max_deviation).alias("low"),
                least(F.max(value), avg(value) + max_deviation).alias("high"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
        )
        has_outliers = (col("lowest") < lower_bound) | (col("highest") > upper_bound)
        converged_groups.append(
            group_stats.where(~has_outliers).drop("low", "high", "lowest", "highest")
        )
        active_groups = group_stats.where(has_outliers).select(
            *KEYS, "n_values", lower_bound, upper_bound
        )
        if active_groups.isEmpty():
            break
    return reduce(DataFrame.unionByName, converged_groups)


def clipped_function_means(
    samples: DataFrame, sigmas: float = 3.0, task_limit: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Return the mean per-report CPU time for each query and function, excluding outliers.

    Values more than ``sigmas`` sample standard deviations from the mean are removed iteratively
    until convergence. A group with more than ``task_limit`` values is never collected into a single
    task; distributed aggregation gives the same result.
    """
    values = (
        samples.groupBy(*REPORT_KEYS, FUNCTION_COLUMN)
        .agg(*totals(["cpu_time"]))
        .select(*KEYS, "cpu_time")
    )
    small_groups, large_groups = split_by_group_size(
        stage(values), KEYS, count("*"), task_limit
    )
    clipped = _sigma_clip_local(small_groups, sigmas)
    return (
        clipped
        if large_groups is None
        else clipped.unionByName(_sigma_clip_distributed(large_groups, sigmas))
    )
