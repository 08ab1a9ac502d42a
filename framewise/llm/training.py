"""Shared model training utilities: fold assignment, bounded sampling and the Adam optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, xxhash64

Weights = dict[str, np.ndarray]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row belongs to the given fold, using the CRC-32 of its doc_id as a string."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def sampling_prefilter(
    row_hash: Column, sample_size: int, n_rows: Column | int
) -> Column:
    """Check whether a 64-bit hash could be among the ``sample_size`` smallest of ``n_rows``.

    The threshold includes a wide safety margin. Without this filter, every task would send its
    local top-k rows to the single task that makes the final selection.
    """
    return (row_hash / 2.0**64 + 0.5) * n_rows <= 2 * sample_size + 64


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows deterministically by hashing their unique key."""
    row_hash = xxhash64(key)
    return (
        df.filter(sampling_prefilter(row_hash, limit, df.count()))
        .orderBy(row_hash, key)
        .limit(limit)
    )


def minimise(
    weights: Weights, gradient_fn: Callable[[Weights], Weights], steps: int, rate: float
) -> Weights:
    """Optimise weights in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
