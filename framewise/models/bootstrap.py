"""Bootstrap confidence intervals for a series' mean, without assuming a symmetric distribution."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from framewise.operators.iterations import series_vectors
from framewise.schema import SERIES_KEYS

# With this many resamples, an estimated 2.5% quantile has a standard error of 0.25% in rank.
NUM_RESAMPLES = 4000
# Maximum number of elements in any intermediate matrix.
MAX_CELLS = 2_000_000


def _resampled_means(totals: np.ndarray) -> np.ndarray:
    """Compute bootstrap means as a matrix product with seeded draw counts shared by all rows."""
    n = totals.shape[1]
    rng = np.random.default_rng(n)
    batch_size = max(MAX_CELLS // n, 1)
    draws = (
        rng.multinomial(n, np.full(n, 1 / n), min(batch_size, NUM_RESAMPLES - start))
        for start in range(0, NUM_RESAMPLES, batch_size)
    )
    return np.hstack([totals @ counts.T.astype(float) for counts in draws]) / n


def _confidence_intervals(vectors: pd.Series, confidence: float) -> pd.DataFrame:
    tail = (1 - confidence) / 2
    bounds = np.empty((len(vectors), 2))
    lengths = vectors.map(len).to_numpy()
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        for block in np.array_split(rows, len(rows) * NUM_RESAMPLES // MAX_CELLS + 1):
            totals = np.sort(np.stack(vectors.iloc[block]), axis=1)
            quantiles = np.quantile(
                _resampled_means(totals), [tail, 1 - tail], axis=1, method="nearest"
            )
            bounds[block] = np.clip(quantiles.T, totals[:, :1], totals[:, -1:])
    return pd.DataFrame(bounds, columns=["ci_low", "ci_high"])


def bootstrap_mean_intervals(samples: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute a percentile bootstrap interval for each series with at least three iterations.

    Resampling depends only on the number of iterations, so the result is deterministic.
    """

    @pandas_udf("ci_low double, ci_high double")
    def compute_intervals(vectors: pd.Series) -> pd.DataFrame:
        return _confidence_intervals(vectors, confidence)

    series = series_vectors(samples, min_iterations=3).withColumn(
        "interval", compute_intervals("totals")
    )
    return series.select(*SERIES_KEYS, "n_iterations", "avg_total", "interval.*")
