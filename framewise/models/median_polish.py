"""Median polish to separate iteration-wide slowdowns from spikes in individual functions.

A function's log CPU time in an iteration is decomposed into a function effect and an iteration
effect. Each is alternately set to the median residual after subtracting the other.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    lit,
    ln,
    pandas_udf,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from framewise.functions.vectors import array_median, let
from framewise.operators.iterations import cpu_vectors
from framewise.operators.ordered import exact_median
from framewise.operators.relational import (
    null_safe_join,
    split_by_group_size,
    with_computed_columns,
)
from framewise.schema import SERIES_KEYS
from framewise.sources.scratch import stage

MIN_FUNCTIONS = 3
MAX_CELLS_PER_TASK = 2_000_000


def _median_polish(matrices: np.ndarray, n_sweeps: int) -> np.ndarray:
    """Return the iteration effects for a stack of same-shaped function-by-iteration matrices."""
    iteration_effects = np.zeros_like(matrices[:, :1])
    for _ in range(n_sweeps):
        function_effects = np.median(
            matrices - iteration_effects, axis=2, keepdims=True
        )
        iteration_effects = np.median(
            matrices - function_effects, axis=1, keepdims=True
        )
    return iteration_effects[:, 0]


def _median_polish_local(log_times: DataFrame, n_sweeps: int) -> DataFrame:
    @pandas_udf("array<double>")
    def median_polish_udf(cells: pd.Series, n_functions: pd.Series) -> pd.Series:
        effects = []
        for (n_rows, _), shape_group in cells.groupby([n_functions, cells.map(len)]):
            stacked = np.stack(shape_group).reshape(len(shape_group), n_rows, -1)
            effects.append(
                pd.Series(list(_median_polish(stacked, n_sweeps)), shape_group.index)
            )
        return pd.concat(effects).sort_index()

    matrices = log_times.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_functions"), flatten(collect_list("logs")).alias("cells")
    )
    return matrices.select(
        *SERIES_KEYS,
        "n_functions",
        median_polish_udf("cells", "n_functions").alias("effects"),
    )


def _median_polish_distributed(log_times: DataFrame, n_sweeps: int) -> DataFrame:
    """Run median polish with row-local medians per function and distributed ones per iteration."""
    log_times = stage(log_times)
    series_sizes = log_times.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_functions"), F.max(size("logs")).alias("n")
    )
    effects = series_sizes.select(
        *SERIES_KEYS, array_repeat(lit(0.0), "n").alias("effects")
    )
    function_effect = array_median(
        zip_with("logs", "effects", lambda y, effect: y - effect)
    )
    residuals = let(
        function_effect, lambda effect: transform("logs", lambda y: y - effect)
    )
    ordered_effects = sort_array(collect_list(struct("place", "effect")))["effect"]
    for _ in range(n_sweeps):
        cells = null_safe_join(log_times, effects, SERIES_KEYS).select(
            *SERIES_KEYS, posexplode(residuals).alias("place", "rest")
        )
        medians = exact_median(cells, [*SERIES_KEYS, "place"], "rest", "effect")
        effects = stage(
            medians.groupBy(*SERIES_KEYS).agg(ordered_effects.alias("effects"))
        )
    return series_sizes.drop("n").join(effects, list(SERIES_KEYS))


def iteration_slowdown_factors(
    samples: DataFrame, n_sweeps: int = 10, max_cells_per_task: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Return each iteration's slowdown factor relative to its series' median iteration.

    Only functions with positive CPU time in every iteration are used; a series needs at least three
    such functions and three iterations. A series with more than ``max_cells_per_task`` values is
    never collected into a single task; distributed medians give the same result.
    """
    positive_vectors = cpu_vectors(samples, min_iterations=3).where(
        array_min("cpu_times") > 0
    )
    log_times = stage(
        positive_vectors.select(*SERIES_KEYS, transform("cpu_times", ln).alias("logs"))
    )
    small_groups, large_groups = split_by_group_size(
        log_times, SERIES_KEYS, F.sum(size("logs")), max_cells_per_task
    )
    effects = _median_polish_local(small_groups, n_sweeps)
    if large_groups is not None:
        effects = effects.unionByName(
            _median_polish_distributed(large_groups, n_sweeps)
        )
    series = with_computed_columns(
        effects.where(col("n_functions") >= MIN_FUNCTIONS),
        usual=array_median("effects"),
    )
    return series.select(
        "*", posexplode_outer("effects").alias("place", "effect")
    ).selectExpr(
        *SERIES_KEYS,
        "place + 1 AS iteration",
        "n_functions",
        "exp(effect - usual) AS slowdown",
    )
