"""Latent workload patterns from non-negative matrix factorisation (NMF) of series profiles.

Each series' distribution of CPU time over functions is modelled as a mixture of a few patterns,
each itself a distribution over functions. The fit minimises Kullback-Leibler (KL) divergence by
multiplicative updates (Lee and Seung, 2001). Patterns are stored with one row per function. Each
pass joins them to the profiles, fits every series' mixture weights on the executors, and sums the
attributions by function and pattern.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from framewise.functions.metrics import totals
from framewise.functions.names import normalize_generated_name
from framewise.operators.matrices import blocks
from framewise.operators.relational import top_k_per_group
from framewise.schema import FUNCTION_COLUMN, SERIES_KEYS, SERIES_FUNCTION_KEYS
from framewise.session import task_count
from framewise.sources.scratch import stage, staging_area

TOP_FUNCTIONS = 5
# Minimum share of a pattern's weight for a top function; anything less is initialisation noise.
MIN_TOP_WEIGHT = 1e-6
# A mixture has converged once no weight changes by more than this in one update.
MIX_TOLERANCE = 1e-4
# Added to every pattern weight, so that no function has zero probability.
EPSILON = 1e-12

Batches = Iterable[pa.RecordBatch]


class _ProfileBlock:
    """A block of series as a row-normalised sparse matrix, fitted to the given patterns.

    Attributes:
        names: The function name of each matrix entry.
        mixes: Each series' mixture weights over the patterns.
        parts: Each entry's share of its series' CPU time, attributed across the patterns.
        divergences: Each entry's contribution to its series' KL divergence.
    """

    def __init__(self, cells: pa.ListArray, pattern_totals: np.ndarray):
        lengths = cells.value_lengths().to_numpy()
        self.names, cpu_times, weights = cells.flatten().flatten()
        self.starts = np.cumsum(lengths) - lengths
        cpu_times = cpu_times.to_numpy()
        shares = cpu_times / np.repeat(np.add.reduceat(cpu_times, self.starts), lengths)
        probs = (
            weights.flatten().to_numpy().reshape(len(shares), -1) / pattern_totals
            + EPSILON
        )

        self.mixes = np.full((len(cells), len(pattern_totals)), 1 / len(pattern_totals))
        for mixture, start, length in zip(
            self.mixes, self.starts, lengths, strict=True
        ):
            series_probs = probs[start : start + length]
            series_shares = shares[start : start + length]
            delta = np.inf
            while np.abs(delta).max() > MIX_TOLERANCE:
                delta = mixture * (
                    (series_shares / (series_probs @ mixture)) @ series_probs - 1
                )
                mixture += delta

        self.parts = np.repeat(self.mixes, lengths, axis=0) * probs
        observed_to_fitted = shares / self.parts.sum(axis=1)
        self.parts *= observed_to_fitted[:, None]
        self.divergences = shares * np.log(np.maximum(observed_to_fitted, EPSILON))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        range(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def _compute_attributions(
    pattern_totals: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each block's pattern attributions and divergence, summed by function."""
    for block in blocks(batches):
        fitted = _ProfileBlock(block["cells"], pattern_totals)
        names = fitted.names.dictionary_encode()
        sums = [
            np.bincount(names.indices, x) for x in (fitted.divergences, *fitted.parts.T)
        ]
        weights = _to_list_array(np.stack(sums[1:], axis=1))
        yield pa.record_batch(
            {"name": names.dictionary, "weights": weights, "divergence": sums[0]}
        )


def _compute_mixture_weights(
    pattern_totals: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each series' mixture weights, ordered by descending pattern total, and divergence."""
    order = np.argsort(-pattern_totals, kind="stable")
    for block in blocks(batches):
        fitted = _ProfileBlock(block["cells"], pattern_totals)
        divergence = np.add.reduceat(fitted.divergences, fitted.starts).clip(0)
        series = block.select(list(SERIES_KEYS)).append_column(
            "mix", _to_list_array(fitted.mixes[:, order])
        )
        yield series.append_column("divergence", pa.array(divergence))


def _build_profiles(costs: DataFrame, patterns: DataFrame) -> DataFrame:
    cells = costs.join(patterns, "name").repartition(
        task_count(costs.sparkSession), *SERIES_KEYS
    )
    cell = struct("name", "cpu_time", "weights")
    return cells.groupBy(*SERIES_KEYS).agg(collect_list(cell).alias("cells"))


def _sum_weights(k: int) -> Column:
    return expr(f"array({', '.join(f'sum(weights[{i}])' for i in range(k))})").alias(
        "weights"
    )


def _pattern_totals_and_divergence(
    patterns: DataFrame, k: int
) -> tuple[np.ndarray, float]:
    """Return the total weight of each pattern and the mean divergence across series."""
    weights, divergence = patterns.agg(_sum_weights(k), F.sum("divergence")).first()
    weights = np.array([weight or EPSILON for weight in weights])
    return weights, (divergence or 0) / weights.sum()


def _top_functions(patterns: DataFrame, pattern_totals: np.ndarray) -> list[list[str]]:
    weights = patterns.select("name", posexplode("weights").alias("pattern", "weight"))
    top_weights = top_k_per_group(
        weights, ["pattern"], [desc("weight"), "name"], TOP_FUNCTIONS, "n"
    )
    names_by_pattern = {
        pattern: [] for pattern in np.argsort(-pattern_totals, kind="stable").tolist()
    }
    for name, pattern, weight, _ in sorted(
        top_weights.collect(), key=lambda row: row["n"]
    ):
        if weight >= MIN_TOP_WEIGHT * pattern_totals[pattern]:
            names_by_pattern[pattern].append(name)
    return list(names_by_pattern.values())


def latent_workload_factors(
    samples: DataFrame, k: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Return each series' shares of ``k`` workload patterns, labelled by their top_functions.

    A series' shares sum to 1; series without CPU time are omitted. divergence is the KL divergence,
    in nats, between its profile and the fitted mixture. Fitting stops when a pass reduces the mean
    divergence by less than ``tolerance`` (relative) or ``tolerance`` squared (absolute).
    """
    name = coalesce(normalize_generated_name(FUNCTION_COLUMN), lit("[unnamed]")).alias(
        "name"
    )
    costs = (
        samples.groupBy(*SERIES_FUNCTION_KEYS)
        .agg(*totals(["cpu_time"]))
        .filter("cpu_time > 0")
    )
    initial_weights = array(
        *(1 + pmod(xxhash64("name", lit(i)), 1000) / 1000 for i in range(k))
    )
    with staging_area(samples.sparkSession) as stage_scoped:
        costs = stage_scoped(
            costs.groupBy(*SERIES_KEYS, name).agg(F.sum("cpu_time").alias("cpu_time"))
        )
        patterns = costs.groupBy("name").agg(
            initial_weights.alias("weights"), lit(0.0).alias("divergence")
        )
        patterns = stage_scoped(patterns)
        (pattern_totals, _), divergence, improvement = (
            _pattern_totals_and_divergence(patterns, k),
            math.inf,
            math.inf,
        )
        while improvement >= tolerance * max(divergence, tolerance):
            attributions = _build_profiles(costs, patterns).mapInArrow(
                partial(_compute_attributions, pattern_totals),
                "name string, weights array<double>, divergence double",
            )
            agg_exprs = _sum_weights(k), F.sum("divergence").alias("divergence")
            patterns, prev_divergence = (
                stage_scoped(attributions.groupBy("name").agg(*agg_exprs)),
                divergence,
            )
            pattern_totals, divergence = _pattern_totals_and_divergence(patterns, k)
            improvement = prev_divergence - divergence

        mixtures = _build_profiles(costs, patterns).mapInArrow(
            partial(_compute_mixture_weights, pattern_totals),
            "query_name string, test_id bigint, mix array<double>, divergence double",
        )
        labels = lit(_top_functions(patterns, pattern_totals)).cast(
            "array<array<string>>"
        )
        shares = stage(mixtures).select(
            "*", posexplode("mix").alias("factor_id", "share")
        )
    top_functions = labels[col("factor_id")].alias("top_functions")
    return shares.select(
        *SERIES_KEYS, "factor_id", "share", top_functions, "divergence"
    )
