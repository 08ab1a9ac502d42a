"""K-means clustering of functions by their share of time in each utilisation tier.

Good initial centroids need many restarts, and each would cost many passes over the data. The
restarts therefore run on a weighted sample, which k-means|| (Bahmani et al., 2012) draws in a few
passes regardless of data size. Only the best result is refined on the full dataset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

from framewise.functions.metrics import totals
from framewise.schema import FUNCTION_COLUMN, TIERS
from framewise.sources.scratch import stage

NUM_RESTARTS = 30
SEEDING_PASSES = 4
SEEDS_PER_PASS = 100
# Refinement stops once every centroid is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.002


def _means_by_key(
    points: DataFrame, key: Column
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Group points by a low-cardinality key and collect the keys, counts and means."""
    rows = sorted(points.groupBy(key).agg(count("*"), *map(avg, TIERS)).collect())
    stats = np.array([row[1:] for row in rows], float).reshape(
        len(rows), 1 + len(TIERS)
    )
    # Round off floating-point noise from summation order, which would affect the random restarts.
    return [row[0] for row in rows], stats[:, 0], stats[:, 1:].round(12)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means once with k-means++ initialisation.

    Returns fewer than k centroids if there are fewer than k distinct points.
    """
    rng = np.random.default_rng(seed)
    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    while True:
        cluster_ids = _squared_distances(points, centroids).argmin(axis=1)
        membership = (cluster_ids == np.unique(cluster_ids)[:, None]) * weights
        new_centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        if new_centroids.shape == centroids.shape and np.allclose(
            new_centroids, centroids
        ):
            return new_centroids
        centroids = new_centroids


def _nearest_seed(seeds: np.ndarray) -> Column:
    """Return a struct with the index of each point's nearest seed and its squared distance."""

    @arrow_udf("seed bigint, distance double")
    def nearest_seed_udf(shares: pa.Array) -> pa.Array:
        points = shares.flatten().to_numpy().reshape(len(shares), len(TIERS))
        distances = sum((points[:, [i]] - seeds[:, i]) ** 2 for i in range(len(TIERS)))
        columns = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(columns, ["seed", "distance"])

    return nearest_seed_udf(array(*TIERS))


def _sample_seeds(points: DataFrame) -> np.ndarray:
    """Sample seeds in passes, weighting points by squared distance to the nearest existing seed."""
    seeds = np.empty((0, len(TIERS)))
    sampling_weight = lit(1.0)
    for pass_index in range(SEEDING_PASSES):
        uniform = (pmod(xxhash64(lit(pass_index), FUNCTION_COLUMN), 1 << 40) + 0.5) / (
            1 << 40
        )
        candidates = points.select(
            *TIERS, (sampling_weight / log(uniform)).alias("turn")
        ).orderBy("turn")
        rows = candidates.take(SEEDS_PER_PASS)
        seeds = np.vstack([seeds, *(row[:-1] for row in rows)])
        if len(rows) < SEEDS_PER_PASS:
            break
        sampling_weight = _nearest_seed(seeds)["distance"]
    return np.unique(seeds.round(12), axis=0)


def _initial_centroids(points: DataFrame, k: int) -> np.ndarray:
    seeds = _sample_seeds(points)
    if not len(seeds):
        return np.zeros((1, len(TIERS)))
    assignments = points.withColumn("seed", _nearest_seed(seeds)["seed"])
    _, weights, seed_means = _means_by_key(assignments, col("seed"))
    restarts = (
        _weighted_k_means(seed_means, weights, k, seed) for seed in range(NUM_RESTARTS)
    )
    best = min(
        restarts,
        key=lambda centroids: weights
        @ _squared_distances(seed_means, centroids).min(axis=1),
    )
    return np.unique(best, axis=0)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def build_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({tier} - {x}D, 2)" for tier, x in zip(TIERS, centroid, strict=True)
        )

    distances = expr(f"array({', '.join(map(build_distance_sql, centroids.tolist()))})")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the full dataset, with one aggregation per iteration."""
    while True:
        cluster_ids, _, means = _means_by_key(points, _nearest_centroid(centroids))
        if (
            np.linalg.norm(means - centroids[cluster_ids], axis=1).max(initial=0)
            <= CONVERGENCE_TOLERANCE
        ):
            return centroids
        centroids = means


def cluster_functions_by_tiers(samples: DataFrame, k: int = 5) -> DataFrame:
    """Return each function's tier shares and cluster, separating serial, parallel and idle code."""
    total_time = expr(" + ".join(TIERS))
    points = stage(
        samples.groupBy(FUNCTION_COLUMN)
        .agg(*totals(TIERS))
        .filter(total_time > 0)
        .select(
            FUNCTION_COLUMN, *((col(tier) / total_time).alias(tier) for tier in TIERS)
        )
    )
    centroids = _refine_centroids(points, _initial_centroids(points, k))
    assignments = points.select(
        FUNCTION_COLUMN,
        array(*TIERS).alias("tier_shares"),
        _nearest_centroid(centroids).alias("cluster_id"),
    )
    return assignments.withColumn("centre", lit(centroids.tolist())[col("cluster_id")])
