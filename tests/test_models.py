"""Tests for statistical models using brute-force references, synthetic data and held-out data."""

import itertools
import math
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, floor, when

from framewise.models import (
    anomalies,
    bootstrap,
    classification,
    clipping,
    clustering,
    effects,
    factorization,
    median_polish,
    queries,
)
from framewise.models.least_squares import fit_feature_weights
from framewise.operators.iterations import cpu_vectors, series_costs
from framewise.operators.runs import run_costs
from framewise.schema import REPORT_KEYS, TIER_DIVISORS, TIERS
from framewise.sources.tables import read_table, read_tables
from tests.building import NAN, at, frame, line, make_series_lines, sample
from tests.comparing import assert_rows_equal


def solve_ridge(
    design: np.ndarray, labels: np.ndarray, penalties: list[float]
) -> np.ndarray:
    return np.linalg.solve(design.T @ design + np.diag(penalties), design.T @ labels)


def build_indicator_matrix(memberships: list, categories: list) -> np.ndarray:
    return np.array(
        [[category in row for category in categories] for row in memberships], float
    )


def test_bootstrap_intervals_match_the_exact_distribution(spark):
    rng = np.random.default_rng(0)
    series = [rng.lognormal(size=n).tolist() for n in (3, 4, 5, 6) for _ in range(5)]
    series += [[0.1] * 3, [None, NAN, 5], [1, 2]]
    rows = [
        row
        for test_id, times in enumerate(series)
        for row in make_series_lines("q", test_id, {None: times})
    ]
    samples = frame(spark, rows, "profile_samples")
    intervals = bootstrap.bootstrap_mean_intervals(samples).collect()
    assert len(intervals) == len(series) - 1
    for row in intervals:
        totals = np.nan_to_num(np.array(series[row.test_id], float))
        means = np.mean(list(itertools.product(totals, repeat=len(totals))), axis=1)
        q01, q05, q95, q99 = np.quantile(
            means, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf"
        )
        assert (
            q01 - 1e-9 <= row.ci_low <= q05 + 1e-9
            and q95 - 1e-9 <= row.ci_high <= q99 + 1e-9
        )
        assert totals.min() <= row.ci_low <= row.ci_high <= totals.max()
        assert row.avg_total == pytest.approx(totals.mean())
    assert_rows_equal(
        bootstrap.bootstrap_mean_intervals(samples.repartition(3)), intervals
    )


def reference_sigma_clip(values: list[float]) -> tuple:
    remaining, n_rounds = values, 0
    while len(remaining) > 1:
        mean, std = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * std + 1e-9]
        if len(inliers) == len(remaining):
            break
        remaining, n_rounds = inliers, n_rounds + 1
    return len(values), len(remaining), n_rounds, statistics.fmean(remaining)


@pytest.mark.parametrize("task_limit", [clipping.MAX_VALUES_PER_TASK, 5])
def test_sigma_clipping_matches_reference_implementation(spark, data_dir, task_limit):
    rows_with_outliers = make_series_lines(
        "spiky", 1, {None: [*[1, 2] * 10, 9, 100, 10_000], "flat": [0.1] * 23}
    )
    samples = read_table(spark, data_dir, "profile_samples")
    samples = samples.union(frame(spark, rows_with_outliers, "profile_samples"))
    sums = defaultdict(lambda: defaultdict(float))
    for row in samples.collect():
        cpu_time = float(np.nan_to_num(row.cpu_time or 0))
        sums[row.query_name, row.function_full][row.test_id, row.iteration] += cpu_time
    expected = [
        (*key, *reference_sigma_clip(list(values.values())))
        for key, values in sums.items()
    ]
    assert ("spiky", None, 23, 20, 3, 1.5) in expected
    assert_rows_equal(
        clipping.clipped_function_means(samples, task_limit=task_limit), expected
    )


def reference_median_polish(log_times: list[list[float]], sweeps: int) -> list[float]:
    column_effects = [0.0] * len(log_times[0])
    for _ in range(sweeps):
        row_effects = [
            statistics.median(y - column_effects[i] for i, y in enumerate(ys))
            for ys in log_times
        ]
        column_effects = [
            statistics.median(
                ys[i] - row_effects[row_idx] for row_idx, ys in enumerate(log_times)
            )
            for i in range(len(column_effects))
        ]
    return [
        math.exp(effect - statistics.median(column_effects))
        for effect in column_effects
    ]


@pytest.mark.parametrize(
    ("sweeps", "task_limit"), [(10, median_polish.MAX_CELLS_PER_TASK), (2, 60)]
)
def test_median_polish_matches_reference_implementation(
    spark, data_dir, sweeps, task_limit
):
    samples = read_table(spark, data_dir, "profile_samples")
    log_times_by_series = defaultdict(list)
    for row in cpu_vectors(samples).collect():
        if row.n_iterations >= 3 and min(row.cpu_times) > 0:
            log_times_by_series[row[:2]].append(
                [math.log(time) for time in row.cpu_times]
            )
    expected = [
        (*series_key, iteration, len(log_times), slowdown)
        for series_key, log_times in log_times_by_series.items()
        if len(log_times) >= 3
        for iteration, slowdown in enumerate(
            reference_median_polish(log_times, sweeps), 1
        )
    ]
    assert_rows_equal(
        median_polish.iteration_slowdown_factors(samples, sweeps, task_limit), expected
    )


@pytest.mark.parametrize("direct_limit", [100, 0])
def test_both_solvers_match_the_closed_form_ridge_solution(spark, direct_limit):
    rng = np.random.default_rng(1)
    groups = ["g", "h", None]
    features = ["a", "b", "c", "d"]
    examples = [
        (groups[n % 3], [name for name in features if rng.random() < 0.4], rng.normal())
        for n in range(30)
    ]
    design = build_indicator_matrix(
        [[group, *names] for group, names, _ in examples], features + groups
    )
    coefs = solve_ridge(
        design, np.array([label for *_, label in examples]), [0.5] * 4 + [2.0] * 3
    )
    training_df = frame(
        spark, examples, "group string, features array<string>, label double"
    )
    weights = fit_feature_weights(training_df, 0.5, 2.0, direct_limit)
    assert_rows_equal(weights, zip(features, coefs[:4].tolist(), strict=True))


def test_adjusted_test_effects_match_the_full_least_squares_solution(spark, data_dir):
    costs = series_costs(read_table(spark, data_dir, "profile_samples")).collect()
    query_names, test_ids = (
        list({row[col_idx] for row in costs}) for col_idx in (0, 1)
    )
    design = build_indicator_matrix([row[:2] for row in costs], query_names + test_ids)
    coefs = solve_ridge(
        design,
        np.log([row.cost for row in costs]),
        [0] * len(query_names) + [1] * len(test_ids),
    )
    factor = dict(zip(query_names + test_ids, np.exp(coefs).tolist(), strict=True))
    expected = [
        (
            query,
            test_id,
            cost,
            factor[query],
            factor[test_id],
            cost / factor[query] / factor[test_id],
        )
        for query, test_id, cost in costs
    ]
    assert_rows_equal(queries.adjusted_test_effects(spark, data_dir), expected)


def test_tag_effects_match_the_full_least_squares_solution(spark, data_dir):
    def parse_tags(run_name):
        end = max(
            re.search(f"_{token}[0-9]+", run_name).end()
            for token in ("Q", "IT", "TEST")
        )
        return set(run_name[end:].split("_")) - {""}

    tables = read_tables(spark, data_dir, "profiler_runs", "raw_samples")
    runs = run_costs(*tables).filter("cost > 0").collect()
    tags = list(set().union(*(parse_tags(run.run_name) for run in runs)))
    query_names = list({run.query_name for run in runs})
    design = build_indicator_matrix(
        [{run.query_name, *parse_tags(run.run_name)} for run in runs],
        tags + query_names,
    )
    coefs = solve_ridge(
        design,
        np.log([run.cost for run in runs]),
        [1] * len(tags) + [0] * len(query_names),
    )
    expected = [
        (tag, int(design[:, n].sum()), math.exp(coefs[n])) for n, tag in enumerate(tags)
    ]
    assert_rows_equal(queries.learn_tag_effects(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("n_frames", "divisors"),
    [(9, [1.0, 4.0, 8.0, 16.0]), (3, [None] * 4), (0, [None] * 4)],
)
def test_tier_divisors_are_recovered_unless_underdetermined(spark, n_frames, divisors):
    samples = [sample("r", "q1", 99, 0), sample("r", "q1", 0, 0, NAN)]
    marks = []
    for frame_idx, times in enumerate(
        np.random.default_rng(2).integers(1, 50, (n_frames, 4))
    ):
        tiers = dict(zip(TIER_DIVISORS, times.tolist(), strict=True))
        samples.append(sample("r", "q1", frame_idx, 0, **tiers))
        marks.append(("r", "q1", frame_idx, "begin", at(0)))
        marks.append(("r", "q1", frame_idx, "end", at((times / [1, 4, 8, 16]).sum())))
    learned = effects.learn_tier_divisors(
        frame(spark, samples, "raw_samples"), frame(spark, marks, "frame_marks")
    )
    expected = zip(
        ("Poor", "Ok", "Ideal", "Over"), divisors, [n_frames] * 4, strict=True
    )
    assert_rows_equal(learned.select("tier", "learned_divisor", "n_frames"), expected)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(3), []
    for _ in range(100):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_consistent_and_near_optimal(spark, data_dir):
    rows = queries.cluster_functions_by_tiers(spark, data_dir).collect()
    points, labels, centroids = (
        np.array([row[col_idx] for row in rows]) for col_idx in (1, 2, 3)
    )
    assert set(labels) == set(range(5)) and np.allclose(points.sum(axis=1), 1)
    for cluster in range(5):
        mask = labels == cluster
        assert (
            np.linalg.norm(centroids[mask] - points[mask].mean(axis=0), axis=1).max()
            < 0.02
        )
    assigned_sq_dist = ((points - centroids) ** 2).sum(axis=1)
    min_sq_dist = (
        ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.allclose(assigned_sq_dist, min_sq_dist)
    assert assigned_sq_dist.sum() <= 1.05 * best_kmeans_cost(points, 5)
    repartitioned = read_table(spark, data_dir, "profile_samples").repartition(3)
    assert_rows_equal(clustering.cluster_functions_by_tiers(repartitioned), rows)


def test_clustering_handles_fewer_points_than_clusters(spark):
    rows = [
        line("q", 1, 1, None, 2),
        line("q", 1, 1, "f", NAN, t_ok=1),
        line("q", 1, 1, "idle", 0),
    ]
    clusters = clustering.cluster_functions_by_tiers(
        frame(spark, rows, "profile_samples")
    )
    poor, ok = np.eye(len(TIERS))[1:3].tolist()
    assert_rows_equal(clusters, [("f", ok, 0, ok), (None, poor, 1, poor)])


def test_classifier_is_accurate_on_held_out_reports(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    reports = read_table(spark, dataset_dir, "profile_samples").select(*REPORT_KEYS)
    test_ids = sorted({row.test_id for row in reports.distinct().collect()})
    held_out = reports.filter(
        col("test_id") >= test_ids[-math.ceil(len(test_ids) / 5)]
    ).distinct()
    predictions = queries.classify_report_query(spark, dataset_dir).collect()
    assert_rows_equal(held_out, [row[:3] for row in predictions])
    known_query_rows = [row for row in predictions if row.is_known]
    assert (
        np.mean([row.predicted_query == row.query_name for row in known_query_rows])
        > 0.9
    )


def test_query_label_does_not_leak_into_predictions(spark):
    training = [line("scan", 1, 1, "read", 5), line("sort", 1, 1, "swap", 5)]
    held_out = [
        line("scan", 2, 1, "swap", 1),
        line("new", 2, 1, "swap", None),
        line("sort", 2, 1, None, NAN),
    ]
    assert_rows_equal(
        classification.classify_report_query(
            frame(spark, training + held_out, "profile_samples")
        ),
        [
            ("scan", 2, 1, True, "sort"),
            ("new", 2, 1, False, "sort"),
            ("sort", 2, 1, True, "scan"),
        ],
    )
    untrained = classification.classify_report_query(
        frame(spark, held_out[:1], "profile_samples")
    )
    assert_rows_equal(untrained, [("scan", 2, 1, False, None)])


def test_only_injected_anomalies_are_flagged(spark):
    rng = np.random.default_rng(4)
    baseline = {
        "a": rng.normal(6, 0.3, 20).tolist(),
        "b": rng.normal(3, 0.15, 20).tolist(),
    }
    rows = [
        *make_series_lines("q", 1, baseline),
        *make_series_lines(
            "q", 2, {"a": [60, 6, NAN], "b": [30, 3], "intruder$7": [None, 9]}
        ),
        line("q", 3, 1, "a", 6, t_poor=0, t_idle=6),
        line("q", 3, 1, "b", 3),
        line("alone", 1, 1, None, 1),
    ]
    scores = anomalies.score_anomalous_reports(
        frame(spark, rows, "profile_samples")
    ).collect()
    flagged = {row[1:3]: row for row in scores if row.is_anomalous}
    assert len(scores) == 25 and set(flagged) == {(2, 2), (2, 3), (3, 1)}
    assert flagged[2, 2].unusual_function == "intruder"
    assert flagged[2, 3].function_distance == 1
    assert flagged[3, 1].tier_distance > 2 * flagged[3, 1].function_distance


def test_factorization_recovers_synthetic_workload_patterns(spark):
    scan_pattern = {"read": 0.7, "decode": 0.3}
    hash_pattern = {"hash": 0.6, None: 0.4}
    scan_weights = [1.0, 1.0, 1.0, 0.75, 0.5, 0.25, 0.0]
    rows = [
        line("q", test_id, 1, name, 8 * weight * share)
        for test_id, scan_weight in enumerate(scan_weights)
        for pattern, weight in (
            (scan_pattern, scan_weight),
            (hash_pattern, 1 - scan_weight),
        )
        for name, share in pattern.items()
    ]
    samples = frame(spark, [*rows, line("idle", 1, 1, "f", NAN)], "profile_samples")
    factors = (
        factorization.latent_workload_factors(samples, k=2).orderBy("test_id").collect()
    )
    assert [row.share for row in factors if row.factor_id == 0] == pytest.approx(
        scan_weights, abs=0.05
    )
    assert sum(row.share for row in factors) == pytest.approx(len(scan_weights))
    assert {(row.factor_id, *row.top_functions[:2]) for row in factors} == {
        (0, "read", "decode"),
        (1, "hash", "[unnamed]"),
    }


def test_factorization_separates_high_cardinality_workloads_and_converges(spark):
    # Each query has one dominant function and 20,000 minor ones, none shared across queries.
    function_idx = col("id") % 20_001
    query = when(col("id") < 40_002, "scan").otherwise("sort")
    samples = spark.range(60_003).select(
        query.alias("query_name"),
        floor(col("id") / 20_001).alias("test_id"),
        concat(query, function_idx).alias("function_full"),
        when(function_idx == 0, 1000.0).otherwise(1.0).alias("cpu_time"),
    )
    factors = (
        factorization.latent_workload_factors(samples, k=2)
        .filter("share > 0.999")
        .collect()
    )
    assert sorted((row.query_name, row.factor_id) for row in factors) == [
        ("scan", 0)
    ] * 2 + [("sort", 1)]
    for row in factors:
        assert row.divergence < 1e-3 and row.top_functions[0] == f"{row.query_name}0"
        assert all(name.startswith(row.query_name) for name in row.top_functions)


@pytest.mark.parametrize("spacing", [0.1, 0.0001])
def test_clustering_large_input_is_near_optimal_regardless_of_spacing(spark, spacing):
    rng = np.random.default_rng(5)
    true_labels = rng.choice(5, 30_000, p=[0.9, 0.07, 0.02, 0.009, 0.001])
    tiers = 1 + spacing * (np.eye(5)[true_labels] + rng.normal(0, 0.01, (30_000, 5)))
    schema = ", ".join(["function_full string", *(f"{tier} double" for tier in TIERS)])
    samples = frame(
        spark, [(str(n), *row) for n, row in enumerate(tiers.tolist())], schema
    )
    rows = clustering.cluster_functions_by_tiers(samples).collect()
    points = tiers / tiers.sum(axis=1, keepdims=True)
    best_cost = sum(
        points[true_labels == n].var(axis=0).sum() * (true_labels == n).sum()
        for n in range(5)
    )
    assert (
        sum(math.dist(row.tier_shares, row.centre) ** 2 for row in rows)
        <= 1.05 * best_cost
    )
