"""Tests for the top-k Voronoi join against a brute-force search."""

import numpy as np

from framewise.llm import search
from framewise.llm.search import quantize, top_k_inner_products
from tests.building import NAN, frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, v)), n) for n, v in data if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_search_on_clustered_data_is_exact_and_limits_replication(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(6)[rng.integers(6, size=900)] + rng.normal(0, 15, (900, 6))
    # Make a third of the vectors identical to create one skewed cell with many ties.
    points[::3] = points[0]
    data = list(enumerate(points.astype(int).tolist()))
    original_deal = search._deal
    replication_ratios = []

    def deal_spy(*args):
        queries, replicas, n_blocks = original_deal(*args)
        replication_ratios.append(replicas.count() / (n_blocks * len(data)))
        return queries, replicas, n_blocks

    monkeypatch.setattr(search, "_deal", deal_spy)
    vectors_df = frame(spark, data, VECTOR_SCHEMA)
    result = top_k_inner_products(
        vectors_df, vectors_df, k=4, n_pivots=24, block_values=6 * 120
    )
    assert_rows_equal(result, brute_force_top_k(data, data, 4))
    assert replication_ratios[0] < 0.5


def test_handles_varying_norms_and_scores_beyond_double_precision(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(0, 1, (200, 3)) * 10.0 ** rng.integers(0, 9, (200, 1))
    data = list(
        enumerate(
            [*points.astype(int).tolist(), [0, 0, 0], [2**30, 1], [2**30, 2], [2**30]]
        )
    )
    queries = data[::10] + data[-3:] + [(-1, [1, 1, 1, 2**30])]
    result = top_k_inner_products(
        frame(spark, queries, VECTOR_SCHEMA), frame(spark, data, VECTOR_SCHEMA), k=3
    )
    assert_rows_equal(result, brute_force_top_k(queries, data, 3))


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [0.5, -0.3]), (1, [0.5, -0.3]), (2, [-0.01, 1.0]), (3, [])]
    invalid_rows = [
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [NAN]),
        (7, [np.inf]),
        (8, [1e30]),
    ]
    vectors_df = frame(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<double>"
    )
    vectors_df = with_conflicting_columns(
        vectors_df.withColumn("vector", quantize("embedding", 4))
    )
    expected = [(1, [2, -2]), (2, [-1, 4]), (3, [])]
    assert_rows_equal(
        top_k_inner_products(vectors_df, vectors_df),
        brute_force_top_k(expected, expected, 10),
    )
    assert top_k_inner_products(vectors_df.filter("vec_id > 3"), vectors_df).isEmpty()
