"""Tests comparing approximate queries with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from framewise.insights import neighbours, queries, sketches
from tests.building import NAN, frame, line, sample
from tests.comparing import assert_rows_equal, physical_plan, run_sql

CPU = "if(isfinite(cpu_time), cpu_time, 0)"


def run_exact_query(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


@pytest.fixture(params=["awkward", "larger"])
def folder(request, data_dir, data_root):
    return data_dir if request.param == "awkward" else str(data_root / "sf0.01")


def test_distinct_function_counts_are_within_five_percent(spark, folder):
    sql = """
        SELECT ['domain_day', 'domain', NULL, 'all'][1 + grouping(frame_domain, day)],
               frame_domain, day, count(DISTINCT function_full)
        FROM (SELECT *, received_at::DATE AS day FROM raw_samples WHERE function_full IS NOT NULL)
        GROUP BY ROLLUP (frame_domain, day)
    """
    exact_counts = {row[:3]: row[3] for row in run_exact_query(sql, folder)}
    estimates = queries.approx_distinct_functions(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=3
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""
        SELECT function_full, list(x ORDER BY x)
        FROM (SELECT function_full, sum({CPU}) AS x FROM profile_samples
              GROUP BY function_full, query_name, test_id, iteration)
        GROUP BY ALL
    """
    values_by_function = dict(run_exact_query(sql, folder))
    for function, n, *quantiles in queries.approx_function_quantiles(
        spark, folder
    ).collect():
        values = values_by_function.pop(function)
        assert n == len(values)
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_bound = values[max(math.floor((p - 0.005) * n) - 1, 0)]
            upper_bound = values[min(math.ceil((p + 0.005) * n), n - 1)]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
    assert not values_by_function


def test_finds_heavy_hitters_in_high_cardinality_data(spark):
    bucket = col("id") % 200
    name = when(bucket == 0, "just").when(bucket > 2, col("id").cast("string"))
    df = spark.range(100_000, numPartitions=3).select(
        when(col("id") % 400 == 3, "light").otherwise(name).alias("function_full"),
        lit(1.0).alias("cpu_time"),
    )
    heavy_hitters = sketches.approx_heavy_functions(df).collect()
    assert {row[0]: row[1] for row in heavy_hitters} == pytest.approx(
        {"just": 500, None: 1000}, abs=50
    )
    assert {row.total_cpu_time for row in heavy_hitters} == {100_000}


def test_no_heavy_hitters_without_cpu_time(spark):
    rows = [sample("r", "q1", 1, 0, time) for time in (0.0, NAN, None)]
    assert sketches.approx_heavy_functions(frame(spark, rows, "raw_samples")).isEmpty()


def test_heavy_hitters_match_exact_sums(spark, folder):
    exact_sums = dict(
        run_exact_query(
            f"SELECT function_full, sum({CPU}) FROM raw_samples GROUP BY ALL", folder
        )
    )
    exact_total = sum(exact_sums.values())
    heavy_hitters = {
        row[0]: row for row in queries.approx_heavy_functions(spark, folder).collect()
    }
    assert {
        name for name, cpu_time in exact_sums.items() if cpu_time >= 0.005 * exact_total
    } <= set(heavy_hitters)
    for name, estimate, total in heavy_hitters.values():
        assert exact_sums[name] >= 0.004 * exact_total and total == pytest.approx(
            exact_total
        )
        assert estimate == pytest.approx(exact_sums[name], abs=0.001 * exact_total)


def test_hash_sampling_is_per_row_split_invariant_and_shuffle_free(scattered, tmp_path):
    value = when(col("id") % 3 > 0, col("id")).alias("value")
    writer = scattered.range(90_000, numPartitions=2).select(value).write
    writer.option("parquet.block.size", 20_000).parquet(str(tmp_path / "rows"))
    df = scattered.read.parquet(str(tmp_path / "rows"))
    sampled_rows = sketches.sample_rows_by_hash(df, 10).collect()
    n_duplicates = sum(row.value is None for row in sampled_rows)
    assert n_duplicates == pytest.approx(3000, abs=250)
    assert len(sampled_rows) - n_duplicates == pytest.approx(6000, abs=350)
    scattered.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    small_split_sample = sketches.sample_rows_by_hash(df, 10)
    assert_rows_equal(small_split_sample, sampled_rows)
    assert "Exchange" not in physical_plan(small_split_sample)


def test_downsampled_profile_estimates_every_module(spark, folder):
    sql = f"""
        SELECT module_name, count(*), sum({CPU}), sum({CPU} ** 2) FROM raw_samples GROUP BY ALL
    """
    exact_stats = {module: sums for module, *sums in run_exact_query(sql, folder)}
    profile = queries.thinned_sample_profile(spark, folder)
    for module, n_samples, n_retained, estimate in profile.collect():
        n, cpu_time, sum_of_squares = exact_stats.pop(module)
        assert n_samples == n and abs(n_retained - n / 10) <= 2 * math.sqrt(n)
        assert abs(estimate - cpu_time) <= 20 * math.sqrt(sum_of_squares)
    assert not exact_stats


def test_approx_nearest_series_is_close_to_brute_force(spark, folder):
    sql = """
        SELECT query_name, test_id, list(function_full) FROM profile_samples
        WHERE function_full IS NOT NULL GROUP BY ALL
    """
    function_sets = {
        (query, test): set(names) for query, test, names in run_exact_query(sql, folder)
    }

    def jaccard(a, b):
        return len(function_sets[a] & function_sets[b]) / len(
            function_sets[a] | function_sets[b]
        )

    nearest = queries.approx_nearest_series(spark, folder).collect()
    assert sorted(row[:2] for row in nearest) == sorted(function_sets)
    similarity_gaps = []
    for row in nearest:
        key, neighbour_key = row[:2], row[2:4]
        if row.similarity is not None:
            assert key != neighbour_key and 0 < row.similarity == pytest.approx(
                jaccard(key, neighbour_key)
            )
        max_similarity = max(
            jaccard(key, other) for other in function_sets if other != key
        )
        similarity_gaps.append(max_similarity - (row.similarity or 0))
    assert np.mean(np.array(similarity_gaps) <= 0.1) >= 0.9


def test_nearest_series_handles_identical_and_disjoint_sets(spark):
    rows = [line("crowd", test, 1, name, 1) for test in range(300) for name in "abc"]
    rows += [line("loner", 1, 1, "z", 1), line("nameless", 1, 1, None, 1)]
    nearest = neighbours.approx_nearest_series(frame(spark, rows, "profile_samples"))
    expected = [*[("crowd", "crowd", 1.0)] * 300, ("loner", None, None)]
    assert_rows_equal(
        nearest.select("query_name", "near_query_name", "similarity"), expected
    )


def test_similarity_is_exact_for_sets_with_different_chunk_counts(spark):
    function_sets = {"small": range(10), "large": range(4, 100)}
    rows = [
        line(query, 1, 1, f"f{n}", 1)
        for query, ids in function_sets.items()
        for n in ids
    ]
    nearest = neighbours.approx_nearest_series(
        frame(spark, rows, "profile_samples"), piece_size=4
    )
    expected = [("small", "large", 0.06), ("large", "small", 0.06)]
    assert_rows_equal(
        nearest.select("query_name", "near_query_name", "similarity"), expected
    )
