"""Tests for iteration aggregation, alignment and summary statistics."""

import re
from fractions import Fraction
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, reverse

from framewise.functions.vectors import (
    array_mean,
    array_skewness,
    register_sql_functions,
)
from framewise.operators import iterations, queries, wide
from framewise.operators.filters import filter_queries, select_metrics
from framewise.plans.queries import side_by_side_report
from framewise.schema import FUNCTION_COLUMN, SERIES_FUNCTION_KEYS
from framewise.sources.tables import read_table
from tests.building import NAN, frame, line, make_series_lines
from tests.comparing import assert_rows_equal, physical_plan


def exact_statistics(values: list) -> tuple[float, float | None]:
    """Compute the mean and sample skewness using rational arithmetic, treating None as 0."""
    xs = [Fraction(value or 0) for value in values]
    n, mean = len(xs), sum(xs) / len(xs)
    if n < 3 or min(xs) == max(xs):
        return float(mean), None
    variance = sum((x - mean) ** 2 for x in xs) / (n - 1)
    skew = n / ((n - 1) * (n - 2)) * sum((x - mean) ** 3 for x in xs) / variance**1.5
    return float(mean), skew


TIMES = st.one_of(
    st.none(), st.integers(0, 4), st.integers(15_990, 16_000).map(lambda n: n / 64)
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(TIMES, min_size=1, max_size=14), min_size=40, max_size=40))
def test_report_and_vector_statistics_match_exact_arithmetic(spark, series):
    rows = [
        row
        for test_id, values in enumerate(series)
        for function, times in (
            ("f", [values[0] or 0, *values[1:]]),
            ("all", [1] * len(values)),
        )
        for row in make_series_lines("q", test_id, {function: times})
    ]
    samples = frame(spark, rows, "profile_samples")
    expected = [
        (test_id, *exact_statistics(values)) for test_id, values in enumerate(series)
    ]

    report = iterations.profile_report(samples).filter("function_full = 'f'")
    assert_rows_equal(
        report.select("test_id", "avg_cpu_time", "skew_cpu_time"), expected
    )
    vectors = iterations.cpu_vectors(samples).filter("function_full = 'f'")
    reversed_times = reverse("cpu_times")
    assert_rows_equal(
        vectors.select(
            "test_id", array_mean(reversed_times), array_skewness(reversed_times)
        ),
        expected,
    )


@pytest.mark.parametrize("n", [5, iterations.MAX_PIVOT_WIDTH + 1])
def test_cpu_vectors_fill_missing_null_and_nan_sums_with_zero(spark, n):
    rows = [
        *make_series_lines("q", 1, {"f": [None, 2, NAN], None: [*[None] * (n - 1), 4]}),
        line("q", 1, 2, "f", 1),
        line("q", 1, 3, "f", 1),
        line("q", 1, 4, "f", None),
        line("q", 2, 2, "f", 8),
    ]
    assert_rows_equal(
        iterations.cpu_vectors(frame(spark, rows, "profile_samples")),
        [
            ("q", 1, "f", n, [0.0, 3.0, *[0.0] * (n - 2)], 3.0, 3 / n),
            ("q", 1, None, n, [*[0.0] * (n - 1), 4.0], 4.0, 4 / n),
            ("q", 2, "f", 2, [0.0, 8.0], 8.0, 4.0),
        ],
    )


def test_statistics_of_very_long_series_do_not_materialize_a_vector(spark):
    n = 2**31 - 1
    samples = frame(spark, [line("q", 1, n, "f", n)], "profile_samples")
    assert_rows_equal(iterations.cpu_vectors(samples).select("average"), [(1.0,)])
    report = iterations.profile_report(samples)
    assert_rows_equal(report.select("avg_cpu_time", "skew_cpu_time"), [(1.0, n**0.5)])


def test_wall_time_is_zero_when_a_tier_is_null(spark):
    rows = [
        line("q", 1, 1, "f", 6, t_poor=None, t_ok=6),
        line("q", 1, 1, "g", 6, t_poor=0, t_ok=6),
    ]
    report = iterations.profile_report(frame(spark, rows, "profile_samples"))
    assert_rows_equal(
        report.select(FUNCTION_COLUMN, "avg_wall_time"), [("f", 0.0), ("g", 1.0)]
    )


def test_missing_column_error_includes_column_name(spark):
    samples = frame(spark, [], "profile_samples").drop("t_over")
    for operator in (iterations.add_wall_time, select_metrics):
        with pytest.raises(ValueError, match="t_over"):
            operator(samples)


def test_filter_queries_prioritizes_exclude_and_includes_all_by_default(spark):
    df = frame(spark, [("q1",), ("q2",), ("q02",)], "query_name string")
    assert_rows_equal(filter_queries(df, ["q1", "q2"], ["q1"]), [("q2",)])
    assert_rows_equal(filter_queries(df, exclude=["q2"]), [("q1",), ("q02",)])


def test_sql_functions_handle_edge_cases_and_do_not_shadow_built_ins(spark):
    register_sql_functions(spark)
    arrays = [
        [1, 2, 6],
        [6, 1, 2],
        [0.1] * 3,
        [0.1, 0.2, 0.3],
        [1, 2],
        [],
        [1, None, 6],
        None,
    ]
    result = spark.sql(
        "SELECT array_mean(xs), round(array_skewness(xs), 6) FROM {lists}",
        lists=frame(spark, [(xs,) for xs in arrays], "xs array<double>"),
    )
    expected_stats = [
        (3.0, 1.457863),
        (3.0, 1.457863),
        (0.1, None),
        (0.2, 0.0),
        (1.5, None),
    ]
    assert_rows_equal(result, [*expected_stats, *[(None, None)] * 3])
    built_in = spark.sql("SELECT round(skewness(x), 6) FROM VALUES 1D, 2D, 6D AS t(x)")
    assert_rows_equal(built_in, [(0.59517,)])


def test_alignment_equals_a_chain_of_full_outer_joins(spark):
    rows = make_series_lines(
        "q", 1, {"a": [1, 2, 3], "b": [None, NAN, None], "c": [None, None, 5]}
    )
    totals = iterations.sum_by_function(frame(spark, rows, "profile_samples"))
    columns = [*SERIES_FUNCTION_KEYS, "cpu_time"]
    reports = (totals.filter(col("iteration") == i).select(*columns) for i in (1, 2, 3))
    joined = reduce(
        lambda left, right: left.join(right, list(SERIES_FUNCTION_KEYS), "full"),
        reports,
    )
    aligned = wide.align_iterations(
        totals, iterations.iteration_counts(totals), ["cpu_time"]
    )
    assert_rows_equal(aligned.drop("n_iterations"), joined.collect())


def test_side_by_side_queries_pivot_vectors_into_columns(spark, data_dir):
    vectors = iterations.cpu_vectors(
        read_table(spark, data_dir, "profile_samples")
    ).collect()
    width = max(row.n_iterations for row in vectors)
    expected = [
        (*row[:3], *row.cpu_times, *[None] * (width - row.n_iterations))
        for row in vectors
    ]
    columns = ["query_name", "test_id", "Function_(Full)"]
    columns += [f"CPU_Time_{i}" for i in range(1, width + 1)]

    for query in (queries.fill_missing, queries.drop_tier_columns, side_by_side_report):
        result = query(spark, data_dir)
        assert not [name for name in result.columns if "Effective" in name]
        assert_rows_equal(result.select(*columns), expected)

    preview = queries.preview(spark, data_dir)
    assert preview.columns[:3] == ["Average_of_CPU_Time", "CPU_Time_1", "CPU_Time_10"]
    assert preview.columns == sorted(
        [*columns, "Average_of_CPU_Time", "Skewness_of_CPU_Time"]
    )
    expected_preview = sorted(expected, key=lambda row: (*row[:2], row[2] or ""))[:20]
    assert_rows_equal(preview.select(*columns), expected_preview)


def test_profile_report_shuffles_by_function_twice_and_prunes_columns(spark, data_dir):
    report = queries.profile_report(spark, data_dir)
    plan = physical_plan(report)
    function_shuffles = re.findall(
        r"Exchange hashpartitioning\([^)]*function_full", plan
    )
    assert len(function_shuffles) == 2
    assert "Python" not in plan and "module_name" not in plan


def test_filters_are_pushed_down_to_the_scan(spark, data_dir):
    assert "In(query_name" in physical_plan(queries.filter_queries(spark, data_dir))
    assert "In(module_name" in physical_plan(queries.filter_modules(spark, data_dir))


def test_dropped_tier_columns_are_pruned_from_the_scan(spark, data_dir):
    read_schemas = re.findall(
        "ReadSchema: .*", physical_plan(queries.drop_tier_columns(spark, data_dir))
    )
    assert read_schemas and not re.search(r"[<,]t_|\.\.\.", "".join(read_schemas))


def test_alignment_rejects_excessive_width_before_building_the_plan(spark):
    samples = frame(spark, [line("q", 1, 2_000_000_000, "f", 1)], "profile_samples")
    with pytest.raises(ValueError, match="too wide"):
        wide.align_iterations(samples, iterations.iteration_counts(samples))
