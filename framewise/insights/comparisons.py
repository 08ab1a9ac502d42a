"""Comparisons across tests and days: baseline deltas, regressions, rankings and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    ln,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from framewise.functions.metrics import (
    round_for_ranking,
    top_by_score,
    parallelism,
    snap_to_zero,
    totals,
    utc_date,
    wall_time,
)
from framewise.functions.vectors import array_std
from framewise.operators.iterations import cpu_vectors, iteration_counts, series_costs
from framewise.operators.ordered import exact_median, with_preceding_aggregates
from framewise.operators.relational import (
    fan_out,
    null_safe_join,
    top_k_per_group,
    with_group_aggregates,
)
from framewise.operators.runs import run_costs
from framewise.schema import (
    FUNCTION_COLUMN,
    MIN_CPU_TIME,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
    TIER_DIVISORS,
    TOLERANCE,
)
from framewise.sources.scratch import stage

QUERY = ("query_name",)
QUERY_FUNCTION = ("query_name", FUNCTION_COLUMN)


def baseline_function_changes(samples_df: DataFrame) -> DataFrame:
    """Compare each test with its query's first test, including added and removed functions."""
    means_df = stage(
        cpu_vectors(samples_df).selectExpr(
            *SERIES_FUNCTION_KEYS, "average AS avg_cpu_time"
        )
    )
    means_df = with_group_aggregates(
        means_df, QUERY, F.min("test_id").alias("baseline_test_id")
    )
    is_baseline = col("test_id") == col("baseline_test_id")
    current_df = means_df.filter(~is_baseline)
    baseline_df = means_df.filter(is_baseline).selectExpr(
        *QUERY_FUNCTION, "baseline_test_id", "avg_cpu_time AS baseline_cpu_time"
    )
    expected_df = fan_out(
        current_df.select(*SERIES_KEYS).distinct(), baseline_df, QUERY
    )
    join_keys = [*SERIES_FUNCTION_KEYS, "baseline_test_id"]
    current_cpu, baseline_cpu = (
        coalesce(name, lit(0.0)) for name in ("avg_cpu_time", "baseline_cpu_time")
    )
    presence = when(isnull("baseline_cpu_time"), "new").when(
        isnull("avg_cpu_time"), "gone"
    )
    return null_safe_join(current_df, expected_df, join_keys, "full").select(
        *join_keys,
        current_cpu.alias("avg_cpu_time"),
        baseline_cpu.alias("baseline_cpu_time"),
        snap_to_zero(current_cpu - baseline_cpu).alias("delta"),
        try_divide(current_cpu, baseline_cpu).alias("ratio"),
        presence.otherwise("both").alias("presence"),
    )


def _with_previous_test(functions_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Join each function to its values from the query's previous test as ``previous_*`` columns."""
    test_pairs_df = with_preceding_aggregates(
        series_df.select(*SERIES_KEYS),
        QUERY,
        col("test_id"),
        previous_test_id=(F.max, "test_id"),
    )
    previous_df = functions_df.withColumnsRenamed(
        {
            name: f"previous_{name}"
            for name in functions_df.columns
            if name not in QUERY_FUNCTION
        }
    )
    current_df = null_safe_join(functions_df, test_pairs_df, SERIES_KEYS)
    return null_safe_join(
        current_df, previous_df, [*QUERY_FUNCTION, "previous_test_id"]
    )


def significant_regressions(
    samples_df: DataFrame, min_delta: float = MIN_CPU_TIME, min_t_score: float = 3.0
) -> DataFrame:
    """Find functions significantly slower than in the query's previous test, using Welch's t-test.

    Series with fewer than three iterations are excluded. t_score is null if both variances are 0.
    """
    series_df = iteration_counts(samples_df).filter(col("n_iterations") >= 3)
    stats_df = stage(
        cpu_vectors(samples_df, min_iterations=3).select(
            *SERIES_FUNCTION_KEYS,
            col("average").alias("mean"),
            (array_std("cpu_times") ** 2 / col("n_iterations")).alias("noise"),
        )
    )
    delta = col("mean") - col("previous_mean")
    standard_error = sqrt(col("noise") + col("previous_noise"))
    comparison_df = _with_previous_test(stats_df, series_df).select(
        *SERIES_FUNCTION_KEYS,
        "previous_test_id",
        delta.alias("delta"),
        when(standard_error >= TOLERANCE, delta / standard_error).alias("t_score"),
    )
    is_significant = isnull("t_score") | (round_for_ranking("t_score") > min_t_score)
    return comparison_df.filter(
        (round_for_ranking("delta") > min_delta) & is_significant
    )


def parallelism_regressions(
    samples_df: DataFrame, min_loss: float = MIN_CPU_TIME
) -> DataFrame:
    """Find functions with lower parallelism than in the query's previous test.

    CPU time alone does not show this. lost_wall_time is the wall time per iteration that a function
    would save if its current workload ran at its previous parallelism.
    """
    series_df = stage(iteration_counts(samples_df))
    tier_totals_df = samples_df.groupBy(*SERIES_FUNCTION_KEYS).agg(
        *totals(list(TIER_DIVISORS))
    )
    functions_df = stage(
        null_safe_join(tier_totals_df, series_df, SERIES_KEYS).select(
            *SERIES_FUNCTION_KEYS,
            (wall_time() / col("n_iterations")).alias("wall_time"),
            parallelism().alias("parallelism"),
        )
    )
    comparison_df = _with_previous_test(functions_df, series_df).selectExpr(
        *SERIES_FUNCTION_KEYS,
        "previous_test_id",
        "parallelism",
        "previous_parallelism",
        "wall_time * (1 - parallelism / previous_parallelism) AS lost_wall_time",
    )
    return comparison_df.filter(round_for_ranking("lost_wall_time") > min_loss)


def rank_tests_by_cost(samples_df: DataFrame) -> DataFrame:
    """Rank tests by the geometric mean of their series costs, normalized by each query's median."""
    costs_df = stage(series_costs(samples_df))
    tests_df = stage(
        null_safe_join(costs_df, exact_median(costs_df, QUERY, "cost", "median"), QUERY)
        .withColumn("ratio", col("cost") / col("median"))
        .groupBy("test_id")
        .agg(
            count("*").alias("n_queries"),
            exp(avg(ln("ratio"))).alias("relative_cost"),
            top_by_score("query_name", "ratio")["query_name"].alias("worst_query"),
        )
        .withColumn("level", round_for_ranking("relative_cost"))
    )
    cost_counts_df = tests_df.groupBy("level").count()
    ranks_df = with_preceding_aggregates(
        cost_counts_df, (), col("level"), cheaper=(F.sum, "count")
    ).select("level", (coalesce("cheaper", lit(0)) + 1).alias("test_rank"))
    return null_safe_join(tests_df, ranks_df, ["level"]).drop("level")


def _major_function_costs(samples_df: DataFrame, min_share: float) -> DataFrame:
    """Return per-test costs of functions above ``min_share`` of their query's total; 0 if absent.

    A query has fewer than ``1 / min_share`` such functions, which bounds the row count per test.
    """
    series_df = stage(iteration_counts(samples_df))
    cpu_totals_df = samples_df.groupBy(*SERIES_FUNCTION_KEYS).agg(*totals(["cpu_time"]))
    cost = (col("cpu_time") / col("n_iterations")).alias("cost")
    costs_df = stage(
        null_safe_join(cpu_totals_df, series_df, SERIES_KEYS).select(
            *SERIES_FUNCTION_KEYS, cost
        )
    )
    function_totals_df = costs_df.groupBy(*QUERY_FUNCTION).agg(
        F.sum("cost").alias("all_tests")
    )
    hotspots_df = with_group_aggregates(
        function_totals_df, QUERY, F.sum("all_tests").alias("whole")
    ).filter(col("all_tests") > min_share * col("whole"))
    test_counts_df = series_df.groupBy(*QUERY).agg(count("*").alias("n_tests"))
    grid_df = fan_out(
        series_df.select(*SERIES_KEYS),
        null_safe_join(hotspots_df.drop("whole"), test_counts_df, QUERY),
        QUERY,
    )
    return null_safe_join(grid_df, costs_df, SERIES_FUNCTION_KEYS, "left").fillna(
        0.0, ["cost"]
    )


def function_change_points(samples_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Detect each major function's cost change point, with the mean cost before and after.

    The change point is the split of the query's ordered tests that explains the most cost variance.
    """
    splits_df = with_preceding_aggregates(
        _major_function_costs(samples_df, min_share).withColumn(
            "one", lit(1).cast("bigint")
        ),
        QUERY_FUNCTION,
        col("test_id"),
        n_before=(F.sum, "one"),
        cost_before=(F.sum, "cost"),
    )
    k, n = col("n_before"), col("n_tests")
    mean_before = col("cost_before") / k
    mean_after = snap_to_zero(col("all_tests") - col("cost_before")) / (n - k)
    scored_df = splits_df.filter(k.isNotNull()).select(
        *QUERY_FUNCTION,
        col("test_id").alias("change_test_id"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        (k / n * (n - k) * (mean_before - mean_after) ** 2).alias("score"),
    )
    best_splits_df = with_group_aggregates(
        scored_df, QUERY_FUNCTION, F.max("score").alias("top")
    ).filter(col("score") >= col("top") - TOLERANCE)
    earliest_df = top_k_per_group(
        best_splits_df, QUERY_FUNCTION, ["change_test_id"], 1, "place"
    )
    return earliest_df.drop("score", "top", "place")


def daily_query_trend(runs_df: DataFrame, raw_samples_df: DataFrame) -> DataFrame:
    """Compare each query's daily mean run cost with its mean over the preceding seven days."""
    prior_week_window = (
        Window.partitionBy(*QUERY).orderBy(unix_date("run_day")).rangeBetween(-7, -1)
    )
    prior_cost = F.sum("cost").over(prior_week_window) / F.sum("n_runs").over(
        prior_week_window
    )
    return (
        run_costs(runs_df, raw_samples_df)
        .groupBy(*QUERY, utc_date("modified_at").alias("run_day"))
        .agg(count("*").alias("n_runs"), F.sum("cost").alias("cost"))
        .withColumns(
            {"avg_cost": col("cost") / col("n_runs"), "prior_week_cost": prior_cost}
        )
        .withColumn("ratio", try_divide("avg_cost", "prior_week_cost"))
        .drop("cost")
    )
