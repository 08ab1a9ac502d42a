"""CPU time breakdowns by function, package and overload."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    try_divide,
    when,
)

from framewise.functions.metrics import (
    round_for_ranking,
    is_measured,
    top_by_score,
    totals,
)
from framewise.functions.names import owner
from framewise.operators.iterations import cpu_vectors
from framewise.operators.ordered import exact_median, with_preceding_aggregates
from framewise.operators.relational import (
    null_safe_join,
    top_k_per_group,
    with_group_aggregates,
)
from framewise.schema import (
    FUNCTION_COLUMN,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
    TOLERANCE,
)
from framewise.sources.scratch import stage


def _cpu_time_by(samples: DataFrame, *keys: str) -> DataFrame:
    return samples.groupBy(*keys).agg(*totals(["cpu_time"]))


def top_hotspots(samples: DataFrame, k: int = 10) -> DataFrame:
    """Return each series' top ``k`` functions by CPU time, with individual and cumulative shares."""
    means = cpu_vectors(samples).selectExpr(
        *SERIES_FUNCTION_KEYS, "average AS avg_cpu_time"
    )
    mean = col("avg_cpu_time")
    order = [round_for_ranking(mean).desc(), FUNCTION_COLUMN]
    top = top_k_per_group(
        means.filter(round_for_ranking(mean) > 0), SERIES_KEYS, order, k, "hotspot_rank"
    )
    series_totals = means.groupBy(*SERIES_KEYS).agg(F.sum(mean).alias("whole"))
    running_total = F.sum(mean).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("hotspot_rank")
    )
    return null_safe_join(
        top.withColumn("running", running_total), series_totals, SERIES_KEYS
    ).select(
        *SERIES_KEYS,
        "hotspot_rank",
        FUNCTION_COLUMN,
        mean,
        (mean / col("whole")).alias("cpu_share"),
        least(col("running") / col("whole"), lit(1.0)).alias("running_share"),
    )


def hotspot_concentration(samples: DataFrame) -> DataFrame:
    """Return each series' Herfindahl index and how many functions cover 50% and 90% of CPU time."""
    cost = col("cpu_time")
    frequency = col("count")
    series_total = col("whole")
    cost_counts = (
        _cpu_time_by(samples, *SERIES_FUNCTION_KEYS).groupBy(*SERIES_KEYS, cost).count()
    )
    ranked = with_preceding_aggregates(
        cost_counts.withColumn("mass", cost * frequency),
        SERIES_KEYS,
        cost.desc(),
        costlier=(F.sum, "mass"),
    )

    def count_functions_to_cover(share: float) -> Column:
        remaining_cost = (share - TOLERANCE) * series_total - coalesce(
            "costlier", lit(0.0)
        )
        n_needed = ceil(least(greatest(remaining_cost / cost, lit(0.0)), frequency))
        return F.sum(when(cost > 0, n_needed))

    return (
        with_group_aggregates(ranked, SERIES_KEYS, F.sum("mass").alias("whole"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(series_total).alias("cpu_time"),
            F.sum(when(cost > 0, frequency).otherwise(0)).alias("n_functions"),
            count_functions_to_cover(0.5).alias("n_for_half"),
            count_functions_to_cover(0.9).alias("n_for_90"),
            F.sum(frequency * try_divide(cost, series_total) ** 2).alias(
                "concentration"
            ),
        )
    )


def suite_function_costs(raw_samples: DataFrame) -> DataFrame:
    """Return each function's CPU time across all runs, median sample and most expensive run."""
    costs = stage(
        raw_samples.groupBy(FUNCTION_COLUMN, "run_name")
        .agg(count("*").alias("n_samples"), *totals(["cpu_time"]))
        .groupBy(FUNCTION_COLUMN)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            count("*").alias("n_runs"),
            F.sum("cpu_time").alias("cpu_time"),
            top_by_score("run_name", "cpu_time")["run_name"].alias("top_run"),
        )
    )
    domain_counts = raw_samples.groupBy(FUNCTION_COLUMN).agg(
        count_distinct("frame_domain").alias("n_domains")
    )
    measured = raw_samples.filter(is_measured("cpu_time"))
    medians = exact_median(measured, [FUNCTION_COLUMN], "cpu_time", "median_sample")
    share = try_divide("cpu_time", costs.agg(F.sum("cpu_time")).scalar()).alias(
        "cpu_share"
    )
    return null_safe_join(
        null_safe_join(costs, domain_counts, [FUNCTION_COLUMN]),
        medians,
        [FUNCTION_COLUMN],
        "left",
    ).select(
        FUNCTION_COLUMN,
        "n_samples",
        "n_runs",
        "n_domains",
        "cpu_time",
        share,
        "median_sample",
        "top_run",
    )


def package_rollup(samples: DataFrame) -> DataFrame:
    """Roll up each query's CPU time by package and class, with each node's share of its parent.

    The query total is included at depth 0 to serve as the parent of the top-level packages.
    """
    owners = (
        _cpu_time_by(samples, "query_name", FUNCTION_COLUMN)
        .groupBy("query_name", owner(FUNCTION_COLUMN).alias("owner"))
        .agg(F.sum("cpu_time").alias("cpu_time"), count("*").alias("n_functions"))
    )
    depths = sequence(lit(0), regexp_count("owner", lit(r"\.")) + 1)
    nodes = stage(
        owners.withColumn("node_depth", explode(depths))
        .withColumn("node", expr("substring_index(owner, '.', node_depth)"))
        .groupBy("query_name", "node", "node_depth")
        .agg(
            F.sum("cpu_time").alias("cpu_time"),
            F.sum("n_functions").alias("n_functions"),
        )
    )
    children = nodes.withColumn(
        "parent", expr("substring_index(node, '.', node_depth - 1)")
    )
    parents = nodes.selectExpr(
        "query_name",
        "node AS parent",
        "node_depth + 1 AS node_depth",
        "cpu_time AS parent_time",
    )
    return null_safe_join(
        children, parents, ["query_name", "parent", "node_depth"]
    ).select(
        *nodes.columns, try_divide("cpu_time", "parent_time").alias("parent_share")
    )


def overload_breakdown(samples: DataFrame) -> DataFrame:
    """Return each query's overloaded short names, with the most expensive signature of each."""
    keys = ["query_name", "function_short"]
    top_signature = top_by_score(FUNCTION_COLUMN, "cpu_time")
    total_cpu_time = F.sum("cpu_time")
    return (
        _cpu_time_by(
            samples.dropna(subset=["function_short", FUNCTION_COLUMN]),
            *keys,
            FUNCTION_COLUMN,
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n_signatures"),
            total_cpu_time.alias("cpu_time"),
            top_signature[FUNCTION_COLUMN].alias("top_function"),
            try_divide(top_signature["cpu_time"], total_cpu_time).alias("top_share"),
        )
        .filter(col("n_signatures") > 1)
    )
