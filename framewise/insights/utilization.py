"""CPU utilisation analysis: utilisation tiers, wall time and thread load balance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    try_divide,
)

from framewise.functions.metrics import (
    round_for_ranking,
    top_by_score,
    parallelism,
    totals,
    wall_time,
)
from framewise.operators.relational import top_k_per_group, with_group_aggregates
from framewise.operators.runs import frame_spans, frame_tier_totals
from framewise.schema import (
    FRAME_KEYS,
    FUNCTION_COLUMN,
    METRICS,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
    TIER_DIVISORS,
)
from framewise.sources.scratch import stage


def utilization_cube(samples: DataFrame) -> DataFrame:
    """Aggregate CPU time per tier by query, test and module, including all subtotals.

    rolled_up is a bitmask of the aggregated dimensions (query = 4, test = 2, module = 1), which
    distinguishes a subtotal from a null module. Samples are pre-aggregated so that the cube
    expands only the finest-grained totals rather than every input row.
    """
    dimensions = [*SERIES_KEYS, "module_name"]
    measures = ["n_rows", *METRICS]
    sum_exprs = [
        coalesce(F.sum(measure), lit(0)).alias(measure) for measure in measures
    ]
    base_totals = samples.groupBy(*dimensions).agg(
        count("*").alias("n_rows"), *totals(METRICS)
    )
    cube = base_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    # Spark's cube returns no rows for empty input, so compute the grand total separately.
    grand_total = base_totals.agg(lit(7).alias("rolled_up"), *sum_exprs)
    return (
        cube.filter("rolled_up < 7")
        .unionByName(grand_total, allowMissingColumns=True)
        .select("rolled_up", *dimensions, *measures, wall_time().alias("wall_time"))
        .withColumn("parallelism", parallelism())
    )


def parallelization_gains(samples: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` functions per series by wall time saved if run at the Ideal tier."""
    ideal_cores = TIER_DIVISORS["t_ideal"]
    slower_tiers = {
        tier: cores for tier, cores in TIER_DIVISORS.items() if cores < ideal_cores
    }
    time_saved = wall_time(slower_tiers) - wall_time(
        dict.fromkeys(slower_tiers, ideal_cores)
    )
    function_totals = stage(
        samples.groupBy(*SERIES_FUNCTION_KEYS)
        .agg(*totals(list(TIER_DIVISORS)), F.max("iteration").alias("last"))
        .select(
            *SERIES_FUNCTION_KEYS,
            "last",
            wall_time().alias("wall"),
            time_saved.alias("saved"),
        )
    )
    gains = with_group_aggregates(
        function_totals,
        SERIES_KEYS,
        F.max("last").alias("n"),
        F.sum("wall").alias("whole"),
    ).selectExpr(
        *SERIES_FUNCTION_KEYS,
        "wall / n AS wall_time",
        "saved / n AS saving",
        "try_divide(whole, whole - saved) AS speedup",
    )
    saving = round_for_ranking("saving", 9)
    top_functions = top_k_per_group(
        gains.filter(saving > 0),
        SERIES_KEYS,
        [saving.desc(), FUNCTION_COLUMN],
        k,
        "gain_rank",
    )
    return top_functions.select(
        *SERIES_KEYS, "gain_rank", FUNCTION_COLUMN, "wall_time", "saving", "speedup"
    )


def wall_time_error(raw_samples: DataFrame, marks: DataFrame) -> DataFrame:
    """Compare each closed frame's estimated wall time with the elapsed time between its marks."""
    frames = frame_spans(marks).join(
        frame_tier_totals(raw_samples), list(FRAME_KEYS), "left"
    )
    return frames.select(
        *FRAME_KEYS,
        coalesce("n_samples", lit(0)).alias("n_samples"),
        col("elapsed").alias("measured_time"),
        coalesce(wall_time(), lit(0.0)).alias("wall_time"),
    ).withColumn("ratio", col("wall_time") / col("measured_time"))


def thread_imbalance(raw_samples: DataFrame) -> DataFrame:
    """Return each frame's busiest thread and the ratio of its CPU time to the per-thread mean."""
    return (
        raw_samples.dropna(subset=[*FRAME_KEYS, "thread_id"])
        .groupBy(*FRAME_KEYS, "thread_id")
        .agg(*totals(["cpu_time"]))
        .groupBy(*FRAME_KEYS)
        .agg(
            count("*").alias("n_threads"),
            F.sum("cpu_time").alias("cpu_time"),
            top_by_score("thread_id", "cpu_time")["thread_id"].alias("busiest_thread"),
            try_divide(F.max("cpu_time"), avg("cpu_time")).alias("imbalance"),
        )
    )
