"""Audits of data quality, completeness and samples dropped during extraction."""

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    size,
    sort_array,
    try_divide,
    when,
)

from framewise.functions.metrics import is_measured, totals
from framewise.functions.vectors import one_to
from framewise.operators.relational import null_safe_join
from framewise.operators.runs import (
    matches_run_query,
    in_planned_range,
    pair_marks,
    parse_run_names,
    usable_runs,
)
from framewise.schema import (
    FRAME_KEYS,
    FUNCTION_COLUMN,
    JVM_MODULES,
    METRICS,
    REPORT_KEYS,
    SERIES_KEYS,
    TIERS,
)

# Reports use six decimal places, so rounding alone can put the tier sum this far above the total.
PRINT_PRECISION = 1e-6


def metric_quality_audit(samples_df: DataFrame) -> DataFrame:
    """Count data quality issues per series that aggregation and zero filling would hide."""
    row_count = col("count")
    is_complete = reduce(and_, map(is_measured, METRICS))
    tiers_exceed_total = (
        reduce(add, map(col, TIERS)) - col("cpu_time") > PRINT_PRECISION
    )
    count_exprs = {
        "n_rows": row_count,
        "n_repeated": row_count - 1,
        "n_nameless": when(isnull(FUNCTION_COLUMN), row_count).otherwise(0),
        "n_incomplete": when(~is_complete, row_count).otherwise(0),
        "n_tiers_above": when(is_complete & tiers_exceed_total, row_count).otherwise(0),
    }
    n_rows, n_duplicates, *issue_counts = (
        F.sum(name).alias(name) for name in count_exprs
    )
    n_missing = (F.max("iteration") - count("*")).alias("n_missing_iterations")
    return (
        samples_df.groupBy(*samples_df.columns)
        .count()
        .groupBy(*REPORT_KEYS)
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
        .groupBy(*SERIES_KEYS)
        .agg(n_rows, n_duplicates, n_missing, *issue_counts)
    )


def extraction_loss_audit(runs_df: DataFrame, raw_samples_df: DataFrame) -> DataFrame:
    """Aggregate each run's raw samples by extraction outcome: ``kept`` or the drop reason."""
    in_jvm = col("module_name").isin(*JVM_MODULES).alias("in_jvm")
    frames_df = raw_samples_df.groupBy(*FRAME_KEYS, in_jvm).agg(
        count("*").alias("n_samples"), *totals(["cpu_time"])
    )
    outcome = (
        when(isnull("usable"), "unknown_run")
        .when(~col("usable"), "bad_name")
        .when(isnull("frame_domain") | isnull("frame"), "no_frame")
        .when(~matches_run_query(), "other_domain")
        .when(~in_planned_range(), "outside_range")
        .when(col("in_jvm"), "kept")
        .otherwise("other_module")
    )
    run_cpu_time = F.sum("cpu_time").over(Window.partitionBy("run_name"))
    return (
        null_safe_join(frames_df, parse_run_names(runs_df), ["run_name"], "left")
        .groupBy("run_name", outcome.alias("outcome"))
        .agg(F.sum("n_samples").alias("n_samples"), F.sum("cpu_time").alias("cpu_time"))
        .withColumn("cpu_share", try_divide("cpu_time", run_cpu_time))
    )


def frame_completeness(
    runs_df: DataFrame, raw_samples_df: DataFrame, marks_df: DataFrame
) -> DataFrame:
    """List each run's planned frames missing samples or marks, and its unplanned sampled frames."""
    valid_runs_df = usable_runs(runs_df).select(
        "run_name", "query_name", "n_iterations"
    )
    sampled_df = (
        raw_samples_df.select(*FRAME_KEYS)
        .distinct()
        .withColumnRenamed("frame", "sampled")
    )
    marked_df = (
        pair_marks(marks_df).dropna(subset=["began_at", "ended_at"]).select(*FRAME_KEYS)
    )
    frames_df = sampled_df.unionByName(
        marked_df.withColumnRenamed("frame", "marked"), True
    )
    observed_df = (
        null_safe_join(frames_df, valid_runs_df, ["run_name"])
        .filter(matches_run_query())
        .groupBy("run_name")
        .agg(
            collect_list("sampled").alias("sampled"),
            collect_list("marked").alias("marked"),
        )
    )
    planned_frames = one_to("n_iterations")
    sampled_frames, marked_frames = (
        coalesce(name, array()) for name in ("sampled", "marked")
    )
    audit_df = valid_runs_df.join(observed_df, "run_name", "left").select(
        "run_name",
        "n_iterations",
        array_except(planned_frames, sampled_frames).alias("unsampled"),
        sort_array(array_except(sampled_frames, planned_frames)).alias("unplanned"),
        array_except(planned_frames, marked_frames).alias("unclosed"),
    )
    return audit_df.withColumn("is_complete", size("unsampled") + size("unclosed") == 0)
