"""Operators for profiler runs, their planned frames, and each frame's raw samples and marks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, isnotnull, struct, when

from framewise.functions.metrics import seconds_between, total, totals
from framewise.functions.names import (
    parse_planned_iterations,
    parse_query_name,
    parse_test_id,
)
from framewise.functions.paths import report_path
from framewise.functions.vectors import one_to
from framewise.operators.relational import null_safe_join
from framewise.schema import FRAME_KEYS, SERIES_KEYS, TIER_DIVISORS

RUN_COLUMNS = ("run_name", *SERIES_KEYS, "n_iterations")


def parse_run_names(listing: DataFrame) -> DataFrame:
    """Filter the profiler listing to directories and parse run metadata from their names.

    Adds query_name, test_id and n_iterations, each null if it cannot be parsed, and usable,
    which is true if all three were parsed.
    """
    parsed_columns = {
        "query_name": parse_query_name("run_name"),
        "test_id": parse_test_id("run_name"),
        "n_iterations": parse_planned_iterations("run_name"),
    }
    is_usable = (
        isnotnull("query_name") & isnotnull("test_id") & isnotnull("n_iterations")
    )
    return (
        listing.filter("is_dir")
        .drop("is_dir")
        .withColumns(parsed_columns)
        .withColumn("usable", is_usable)
    )


def usable_runs(listing: DataFrame) -> DataFrame:
    """Return the run directories whose names contain a query, a test and an iteration count."""
    return parse_run_names(listing).filter("usable").drop("usable")


def run_catalog(listing: DataFrame) -> DataFrame:
    """List every run directory with its series' run count and a flag for the series' latest run."""
    runs = parse_run_names(listing)
    series_stats = (
        runs.filter("usable")
        .groupBy(*SERIES_KEYS, "usable")
        .agg(
            count("*").alias("n_series_runs"),
            F.max(struct("modified_at", "run_name"))["run_name"].alias("latest_run"),
        )
    )
    is_latest = (col("run_name") == col("latest_run")).alias("is_latest")
    return null_safe_join(runs, series_stats, [*SERIES_KEYS, "usable"], "left").select(
        *RUN_COLUMNS, "usable", "n_series_runs", is_latest
    )


def expand_iterations(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per planned iteration and add its report path."""
    planned = runs.withColumn("iteration", explode(one_to("n_iterations")))
    return planned.withColumn("report_path", report_path())


def matches_run_query() -> Column:
    """Check whether a sample or mark is tagged with its run's query."""
    return col("frame_domain") == col("query_name")


def in_planned_range() -> Column:
    """Check whether the frame of a sample or mark is within its run's planned iterations."""
    return col("frame").between(1, col("n_iterations"))


def select_frames(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter samples to each run's planned iterations and tag them with the run and iteration.

    The samples may be raw, streaming or pre-aggregated per frame. Pre-aggregating is cheaper
    because the join then shuffles totals instead of individual samples.
    """
    return (
        null_safe_join(samples, runs, ["run_name"])
        .filter(matches_run_query() & in_planned_range())
        .drop("frame_domain")
        .withColumnRenamed("frame", "iteration")
    )


def run_costs(listing: DataFrame, raw_samples: DataFrame) -> DataFrame:
    """Compute each sampled run's cost: mean CPU time (all modules) per planned frame with samples."""
    frame_totals = raw_samples.groupBy(*FRAME_KEYS).agg(
        total("cpu_time").alias("cpu_time")
    )
    return (
        select_frames(frame_totals, usable_runs(listing))
        .groupBy("run_name", "query_name", "modified_at")
        .agg(avg("cpu_time").alias("cost"))
    )


def pair_marks(marks: DataFrame) -> DataFrame:
    """Aggregate marks into each frame's earliest begin, latest end, status and elapsed seconds.

    The status is no_begin, no_end, reversed or closed; only closed frames have an elapsed time.
    Supports both batch and streaming DataFrames.
    """
    kind = col("mark_kind")
    began_at = col("began_at")
    ended_at = col("ended_at")
    status = (
        when(began_at.isNull(), "no_begin")
        .when(ended_at.isNull(), "no_end")
        .when(ended_at <= began_at, "reversed")
        .otherwise("closed")
    )
    return (
        marks.filter(kind.isin("begin", "end") & isnotnull("marked_at"))
        .groupBy(*FRAME_KEYS)
        .agg(
            F.min(when(kind == "begin", col("marked_at"))).alias("began_at"),
            F.max(when(kind == "end", col("marked_at"))).alias("ended_at"),
        )
        .withColumn("status", status)
        .withColumn(
            "elapsed", when(ended_at > began_at, seconds_between(began_at, ended_at))
        )
    )


def frame_spans(marks: DataFrame) -> DataFrame:
    """Return the closed frames with began_at, ended_at and elapsed."""
    return pair_marks(marks).filter(col("status") == "closed").drop("status")


def frame_tier_totals(raw_samples: DataFrame) -> DataFrame:
    """Compute each frame's n_samples and its CPU time in each tier that contributes to wall time."""
    tier_totals = totals(list(TIER_DIVISORS))
    return raw_samples.groupBy(*FRAME_KEYS).agg(
        count("*").alias("n_samples"), *tier_totals
    )
