"""Streaming jobs for profiler samples and frame marks."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    lead,
    try_divide,
    unix_seconds,
    when,
)

from framewise.functions.metrics import seconds_between, totals, wall_time
from framewise.operators.filters import filter_modules
from framewise.operators.runs import RUN_COLUMNS, pair_marks, select_frames, usable_runs
from framewise.schema import FRAME_KEYS, REPORT_KEYS, TIER_DIVISORS
from framewise.session import core_count
from framewise.streaming.job import StreamHome, StreamJob

RUN_BUCKET_KEYS = ("run_name",)
THREAD_KEYS = ("run_name", "thread_id")
# Maximum number of a thread's slots that are sorted in one window partition.
SLOTS_PER_SPAN = 4096
# Target number of slots merged per task, across all threads.
SLOTS_PER_TASK = 400_000


def extract_frames(
    samples: DataFrame, profiler_runs: DataFrame, workspace: StreamHome
) -> StreamJob:
    """Upsert totals per run and iteration into the ``frames`` table as samples arrive."""
    runs = usable_runs(profiler_runs).select(*RUN_COLUMNS)

    def enrich_frames(frames: DataFrame) -> DataFrame:
        estimated_wall_time = wall_time().alias("wall_time")
        planned_frames = select_frames(frames, runs)
        return planned_frames.select(
            "run_name", *REPORT_KEYS, "n_samples", "cpu_time", estimated_wall_time
        )

    frames = (
        filter_modules(samples.dropna(subset=FRAME_KEYS))
        .groupBy(*FRAME_KEYS)
        .agg(count("*").alias("n_samples"), *totals(["cpu_time", *TIER_DIVISORS]))
    )
    return workspace.upsert(
        "frames", frames, ["run_name", "iteration"], RUN_BUCKET_KEYS, enrich_frames
    )


def track_utilization(
    samples: DataFrame,
    workspace: StreamHome,
    window_seconds: int = 60,
    max_delay_seconds: int = 600,
) -> StreamJob:
    """Upsert each run's CPU utilization over sliding windows (50% overlap) into ``windows``.

    Samples that have no timestamp or reached the collector too late go to the ``set_aside`` table.
    Lateness is based only on each sample's own timestamps, so arrival order does not matter.
    """
    delay = seconds_between("sampled_at", "received_at")
    is_on_time = isnotnull("sampled_at") & (delay <= max_delay_seconds)
    window = F.window(
        "sampled_at",
        f"{window_seconds} seconds",
        f"{window_seconds * 500} milliseconds",
    )
    windows = (
        samples.filter(is_on_time)
        .groupBy("run_name", window)
        .agg(count("*").alias("n_samples"), *totals(["cpu_time", "t_poor"]))
        .selectExpr(
            "run_name",
            "window.start AS window_start",
            "n_samples",
            "cpu_time",
            "t_poor",
        )
        .withColumn("busy_cores", col("cpu_time") / window_seconds)
        .withColumn("poor_share", try_divide("t_poor", "cpu_time"))
    )
    job = workspace.upsert(
        "windows", windows, ["run_name", "window_start"], RUN_BUCKET_KEYS
    )
    quarantine_query = workspace.append("set_aside", samples.filter(~is_on_time))
    return StreamJob([*job.queries, quarantine_query], job.result)


def _merge_adjacent_intervals(
    intervals: DataFrame, max_gap_seconds: int, n_tasks: int
) -> DataFrame:
    """Merge intervals within the maximum gap per thread and span, and flag interior bursts."""
    span_window = Window.partitionBy(*THREAD_KEYS, "span").orderBy("first_at")
    gap = seconds_between(lag("last_at").over(span_window), "first_at")
    is_inner = isnotnull(gap) & isnotnull(lead("first_at").over(span_window))
    return (
        intervals.repartition(n_tasks, *THREAD_KEYS, "span")
        .withColumns({"is_break": gap > max_gap_seconds, "is_inner": is_inner})
        .withColumn("burst", count_if("is_break").over(span_window))
        .groupBy(*THREAD_KEYS, "span", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_samples").alias("n_samples"),
            F.sum("cpu_time").alias("cpu_time"),
            bool_and("is_inner").alias("is_inner"),
        )
        .drop("burst")
    )


def merge_slots_into_bursts(
    slots: DataFrame,
    max_gap_seconds: int,
    slots_per_span: int = SLOTS_PER_SPAN,
    slots_per_task: int = SLOTS_PER_TASK,
) -> DataFrame:
    """Merge adjacent slots into bursts, first within time spans and then across them.

    Only a span's first and last bursts can cross its boundaries, so the cross-span merge of a
    long-lived thread sorts at most two rows per span instead of all its slots.
    """
    n_tasks = max(
        core_count(slots.sparkSession), math.ceil(slots.count() / slots_per_task)
    )
    spans = slots.withColumn("span", floor(col("slot") / slots_per_span))
    bursts = _merge_adjacent_intervals(spans, max_gap_seconds, n_tasks)
    bursts = bursts.withColumn("span", when(col("is_inner"), col("span")))
    return _merge_adjacent_intervals(bursts, max_gap_seconds, n_tasks).drop(
        "span", "is_inner"
    )


def track_bursts(
    samples: DataFrame, workspace: StreamHome, max_gap_seconds: int = 5
) -> StreamJob:
    """Sessionize each thread's samples into bursts, splitting at gaps over ``max_gap_seconds``.

    Samples are pre-aggregated into the ``slots`` table. Each slot is one gap long, so it cannot
    contain a burst boundary. Bursts are computed on read, so a late sample can merge two of them.
    """
    slot = floor(unix_seconds("sampled_at") / max_gap_seconds).alias("slot")
    slots = (
        samples.dropna(subset=["thread_id", "sampled_at"])
        .groupBy(*THREAD_KEYS, slot)
        .agg(
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            count("*").alias("n_samples"),
            *totals(["cpu_time"]),
        )
    )
    job = workspace.upsert("slots", slots, [*THREAD_KEYS, "slot"], RUN_BUCKET_KEYS)
    return StreamJob(
        job.queries, lambda: merge_slots_into_bursts(job.result(), max_gap_seconds)
    )


def track_frame_durations(marks: DataFrame, workspace: StreamHome) -> StreamJob:
    """Upsert each frame's begin, end, status and elapsed time into the ``durations`` table."""
    return workspace.upsert("durations", pair_marks(marks), FRAME_KEYS, RUN_BUCKET_KEYS)
