"""Assign samples without a frame tag to the frame active at their timestamp.

This point-in-interval range join is implemented as an equi-join on run and minute, against a short
list of candidate frames for that minute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    inline_outer,
    isnull,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from framewise.functions.metrics import totals
from framewise.operators.relational import null_safe_join
from framewise.operators.runs import frame_spans
from framewise.schema import FRAME_KEYS
from framewise.sources.scratch import stage

MINUTE_MICROS = 60_000_000
MINUTES_PER_DAY = 1440

_RUN_MINUTE_KEYS = ("run_name", "minute")


def _epoch_minute(timestamp: str) -> Column:
    return floor(unix_micros(timestamp) / MINUTE_MICROS)


def _epoch_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _candidate_frames_by_minute(spans: DataFrame, minutes: DataFrame) -> DataFrame:
    """Return the candidate frames for each given run and minute, highest priority first.

    Among frames spanning the entire minute, only the highest-priority one is needed. Every other
    candidate starts or ends within the minute, so the list stays short however many frames overlap.
    """
    minute = col("minute")
    start_minute = _epoch_minute("began_at")
    end_minute = _epoch_minute("ended_at")
    spans_by_day = spans.withColumn(
        "day", explode(sequence(_epoch_day(start_minute), _epoch_day(end_minute)))
    )
    overlaps = null_safe_join(
        minutes.withColumn("day", _epoch_day(minute)), spans_by_day, ["run_name", "day"]
    )
    candidate = struct(
        -unix_micros("began_at"), "frame_domain", "frame", "began_at", "ended_at"
    )
    partial_overlap_key = when(
        minute.isin(start_minute, end_minute), struct("frame_domain", "frame")
    )
    return (
        overlaps.filter(minute.between(start_minute, end_minute))
        .groupBy(*_RUN_MINUTE_KEYS, partial_overlap_key)
        .agg(F.min(candidate).alias("claim"))
        .groupBy(*_RUN_MINUTE_KEYS)
        .agg(sort_array(collect_list("claim")).alias("claims"))
    )


def recover_unframed_samples(raw_samples: DataFrame, marks: DataFrame) -> DataFrame:
    """Aggregate untagged samples by matching frame, grouping unmatched ones under a null frame.

    Where frames overlap, the latest start takes priority, then the lowest domain and frame.
    """
    untagged_samples = stage(
        raw_samples.filter(isnull("frame_domain") | isnull("frame")).select(
            "run_name",
            _epoch_minute("sampled_at").alias("minute"),
            "sampled_at",
            "cpu_time",
        )
    )
    candidates = _candidate_frames_by_minute(
        frame_spans(marks), untagged_samples.select(*_RUN_MINUTE_KEYS).distinct()
    )
    sampled_at = col("sampled_at")
    active_frames = F.filter(
        "claims",
        lambda frame: (frame["began_at"] <= sampled_at)
        & (sampled_at < frame["ended_at"]),
    )
    return (
        null_safe_join(untagged_samples, candidates, _RUN_MINUTE_KEYS, "left")
        .select("run_name", "cpu_time", inline_outer(F.slice(active_frames, 1, 1)))
        .groupBy(*FRAME_KEYS)
        .agg(count("*").alias("n_samples"), *totals(["cpu_time"]))
    )
