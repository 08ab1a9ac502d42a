"""Detect iterations whose timings may be skewed by concurrent runs.

A sweep line over all start and end events splits time into intervals with a constant number of
active runs, avoiding pairwise frame comparisons. Each frame's totals come from the prefix sums at
its endpoints, and its peak concurrency from a range-maximum query on a segment tree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from framewise.operators.ordered import with_preceding_aggregates
from framewise.operators.relational import null_safe_join
from framewise.operators.runs import frame_spans
from framewise.schema import FRAME_KEYS
from framewise.sources.scratch import stage


def _concurrency_deltas(spans: DataFrame) -> DataFrame:
    """Return the net change in active runs at each timestamp where a span starts or ends."""
    events = spans.selectExpr(
        "run_name", "stack(2, began, 1, ended, -1) AS (moment, opened)"
    )
    events = events.groupBy("run_name", "moment").agg(F.sum("opened").alias("opened"))
    events = with_preceding_aggregates(
        events, ["run_name"], col("moment"), open=(F.sum, "opened")
    ).fillna(0)
    delta = expr("int(open + opened > 0) - int(open > 0)")
    return events.groupBy("moment").agg(F.sum(delta).alias("change"))


def _concurrency_intervals(deltas: DataFrame) -> DataFrame:
    """Return the index, n_others and cumulative totals of the interval ending at each timestamp.

    n_others is the number of active runs minus one. The totals are microseconds with any other run
    active (shared) and microseconds weighted by n_others (load).
    """
    intervals = with_preceding_aggregates(
        deltas.withColumn("one", lit(1).cast("bigint")),
        [],
        col("moment"),
        number=(F.sum, "one"),
        n_busy=(F.sum, "change"),
        start=(F.max, "moment"),
    ).selectExpr(
        "moment",
        "coalesce(number, 0) AS number",
        "greatest(n_busy - 1, 0) AS n_others",
        "if(n_busy > 1, moment - start, 0) AS shared",
        "CAST(if(n_busy > 1, moment - start, 0) AS DECIMAL(38)) * greatest(n_busy - 1, 0) AS load",
    )
    prefix_sums = {f"{metric}_before": (F.sum, metric) for metric in ("shared", "load")}
    return with_preceding_aggregates(
        intervals, [], col("moment"), **prefix_sums
    ).selectExpr(
        "moment",
        "number",
        "n_others",
        *(
            f"{metric} + coalesce({metric}_before, 0) AS {metric}"
            for metric in ("shared", "load")
        ),
    )


def _with_peak_concurrency(frames: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the maximum n_others over each frame's interval index range [low, high).

    A segment tree node at level l holds the maximum of 2^l intervals, and any range decomposes into
    at most two nodes per level.
    """
    max_range_length = frames.agg(F.max(col("high") - col("low"))).first()[0] or 1
    level = explode(sequence(lit(0), lit(max_range_length.bit_length() - 1))).alias(
        "level"
    )
    nodes = (
        intervals.select("*", level)
        .groupBy("level", expr("shiftright(number, level)").alias("node"))
        .agg(F.max("n_others").alias("n_others"))
    )
    start = expr("shiftright(low - 1, level) + 1")
    stop = expr("shiftright(high, level)")
    boundary_nodes = array(when(start % 2 == 1, start), when(stop % 2 == 1, stop - 1))
    frame_nodes = frames.select("*", level).filter(start < stop)
    frame_nodes = frame_nodes.withColumn("node", explode(array_compact(boundary_nodes)))
    peak = F.max("n_others").alias("peak_other_runs")
    return (
        null_safe_join(frame_nodes, nodes, ["level", "node"])
        .groupBy(*frames.columns)
        .agg(peak)
    )


def concurrent_run_overlap(marks: DataFrame) -> DataFrame:
    """Return each closed frame's overlap time with other runs, and their peak and average count.

    A run is active from a frame's start up to its end, and counts once where its frames overlap.
    """
    endpoint_exprs = (
        "unix_micros(began_at) AS began",
        "unix_micros(ended_at) AS ended",
    )
    spans = stage(
        frame_spans(marks).selectExpr(*FRAME_KEYS, "elapsed", *endpoint_exprs)
    )
    intervals = stage(_concurrency_intervals(_concurrency_deltas(spans)))
    for endpoint in ("began", "ended"):
        totals = intervals.selectExpr(
            f"moment AS {endpoint}", f"struct(number, shared, load) AS at_{endpoint}"
        )
        spans = spans.join(totals, endpoint)
    frames = spans.selectExpr(
        *FRAME_KEYS,
        "elapsed",
        "(at_ended.shared - at_began.shared) / 1e6 AS shared_time",
        "double(at_ended.load - at_began.load) / (ended - began) AS avg_other_runs",
        "at_began.number + 1 AS low",
        "at_ended.number + 1 AS high",
    )
    return _with_peak_concurrency(stage(frames), intervals).select(
        *FRAME_KEYS, "elapsed", "shared_time", "peak_other_runs", "avg_other_runs"
    )
