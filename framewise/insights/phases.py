"""Query CPU profiles broken down by phase within an iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
)

from framewise.functions.metrics import round_for_ranking, totals
from framewise.operators.relational import null_safe_join
from framewise.operators.runs import frame_spans
from framewise.schema import FRAME_KEYS, FUNCTION_COLUMN

_PHASE_KEYS = ("frame_domain", "phase")


def query_phase_profile(
    raw_samples: DataFrame, marks: DataFrame, n_phases: int = 10
) -> DataFrame:
    """Split frames into equal-length phases and aggregate samples by frame domain and phase.

    busy_cores is CPU time divided by the phase's total duration across the domain's closed frames,
    including those without samples. top_function is the most expensive non-null function, with ties
    broken by ascending name.
    """
    spans = frame_spans(marks)
    offset_sql = "(unix_micros(sampled_at) - unix_micros(began_at))"
    duration_sql = "(unix_micros(ended_at) - unix_micros(began_at))"
    phase = expr(f"int(1 + {n_phases:d} * {offset_sql} div {duration_sql})").alias(
        "phase"
    )
    sort_key = struct(
        isnull(FUNCTION_COLUMN), -round_for_ranking("cpu_time"), FUNCTION_COLUMN
    )
    phase_stats = (
        null_safe_join(raw_samples.dropna(subset=FRAME_KEYS), spans, FRAME_KEYS)
        .filter("began_at <= sampled_at AND sampled_at < ended_at")
        .groupBy("frame_domain", phase, FUNCTION_COLUMN)
        .agg(count("*").alias("n_samples"), *totals(["cpu_time"]))
        .groupBy(*_PHASE_KEYS)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum("cpu_time").alias("cpu_time"),
            min_by(FUNCTION_COLUMN, sort_key).alias("top_function"),
        )
    )
    phases = spans.groupBy("frame_domain").agg(
        (F.sum("elapsed") / n_phases).alias("seconds")
    )
    phases = phases.withColumn("phase", explode(sequence(lit(1), lit(n_phases))))
    profile = null_safe_join(phases, phase_stats, _PHASE_KEYS, "left").fillna(
        0, ["n_samples", "cpu_time"]
    )
    return profile.selectExpr(
        *_PHASE_KEYS,
        "n_samples",
        "cpu_time",
        "cpu_time / seconds AS busy_cores",
        "top_function",
    )
