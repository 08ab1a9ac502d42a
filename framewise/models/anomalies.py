"""Anomaly scores for reports whose function or tier distribution is unusual for their query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from framewise.functions.metrics import (
    top_by_score,
    or_zero,
    snap_to_zero,
    total,
    totals,
)
from framewise.functions.names import normalize_generated_name
from framewise.operators.relational import null_safe_join, with_group_aggregates
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS, TIERS
from framewise.sources.scratch import stage

# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349
# Lower bound on the z-score denominator, so that near-identical reports do not inflate the scores.
MIN_SPREAD = 0.01


def _hellinger_distance_from_baseline(
    amounts: DataFrame, report_counts: DataFrame
) -> DataFrame:
    """Compute each report's Hellinger distance from its query's leave-one-out baseline.

    ``amounts`` has the report keys, part and amount. After a square-root transform, the distance is
    derived from the cosine similarity between a report and the sum of the others. Each report is
    subtracted algebraically from its query's sum so it cannot bias its own baseline. The distance
    is 1 for a report with no amounts and null if it is the query's only report. excess_part is the
    part that most exceeds its baseline.
    """
    sqrt_amount = sqrt("amount")
    pooled = col("pooled")
    n_others = col("count") - 1
    part_totals = stage(
        amounts.groupBy("query_name", "part").agg(F.sum(sqrt_amount).alias("pooled"))
    )
    squared_norms = part_totals.groupBy("query_name").agg(
        F.sum(pooled * pooled).alias("all_squared")
    )
    baseline = null_safe_join(
        part_totals, squared_norms.join(report_counts, "query_name"), ["query_name"]
    )

    report_norm_sq = F.sum("amount")
    dot_product = F.sum(sqrt_amount * (pooled - sqrt_amount))
    baseline_norm_sq = snap_to_zero(
        F.max("all_squared") - 2 * dot_product - report_norm_sq
    )
    cosine = or_zero(try_divide(dot_product, sqrt(report_norm_sq * baseline_norm_sq)))
    return (
        null_safe_join(amounts, baseline, ["query_name", "part"])
        .withColumn("excess", sqrt_amount - try_divide(pooled - sqrt_amount, n_others))
        .groupBy(*REPORT_KEYS)
        .agg(
            when(F.max(n_others) > 0, sqrt(greatest(1 - cosine, lit(0)))).alias(
                "distance"
            ),
            when(F.max("excess") > 0, top_by_score("part", "excess")["part"]).alias(
                "excess_part"
            ),
        )
    )


def _quartiles(distance: str) -> Column:
    return percentile_approx(distance, [0.25, 0.5, 0.75]).alias(f"{distance}_quartiles")


def _robust_z_score(distance: str) -> Column:
    q1, median, q3 = (col(f"{distance}_quartiles")[i] for i in range(3))
    return (col(distance) - median) / greatest((q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD))


def score_anomalous_reports(samples: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each report by how far its distribution deviates from other reports of the same query.

    function_distance and tier_distance range from 0 (matches the baseline) to 1 (no overlap) and
    are unaffected by a uniform slowdown. anomaly_score is the larger of their robust z-scores
    within the query. unusual_function is the function to investigate first.
    """
    function = normalize_generated_name(FUNCTION_COLUMN).alias("part")
    function_sums = stage(
        samples.groupBy(*REPORT_KEYS, function).agg(total("cpu_time").alias("amount"))
    )
    tier_sums = stage(samples.groupBy(*REPORT_KEYS).agg(*totals(TIERS)))
    report_counts = tier_sums.groupBy("query_name").count()
    function_distances = _hellinger_distance_from_baseline(
        function_sums, report_counts
    ).selectExpr(
        *REPORT_KEYS, "excess_part AS unusual_function", "distance AS function_distance"
    )
    tier_distances = _hellinger_distance_from_baseline(
        tier_sums.unpivot(REPORT_KEYS, TIERS, "part", "amount"), report_counts
    )
    tier_distances = tier_distances.selectExpr(
        *REPORT_KEYS, "distance AS tier_distance"
    )
    reports = stage(function_distances.join(tier_distances, list(REPORT_KEYS)))
    distance_cols = ("function_distance", "tier_distance")
    score = greatest(*map(_robust_z_score, distance_cols), lit(0.0))
    return with_group_aggregates(
        reports, ["query_name"], *map(_quartiles, distance_cols)
    ).select(
        *reports.columns,
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomalous"),
    )
