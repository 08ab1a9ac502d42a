"""Regression models of how tests, configuration tags and utilisation tiers affect measured time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, explode, expr, ln

from framewise.functions.names import parse_run_tags
from framewise.models.least_squares import fit_feature_weights
from framewise.operators.iterations import series_costs
from framewise.operators.relational import null_safe_join, with_group_aggregates
from framewise.operators.runs import frame_spans, frame_tier_totals, run_costs
from framewise.schema import FRAME_KEYS, REPORT_HEADERS, SERIES_KEYS, TIER_DIVISORS
from framewise.sources.scratch import stage

# Tiers count as linearly dependent if their correlation matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-12


def adjusted_test_effects(samples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Decompose each series' cost into a query base cost, a test factor and a residual.

    Tests run different sets of queries, so their unadjusted means are not comparable. The factors
    are fitted jointly on the log scale, with a ridge penalty that shrinks test factors towards 1.
    """
    costs = stage(series_costs(samples))
    examples = costs.selectExpr(
        "test_id AS group", "array(query_name) AS features", "ln(cost) AS label"
    )
    weights = fit_feature_weights(examples, feature_penalty=0.0, group_penalty=penalty)
    base_costs = weights.selectExpr(
        "feature AS query_name", "exp(weight) AS query_cost"
    )
    test_factor = exp(expr("sum(ln(cost / query_cost))") / (count("*") + penalty))
    fitted = with_group_aggregates(
        null_safe_join(costs, base_costs, ["query_name"]),
        ["test_id"],
        test_factor.alias("test_factor"),
    )
    residual = "cost / (query_cost * test_factor) AS residual_factor"
    return fitted.selectExpr(
        *SERIES_KEYS, "cost", "query_cost", "test_factor", residual
    )


def learn_tag_effects(
    profiler_runs: DataFrame, raw_samples: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate each run-name tag's multiplicative effect on cost, controlling for the query."""
    examples = stage(
        run_costs(profiler_runs, raw_samples)
        .filter(col("cost") > 0)
        .select(
            col("query_name").alias("group"),
            parse_run_tags("run_name").alias("features"),
            ln("cost").alias("label"),
        )
    )
    weights = fit_feature_weights(examples, feature_penalty=penalty, group_penalty=0.0)
    tag_counts = (
        examples.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    return tag_counts.join(weights, "feature").selectExpr(
        "feature AS tag", "count AS n_runs", "exp(weight) AS cost_factor"
    )


def _solve_normal_equations(
    gram: np.ndarray, moments: np.ndarray
) -> list[float | None]:
    """Solve the normal equations, or return None for every unknown if the system is singular."""
    norms = np.sqrt(np.diag(gram))
    if (
        not norms.all()
        or np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] < SINGULARITY_TOLERANCE
    ):
        return [None] * len(moments)
    return np.linalg.solve(gram, moments).tolist()


def learn_tier_divisors(raw_samples: DataFrame, frame_marks: DataFrame) -> DataFrame:
    """Fit the wall time estimate's tier divisors to the measured frame durations.

    Uses least squares without an intercept. Only the twenty sums of the normal equations and the
    frame count are collected to the driver.
    """
    frames = frame_spans(frame_marks).join(
        frame_tier_totals(raw_samples), list(FRAME_KEYS)
    )
    equations = (
        array(*(F.sum(col(tier) * col(other)) for other in [*TIER_DIVISORS, "elapsed"]))
        for tier in TIER_DIVISORS
    )
    n_frames, *rows = frames.agg(count("*"), *equations).collect()[0]
    augmented_matrix = np.nan_to_num(np.array(rows, float))
    weights = _solve_normal_equations(augmented_matrix[:, :-1], augmented_matrix[:, -1])
    divisors = [1 / weight if weight and weight > 0 else None for weight in weights]
    result_columns = {
        "tier": [REPORT_HEADERS[tier].rpartition(":")[2] for tier in TIER_DIVISORS],
        "default_divisor": list(TIER_DIVISORS.values()),
        "weight": pa.array(weights, pa.float64()),
        "learned_divisor": pa.array(divisors, pa.float64()),
        "n_frames": [n_frames] * len(weights),
    }
    return frame_marks.sparkSession.createDataFrame(pa.table(result_columns))
