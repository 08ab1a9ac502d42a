"""Query classification from a report's function profile, used to detect mislabelled reports.

The model is a nearest-centroid classifier using cosine similarity. Features are the square roots
of per-function CPU times, so that a few hotspots do not dominate the many small functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    sqrt,
    struct,
    xxhash64,
)

from framewise.functions.metrics import round_for_ranking, total
from framewise.functions.names import normalize_generated_name
from framewise.operators.ordered import with_preceding_aggregates
from framewise.operators.relational import null_safe_join, with_group_aggregates
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS
from framewise.sources.scratch import stage

# Additive smoothing in CPU seconds, so that a function without a valid time still contributes.
PRESENCE = 0.01


def extract_report_features(samples: DataFrame) -> DataFrame:
    """Return one feature value per report and hash of the normalised function name."""
    feature = xxhash64(normalize_generated_name(FUNCTION_COLUMN)).alias("feature")
    value = sqrt(total("cpu_time") + PRESENCE).alias("value")
    return samples.groupBy(*REPORT_KEYS, feature).agg(value)


def fit_centroids(features: DataFrame) -> DataFrame:
    """Return each query's L2-normalised centroid as (label, feature, weight) rows."""
    feature_sums = features.groupBy(col("query_name").alias("label"), "feature").agg(
        F.sum("value").alias("sum")
    )
    l2_norm = sqrt(F.sum(col("sum") ** 2)).alias("length")
    return with_group_aggregates(feature_sums, ["label"], l2_norm).selectExpr(
        "label", "feature", "sum / length AS weight"
    )


def predict_queries(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each report's predicted_query. Its recorded query name is used only as a key.

    A report that shares no feature with any centroid falls back to the first label in sort order.
    """
    scores = (
        null_safe_join(features, centroids, ["feature"], "left")
        .groupBy(*REPORT_KEYS, "label")
        .agg(total(col("value") * col("weight")).alias("score"))
    )
    best_label = min_by("label", struct(-round_for_ranking("score", 9), "label"))
    fallback_label = centroids.agg(F.min("label")).scalar()
    predictions = scores.groupBy(*REPORT_KEYS).agg(best_label.alias("best"))
    return predictions.select(
        *REPORT_KEYS, coalesce("best", fallback_label).alias("predicted_query")
    )


def _first_holdout_test_id(features: DataFrame, holdout_divisor: int) -> int | None:
    tests = features.select("test_id", lit(1).cast("bigint").alias("one")).distinct()
    ranked = with_preceding_aggregates(
        tests, (), desc("test_id"), n_later=(F.sum, "one")
    )
    is_holdout = (
        holdout_divisor * coalesce("n_later", lit(0)) < ranked.agg(count("*")).scalar()
    )
    return ranked.filter(is_holdout).agg(F.min("test_id")).collect()[0][0]


def classify_report_query(samples: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Train on the earlier tests and predict the query of each report in the latest tests.

    The latest ``1 / holdout_divisor`` of the tests form the holdout set. is_known indicates whether
    a report's recorded query was seen in training; a known query that differs from the prediction
    suggests a mislabelled report.
    """
    features = stage(extract_report_features(samples))
    is_holdout = col("test_id") >= lit(
        _first_holdout_test_id(features, holdout_divisor)
    )
    centroids = stage(fit_centroids(features.filter(~is_holdout)))
    known_queries = centroids.selectExpr(
        "label AS query_name", "true AS is_known"
    ).distinct()
    predictions = predict_queries(features.filter(is_holdout), centroids)
    flagged = null_safe_join(predictions, known_queries, ["query_name"], "left").fillna(
        False, ["is_known"]
    )
    return flagged.select(*REPORT_KEYS, "is_known", "predicted_query")
