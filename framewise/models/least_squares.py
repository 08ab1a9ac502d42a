"""Ridge regression of a label on a group and a set of features.

Each example is modelled as the effect of its group plus the weights of its features. There may be
any number of groups: their effects are eliminated algebraically, which leaves a linear system with
one unknown per feature. Its matrix is a sum of rank-one terms ``scale * v * v'``, one per distinct
feature set and one per group, and is only materialised when it is small.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)

from framewise.operators.matrices import blocks, to_dense_matrix
from framewise.operators.relational import null_safe_join
from framewise.sources.scratch import stage

MAX_DIRECT_FEATURES = 1000
# The conjugate gradient solver stops once the relative residual falls to this value.
CONVERGENCE_TOLERANCE = 1e-12

_MATRIX_ENTRY_SCHEMA = "feature string, other string, entry double"


def _build_sparse_terms(examples: DataFrame, group_penalty: float) -> DataFrame:
    """Return the terms' sparse vectors as one row per element, with the term's scale and label."""
    feature_sets = examples.groupBy(sort_array("features").alias("features")).agg(
        count("*").cast("double").alias("scale"), F.sum("label").alias("label")
    )
    feature_terms = feature_sets.selectExpr(
        "to_json(features) AS term",
        "explode(features) AS feature",
        "1D AS value",
        "scale",
        "label",
    )
    group_scale = -1 / (count("*") + group_penalty)
    groups = examples.groupBy("group").agg(
        group_scale.alias("scale"), (group_scale * F.sum("label")).alias("label")
    )
    feature_counts = (
        examples.select("group", explode("features").alias("feature"))
        .groupBy("group", "feature")
        .agg(count("*").cast("double").alias("value"))
    )
    group_terms = null_safe_join(feature_counts, groups, ["group"]).withColumn(
        "term", to_json(struct("group"))
    )
    return feature_terms.unionByName(group_terms.drop("group"))


def _partial_gram_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        features, vectors = to_dense_matrix(block["vector"])
        gram = (vectors.T * block["scale"].to_numpy()) @ vectors
        rows, columns = np.nonzero(gram)
        entries = [features.take(rows), features.take(columns), gram[rows, columns]]
        yield pa.record_batch(entries, names=["feature", "other", "entry"])


def _solve_directly(
    terms: DataFrame, targets: dict[str, float], penalty: float
) -> DataFrame:
    entries = (
        terms.groupBy("term", "scale")
        .agg(collect_list(struct("feature", "value")).alias("vector"))
        .mapInArrow(_partial_gram_matrices, _MATRIX_ENTRY_SCHEMA)
        .groupBy("feature", "other")
        .agg(F.sum("entry").alias("entry"))
        .toArrow()
    )
    features = pa.array(targets, pa.string())
    rows, columns = (
        pc.index_in(entries[key], features).to_numpy() for key in ("feature", "other")
    )
    matrix = penalty * np.eye(len(features))
    matrix[rows, columns] += entries["entry"].to_numpy()
    weights = np.linalg.solve(matrix, np.array(list(targets.values())))
    return terms.sparkSession.createDataFrame(
        pa.table({"feature": features, "weight": weights})
    )


def _with_matrix_vector_product(
    state: DataFrame, terms: DataFrame, penalty: float
) -> DataFrame:
    """Add an ``image`` column: the system matrix times ``direction``, computed term by term."""
    dot_products = (
        null_safe_join(terms, state, ["feature"])
        .groupBy("term")
        .agg(expr("sum(scale * value * direction) AS length"))
    )
    by_feature = null_safe_join(terms, dot_products, ["term"]).groupBy("feature")
    raw_products = by_feature.agg(expr("sum(value * length) AS raw"))
    regularized_product = col("raw") + penalty * col("direction")
    return (
        state.join(raw_products, "feature")
        .withColumn("image", regularized_product)
        .drop("raw")
    )


def _solve_iteratively(
    terms: DataFrame, unknowns: DataFrame, penalty: float
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, storing vectors as DataFrame columns."""
    residual, direction, matvec = map(col, ("residual", "direction", "image"))
    preconditioned = residual / col("diagonal")
    state = unknowns.withColumnRenamed("target", "residual")
    state = state.withColumns({"weight": lit(0.0), "direction": preconditioned})
    error = state.agg(F.sum(residual * preconditioned)).collect()[0][0]
    error_threshold = error * CONVERGENCE_TOLERANCE**2
    while error > error_threshold:
        state = stage(_with_matrix_vector_product(state, terms, penalty))
        step_size = error / state.agg(F.sum(direction * matvec)).collect()[0][0]
        state = state.withColumns(
            {
                "weight": col("weight") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        prev_error = error
        error = state.agg(F.sum(residual * preconditioned)).collect()[0][0]
        state = state.withColumn(
            "direction", preconditioned + error / prev_error * direction
        )
    return state.select("feature", "weight")


def fit_feature_weights(
    examples: DataFrame,
    feature_penalty: float,
    group_penalty: float,
    max_direct_features: int = MAX_DIRECT_FEATURES,
) -> DataFrame:
    """Fit one weight per feature from examples with group, features and label columns.

    Minimises squared error with L2 penalties on the feature weights and group effects; at least one
    penalty must be positive. Up to ``max_direct_features`` features, the matrix is aggregated on the
    executors and solved on the driver. Larger systems use a distributed iterative solver.
    """
    terms = stage(_build_sparse_terms(examples, group_penalty))
    unknowns = terms.groupBy("feature").agg(
        expr("sum(value * label) AS target"),
        (expr("sum(scale * value * value)") + feature_penalty).alias("diagonal"),
    )
    feature_rows = unknowns.orderBy("feature").take(max_direct_features + 1)
    if len(feature_rows) > max_direct_features:
        return _solve_iteratively(terms, unknowns, feature_penalty)
    return _solve_directly(
        terms, {row["feature"]: row["target"] for row in feature_rows}, feature_penalty
    )
