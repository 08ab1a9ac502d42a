"""Pairwise similarity between query profiles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sqrt, struct

from framewise.functions.metrics import totals
from framewise.operators.matrices import blocks, to_dense_matrix
from framewise.operators.relational import null_safe_join
from framewise.schema import FUNCTION_COLUMN
from framewise.sources.scratch import stage

_OVERLAP_SCHEMA = (
    "one string, other string, n_shared bigint, product double, overlap double"
)


def _partial_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each block of functions to one partial sum per pair of queries that overlap in it."""
    for block in blocks(batches):
        queries, shares = to_dense_matrix(block["shares"])
        presence_mask = (shares > 0).astype(float)
        n_shared = np.triu(presence_mask.T @ presence_mask, 1)
        overlap = np.stack(
            [
                np.minimum(shares, query_shares[:, None]).sum(axis=0)
                for query_shares in shares.T
            ]
        )
        pairs = left_indices, right_indices = np.nonzero(n_shared)
        yield pa.record_batch(
            {
                "one": queries.take(left_indices),
                "other": queries.take(right_indices),
                "n_shared": n_shared[pairs].astype(np.int64),
                "product": (shares.T @ shares)[pairs],
                "overlap": overlap[pairs],
            }
        )


def query_similarity(samples: DataFrame) -> DataFrame:
    """Compute cosine similarity and profile overlap for each pair of queries sharing a function.

    Tasks multiply blocks of the function-by-query matrix to avoid materializing pairs per function.
    """
    cost = col("cpu_time")
    function_totals = samples.groupBy("query_name", FUNCTION_COLUMN).agg(
        *totals(["cpu_time"])
    )
    costs = stage(function_totals.filter(cost > 0))
    query_stats = costs.groupBy("query_name").agg(
        F.sum(cost).alias("whole"),
        (sqrt(F.sum(cost * cost)) / F.sum(cost)).alias("norm"),
    )
    pairs = (
        null_safe_join(costs, query_stats, ["query_name"])
        .groupBy(FUNCTION_COLUMN)
        .agg(collect_list(struct("query_name", cost / col("whole"))).alias("shares"))
        .select("shares")
        .mapInArrow(_partial_overlaps, _OVERLAP_SCHEMA)
        .selectExpr(
            "least(one, other) AS query_a", "greatest(one, other) AS query_b", "*"
        )
        .groupBy("query_a", "query_b")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_shared", "product", "overlap")
            )
        )
    )
    for side in "ab":
        norms = query_stats.selectExpr(
            f"query_name AS query_{side}", f"norm AS norm_{side}"
        )
        pairs = pairs.join(norms, f"query_{side}")
    return pairs.selectExpr(
        "query_a",
        "query_b",
        "n_shared",
        "product / (norm_a * norm_b) AS cosine",
        "overlap",
    )
