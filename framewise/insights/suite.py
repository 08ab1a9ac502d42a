"""Select a small, low-cost query suite that covers every hot function, using greedy set cover.

Each selection depends on the previous ones, so they run on the driver over a bounded shortlist of
the cheapest queries. A query's cost per uncovered function can only rise as coverage grows. A
selection is therefore valid while it is cheaper than every query outside the shortlist; after that
the shortlist is rebuilt.
"""

import heapq
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    isnotnull,
    sha2,
    size,
    try_divide,
)

from framewise.functions.metrics import round_for_ranking, totals
from framewise.operators.relational import null_safe_join
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS
from framewise.sources.scratch import stage

_DECIMALS = 9
_SELECTION_SCHEMA = (
    "pick_no int, query_name string, cost double, n_new bigint, coverage double"
)


def _hot_functions(samples: DataFrame, min_share: float) -> DataFrame:
    """Return one row per query and hot function hash, with the query's mean cost per report."""
    query_costs = (
        samples.groupBy(*REPORT_KEYS)
        .agg(*totals(["cpu_time"]))
        .groupBy("query_name")
        .agg(F.sum("cpu_time").alias("whole"), avg("cpu_time").alias("cost"))
    )
    named_samples = samples.filter(isnotnull(FUNCTION_COLUMN))
    function_costs = named_samples.groupBy("query_name", FUNCTION_COLUMN).agg(
        *totals(["cpu_time"])
    )
    is_hot = round_for_ranking(try_divide("cpu_time", "whole"), _DECIMALS) > min_share
    hot_functions = null_safe_join(function_costs, query_costs, ["query_name"]).filter(
        is_hot
    )
    return hot_functions.select(
        "query_name", "cost", sha2(FUNCTION_COLUMN, 256).alias("function")
    )


def _cost_per_function(cost: float, n_functions: int) -> float:
    """Return the cost per function, rounded to match `round_for_ranking`."""
    return math.floor(cost / n_functions * 10.0**_DECIMALS + 0.5) / 10.0**_DECIMALS


def _collect_cheapest_candidates(uncovered: DataFrame, limit: int) -> list[Row]:
    candidates = uncovered.groupBy("query_name", "cost").agg(
        collect_list("function").alias("new")
    )
    cost_per_function = round_for_ranking(col("cost") / size("new"), _DECIMALS)
    return candidates.orderBy(cost_per_function, "query_name").take(limit)


def _select_queries_greedily(
    shortlist: list[Row], is_complete: bool
) -> Iterator[tuple[str, float, int]]:
    """Yield (query, cost, newly covered count) for each selection decidable from the shortlist."""
    heap = [
        (_cost_per_function(cost, len(uncovered)), query, cost, set(uncovered))
        for query, cost, uncovered in shortlist
    ]
    cutoff, covered = heap[-1][:2], set()
    while heap and (is_complete or heap[0][:2] <= cutoff):
        _, query, cost, functions = heapq.heappop(heap)
        if functions.isdisjoint(covered):
            covered |= functions
            yield query, cost, len(functions)
        elif uncovered := functions - covered:
            heapq.heappush(
                heap, (_cost_per_function(cost, len(uncovered)), query, cost, uncovered)
            )


def reduced_benchmark_suite(
    samples: DataFrame, min_share: float = 0.01, shortlist_size: int = 2000
) -> DataFrame:
    """Select queries by lowest cost per newly covered hot function until all are covered.

    A function is hot in a query if it exceeds ``min_share`` of the query's CPU time, which bounds
    the number per query. Ties are broken by ascending query name. coverage is the cumulative share
    of hot functions covered.
    """
    spark = samples.sparkSession
    uncovered = stage(_hot_functions(samples, min_share))
    n_functions = uncovered.select("function").distinct().count()
    selection_batches = [spark.createDataFrame([], _SELECTION_SCHEMA)]
    n_selected = 0
    n_covered = 0
    while n_covered < n_functions:
        shortlist = _collect_cheapest_candidates(uncovered, shortlist_size)
        rows = []
        for query, cost, n_new in _select_queries_greedily(
            shortlist, len(shortlist) < shortlist_size
        ):
            n_selected = n_selected + 1
            n_covered = n_covered + n_new
            rows.append((n_selected, query, cost, n_new, n_covered / n_functions))
        selection_batches.append(stage(spark.createDataFrame(rows, _SELECTION_SCHEMA)))
        if n_covered < n_functions:
            covered = uncovered.join(
                selection_batches[-1], "query_name", "left_semi"
            ).select("function")
            uncovered = stage(
                null_safe_join(uncovered, covered, ["function"], "left_anti")
            )
    return reduce(DataFrame.union, selection_batches)
