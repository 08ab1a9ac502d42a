"""Find functions with correlated CPU times, which may indicate a common cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)

from framewise.functions.metrics import round_for_ranking
from framewise.functions.vectors import array_value_range, deviations, dot, let
from framewise.operators.components import connected_components
from framewise.operators.iterations import cpu_vectors
from framewise.operators.relational import ensure_min_partitions, with_group_aggregates
from framewise.schema import FUNCTION_COLUMN, SERIES_KEYS, TOLERANCE
from framewise.sources.scratch import stage


def _active_functions(samples_df: DataFrame, min_share: float) -> DataFrame:
    """Collect each series' functions whose CPU time varies and exceeds ``min_share`` of its total.

    Each entry's ``shape`` is its mean-centered, L2-normalized CPU vector, so the dot product of two
    is their Pearson correlation. Fewer than ``1 / min_share`` functions can qualify, which bounds
    the array size.
    """
    vectors_df = cpu_vectors(samples_df, min_iterations=6).filter(
        isnotnull(FUNCTION_COLUMN)
    )
    unit_vector = let(
        deviations("cpu_times"),
        lambda d: let(sqrt(dot(d, d)), lambda norm: transform(d, lambda x: x / norm)),
    )
    entry = struct(col(FUNCTION_COLUMN).alias("name"), unit_vector.alias("shape"))
    return (
        with_group_aggregates(vectors_df, SERIES_KEYS, F.sum("cpu_time").alias("whole"))
        .filter(round_for_ranking(try_divide("cpu_time", "whole")) > min_share)
        .filter(array_value_range("cpu_times") > TOLERANCE)
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(entry)).alias("active"))
    )


def _count_correlated_pairs(series_df: DataFrame, min_correlation: float) -> DataFrame:
    """Count the shared and the correlated series of each active function pair (``one < other``)."""
    successors = F.slice("active", col("place") + 2, size("active"))
    exploded_df = series_df.select("active", posexplode("active").alias("place", "one"))
    pairs_df = exploded_df.select("one", explode(successors).alias("other"))
    is_correlated = (
        round_for_ranking(dot(col("one.shape"), col("other.shape"))) > min_correlation
    )
    return pairs_df.groupBy(
        col("one.name").alias("one"), col("other.name").alias("other")
    ).agg(count("*").alias("n_shared"), count_if(is_correlated).alias("n_correlated"))


def correlated_function_groups(
    samples_df: DataFrame, min_share: float = 0.01, min_correlation: float = 0.8
) -> DataFrame:
    """Group functions whose CPU times are positively correlated across iterations.

    Two functions share an edge if they correlate in at least two, and at least half, of the series
    where both are active. Groups are the connected components of this graph. Pairs per series are
    bounded, so the work scales with the number of series rather than the number of functions.
    """
    series_df = stage(_active_functions(samples_df, min_share))
    functions_df = series_df.select(explode("active.name").alias("name")).distinct()
    pairs_df = _count_correlated_pairs(
        ensure_min_partitions(series_df), min_correlation
    )
    edges_df = pairs_df.filter("n_correlated >= 2 AND 2 * n_correlated >= n_shared")
    components_df = connected_components(edges_df.select("one", "other"))
    groups_df = functions_df.join(
        components_df, col("name") == col("node"), "left"
    ).select(
        col("name").alias(FUNCTION_COLUMN),
        coalesce("component", "name").alias("group_name"),
    )
    return with_group_aggregates(
        groups_df, ["group_name"], count("*").alias("group_size")
    )
