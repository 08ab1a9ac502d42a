"""Tests for operators that handle data skew by spreading large groups across tasks."""

import itertools
import random
import statistics

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, md5, spark_partition_id, when

from framewise.insights.suite import reduced_benchmark_suite
from framewise.operators.components import connected_components
from framewise.operators.ordered import exact_median, with_preceding_aggregates
from framewise.operators.relational import (
    fan_out,
    null_safe_join,
    top_k_per_group,
    with_group_aggregates,
)
from tests.building import frame, line
from tests.comparing import assert_rows_equal, physical_plan


def make_skewed_df(spark, n_rows):
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_null_safe_join_matches_null_keys(spark):
    left = frame(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = frame(spark, [(None, 3), ("b", 4)], "key string, y int")
    expected = [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    assert_rows_equal(null_safe_join(left, right, ["key"], "full"), expected)


def test_group_aggregates_use_skew_join_for_hot_key(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "32")
    scattered.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_skewed_df(scattered, 30_000).withColumn(
        "payload", md5(col("id").cast("string"))
    )
    result = with_group_aggregates(df, ["key"], count("*").alias("size"))
    assert result.toArrow().num_rows == 30_000
    assert "skew=true" in physical_plan(result)


def test_top_k_applies_partial_limit_before_shuffle(scattered):
    top_k = top_k_per_group(
        make_skewed_df(scattered, 3000), ["key"], [desc("id")], 2, "place"
    )
    assert_rows_equal(top_k.filter("key = 0"), [(2997, 0, 1), (2994, 0, 2)])
    assert "Partial" in physical_plan(top_k).split("Exchange")[1]


def test_fan_out_distributes_hot_key_across_partitions(scattered):
    members = scattered.range(200).withColumn("key", lit("hot"))
    items = frame(
        scattered, [("hot", "x"), ("hot", None), ("cold", "y")], "key string, it string"
    )
    pairs = fan_out(members, items, ["key"])
    assert_rows_equal(
        pairs, [("hot", member, item) for member in range(200) for item in ("x", None)]
    )
    assert max_partition_size(pairs) < 400


def test_running_aggregates_span_partition_boundaries(scattered):
    scattered.conf.set("spark.sql.shuffle.partitions", "16")
    rows = [("hot", n) for n in range(300)] + [(None, 7), (None, 3), ("one", 1)]
    result = with_preceding_aggregates(
        frame(scattered, rows, "key string, n bigint"),
        ["key"],
        desc("n"),
        above=(F.sum, "n"),
        next_up=(F.min, "n"),
    )
    preceding_values = [
        [m for other_key, m in rows if other_key == key and m > n] for key, n in rows
    ]
    expected = [
        (*row, sum(values) if values else None, min(values, default=None))
        for row, values in zip(rows, preceding_values, strict=True)
    ]
    assert_rows_equal(result, expected)
    assert max_partition_size(result.filter("above > 0")) < 150


def test_exact_median_matches_standard_library(scattered):
    rng = random.Random(1)
    groups = {
        key: [rng.choice([0.5, 1.0, rng.random()]) for _ in range(size)]
        for key, size in {"odd": 301, "even": 300, None: 4, "pair": 2, "one": 1}.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = exact_median(
        frame(scattered, rows, "key string, x double"), ["key"], "x", "median"
    )
    assert_rows_equal(
        medians, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((50, leaf) for leaf in range(20)),
        (7, 50),
        (99, 99),
    ]
    expected = [(node, 100) for node in range(101, 160)]
    expected += [(node, 0) for node in (*range(1, 20), 50)]
    assert_rows_equal(
        connected_components(frame(spark, edges, "a int, b int")), expected
    )


def test_reduced_suite_is_independent_of_shortlist_size(spark):
    rng = random.Random(4)
    rows = [
        line(f"q{n}", 1, 1, f"f{rng.randrange(12)}", rng.randint(1, 3))
        for n in [*range(20)] * 3
    ]
    samples = frame(spark, rows, "profile_samples")
    expected = reduced_benchmark_suite(samples).collect()
    assert_rows_equal(reduced_benchmark_suite(samples, shortlist_size=4), expected)
