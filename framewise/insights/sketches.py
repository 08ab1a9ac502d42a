"""Approximate aggregations using bounded-size sketches and downsampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from framewise.functions.metrics import total, totals, utc_date
from framewise.operators.relational import null_safe_join
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS, TOLERANCE
from framewise.sources.tables import overwrite_partitions

# A HyperLogLog sketch of 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def store_function_sketches(raw_samples: DataFrame, path: str) -> None:
    """Write an HLL sketch of function names per frame domain and day, overwriting only those days."""
    sketch = hll_sketch_agg(xxhash64(FUNCTION_COLUMN), SKETCH_LOG_REGISTERS).alias(
        "sketch"
    )
    day = utc_date("received_at").alias("sample_day")
    sketches = (
        raw_samples.filter(isnotnull(FUNCTION_COLUMN))
        .groupBy("frame_domain", day)
        .agg(sketch)
    )
    overwrite_partitions(sketches.hint("rebalance", "sample_day"), path, "sample_day")


def approx_distinct_functions(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the number of distinct functions per domain and day, per domain and overall.

    Reads only the sketches that `store_function_sketches` wrote to ``path``.
    """
    schema = "frame_domain string, sketch binary, sample_day date"
    sketches = spark.read.schema(schema).parquet(path)
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("n_functions")

    def estimate_at_grain(grain: str, *keys: str) -> DataFrame:
        return (
            sketches.groupBy(*keys).agg(estimate).select(lit(grain).alias("grain"), "*")
        )

    return (
        estimate_at_grain("domain_day", "frame_domain", "sample_day")
        .unionByName(
            estimate_at_grain("domain", "frame_domain"), allowMissingColumns=True
        )
        .unionByName(estimate_at_grain("all"), allowMissingColumns=True)
    )


def approx_function_quantiles(samples: DataFrame) -> DataFrame:
    """Estimate each function's p50, p90 and p99 CPU time across the reports that contain it."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "cpu_time", list(percentiles.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(percentiles)
    )
    per_report = samples.groupBy(FUNCTION_COLUMN, *REPORT_KEYS).agg(
        *totals(["cpu_time"])
    )
    return per_report.groupBy(FUNCTION_COLUMN).agg(
        count("*").alias("n_values"), *quantile_columns
    )


def approx_heavy_functions(
    raw_samples: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the functions that account for at least ``min_share`` of total CPU time.

    The results are in fact exact. Partial aggregation before the shuffle is cheaper than passing
    every name to a frequent-items sketch in Python.
    """
    estimate = col("est_cpu_time")
    total_cpu_time = col("total_cpu_time")
    costs = raw_samples.groupBy(FUNCTION_COLUMN).agg(
        total("cpu_time").alias("est_cpu_time")
    )
    costs_with_total = costs.withColumn(
        "total_cpu_time", costs.agg(F.sum(estimate)).scalar()
    )
    return costs_with_total.filter(
        (total_cpu_time > 0) & (estimate >= (min_share - TOLERANCE) * total_cpu_time)
    )


def sample_rows_by_hash(df: DataFrame, downsample_factor: int) -> DataFrame:
    """Sample each row of a Parquet table at scan time with probability 1 / ``downsample_factor``.

    The hash covers the row's values, file name and row index. Duplicate rows are therefore sampled
    independently, and the result does not depend on file splits or task retries.
    """
    metadata = df.metadataColumn("_metadata")
    row_hash = xxhash64(metadata["file_name"], metadata["row_index"], *df.columns)
    return df.filter(pmod(row_hash, lit(downsample_factor)) == 0)


def downsampled_profile(
    raw_samples: DataFrame, path: str, downsample_factor: int = 10
) -> DataFrame:
    """Write a random subset of the samples to ``<path>/kept`` and estimate CPU time by module."""
    sample_rows_by_hash(raw_samples, downsample_factor).write.parquet(
        f"{path}/kept", mode="overwrite"
    )
    downsampled = raw_samples.sparkSession.read.schema(raw_samples.schema).parquet(
        f"{path}/kept"
    )
    estimates = downsampled.groupBy("module_name").agg(
        count("*").alias("n_kept"),
        (downsample_factor * total("cpu_time")).alias("est_cpu_time"),
    )
    module_counts = raw_samples.groupBy("module_name").agg(
        count("*").alias("n_samples")
    )
    return null_safe_join(module_counts, estimates, ["module_name"], "left").fillna(0)
