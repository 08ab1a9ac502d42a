"""Variants of the core summary: filtered by minimum CPU time, by normalised name, and by module."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from framewise.functions.metrics import or_zero, total
from framewise.functions.names import normalize_generated_name
from framewise.functions.vectors import array_skewness, register_sql_functions
from framewise.operators.filters import above_min_cpu
from framewise.operators.iterations import cpu_vectors, iteration_counts
from framewise.operators.relational import null_safe_join
from framewise.schema import (
    FUNCTION_COLUMN,
    MIN_CPU_TIME,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
)

MODULE_VIEW = "module_cpu_times"


def min_cpu_summary(samples: DataFrame, threshold: float = MIN_CPU_TIME) -> DataFrame:
    """Summarise rows above the threshold and report the CPU time filtered out for each function.

    Iterations are counted before filtering, so an iteration with no remaining rows still counts.
    """
    is_above_threshold = above_min_cpu(threshold)
    dropped_totals = (
        samples.filter(~is_above_threshold)
        .groupBy(*SERIES_FUNCTION_KEYS)
        .agg(total("cpu_time").alias("dropped"))
    )
    vectors = cpu_vectors(
        samples.filter(is_above_threshold), counts=iteration_counts(samples)
    )
    return null_safe_join(vectors, dropped_totals, SERIES_FUNCTION_KEYS, "left").select(
        *SERIES_FUNCTION_KEYS,
        "cpu_times",
        "average",
        array_skewness("cpu_times").alias("skew"),
        or_zero("dropped").alias("dropped_cpu_time"),
    )


def normalized_name_summary(samples: DataFrame) -> DataFrame:
    """Summarise functions after normalising their generated names.

    Code generated at run time gets a new name in each iteration. Without normalisation, it appears
    as N functions that each ran once, all of them highly skewed.
    """
    keys = [*SERIES_KEYS, "folded_name"]

    def with_normalized_name(df: DataFrame) -> DataFrame:
        return df.withColumn("folded_name", normalize_generated_name(FUNCTION_COLUMN))

    names = with_normalized_name(samples.select(*SERIES_FUNCTION_KEYS).distinct())
    name_counts = names.groupBy(*keys).agg(count("*").alias("n_names"))
    return null_safe_join(
        cpu_vectors(with_normalized_name(samples), keys), name_counts, keys
    ).select(*keys, "n_names", "average", array_skewness("cpu_times").alias("skew"))


def sql_module_statistics(samples: DataFrame) -> DataFrame:
    """Register per-module CPU times as temp view ``module_cpu_times`` and summarise it in SQL."""
    spark = samples.sparkSession
    filled_samples = samples.withColumn("cpu_time", or_zero("cpu_time"))
    cpu_vectors(filled_samples, [*SERIES_KEYS, "module_name"]).createOrReplaceTempView(
        MODULE_VIEW
    )
    register_sql_functions(spark)
    return spark.sql(f"""
        SELECT query_name, test_id, module_name, cpu_times,
               array_mean(cpu_times) AS average, array_skewness(cpu_times) AS skew
        FROM {MODULE_VIEW}
        """)
