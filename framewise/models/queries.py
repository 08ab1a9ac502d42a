"""Entry points that run each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from framewise.models import (
    anomalies,
    bootstrap,
    classification,
    clipping,
    clustering,
    effects,
    factorization,
    median_polish,
)
from framewise.sources.tables import read_table, read_tables


def bootstrap_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each series' mean CPU time."""
    return bootstrap.bootstrap_mean_intervals(
        read_table(spark, data_dir, "profile_samples")
    )


def clipped_function_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean CPU time for each query and function, excluding outliers."""
    return clipping.clipped_function_means(
        read_table(spark, data_dir, "profile_samples")
    )


def iteration_slowdown_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each iteration's slowdown factor, ignoring spikes in individual functions."""
    return median_polish.iteration_slowdown_factors(
        read_table(spark, data_dir, "profile_samples")
    )


def adjusted_test_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate each test's cost factor and each query's base cost."""
    return effects.adjusted_test_effects(read_table(spark, data_dir, "profile_samples"))


def learn_tier_divisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the wall time estimate's tier divisors to the measured frame durations."""
    tables = read_tables(spark, data_dir, "raw_samples", "frame_marks")
    return effects.learn_tier_divisors(*tables)


def learn_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each configuration tag in the run names affects CPU time."""
    tables = read_tables(spark, data_dir, "profiler_runs", "raw_samples")
    return effects.learn_tag_effects(*tables)


def cluster_functions_by_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group functions into five clusters by their share of time in each utilisation tier."""
    return clustering.cluster_functions_by_tiers(
        read_table(spark, data_dir, "profile_samples")
    )


def classify_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the query of each report in the latest tests."""
    return classification.classify_report_query(
        read_table(spark, data_dir, "profile_samples")
    )


def score_anomalous_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each report's function and tier distribution is for its query."""
    return anomalies.score_anomalous_reports(
        read_table(spark, data_dir, "profile_samples")
    )


def latent_workload_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into a mixture of a few workload patterns shared by all profiles."""
    return factorization.latent_workload_factors(
        read_table(spark, data_dir, "profile_samples")
    )
