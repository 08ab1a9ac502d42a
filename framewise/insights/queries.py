"""Report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from framewise.insights import (
    audits,
    comovement,
    comparisons,
    concurrency,
    hotspots,
    neighbours,
    phases,
    recovery,
    similarity,
    sketches,
    stability,
    suite,
    summaries,
    utilization,
    variability,
)
from framewise.sources.scratch import scratch_path
from framewise.sources.tables import read_table, read_tables


def min_cpu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each function excluding low-CPU rows, and report the CPU time excluded."""
    return summaries.min_cpu_summary(read_table(spark, data_dir, "profile_samples"))


def folded_name_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each function after normalizing generated names."""
    return summaries.normalized_name_summary(
        read_table(spark, data_dir, "profile_samples")
    )


def sql_module_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each module's CPU times, with their mean and skewness computed in SQL."""
    return summaries.sql_module_statistics(
        read_table(spark, data_dir, "profile_samples")
    )


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten functions by CPU time for each series."""
    return hotspots.top_hotspots(read_table(spark, data_dir, "profile_samples"))


def hotspot_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each series' CPU time is across functions."""
    return hotspots.hotspot_concentration(
        read_table(spark, data_dir, "profile_samples")
    )


def suite_function_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each function's cost across all runs to identify suite-wide tuning targets."""
    return hotspots.suite_function_costs(read_table(spark, data_dir, "raw_samples"))


def package_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each query's CPU time through the package and class hierarchy."""
    return hotspots.package_rollup(read_table(spark, data_dir, "profile_samples"))


def overload_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short function names that map to multiple signatures."""
    return hotspots.overload_breakdown(read_table(spark, data_dir, "profile_samples"))


def utilization_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU time by tier for every combination of query, test and module."""
    return utilization.utilization_cube(read_table(spark, data_dir, "profile_samples"))


def parallelization_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the functions that lose the most wall time to poor parallelism in each series."""
    return utilization.parallelization_gains(
        read_table(spark, data_dir, "profile_samples")
    )


def wall_time_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each frame's estimated wall time with its measured duration."""
    tables = read_tables(spark, data_dir, "raw_samples", "frame_marks")
    return utilization.wall_time_error(*tables)


def thread_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CPU time imbalance across threads in each frame."""
    return utilization.thread_imbalance(read_table(spark, data_dir, "raw_samples"))


def most_skewed_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's twenty functions with the most skewed CPU time across iterations."""
    return variability.most_skewed_functions(
        read_table(spark, data_dir, "profile_samples")
    )


def function_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's range, quartiles and standard deviation across iterations."""
    return variability.function_spread(read_table(spark, data_dir, "profile_samples"))


def slowest_iteration_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the functions responsible for each series' slowest iteration."""
    return variability.slowest_iteration_causes(
        read_table(spark, data_dir, "profile_samples")
    )


def noise_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the functions that contribute most to each series' variance across iterations."""
    return variability.noise_sources(read_table(spark, data_dir, "profile_samples"))


def warmup_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions that cost far more in the first iteration than in later ones."""
    return variability.warmup_functions(read_table(spark, data_dir, "profile_samples"))


def drifting_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions that get steadily slower or faster, e.g. due to leaks or growing caches."""
    return variability.drifting_functions(
        read_table(spark, data_dir, "profile_samples")
    )


def intermittent_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions that appear in only some iterations."""
    return variability.intermittent_functions(
        read_table(spark, data_dir, "profile_samples")
    )


def series_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' repeatability and estimate the number of iterations it needs."""
    return stability.series_stability(read_table(spark, data_dir, "profile_samples"))


def outlier_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier iterations in each series as candidates for a rerun."""
    return stability.outlier_iterations(read_table(spark, data_dir, "profile_samples"))


def steady_state_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the iteration at which each series reaches steady state."""
    return stability.steady_state_start(read_table(spark, data_dir, "profile_samples"))


def baseline_function_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test with its query's baseline (first) test, per function."""
    return comparisons.baseline_function_changes(
        read_table(spark, data_dir, "profile_samples")
    )


def significant_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions with a statistically significant slowdown since the previous test."""
    return comparisons.significant_regressions(
        read_table(spark, data_dir, "profile_samples")
    )


def parallelism_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions that lose wall time by using fewer cores than in the previous test."""
    return comparisons.parallelism_regressions(
        read_table(spark, data_dir, "profile_samples")
    )


def rank_tests_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tests by cost relative to other tests of the same queries."""
    return comparisons.rank_tests_by_cost(
        read_table(spark, data_dir, "profile_samples")
    )


def function_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the test at which each major function's cost shifted most."""
    return comparisons.function_change_points(
        read_table(spark, data_dir, "profile_samples")
    )


def daily_query_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's daily cost with the preceding week."""
    tables = read_tables(spark, data_dir, "profiler_runs", "raw_samples")
    return comparisons.daily_query_trend(*tables)


def query_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise profile similarity to identify redundant queries in the suite."""
    return similarity.query_similarity(read_table(spark, data_dir, "profile_samples"))


def approx_nearest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' approximate nearest neighbour by the set of functions it ran."""
    return neighbours.approx_nearest_series(
        read_table(spark, data_dir, "profile_samples")
    )


def comoving_function_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group functions whose CPU times are positively correlated."""
    return comovement.correlated_function_groups(
        read_table(spark, data_dir, "profile_samples")
    )


def metric_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each series for duplicates, missing values or iterations, and tiers above the total."""
    return audits.metric_quality_audit(read_table(spark, data_dir, "profile_samples"))


def extraction_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each run's CPU time extraction retains, and why the rest is dropped."""
    tables = read_tables(spark, data_dir, "profiler_runs", "raw_samples")
    return audits.extraction_loss_audit(*tables)


def frame_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's planned iterations with the frames actually sampled and marked."""
    tables = read_tables(spark, data_dir, "profiler_runs", "raw_samples", "frame_marks")
    return audits.frame_completeness(*tables)


def recover_unframed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples without a frame tag to the frame active at their timestamp."""
    tables = read_tables(spark, data_dir, "raw_samples", "frame_marks")
    return recovery.recover_unframed_samples(*tables)


def approx_distinct_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct functions per frame domain and day from stored sketches."""
    path = scratch_path(spark, "sketches")
    sketches.store_function_sketches(read_table(spark, data_dir, "raw_samples"), path)
    return sketches.approx_distinct_functions(spark, path)


def approx_function_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each function's median and tail CPU time per iteration."""
    return sketches.approx_function_quantiles(
        read_table(spark, data_dir, "profile_samples")
    )


def approx_heavy_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions that account for at least 0.5% of all sampled CPU time."""
    return sketches.approx_heavy_functions(read_table(spark, data_dir, "raw_samples"))


def thinned_sample_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CPU time by module from a stored random 10% subset of the raw samples."""
    raw_samples = read_table(spark, data_dir, "raw_samples")
    return sketches.downsampled_profile(raw_samples, scratch_path(spark, "thinned"))


def concurrent_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each frame overlapped with other runs, and with how many."""
    return concurrency.concurrent_run_overlap(
        read_table(spark, data_dir, "frame_marks")
    )


def query_phase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report core usage and the top function in each tenth of a query's iteration duration."""
    return phases.query_phase_profile(
        *read_tables(spark, data_dir, "raw_samples", "frame_marks")
    )


def reduced_benchmark_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small, low-cost set of queries that covers every hot function."""
    return suite.reduced_benchmark_suite(read_table(spark, data_dir, "profile_samples"))
