"""Entry points that run individual operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from framewise.functions import vectors
from framewise.operators import filters, iterations, runs, validation, wide
from framewise.schema import METRICS, REPORT_KEYS, SERIES_FUNCTION_KEYS
from framewise.selection import SELECTED_DAY, EXCLUDED_QUERIES, SELECTED_QUERIES
from framewise.sources.file_tree import list_files
from framewise.sources.scratch import stage
from framewise.sources.tables import read_table


def _read_profile_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_samples")


def _read_profiler_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiler_runs")


def _totals_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    samples = _read_profile_samples(spark, data_dir)
    return iterations.sum_by_function(samples), iterations.iteration_counts(samples)


def _build_wide_result(spark: SparkSession, data_dir: str, *metrics: str) -> DataFrame:
    totals, counts = _totals_and_counts(spark, data_dir)
    vectors_df = iterations.iteration_vectors(totals, counts, metrics)
    return wide.side_by_side(
        iterations.summarize_vectors(vectors_df, metrics), counts, metrics
    )


def parse_run_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the query, test and iteration count from each run directory name."""
    return runs.parse_run_names(_read_profiler_runs(spark, data_dir))


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the run directories, flagging unparseable names and series run more than once."""
    return runs.run_catalog(_read_profiler_runs(spark, data_dir))


def filter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the profiler directory listing to the selected day."""
    return filters.filter_runs(_read_profiler_runs(spark, data_dir), SELECTED_DAY)


def expand_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and planned iteration, with its report path."""
    planned = runs.expand_iterations(
        runs.usable_runs(_read_profiler_runs(spark, data_dir))
    )
    return planned.select("run_name", *REPORT_KEYS, "report_path")


def filter_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw samples to code compiled or generated by the JVM."""
    return filters.filter_modules(read_table(spark, data_dir, "raw_samples"))


def select_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw samples of planned iterations, tagged with query, test and iteration."""
    catalog = runs.usable_runs(_read_profiler_runs(spark, data_dir)).select(
        *runs.RUN_COLUMNS
    )
    return runs.select_frames(read_table(spark, data_dir, "raw_samples"), catalog)


def filter_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter archived samples to queries that are selected and not excluded."""
    return filters.filter_queries(
        _read_profile_samples(spark, data_dir), SELECTED_QUERIES, EXCLUDED_QUERIES
    )


def filter_min_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep archived samples with CPU time above the noise threshold."""
    return filters.filter_min_cpu(_read_profile_samples(spark, data_dir))


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and metric columns from the archive."""
    return filters.select_metrics(_read_profile_samples(spark, data_dir))


def sum_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric per function and iteration."""
    return iterations.sum_by_function(_read_profile_samples(spark, data_dir))


def add_wall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric per function and iteration, and add the wall time estimate."""
    return iterations.add_wall_time(sum_by_function(spark, data_dir))


def iteration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the iteration count of each series."""
    return iterations.iteration_counts(_read_profile_samples(spark, data_dir))


def iteration_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each function's six metrics into arrays with one element per iteration."""
    return iterations.iteration_vectors(*_totals_and_counts(spark, data_dir))


def summarize_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and skewness of the six metrics per function."""
    return iterations.summarize_iterations(*_totals_and_counts(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and skewness of the six metrics and wall time per function."""
    return iterations.profile_report(_read_profile_samples(spark, data_dir))


def array_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each function's CPU times."""
    vectors_df = iterations.cpu_vectors(_read_profile_samples(spark, data_dir))
    return vectors_df.select(
        *SERIES_FUNCTION_KEYS, vectors.array_mean("cpu_times").alias("average")
    )


def array_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample skewness of each function's CPU times."""
    vectors_df = iterations.cpu_vectors(_read_profile_samples(spark, data_dir))
    return vectors_df.select(
        *SERIES_FUNCTION_KEYS, vectors.array_skewness("cpu_times").alias("skew")
    )


def register_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and skewness of each function's CPU times using registered SQL functions."""
    vectors.register_sql_functions(spark)
    return spark.sql(
        """
        SELECT query_name, test_id, function_full,
               array_mean(cpu_times) AS average, array_skewness(cpu_times) AS skew
        FROM {lined_up}
        """,
        lined_up=iterations.cpu_vectors(_read_profile_samples(spark, data_dir)),
    )


def align_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each function's CPU time by iteration, leaving missing values null."""
    return wide.align_iterations(*_totals_and_counts(spark, data_dir), ["cpu_time"])


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each function's CPU time by iteration, filling missing values with 0."""
    return wide.fill_missing(align_iterations(spark, data_dir))


def drop_tier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide result for all six metrics, then drop the tier columns."""
    aligned = wide.align_iterations(*_totals_and_counts(spark, data_dir), METRICS)
    return wide.drop_tier_columns(wide.add_statistics(wide.fill_missing(aligned)))


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide CPU time result with its columns sorted by name."""
    return wide.order_columns(_build_wide_result(spark, data_dir, "cpu_time"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the wide CPU time result."""
    return wide.preview(order_columns(spark, data_dir))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are exact duplicates of another report."""
    return validation.duplicate_reports(read_table(spark, data_dir, "report_files"))
