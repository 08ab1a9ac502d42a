"""Preconfigured batch jobs that read a data directory and write any output to scratch space."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, when

from framewise.operators.filters import select_metrics
from framewise.operators.iterations import add_wall_time, sum_by_function
from framewise.operators.runs import usable_runs
from framewise.plans import analysis, extraction, workflow
from framewise.plans.analysis import CPU_AND_WALL_TIME, CPU_TIME_ONLY
from framewise.schema import FUNCTION_COLUMN, METRICS, SERIES_KEYS, SERIES_FUNCTION_KEYS
from framewise.selection import (
    SELECTED_DAY,
    EXCLUDED_QUERIES,
    REANALYZED_QUERIES,
    SECOND_DELIVERY_START,
    SELECTED_QUERIES,
)
from framewise.sources import reports
from framewise.sources.scratch import scratch_path
from framewise.sources.tables import read_table, read_tables

_STATISTICS = ("avg_cpu_time", "skew_cpu_time", "avg_wall_time", "skew_wall_time")


def _read_runs_and_samples(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "profiler_runs", "raw_samples")


def extract_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one day's runs as a report tree, and return the report lines."""
    target = scratch_path(spark, "reports")
    return extraction.extract_reports(
        *_read_runs_and_samples(spark, data_dir), target, SELECTED_DAY
    ).lines


def extract_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports planned for one day's extraction, with collisions flagged."""
    inputs = _read_runs_and_samples(spark, data_dir)
    target = scratch_path(spark, "reports")
    return extraction.extract_reports(
        *inputs, target, SELECTED_DAY, dry_run=True
    ).planned


def extraction_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiler folder entry's planned reports or skip reason for one day."""
    listing = read_table(spark, data_dir, "profiler_runs")
    return extraction.extraction_decisions(
        listing, SELECTED_DAY, exclude=EXCLUDED_QUERIES
    )


def extract_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report tree for every date, and return the manifest."""
    target = scratch_path(spark, "reports")
    return extraction.extract_all_dates(
        *_read_runs_and_samples(spark, data_dir), target
    )


def select_listed_query_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw samples of the selected queries, tagged with query, test and iteration."""
    inputs = _read_runs_and_samples(spark, data_dir)
    return extraction.select_samples(*inputs, SELECTED_QUERIES, EXCLUDED_QUERIES)


def runs_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, analyse and publish one day's runs, and return the statistics."""
    root = scratch_path(spark, "reports")
    published = workflow.runs_to_results(
        *_read_runs_and_samples(spark, data_dir), root, SELECTED_DAY
    )
    return published.result.select(*SERIES_FUNCTION_KEYS, "n_iterations", *_STATISTICS)


def supersede_rerun_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs into one tree in two batches, and summarise each series' published result."""
    (listing, samples), root = _read_runs_and_samples(spark, data_dir), scratch_path(
        spark, "reports"
    )
    in_second_batch = col("modified_at") >= SECOND_DELIVERY_START
    for batch in (listing.filter(~in_second_batch), listing.filter(in_second_batch)):
        workflow.deliver_runs(batch, samples, root, CPU_TIME_ONLY)
    state = when(bool_and(in_second_batch), "added").when(
        bool_or(in_second_batch), "replaced"
    )
    runs = usable_runs(listing).filter("n_iterations >= 1")
    states = runs.groupBy(*SERIES_KEYS).agg(state.otherwise("kept").alias("state"))
    published = workflow.published_runs(spark, root).join(states, list(SERIES_KEYS))
    return published.select(*SERIES_KEYS, "run_name", "state", "n_rows", "totals")


def export_report_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as a report tree, then read it back and return the valid lines."""
    root = scratch_path(spark, "reports")
    report_files = reports.write_report_tree(
        read_table(spark, data_dir, "profile_samples"), root
    )
    return reports.select_valid_lines(reports.read_reports(report_files, root))


def side_by_side_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's results as one wide table, with wall time and without tiers."""
    samples = read_table(spark, data_dir, "profile_samples")
    return analysis.analyze_samples(samples, CPU_AND_WALL_TIME).side_by_side()
