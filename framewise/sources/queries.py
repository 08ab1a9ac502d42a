"""Queries that run the readers and writers on a data folder. Output goes to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from framewise.operators.iterations import (
    iteration_counts,
    iteration_vectors,
    sum_by_function,
    summarize_vectors,
)
from framewise.operators.validation import report_statuses
from framewise.schema import METRICS, REPORT_KEYS
from framewise.sources import reports
from framewise.sources.scratch import scratch_path
from framewise.sources.tables import read_table


def parse_report_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series, iteration and role of every file that belongs to a series."""
    paths = read_table(spark, data_dir, "report_files").select("file_path")
    return reports.parse_report_paths(paths)


def write_report_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as a report tree, and return each report's status and line count."""
    root = scratch_path(spark, "reports")
    written_files = reports.write_report_tree(
        read_table(spark, data_dir, "profile_samples"), root
    )
    statuses = report_statuses(reports.read_reports(written_files, root))
    return statuses.select("file_path", *REPORT_KEYS, "status", "n_lines")
