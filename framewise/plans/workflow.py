"""End-to-end workflow: extract reports, analyse them and publish the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
)

from framewise.functions.paths import result_path
from framewise.operators.filters import filter_queries
from framewise.operators.relational import (
    null_safe_join,
    top_k_per_group,
    with_computed_columns,
)
from framewise.operators.runs import usable_runs
from framewise.operators.wide import iteration_header
from framewise.plans.analysis import (
    CPU_AND_WALL_TIME,
    SKIPPED_SERIES,
    Analysis,
    AnalysisOptions,
    analyze_reports,
)
from framewise.plans.audit import write_audit
from framewise.plans.extraction import extract_reports, report_lines, write_runs
from framewise.schema import SERIES_KEYS
from framewise.sources.file_tree import find_files
from framewise.sources.reports import find_reports, read_reports
from framewise.sources.results import read_result_cells
from framewise.sources.scratch import stage
from framewise.sources.series_runs import PUBLISHED, record_runs, series_runs

# Ordering columns for the runs of a series. The run with the highest values is the current one.
RUN_VERSION = ("modified_at", "run_name")


def _analyze_and_publish(
    report_files: DataFrame, root: str, options: AnalysisOptions
) -> Analysis:
    """Analyse and publish the given reports, preserving other series' results and audit entries."""

    def select_other_series(existing_audit: DataFrame) -> DataFrame:
        return null_safe_join(
            existing_audit,
            find_reports(report_files).select(*SERIES_KEYS),
            SERIES_KEYS,
            "left_anti",
        )

    analysis = analyze_reports(report_files, read_reports(report_files, root), options)
    write_audit(analysis.problems, root, SKIPPED_SERIES, keep=select_other_series)
    return analysis.publish(root)


def runs_to_results(
    listing: DataFrame,
    raw_samples: DataFrame,
    root: str,
    pattern: str = "",
    options: AnalysisOptions = CPU_AND_WALL_TIME,
    exclude: Sequence[str] = (),
) -> Analysis:
    """Write reports and results under ``root`` for the runs that match the pattern.

    The analysis reads only the reports written by this extraction, and every file is replaced
    atomically. Restarting after any stage therefore produces the same tree.
    """
    report_files = extract_reports(
        listing, raw_samples, root, pattern, options.include, exclude
    ).files
    return _analyze_and_publish(report_files, root, options)


def deliver_runs(
    listing: DataFrame,
    raw_samples: DataFrame,
    root: str,
    options: AnalysisOptions = CPU_AND_WALL_TIME,
) -> Analysis:
    """Incrementally update the reports and results under ``root`` with newly listed runs.

    A series' latest run with at least one iteration fully replaces the previous one. Other series
    are unchanged. A run is complete only once its result is published, so the operation is
    idempotent: a retry finishes any interrupted work and otherwise changes nothing.
    """
    runs = filter_queries(usable_runs(listing), options.include).filter(
        "n_iterations >= 1"
    )
    latest = top_k_per_group(
        runs, SERIES_KEYS, [desc(column) for column in RUN_VERSION], 1, "place"
    )
    version = struct(*RUN_VERSION)
    existing = series_runs(listing.sparkSession, root).read()
    existing = existing.select(*SERIES_KEYS, version.alias("known"), "progress")
    is_unpublished = (version == col("known")) & (col("progress") != PUBLISHED)
    is_pending = isnull("known") | (version > col("known")) | is_unpublished
    pending = stage(
        latest.join(existing, list(SERIES_KEYS), "left")
        .filter(is_pending)
        .select(*runs.columns)
    )

    report_files = write_runs(pending, stage(report_lines(raw_samples, pending)), root)
    analysis = _analyze_and_publish(report_files, root, options)
    record_runs(pending, root, PUBLISHED)
    return analysis


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return each published series' run name, result row count and per-iteration CPU totals."""
    runs = series_runs(spark, root).read().filter(col("progress") == PUBLISHED)
    cells = read_result_cells(
        find_files(runs.select(result_path().alias("file_path")), root), root
    )
    iteration = regexp_extract(
        "column_name", f"^{iteration_header('cpu_time', '([0-9]+)')}$", 1
    )
    # Aggregate first, so that each column name is parsed once per file rather than once per cell.
    column_totals = cells.groupBy(*SERIES_KEYS, "column_name").agg(
        count("*").alias("n_rows"), F.sum("cell").alias("total")
    )
    result_stats = (
        with_computed_columns(column_totals, iteration=iteration.try_cast("int"))
        .filter(isnotnull("iteration"))
        .groupBy(*SERIES_KEYS, "n_rows")
        .agg(
            sort_array(collect_list(struct("iteration", "total")))["total"].alias(
                "totals"
            )
        )
    )
    return runs.join(result_stats, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS,
        "run_name",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        coalesce("totals", array_repeat(lit(0.0), "n_iterations")).alias("totals"),
    )
