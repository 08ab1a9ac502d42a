"""Analysis pipeline: aggregate reports and publish one result per series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, when

from framewise.functions.paths import SUCCESS_MARKER
from framewise.operators import wide
from framewise.operators.filters import (
    filter_min_cpu,
    filter_queries,
    require_columns,
    select_metrics,
)
from framewise.operators.iterations import (
    add_wall_time,
    cpu_vectors,
    iteration_counts,
    iteration_vectors,
    sum_by_function,
    summarize_vectors,
)
from framewise.operators.relational import null_safe_join, top_k_per_group
from framewise.operators.validation import find_problems
from framewise.plans.audit import write_audit
from framewise.schema import (
    FUNCTION_COLUMN,
    METRICS,
    SERIES_KEYS,
    SERIES_FUNCTION_KEYS,
    TIER_DIVISORS,
    TIERS,
)
from framewise.sources.reports import (
    select_valid_lines,
    prune_line_columns,
    parse_report_paths,
    read_reports,
)
from framewise.sources.results import describe_results, result_columns, write_results
from framewise.sources.scratch import stage
from framewise.sources.series_runs import (
    current_files,
    list_current_files,
    with_unfinished_extractions,
)

SKIPPED_SERIES = "skipped_series"


@dataclass(frozen=True)
class AnalysisOptions:
    """Input filters and output column options for an analysis.

    Attributes:
        include: The queries to analyse; all if empty.
        wall_time: Whether to add the wall time estimate.
        drop_tiers: Whether to exclude the five utilisation tiers from the result.
        metrics: The metrics to analyse. Must include the tiers used for wall time, if enabled.
        divisors: The number of cores assumed busy in each tier.
        min_cpu: If set, lines with CPU time at or below this value are dropped before aggregation.
    """

    include: Sequence[str] = ()
    wall_time: bool = False
    drop_tiers: bool = False
    metrics: Sequence[str] = METRICS
    divisors: Mapping[str, float] = field(default_factory=TIER_DIVISORS.copy)
    min_cpu: float | None = None

    def __post_init__(self) -> None:
        if self.wall_time:
            require_columns(self.metrics, list(self.divisors), "Wall time")

    @property
    def result_metrics(self) -> list[str]:
        """The metrics included in the result."""
        selected = [
            metric
            for metric in self.metrics
            if not (self.drop_tiers and metric in TIERS)
        ]
        return [*selected, "wall_time"] if self.wall_time else selected

    @property
    def needed_metrics(self) -> list[str]:
        """The input metrics required to compute the result."""
        required = {*self.result_metrics, *(self.divisors if self.wall_time else ())}
        return [metric for metric in self.metrics if metric in required]


ALL_METRICS = AnalysisOptions()
CPU_TIME_ONLY = AnalysisOptions(drop_tiers=True)
CPU_AND_WALL_TIME = AnalysisOptions(wall_time=True, drop_tiers=True)


@dataclass(frozen=True)
class Analysis:
    """Analysis results for multiple series, with methods to inspect and publish them.

    Attributes:
        metrics: The metrics included in the result.
        series: The analysed series, with n_iterations.
        result: One row per series and function. Each metric is an array of per-iteration values,
            accompanied by ``avg_<metric>`` and ``skew_<metric>``.
        problems: Validation problems of the skipped series; None if the input was a table.
        files: The path and size of the result files; None until they are published.
    """

    metrics: Sequence[str]
    series: DataFrame
    result: DataFrame
    problems: DataFrame | None = None
    files: DataFrame | None = None

    def publish(self, root: str) -> "Analysis":
        """Overwrite the result files under ``root`` for the analysed series only."""
        result = stage(self.result)
        files = write_results(result, self.series, self.metrics, root)
        return replace(self, result=result, files=files)

    def side_by_side(self) -> DataFrame:
        """Return all results as one wide table, using the result files' column names and order."""
        return wide.order_columns(
            wide.side_by_side(self.result, self.series, self.metrics)
        )

    def schemas(self) -> DataFrame:
        """Return column_no, column_name and column_type for each series and result column."""
        return result_columns(self.series, self.metrics).drop("n_iterations")

    def show_schemas(self) -> None:
        """Print the result schema for each distinct iteration count."""
        columns = result_columns(
            self.series.groupBy("n_iterations").count(), self.metrics
        )
        rows = columns.orderBy("n_iterations", "column_no").toLocalIterator()
        for (n_iterations, n_series), schema in groupby(rows, key=lambda row: row[:2]):
            schema_str = ", ".join(
                f"{row.column_name} {row.column_type}" for row in schema
            )
            print(f"{n_series} series of {n_iterations} iterations: {schema_str}")

    def preview(self, n: int = wide.PREVIEW_ROWS) -> DataFrame:
        """Return the first ``n`` rows per series by function name, with row_no and n_columns."""
        top_rows = top_k_per_group(
            self.result, SERIES_KEYS, [FUNCTION_COLUMN], n, "row_no"
        )
        return top_rows.withColumn(
            "n_columns", 1 + len(self.metrics) * (col("n_iterations") + 2)
        )


def _build_iteration_vectors(
    lines: DataFrame, counts: DataFrame, options: AnalysisOptions
) -> DataFrame:
    """Build the iteration vectors, using a fast path that saves a shuffle for CPU time only."""
    if options.result_metrics == ["cpu_time"]:
        vectors = cpu_vectors(lines, counts=counts)
        return vectors.selectExpr(
            *SERIES_FUNCTION_KEYS, "n_iterations", "cpu_times AS cpu_time"
        )
    totals = sum_by_function(lines, options.needed_metrics)
    if options.wall_time:
        totals = add_wall_time(totals, options.divisors)
    return iteration_vectors(totals, counts, options.result_metrics)


def analyze_samples(
    samples: DataFrame,
    options: AnalysisOptions = ALL_METRICS,
    counts: DataFrame | None = None,
) -> Analysis:
    """Analyse report lines.

    Pass ``counts`` if the series and their iteration counts cannot be inferred from the lines.
    """
    if counts is None:
        counts = iteration_counts(samples)
    samples = filter_queries(samples, options.include)
    counts = filter_queries(counts, options.include)
    if options.min_cpu is not None:
        samples = filter_min_cpu(samples, options.min_cpu)
    lines = select_metrics(
        samples.filter(col("iteration") >= 1), options.needed_metrics
    )
    metrics = options.result_metrics
    return Analysis(
        metrics,
        counts,
        summarize_vectors(_build_iteration_vectors(lines, counts, options), metrics),
    )


def _analyze_series(
    parsed: DataFrame, series: DataFrame, problems: DataFrame, options: AnalysisOptions
) -> Analysis:
    return replace(
        analyze_samples(select_valid_lines(parsed), options, series), problems=problems
    )


def _validate_and_stage(
    listing: DataFrame, parsed: DataFrame, options: AnalysisOptions, root: str | None
) -> tuple[DataFrame, DataFrame]:
    """Validate the parsed reports, staging the required columns and any problems found."""
    parsed = stage(
        prune_line_columns(
            parsed, [FUNCTION_COLUMN, "cpu_time", *options.needed_metrics]
        )
    )
    problems = find_problems(listing, parsed)
    if root is not None:
        problems = with_unfinished_extractions(problems, root)
    return parsed, stage(filter_queries(problems, options.include))


def _write_skipped_audit(
    problems: DataFrame, root: str, include: Sequence[str]
) -> None:
    def select_other_queries(existing_audit: DataFrame) -> DataFrame:
        return filter_queries(existing_audit, exclude=include)

    write_audit(
        problems, root, SKIPPED_SERIES, keep=select_other_queries if include else None
    )


def analyze_reports(
    listing: DataFrame,
    parsed: DataFrame,
    options: AnalysisOptions = ALL_METRICS,
    root: str | None = None,
) -> Analysis:
    """Analyse a tree's parsed reports, skipping series that fail validation.

    A series with an unexpected file, a corrupt report or a missing iteration is skipped entirely,
    because zero filling would make missing lines look like idle functions. Series with an
    incomplete extraction under ``root`` are also skipped.
    """
    parsed, problems = _validate_and_stage(listing, parsed, options, root)
    counts = iteration_counts(parsed.filter(col("line_no") == 0))
    valid_series = null_safe_join(counts, problems, SERIES_KEYS, "left_anti")
    return _analyze_series(parsed, valid_series, problems, options)


def analyze_report_tree(
    spark: SparkSession,
    root: str,
    options: AnalysisOptions = ALL_METRICS,
    output_root: str | None = None,
    dry_run: bool = False,
) -> Analysis:
    """Validate and analyse the reports under ``root``, and publish the results.

    Results are written to each series' folder, or to the same layout under ``output_root``.
    Skipped series are recorded in ``audit/skipped_series`` under the same root, preserving existing
    entries for queries that are not included. A dry run publishes nothing.
    """
    listing = stage(list_current_files(spark, root, options.include))
    analysis = analyze_reports(listing, read_reports(listing, root), options, root)
    if dry_run:
        return analysis
    _write_skipped_audit(analysis.problems, output_root or root, options.include)
    return analysis.publish(output_root or root)


def _series_states(listing: DataFrame, problems: DataFrame) -> DataFrame:
    role = col("role")
    modified_at = col("modified_at")
    is_marker = (role == "output") & col("file_path").endswith(f"/{SUCCESS_MARKER}")
    series = (
        parse_report_paths(listing)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("iteration").alias("n_iterations"),
            F.max(when(role == "report", modified_at)).alias("reported_at"),
            F.max(when(is_marker, modified_at)).alias("finished_at"),
            bool_or(role == "output").alias("has_output"),
        )
        .filter(isnotnull("n_iterations"))
    )
    state = (
        when(isnotnull("count"), "rejected")
        .when(col("finished_at") >= col("reported_at"), "done")
        .when(isnotnull("finished_at"), "stale")
        .when(col("has_output"), "partial")
        .otherwise("new")
    )
    joined = series.join(
        problems.groupBy(*SERIES_KEYS).count(), list(SERIES_KEYS), "left"
    )
    return joined.select(*SERIES_KEYS, state.alias("state"), "n_iterations")


def resume_analysis(
    spark: SparkSession,
    root: str,
    options: AnalysisOptions = ALL_METRICS,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Analyse only the series under ``root`` whose result is missing, incomplete or stale.

    Returns each series' initial state (rejected, done, stale, partial or new), and n_rows for the
    results written by this call. A result is done if its ``_SUCCESS`` marker, which is written
    last, is no older than any report. Pass a ``listing`` if an inventory of the tree exists, or if
    the tree was copied without preserving modification times.
    """
    if listing is None:
        listing = stage(list_current_files(spark, root, options.include))
    else:
        listing = current_files(listing, root)
    parsed, problems = _validate_and_stage(
        listing, read_reports(listing, root), options, root
    )
    _write_skipped_audit(problems, root, options.include)
    states = stage(filter_queries(_series_states(listing, problems), options.include))
    pending_series = states.filter(col("state").isin("stale", "partial", "new")).drop(
        "state"
    )
    pending_reports = null_safe_join(parsed, pending_series, SERIES_KEYS, "left_semi")
    published = _analyze_series(
        pending_reports, pending_series, problems, options
    ).publish(root)
    row_counts = describe_results(published.files, root).select(*SERIES_KEYS, "n_rows")
    return states.join(row_counts, list(SERIES_KEYS), "left")
