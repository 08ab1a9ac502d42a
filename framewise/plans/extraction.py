"""Extraction pipeline: build a tree of per-iteration reports from profiler runs and raw samples."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
    xxhash64,
)

from framewise.functions.metrics import total
from framewise.functions.names import run_date
from framewise.functions.paths import SUCCESS_MARKER, report_path
from framewise.functions.vectors import one_to
from framewise.operators.filters import filter_modules, filter_queries, filter_runs
from framewise.operators.relational import (
    broadcast_if_small,
    null_safe_join,
    with_group_aggregates,
)
from framewise.operators.runs import (
    RUN_COLUMNS,
    expand_iterations,
    parse_run_names,
    select_frames,
    usable_runs,
)
from framewise.plans.audit import write_audit
from framewise.schema import (
    FRAME_KEYS,
    FUNCTION_COLUMN,
    METRICS,
    REPORT_KEYS,
    SERIES_KEYS,
)
from framewise.sources.file_tree import find_files
from framewise.sources.folder import open_folder
from framewise.sources.reports import write_reports
from framewise.sources.scratch import scratch_path, stage
from framewise.sources.series_runs import EXTRACTED, EXTRACTING, record_runs
from framewise.sources.tables import overwrite_partitions

SAMPLE_COLUMNS = ("run_name", *REPORT_KEYS, "module_name", FUNCTION_COLUMN, *METRICS)
MANIFEST_COLUMNS = {
    "report_path": "string",
    "run_date": "string",
    "run_name": "string",
    "iteration": "int",
    "n_lines": "bigint",
    "cpu_time": "double",
}


@dataclass(frozen=True)
class Extraction:
    """The output of an extraction, or the planned output of a dry run.

    Attributes:
        planned: One row per matching run and iteration, with its report_path. The report is skipped
            if ``collides`` is true, because another run would write to the same series.
        rejected: The matching directories that were rejected, with the reason.
        lines: The report lines.
        files: The path and size of the written reports; None after a dry run.
    """

    planned: DataFrame
    rejected: DataFrame
    lines: DataFrame
    files: DataFrame | None = None


def select_samples(
    listing: DataFrame,
    raw_samples: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the unaggregated samples for the selected queries' reports, with their report keys."""
    runs = filter_queries(usable_runs(listing), include, exclude)
    return select_frames(filter_modules(raw_samples), runs).select(*SAMPLE_COLUMNS)


def _with_rejection_reason(runs: DataFrame, unique_keys: Sequence[str]) -> DataFrame:
    """Add each run's rejection reason, if any. Runs with conflicting reports are all rejected."""
    counted = with_group_aggregates(
        runs, [*unique_keys, "usable"], count("*").alias("n_runs")
    )
    reason = when(~col("usable"), "missing_token").when(
        col("n_runs") > 1, "shared_series"
    )
    return counted.withColumn("reason", reason)


def _rejected_runs(validated_runs: DataFrame) -> DataFrame:
    return validated_runs.filter(isnotnull("reason")).select("run_name", "reason")


def _sum_samples(raw_samples: DataFrame, runs: DataFrame) -> DataFrame:
    sums = (
        filter_modules(raw_samples)
        .filter(col("frame") >= 1)
        .groupBy(*FRAME_KEYS, "module_name", FUNCTION_COLUMN)
        .agg(
            *(F.sum(metric).alias(metric) for metric in METRICS),
            total("cpu_time").alias("measured_cpu_time"),
        )
    )
    return select_frames(sums, runs).withColumn("report_path", report_path())


def report_lines(raw_samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum samples by iteration, module and function for a materialised table of runs.

    Samples from other runs are filtered out before aggregation. A NaN sample propagates to its
    line's sum, so measured_cpu_time also provides the sum excluding NaN samples.
    """
    run_hashes = broadcast_if_small(runs.select(xxhash64("run_name").alias("wanted")))
    samples = raw_samples.join(
        run_hashes, expr("xxhash64(run_name) = wanted"), "left_semi"
    )
    return _sum_samples(samples, runs)


def write_runs(runs: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Write the runs' reports, overwriting those of earlier runs, and return the written files.

    Each run must belong to a different series. Progress is recorded before and after the write, so
    that readers never mix reports from two runs.
    """
    record_runs(runs, target, EXTRACTING)
    files = write_reports(expand_iterations(runs), lines, target)
    record_runs(runs, target, EXTRACTED)
    return files


def extraction_decisions(
    listing: DataFrame,
    pattern: str = "",
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the `extract_reports` outcome and planned report_paths for each listing entry.

    The outcomes, in order of precedence, are not_directory, no_match, excluded (by ``include`` or
    ``exclude``), bad_name, shared_series and planned.
    """
    entries = parse_run_names(
        listing.selectExpr("run_name", "is_dir AS is_run", "true AS is_dir")
    )
    query = col("query_name")
    is_excluded = query.isin(list(exclude)) | (
        ~query.isin(*include) if include else lit(False)
    )
    outcome = (
        when(~col("is_run"), "not_directory")
        .when(~col("run_name").rlike(pattern), "no_match")
        .when(is_excluded, "excluded")
        .when(~col("usable"), "bad_name")
        .otherwise("planned")
    )
    classified = with_group_aggregates(
        entries.withColumn("outcome", outcome),
        [*SERIES_KEYS, "outcome"],
        count("*").alias("n_runs"),
    )
    has_collision = (col("outcome") == "planned") & (col("n_runs") > 1)
    outcome = when(has_collision, "shared_series").otherwise(col("outcome"))
    iterations = one_to(when(outcome == "planned", col("n_iterations")).otherwise(0))
    paths = transform(iterations, report_path).alias("report_paths")
    return classified.select("run_name", outcome.alias("outcome"), paths)


def extract_reports(
    listing: DataFrame,
    raw_samples: DataFrame,
    target: str,
    pattern: str = "",
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    dry_run: bool = False,
) -> Extraction:
    """Write ``<target>/<query>/test<id>/it<i>.csv`` for the runs whose name matches the pattern.

    A planned iteration without samples gets a header-only report, so that the analysis counts it.
    Rejected runs are recorded in ``<target>/audit/rejected_runs``. A rerun overwrites its planned
    reports. Any extra reports from an earlier run remain in the folder but are ignored.
    """
    matching = parse_run_names(filter_runs(listing, pattern))
    selected = filter_queries(matching.filter("usable"), include, exclude)
    runs = _with_rejection_reason(
        selected.unionByName(matching.filter("NOT usable")), SERIES_KEYS
    )
    if not dry_run:
        runs = stage(runs)
    planned = expand_iterations(runs.filter("usable")).select(
        "run_name", *REPORT_KEYS, "report_path", isnotnull("reason").alias("collides")
    )
    accepted = runs.filter(isnull("reason")).select(*RUN_COLUMNS, "modified_at")
    samples = filter_queries(
        filter_runs(raw_samples, pattern), include, exclude, "frame_domain"
    )
    lines = _sum_samples(samples, accepted).select("report_path", *SAMPLE_COLUMNS)
    if dry_run:
        return Extraction(planned, _rejected_runs(runs), lines)

    def select_other_runs(existing_audit: DataFrame) -> DataFrame:
        return existing_audit.join(runs, "run_name", "left_anti")

    lines = stage(lines)
    write_audit(_rejected_runs(runs), target, "rejected_runs", keep=select_other_runs)
    return Extraction(
        planned, _rejected_runs(runs), lines, write_runs(accepted, lines, target)
    )


def _prefix_paths_with_date(reports: DataFrame) -> DataFrame:
    return reports.withColumn("report_path", concat_ws("/", "run_date", "report_path"))


def _filter_unfinished_runs(runs: DataFrame, target: str) -> DataFrame:
    """Return the runs whose date has no ``_SUCCESS`` marker."""
    runs_with_paths = runs.withColumn(
        "file_path", concat("run_date", lit(f"/{SUCCESS_MARKER}"))
    )
    markers = find_files(runs_with_paths.select("file_path").distinct(), target)
    return null_safe_join(runs_with_paths, markers, ["file_path"], "left_anti").drop(
        "file_path"
    )


def _iter_date_batches(runs: DataFrame, size: int) -> Iterator[list[str]]:
    """Yield the distinct run dates in ascending order, fetching at most ``size`` per batch."""
    dates, last_date = runs.select("run_date").distinct().orderBy("run_date"), ""
    while batch := [
        row[0] for row in dates.filter(col("run_date") > last_date).take(size)
    ]:
        yield batch
        last_date = batch[-1]


def _stage_by_date(lines: DataFrame) -> DataFrame:
    """Stage the lines partitioned by run_date, so that each batch scans only its own dates."""
    path = scratch_path(lines.sparkSession, "lines")
    lines.hint("rebalance", "run_date").write.parquet(path, partitionBy="run_date")
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _build_manifest(planned: DataFrame, lines: DataFrame) -> DataFrame:
    report_stats = lines.groupBy("report_path").agg(
        count("*").alias("n_lines"), F.sum("measured_cpu_time").alias("cpu_time")
    )
    manifest = planned.join(report_stats, "report_path", "left").select(
        *MANIFEST_COLUMNS
    )
    return manifest.fillna(0, ["n_lines", "cpu_time"])


def extract_all_dates(
    listing: DataFrame, raw_samples: DataFrame, target: str, dates_per_step: int = 32
) -> DataFrame:
    """Extract every date into its own tree ``<target>/<date>/``, and return the manifest.

    The raw samples are scanned once. Dates are then written in batches, and each is marked with
    ``_SUCCESS`` once its reports and manifest partition are complete. Later calls skip aggregation
    and writes for completed dates, so an interrupted backfill can resume.
    """
    spark = listing.sparkSession
    folder = open_folder(spark, target)
    manifest_path = f"{target}/audit/manifest"
    dated_runs = parse_run_names(listing).withColumn("run_date", run_date("run_name"))
    reason = when(isnull("run_date"), "no_date").otherwise(col("reason"))
    runs = stage(
        _with_rejection_reason(dated_runs, ["run_date", *SERIES_KEYS]).withColumn(
            "reason", reason
        )
    )
    write_audit(_rejected_runs(runs), target, "rejected_runs")

    pending = stage(
        _filter_unfinished_runs(
            runs.filter(isnull("reason")).select(*RUN_COLUMNS, "run_date"), target
        )
    )
    planned = _prefix_paths_with_date(expand_iterations(pending))
    lines = _stage_by_date(_prefix_paths_with_date(report_lines(raw_samples, pending)))
    folder.create("audit/manifest")
    for batch in _iter_date_batches(pending, dates_per_step):
        in_batch = col("run_date").isin(batch)
        write_reports(planned.filter(in_batch), lines.filter(in_batch), target)
        manifest = _build_manifest(planned.filter(in_batch), lines.filter(in_batch))
        overwrite_partitions(
            manifest.hint("rebalance", "run_date"), manifest_path, "run_date"
        )
        for date in batch:
            folder.write(f"{date}/{SUCCESS_MARKER}")

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MANIFEST_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(manifest_path).select(*MANIFEST_COLUMNS)
