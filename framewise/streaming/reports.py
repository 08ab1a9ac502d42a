"""Streaming jobs for report files, report lines and re-exported reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from framewise.functions.metrics import or_zero
from framewise.functions.vectors import array_skewness, array_sum
from framewise.operators.iterations import cpu_vectors, series_costs, sum_by_function
from framewise.operators.relational import null_safe_join
from framewise.operators.validation import quarantine_rows, report_statuses
from framewise.plans.archive import EXPORT_VERSION
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS, SERIES_KEYS, TOLERANCE
from framewise.sources.folder import open_folder
from framewise.sources.packed import pack_files
from framewise.sources.reports import (
    find_reports,
    parse_reports,
    select_intact_report_lines,
)
from framewise.sources.scratch import stage, stage_briefly
from framewise.sources.series_runs import list_current_files
from framewise.sources.tables import read_table, stream_table
from framewise.streaming.job import StreamHome, StreamJob

# Active tests have the highest IDs, so sorting files by test lets a batch skip historical data.
TEST_BUCKET_KEYS = ("test_id", "query_name")

_SUMMARY_SCHEMA = (
    "query_name string, test_id bigint, function_full string, n_iterations int, "
    "average double, skew double"
)


def _sum_entry_cpu_time() -> Column:
    return or_zero(array_sum("entries.cpu_time", or_zero))


def _series_readiness(ledger: DataFrame) -> DataFrame:
    iteration = col("iteration")
    is_valid = col("status") == "ok"
    is_complete = count_distinct(when(iteration >= 1, iteration)) == F.max(iteration)
    return ledger.groupBy(*SERIES_KEYS).agg(
        F.max(iteration).alias("n_iterations"),
        count("*").alias("n_reports"),
        count_if(~is_valid).alias("n_damaged"),
        F.sum(when(is_valid, col("n_lines")).otherwise(0)).alias("n_lines"),
        F.sum(when(is_valid, col("cpu_time")).otherwise(0.0)).alias("cpu_time"),
        (bool_and(is_valid) & is_complete).alias("is_ready"),
    )


def ingest_reports(files: DataFrame, workspace: StreamHome) -> StreamJob:
    """Parse incoming report files (file_path, file_text) and track which series are ready.

    Writes the lines of valid reports to the ``lines`` table, validation errors to ``quarantine``,
    and one status row per report to ``ledger``. A series is ready once all of its reports have
    arrived and are valid.
    """
    parsed = parse_reports(files)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        workspace.append_batch("lines", select_intact_report_lines(batch_df), batch_id)
        workspace.append_batch("quarantine", quarantine_rows(batch_df), batch_id)
        workspace.append_batch("ledger", report_statuses(batch_df), batch_id)

    def get_readiness() -> DataFrame:
        return _series_readiness(
            workspace.read("ledger", report_statuses(parsed).schema)
        )

    return StreamJob(
        [workspace.for_each_batch("reports", parsed, write_batch)], get_readiness
    )


def watch_report_tree(root: str, workspace: StreamHome) -> StreamJob:
    """Run `ingest_reports` on new files under ``root``. They must land atomically, e.g. by rename.

    Spark's file sources skip zero-byte files, which count as corrupt reports here. Instead, a
    distributed listing runs once per trigger interval and appends new reports to the workspace's
    ``report_files`` table, which serves as the streaming source.
    """
    spark = workspace.spark
    source_table = "report_files"
    open_folder(spark, workspace.path).create(f"{source_table}.parquet")

    def load_new_reports() -> None:
        reports = find_reports(list_current_files(spark, root))
        new_reports = reports.join(
            read_table(spark, workspace.path, source_table), "file_path", "left_anti"
        )
        with stage_briefly(new_reports, spark) as new_reports:
            if not new_reports.isEmpty():
                pack_files(new_reports, root).write.parquet(
                    f"{workspace.path}/{source_table}.parquet", mode="append"
                )

    load_new_reports()
    job = ingest_reports(stream_table(spark, workspace.path, source_table), workspace)
    polling_queries = (
        [workspace.repeat("listing", load_new_reports)] if workspace.interval else []
    )
    return StreamJob([*job.queries, *polling_queries], job.result)


def summarize_lines(lines: DataFrame, workspace: StreamHome) -> StreamJob:
    """Maintain each function's mean and skewness in the ``summary`` table as report lines arrive.

    A new iteration changes N for every function in its series, so running totals are stored in
    the ``totals`` table and each batch recomputes the summaries of the affected series from it.
    """
    running_totals = sum_by_function(lines, ["cpu_time"])
    totals = workspace.table(
        "totals",
        running_totals.schema,
        [*REPORT_KEYS, FUNCTION_COLUMN],
        TEST_BUCKET_KEYS,
    )
    summary = workspace.table("summary", _SUMMARY_SCHEMA, SERIES_KEYS, TEST_BUCKET_KEYS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        totals.replace(batch_df)
        affected_series = batch_df.select(*SERIES_KEYS).distinct()
        current_totals = null_safe_join(
            totals.read(near=affected_series), affected_series, SERIES_KEYS, "left_semi"
        )
        summary_df = cpu_vectors(current_totals).withColumn(
            "skew", array_skewness("cpu_times")
        )
        summary.replace(summary_df.drop("cpu_times", "cpu_time"))

    return StreamJob(
        [workspace.for_each_batch("totals", running_totals, write_batch)], summary.read
    )


def upsert_latest_exports(exports: DataFrame, workspace: StreamHome) -> StreamJob:
    """Upsert each report's latest export, including its entries, into the ``reports`` table.

    Exports are deduplicated by ID, and an older export never overwrites a newer one.
    """
    latest_export = max_by(struct(*EXPORT_VERSION, "entries"), struct(*EXPORT_VERSION))
    n_lines = coalesce(array_size(array_compact("entries")), lit(0)).cast("bigint")
    reports = (
        exports.dropDuplicates(["export_id"])
        .groupBy(*REPORT_KEYS)
        .agg(latest_export.alias("newest"), count("*").alias("n_versions"))
        .select(
            *REPORT_KEYS,
            "newest.export_id",
            "newest.exported_at",
            "n_versions",
            "newest.entries",
        )
        .withColumns({"n_lines": n_lines, "cpu_time": _sum_entry_cpu_time()})
    )
    return workspace.upsert("reports", reports, REPORT_KEYS, TEST_BUCKET_KEYS)


def alert_on_slowdowns(
    exports: DataFrame, samples: DataFrame, workspace: StreamHome, factor: float = 1.5
) -> StreamJob:
    """Append to ``alerts`` each export whose CPU time exceeds ``factor`` times its series baseline.

    Baselines are computed once from the archived samples when the job starts.
    """
    cpu_time = col("cpu_time")
    baseline = col("usual_cpu_time")
    baseline_costs = stage(
        series_costs(samples).withColumnRenamed("cost", "usual_cpu_time")
    )

    def detect_slowdowns(costs: DataFrame) -> DataFrame:
        slowdowns = null_safe_join(costs, baseline_costs, SERIES_KEYS).filter(
            cpu_time - factor * baseline > TOLERANCE
        )
        return slowdowns.withColumn("ratio", cpu_time / baseline)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        workspace.append_batch("alerts", detect_slowdowns(batch_df), batch_id)

    export_costs = exports.select(
        "export_id", *REPORT_KEYS, _sum_entry_cpu_time().alias("cpu_time")
    )
    query = workspace.for_each_batch(
        "alerts", export_costs.dropDuplicates(["export_id"]), write_batch
    )
    return StreamJob(
        [query], lambda: workspace.read("alerts", detect_slowdowns(export_costs).schema)
    )
