"""Entry points that run each streaming job on a source table until it has caught up.

A job starts fresh in a scratch directory unless ``home`` provides a workspace to resume from.
"""

from pyspark.sql import DataFrame, SparkSession

from framewise.sources.scratch import scratch_path
from framewise.sources.tables import read_table, stream_table
from framewise.streaming import reports, samples
from framewise.streaming.job import StreamHome

Home = StreamHome | None


def _scratch_workspace(spark: SparkSession) -> StreamHome:
    return StreamHome(spark, scratch_path(spark, "stream"))


def stream_report_ingest(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Ingest the report files and return whether each series is ready for analysis."""
    files = stream_table(spark, data_dir, "report_files")
    return reports.ingest_reports(files, home or _scratch_workspace(spark)).finish()


def stream_profile_summary(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Update the mean and skewness of each function's CPU time as report lines arrive."""
    home = home or _scratch_workspace(spark)
    lines = home.feed(data_dir, "profile_samples")
    return reports.summarize_lines(lines, home).finish()


def stream_report_upserts(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Return the latest version of each re-exported report."""
    home = home or _scratch_workspace(spark)
    exports = home.feed(data_dir, "report_reexports")
    return reports.upsert_latest_exports(exports, home).finish().drop("entries")


def stream_slowdown_alerts(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Return one alert for each export whose CPU time exceeds 1.5 times its series baseline."""
    home = home or _scratch_workspace(spark)
    exports = home.feed(data_dir, "report_reexports")
    archive = read_table(spark, data_dir, "profile_samples")
    return reports.alert_on_slowdowns(exports, archive, home).finish()


def stream_frame_extraction(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Aggregate the sample stream into totals per run and iteration."""
    home = home or _scratch_workspace(spark)
    raw_samples = home.feed(data_dir, "raw_samples")
    profiler_runs = read_table(spark, data_dir, "profiler_runs")
    return samples.extract_frames(raw_samples, profiler_runs, home).finish()


def stream_utilization_windows(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Compute CPU utilization per run over sliding one-minute windows, excluding late samples."""
    home = home or _scratch_workspace(spark)
    raw_samples = home.feed(data_dir, "raw_samples")
    return samples.track_utilization(raw_samples, home).finish()


def stream_thread_bursts(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Sessionize each thread's samples into bursts of activity."""
    home = home or _scratch_workspace(spark)
    raw_samples = home.feed(data_dir, "raw_samples")
    return samples.track_bursts(raw_samples, home).finish()


def stream_frame_durations(
    spark: SparkSession, data_dir: str, home: Home = None
) -> DataFrame:
    """Compute each frame's elapsed time and flag frames that never closed."""
    home = home or _scratch_workspace(spark)
    marks = home.feed(data_dir, "frame_marks")
    return samples.track_frame_durations(marks, home).finish()
