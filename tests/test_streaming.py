"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from framewise.plain_sql import load_plain_sql
from framewise.schema import REPORT_KEYS
from framewise.sources.reports import parse_reports, select_intact_report_lines
from framewise.sources.tables import TABLE_SCHEMAS, read_table
from framewise.streaming import queries
from framewise.streaming.job import StreamHome
from framewise.streaming.reports import watch_report_tree
from framewise.streaming.samples import merge_slots_into_bursts
from tests.building import arrow_table, at, frame, line, report, write_tree
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql


def delete_last_commits(workspace_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in workspace_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(commits_dir.glob("[0-9]*")).name
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


@pytest.fixture
def check(spark, data_dir, tmp_path):
    """Check a job against its SQL on two shuffled input halves, with a restart and replay between."""

    def run_and_compare(query, source_table, *static_tables):
        rows = pq.read_table(f"{data_dir}/{source_table}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
        source_dir = tmp_path / f"feed/{source_table}.parquet"
        source_dir.mkdir(parents=True)
        for name in static_tables:
            shutil.copy(f"{data_dir}/{name}.parquet", source_dir.parent)
        for half in (0, 1):
            delete_last_commits(tmp_path)
            pq.write_table(
                rows.take(shuffled_indices[half::2]), source_dir / f"{half}.parquet"
            )
            result = query(
                spark, str(source_dir.parent), StreamHome(spark, str(tmp_path))
            )
        assert_tables_equal(result, run_sql(load_plain_sql(query), data_dir))
        return result

    return run_and_compare


def test_report_ingest(check, spark, data_dir, tmp_path):
    readiness = check(queries.stream_report_ingest, "report_files")
    lines = select_intact_report_lines(
        parse_reports(read_table(spark, data_dir, "report_files"))
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lines")).drop("batch"), lines.collect()
    )
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine")).select("file_path").distinct()
    )
    assert quarantined.count() == sum(
        series.n_damaged for series in readiness.collect()
    )


def test_series_becomes_ready_when_its_last_report_arrives(spark, tmp_path):
    root = tmp_path / "a tree+%20"
    workspace = StreamHome(spark, str(tmp_path / "home"))

    def ingest(path, text):
        series = watch_report_tree(write_tree(root, {path: text}), workspace).finish()
        return series.select(
            "query_name", "test_id", "n_reports", "n_damaged", "is_ready"
        )

    assert_rows_equal(
        ingest("q 1+/test3/it2.csv", report(("f", 1))), [("q 1+", 3, 1, 0, False)]
    )
    assert_rows_equal(
        ingest("q 1+/test3/it1.csv", report(("f", 1))), [("q 1+", 3, 2, 0, True)]
    )
    assert_rows_equal(ingest("q 1+/test3/it3.csv", ""), [("q 1+", 3, 3, 1, False)])


def test_running_stream_picks_up_new_report_files(spark, tmp_path):
    root = write_tree(tmp_path / "tree", {"notes.txt": ""})
    job = watch_report_tree(root, StreamHome(spark, str(tmp_path / "home"), "1 second"))
    try:
        write_tree(tmp_path / "tree", {"q/it1.csv": ""})
        deadline = time.monotonic() + 120
        while (
            not list(tmp_path.glob("home/ledger/*/_SUCCESS"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        for query in job.queries:
            query.stop()
    assert_rows_equal(job.result().select("query_name", "n_damaged"), [("q", 1)])


@pytest.mark.parametrize("slots_per_span", [1, 4, 1000])
def test_bursts_are_independent_of_span_size(spark, slots_per_span):
    bursts = [[0, 1, 2, 3, 4, 5, 6, 7, 8], [10], [12], [14], [16, 17], [19, 20], [40]]
    rows = [("r", 1, n, at(n), at(n), 1, 0.5) for burst in bursts for n in burst]
    slots = frame(
        spark,
        rows,
        "run_name string, thread_id long, slot long, first_at timestamp, last_at timestamp, "
        "n_samples long, cpu_time double",
    )
    expected = [
        ("r", 1, at(burst[0]), at(burst[-1]), len(burst), len(burst) / 2)
        for burst in bursts
    ]
    assert_rows_equal(merge_slots_into_bursts(slots, 1, slots_per_span), expected)


def test_profile_summary(check):
    check(queries.stream_profile_summary, "profile_samples")


def test_report_upserts(check, spark, tmp_path):
    check(queries.stream_report_upserts, "report_reexports")
    workspace = StreamHome(spark, str(tmp_path))
    stored = workspace.table(
        "reports", TABLE_SCHEMAS["report_reexports"], REPORT_KEYS, ()
    ).read()
    latest = stored.filter("query_name = 'qa' AND iteration = 1").select(
        "entries.function_full"
    )
    assert_rows_equal(latest, [(["tie", "tie", None],)])


def test_slowdown_alerts(check):
    assert check(
        queries.stream_slowdown_alerts, "report_reexports", "profile_samples"
    ).count()


def test_frame_extraction(check):
    check(queries.stream_frame_extraction, "raw_samples", "profiler_runs")


def test_utilization_windows(check, spark, data_dir, tmp_path):
    check(queries.stream_utilization_windows, "raw_samples")
    late_sql = "FROM raw_samples WHERE (received_at <= sampled_at + INTERVAL 10 MINUTES) IS NOT TRUE"
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "set_aside")), run_sql(late_sql, data_dir)
    )


def test_thread_bursts(check):
    check(queries.stream_thread_bursts, "raw_samples")


def test_frame_durations(check):
    check(queries.stream_frame_durations, "frame_marks")


def test_input_per_task_is_bounded_regardless_of_backlog_size(spark, tmp_path):
    source_dir = tmp_path / "profile_samples.parquet"
    checkpoint = tmp_path / "home/checkpoints/totals"
    source_dir.mkdir()

    def write_input_file(iteration: int) -> int:
        rows = [line("q", 1, iteration, f"f{n}", 2.0) for n in range(20)]
        file = source_dir / f"{iteration}.parquet"
        pq.write_table(arrow_table(rows, TABLE_SCHEMAS["profile_samples"]), file)
        return file.stat().st_size

    file_bytes = max(map(write_input_file, range(1, 9)))
    original_conf = spark.conf.getAll
    workspace = StreamHome(spark, str(tmp_path / "home"), partition_bytes=file_bytes)
    queries.stream_profile_summary(spark, str(tmp_path), workspace)
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == 8
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 1

    for iteration in range(9, 21):
        write_input_file(iteration)
    summary = queries.stream_profile_summary(spark, str(tmp_path), workspace)
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 3
    assert_rows_equal(summary, [("q", 1, f"f{n}", 20, 2.0, None) for n in range(20)])
    assert spark.conf.getAll == original_conf


def test_streaming_source_can_be_opened_before_its_table_exists(spark, tmp_path):
    assert (
        StreamHome(spark, str(tmp_path / "home"))
        .feed(str(tmp_path), "raw_samples")
        .isStreaming
    )


def test_burst_partition_count_scales_with_slot_count(spark):
    slots = spark.range(2000).selectExpr(
        "concat('r', id DIV 1000) AS run_name",
        "id DIV 2 AS thread_id",
        "id % 2 AS slot",
        "timestamp_seconds(id % 2) AS first_at",
        "timestamp_seconds(id % 2) AS last_at",
        "1L AS n_samples",
        "0.5D AS cpu_time",
    )
    bursts = merge_slots_into_bursts(slots, 1, slots_per_task=100)
    assert bursts.rdd.getNumPartitions() == 20
    assert_rows_equal(
        bursts.select("thread_id", "n_samples"), [(n, 2) for n in range(1000)]
    )
