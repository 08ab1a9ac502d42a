"""Tests for extracting report trees from profiler runs."""

import json
import re

import pytest

from framewise.cli import main
from framewise.operators.runs import usable_runs
from framewise.plans import extraction, queries, workflow
from framewise.plans.analysis import CPU_TIME_ONLY, analyze_report_tree
from framewise.schema import FUNCTION_COLUMN, REPORT_KEYS
from framewise.sources.reports import read_report_tree
from framewise.sources.scratch import stage
from tests.building import at, frame, modification_times, read_tree, sample
from tests.comparing import assert_rows_equal, physical_plan, recorded_plans

RUNS = {
    "good": "2021_8_19_LAB_Q1_IT2_TEST1",
    "other query": "2021_8_19_LAB_Q2_IT1_TEST1",
    "twin": "2021_8_19_LAB_Q3_IT1_TEST1_a",
    "other twin": "2021_8_19_LAB_Q3_IT1_TEST1_b",
    "no test": "2021_8_19_LAB_Q4_IT1",
    "next day": "2021_8_20_LAB_Q1_IT1_TEST1",
}
EXPECTED_REJECTIONS = [
    (RUNS["twin"], "shared_series"),
    (RUNS["other twin"], "shared_series"),
    (RUNS["no test"], "missing_token"),
]


@pytest.fixture
def inputs(spark):
    listing = frame(
        spark, [(name, True, at(0)) for name in RUNS.values()], "profiler_runs"
    )
    samples = [
        sample(name, f"q{n}", 1, 0) for name in RUNS.values() for n in (1, 1, 2, 3, 4)
    ]
    return listing, frame(spark, samples, "raw_samples")


def test_published_totals_parse_column_names_once_per_file(spark, inputs, tmp_path):
    listing, samples = inputs
    delivery = listing.filter(listing["run_name"] == RUNS["good"])
    workflow.deliver_runs(delivery, samples, str(tmp_path))
    published = workflow.published_runs(spark, str(tmp_path))
    assert_rows_equal(published, [("q1", 1, RUNS["good"], 1, [2.0, 0.0])])
    per_column_plan, _, per_cell_plan = physical_plan(published).partition(
        "partial_sum(cell"
    )
    assert "regexp_extract(column_name" in per_column_plan
    assert not re.search(r"regexp_extract\((column_name|cell)", per_cell_plan)


def rejected_runs(spark, root):
    return spark.read.json(str(root / "audit/rejected_runs")).select(
        "run_name", "reason"
    )


def test_extraction_writes_reports_and_rerun_repairs_them(spark, inputs, tmp_path):
    def extract():
        return extraction.extract_reports(
            *inputs, str(tmp_path), "2021_8_1", exclude=["q2"]
        )

    columns = [*REPORT_KEYS, FUNCTION_COLUMN, "cpu_time"]
    assert_rows_equal(extract().lines.select(*columns), [("q1", 1, 1, "f", 2.0)])
    assert_rows_equal(
        read_report_tree(spark, str(tmp_path)).select(*columns),
        [("q1", 1, 1, "f", 2.0)],
    )
    assert_rows_equal(rejected_runs(spark, tmp_path), EXPECTED_REJECTIONS)
    tree = read_tree(tmp_path)
    assert {path: text.count("\n") for path, text in tree.items()} == {
        "q1/test1/it1.csv": 2,
        "q1/test1/it2.csv": 1,
    }

    # Simulate a truncated report.
    (tmp_path / "q1/test1/it2.csv").write_text("cut o")
    extract()
    assert read_tree(tmp_path) == tree
    assert_rows_equal(rejected_runs(spark, tmp_path), EXPECTED_REJECTIONS)


def test_dry_run_writes_nothing(inputs, tmp_path):
    plan = extraction.extract_reports(
        *inputs, str(tmp_path), include=["q2", "q3"], dry_run=True
    )
    expected = [("q2/test1/it1.csv", False), *[("q3/test1/it1.csv", True)] * 2]
    assert_rows_equal(plan.planned.select("report_path", "collides"), expected)
    assert_rows_equal(plan.rejected, EXPECTED_REJECTIONS)
    assert not list(tmp_path.iterdir())


def test_interrupted_backfill_resumes_incomplete_dates(spark, inputs, tmp_path):
    conflicting_dir = tmp_path / "2021_8_20/q1/test1/it1.csv"
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(Exception, match=r"it1\.csv"):
        extraction.extract_all_dates(*inputs, str(tmp_path), dates_per_step=1)
    assert set(read_tree(tmp_path, "2021*/_SUCCESS")) == {"2021_8_19/_SUCCESS"}
    completed_mtimes = modification_times(tmp_path / "2021_8_19")

    conflicting_dir.rmdir()
    manifest = extraction.extract_all_dates(*inputs, str(tmp_path))
    expected = [
        ("2021_8_19/q1/test1/it1.csv", 1, 2.0),
        ("2021_8_19/q1/test1/it2.csv", 0, 0.0),
        ("2021_8_19/q2/test1/it1.csv", 1, 1.0),
        ("2021_8_20/q1/test1/it1.csv", 1, 2.0),
    ]
    assert_rows_equal(manifest.select("report_path", "n_lines", "cpu_time"), expected)
    assert set(read_tree(tmp_path)) == {path for path, *_ in expected}
    assert modification_times(tmp_path / "2021_8_19") == completed_mtimes
    assert_rows_equal(rejected_runs(spark, tmp_path), EXPECTED_REJECTIONS)


def test_workflow_produces_same_tree_after_restart(spark, data_dir, tmp_path):
    cli_args = [data_dir, str(tmp_path), "--pattern", "2021_8_19", "--include", "q1"]
    main(["--log-level", "OFF", "workflow", *cli_args, "--wall-time", "--drop-tiers"])
    tree = read_tree(tmp_path)
    assert "Wall_Time_Approx_3" in tree["q1/test900/result.csv/q1.csv"]

    for path in ("q1/test900/it1.csv", "q1/test900/result.csv/q1.csv"):
        (tmp_path / path).write_text("")
    main(["--log-level", "OFF", "workflow", *cli_args, "--wall-time", "--drop-tiers"])
    assert read_tree(tmp_path) == tree


def make_run(spark, name: str, second: int, cpu_time: float):
    """Return the listing and samples for a synthetic run covering frames 1 to 3."""
    samples = [
        sample(name, f"q{query}", i, 0, cpu_time) for query in (1, 2) for i in (1, 2, 3)
    ]
    return frame(spark, [(name, True, at(second))], "profiler_runs"), frame(
        spark, samples, "raw_samples"
    )


def stop(*_):
    raise InterruptedError


def test_runs_of_same_series_are_never_mixed(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    shorter_run = make_run(spark, "b_Q1_IT2_TEST1", 1, 1.0)
    extraction.extract_reports(*make_run(spark, "a_Q1_IT3_TEST1", 0, 9.0), root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extraction, "write_reports", stop)
        extraction.extract_reports(*shorter_run, root)
    analysis_after_failure = analyze_report_tree(
        spark, root, CPU_TIME_ONLY, dry_run=True
    )
    assert_rows_equal(
        analysis_after_failure.problems,
        [("q1/test1", "q1", 1, None, "unfinished_extraction")],
    )
    assert analysis_after_failure.result.isEmpty()

    extraction.extract_reports(*shorter_run, root)
    analysis = analyze_report_tree(spark, root, CPU_TIME_ONLY, dry_run=True)
    assert_rows_equal(analysis.result.select("cpu_time"), [([1.0, 1.0],)])
    assert_rows_equal(read_report_tree(spark, root).select("iteration"), [(1,), (2,)])


def test_delivery_overwrites_only_its_series_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    old_q1_run = make_run(spark, "z_Q1_IT3_TEST1", 0, 9.0)
    q2_run = make_run(spark, "k_Q2_IT1_TEST1", 0, 4.0)
    first_batch = [
        left.union(right) for left, right in zip(old_q1_run, q2_run, strict=True)
    ]
    new_q1_run = make_run(spark, "a_Q1_IT2_TEST1", 1, 1.0)
    workflow.deliver_runs(*first_batch, root)
    q2_mtimes = modification_times(tmp_path / "q2")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "analyze_reports", stop)
        workflow.deliver_runs(*new_q1_run, root)
    workflow.deliver_runs(*new_q1_run, root)

    q1_mtimes = modification_times(tmp_path / "q1")
    workflow.deliver_runs(*first_batch, root)
    assert modification_times(tmp_path / "q1") == q1_mtimes
    assert modification_times(tmp_path / "q2") == q2_mtimes
    expected = [
        ("q1", 1, "a_Q1_IT2_TEST1", 1, [1.0, 1.0]),
        ("q2", 1, "k_Q2_IT1_TEST1", 1, [4.0]),
    ]
    assert_rows_equal(workflow.published_runs(spark, root), expected)


def test_query_filters_are_pushed_down_to_samples_scan(scattered, inputs, tmp_path):
    scattered.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for name, df in zip("ab", inputs, strict=True):
        df.write.parquet(str(tmp_path / name))
    tables = (scattered.read.parquet(str(tmp_path / name)) for name in "ab")
    with recorded_plans() as plans:
        extraction.extract_reports(
            *tables, str(tmp_path / "tree"), "", ["q1", "q2"], ["q8", "q9"]
        )
    pushed_filters = "".join(re.findall("PushedFilters: .*", "".join(plans[scattered])))
    assert (
        "In(frame_domain, [q1,q2])" in pushed_filters
        and "Not(In(frame_domain, [q8,q9]))" in pushed_filters
    )


def test_samples_from_other_runs_are_filtered_before_first_shuffle(scattered):
    listing, samples = make_run(scattered, "a_Q1_IT2_TEST1", 0, 1.0)
    plan = physical_plan(
        extraction.report_lines(stage(samples), stage(usable_runs(listing)))
    )
    pre_aggregation_plan = plan.rpartition("partial_sum")[2]
    assert re.search(
        r"BroadcastHashJoin \[xxhash64\(run_name.*LeftSemi", pre_aggregation_plan
    )


def test_cli_lists_all_decisions_and_defaults_to_dry_run(
    spark, data_root, tmp_path, capsys
):
    folder = str(data_root / "sf0.01")
    command = ["--log-level", "OFF", "extract", folder, str(tmp_path / "tree")]
    command += ["--pattern", "2021_8_19", "--exclude", "q3", "q9"]
    expected = queries.extraction_decisions(spark, folder)
    main(command)
    printed = [
        json.loads(x) for x in capsys.readouterr().out.splitlines() if x.startswith("{")
    ]
    assert_rows_equal(
        expected, [tuple(row.values()) for row in printed if "run_name" in row]
    )
    n_reports = sum(len(row.report_paths) for row in expected.collect())
    assert sum(row.get("n_reports", 0) for row in printed) == n_reports > 20

    main([*command, "--output", str(tmp_path / "lists")])
    stored = spark.read.schema(expected.schema).json(str(tmp_path / "lists/decisions"))
    assert_rows_equal(stored, expected.collect())
    assert not (tmp_path / "tree").exists()
    main([*command, "--write"])
    assert set(read_tree(tmp_path / "tree")) == {
        p for row in stored.collect() for p in row[2]
    }
