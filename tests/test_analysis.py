"""Tests for analyzing a report tree and publishing the results."""

import json
import os

import pytest

from framewise.cli import main
from framewise.plans.analysis import (
    CPU_AND_WALL_TIME,
    AnalysisOptions,
    analyze_report_tree,
    analyze_samples,
    resume_analysis,
)
from framewise.sources.reports import read_report_tree
from tests.building import (
    HEADER,
    frame,
    line,
    modification_times,
    read_tree,
    report,
    write_tree,
)
from tests.comparing import assert_rows_equal

# Synthetic series covering duplicate, overloaded and missing functions, plus one with zero variance.
REPORTS = {
    "q1/it1.csv": f"""{HEADER}
scan|||0.25|||0.0|||0.25|||0.0|||0.0|||0.0|||[Compiled Java code]|||a.scan(int)
scan|||0.75|||0.0|||0.75|||0.0|||0.0|||0.0|||[Dynamic code]|||a.scan(int)
join|||39.0|||1.0|||2.0|||6.0|||10.0|||20.0|||[Compiled Java code]|||a.join(int, long)
hash|||2.0|||0.0|||0.0|||0.0|||2.0|||0.0|||[Compiled Java code]|||a.hash()
""",
    "q1/it2.csv": f"""{HEADER}
scan|||2.0|||0.0|||2.0|||0.0|||0.0|||0.0|||[Compiled Java code]|||a.scan(int)
hash|||2.0|||0.0|||0.0|||0.0|||2.0|||0.0|||[Compiled Java code]|||a.hash()
""",
    "q1/it3.csv": f"""{HEADER}
scan|||6.0|||0.0|||6.0|||0.0|||0.0|||0.0|||[Compiled Java code]|||a.scan(int)
scan|||3.0|||0.0|||0.0|||3.0|||0.0|||0.0|||[Compiled Java code]|||a.scan(long)
join|||78.0|||2.0|||4.0|||12.0|||20.0|||40.0|||[Compiled Java code]|||a.join(int, long)
hash|||2.0|||0.0|||0.0|||0.0|||2.0|||0.0|||[Compiled Java code]|||a.hash()
""",
}
RESULT_COLUMNS = [
    "Average_of_CPU_Time",
    "Average_of_Wall_Time_Approx",
    *(f"CPU_Time_{i}" for i in (1, 2, 3)),
    "Function_(Full)",
    "Skewness_of_CPU_Time",
    "Skewness_of_Wall_Time_Approx",
    *(f"Wall_Time_Approx_{i}" for i in (1, 2, 3)),
]
RESULT_ROWS = [
    (2.0, 0.2, 2.0, 2.0, 2.0, "a.hash()", None, None, 0.2, 0.2, 0.2),
    (39.0, 4.0, 39.0, 0.0, 78.0, "a.join(int, long)", 0.0, 0.0, 4.0, 0.0, 8.0),
    (3.0, 1.5, 1.0, 2.0, 6.0, "a.scan(int)", 1.457862967, 1.457862967, 0.5, 1.0, 3.0),
    (1.0, 1 / 6, 0.0, 0.0, 3.0, "a.scan(long)", 3**0.5, 3**0.5, 0.0, 0.0, 0.5),
]


def parse_cell(cell: str) -> str | float | None:
    return cell if cell.startswith("a.") else None if cell == "NaN" else float(cell)


def test_published_file_matches_hand_computed_result(spark, tmp_path):
    analysis = analyze_report_tree(
        spark, write_tree(tmp_path, REPORTS), CPU_AND_WALL_TIME
    )

    output = read_tree(tmp_path / "q1/result.csv", "*")
    assert set(output) == {"q1.csv", "_SUCCESS"}
    header, *rows = (text.split("|||") for text in output["q1.csv"].splitlines())
    assert header == RESULT_COLUMNS
    assert_rows_equal(analysis.side_by_side().select(*header), RESULT_ROWS)
    assert_rows_equal(
        analysis.side_by_side().select(*header),
        [list(map(parse_cell, r)) for r in rows],
    )


def test_options_determine_result_column_count(spark, tmp_path):
    samples = read_report_tree(spark, write_tree(tmp_path, REPORTS))
    iteration_counts = frame(
        spark, [("q1", 0, 3)], "query_name string, test_id bigint, n_iterations int"
    )
    column_counts = {
        (False, False): 31,
        (True, False): 36,
        (False, True): 6,
        (True, True): 11,
    }
    for (wall_time, drop_tiers), n_columns in column_counts.items():
        options = AnalysisOptions(wall_time=wall_time, drop_tiers=drop_tiers)
        result = analyze_samples(samples, options, iteration_counts).side_by_side()
        assert len(result.drop("query_name", "test_id").columns) == n_columns


def test_wall_time_raises_when_tier_is_missing():
    with pytest.raises(ValueError, match="Wall time needs t_over"):
        AnalysisOptions(
            wall_time=True, metrics=["cpu_time", "t_poor", "t_ok", "t_ideal"]
        )


@pytest.mark.parametrize("drop_tiers", [False, True])
def test_noise_threshold_applies_before_sum_and_preserves_iteration_count(
    spark, drop_tiers
):
    rows = [
        line("q", 1, i, "f", time)
        for i, time in ((1, 0.03), (1, 0.05), (1, 0.06), (2, 0.01))
    ]
    options = AnalysisOptions(drop_tiers=drop_tiers, min_cpu=0.05)
    analysis = analyze_samples(frame(spark, rows, "profile_samples"), options)
    assert_rows_equal(analysis.result.select("cpu_time"), [([0.06, 0.0],)])


def test_skipped_series_are_audited_and_rerun_overwrites_only_included_queries(
    spark, tmp_path
):
    valid_report = report(("f", 1))
    # The malformed reports are synthetic.
    files = {
        **REPORTS,
        "q2/test1/it1.csv": valid_report,
        "q2/test1/it2.csv": HEADER,
        "q3/it2.csv": "",
        "q3/notes.txt": "",
        "q4/it1.csv": report(("f", "fast"), ("g", "slow")),
    }
    root = write_tree(tmp_path / "reports", files)
    output = tmp_path / "results"
    analyze_report_tree(spark, root, output_root=str(output))
    first_output = read_tree(output)
    assert set(first_output) == {"q1/result.csv/q1.csv", "q2/test1/result.csv/q2.csv"}
    audit_path = str(output / "audit/skipped_series")
    problems = [
        ("q3/it1.csv", "missing_iteration"),
        ("q3/it2.csv", "empty_report"),
        ("q3/notes.txt", "stray_file"),
        ("q4/it1.csv", "bad_lines"),
    ]
    assert_rows_equal(
        spark.read.json(audit_path).select("file_path", "problem"), problems
    )

    q2_mtimes = modification_times(output / "q2")
    q1_mtimes = modification_times(output / "q1")
    analyze_report_tree(
        spark, root, AnalysisOptions(include=["q1", "q4", "q9"]), str(output)
    )
    assert read_tree(output) == first_output
    assert modification_times(output / "q2") == q2_mtimes
    assert modification_times(output / "q1") != q1_mtimes
    assert_rows_equal(
        spark.read.json(audit_path).select("file_path", "problem"), problems
    )


def test_dry_run_prints_schema_and_rows_per_series_without_writing(
    spark, tmp_path, capsys
):
    long_reports = {
        f"q{n}/it1.csv": report(*((f"f{i}", 1) for i in range(25))) for n in (2, 3)
    }
    unexpected_files = {f"q4/note{n}": "" for n in range(30)}
    root = write_tree(
        tmp_path,
        {
            **REPORTS,
            **long_reports,
            **unexpected_files,
            "q1/result.csv/q1.csv": "earlier",
        },
    )
    mtimes_before = modification_times(tmp_path)
    main(
        [
            "--log-level",
            "OFF",
            "analyze",
            root,
            "--wall-time",
            "--drop-tiers",
            "--dry-run",
        ]
    )
    stdout = capsys.readouterr().out
    schema_fields = [
        f"{name} {'string' if 'Function' in name else 'double'}"
        for name in RESULT_COLUMNS
    ]
    assert ", ".join(schema_fields) in stdout and "a.scan(long)" in stdout
    rows = [json.loads(text) for text in stdout.splitlines() if text.startswith("{")]
    counts = [
        sum(key in row for row in rows)
        for key in ("column_type", "row_no", "file_path")
    ]
    assert counts == [11 + 7 + 7, 4 + 20 + 20, 30]
    assert modification_times(tmp_path) == mtimes_before


def test_resume_reprocesses_only_incomplete_series(spark, tmp_path):
    queries = ("done", "stale", "partial", "new", "rejected")
    # Simulate the output of an interrupted analysis.
    previous_output = {
        "done/result.csv/done.csv": "kept",
        "done/result.csv/_SUCCESS": "",
        "stale/result.csv/stale.csv": "old",
        "stale/result.csv/_SUCCESS": "",
        "partial/result.csv/part-0.csv": "half",
        "rejected/result.csv/part-0.csv": "half",
        "rejected/notes.txt": "",
    }
    write_tree(
        tmp_path, {f"{query}/it1.csv": report(("f", 1), ("g", 2)) for query in queries}
    )
    root = write_tree(tmp_path, previous_output)
    os.utime(tmp_path / "stale/result.csv/_SUCCESS", (1, 1))
    skipped_mtimes = modification_times(tmp_path, "[dr]*/**/*")

    states = resume_analysis(spark, root).select("query_name", "state", "n_rows")
    assert_rows_equal(
        states, [(q, q, None if q in ("done", "rejected") else 2) for q in queries]
    )
    assert modification_times(tmp_path, "[dr]*/**/*") == skipped_mtimes
    for query in ("stale", "partial", "new"):
        assert set(read_tree(tmp_path / query / "result.csv", "*")) == {
            f"{query}.csv",
            "_SUCCESS",
        }
    assert list(read_tree(tmp_path / "partial/result.csv.superseded").values()) == [
        "half"
    ]

    completed_mtimes = modification_times(tmp_path, "*/result.csv/*")
    assert_rows_equal(
        resume_analysis(spark, root).select("state"), [("rejected",), *[("done",)] * 4]
    )
    assert modification_times(tmp_path, "*/result.csv/*") == completed_mtimes
