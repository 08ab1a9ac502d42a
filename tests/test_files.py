"""Tests for reading and writing report trees."""

import threading
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

from framewise.functions.delimited import NUMBER
from framewise.operators.validation import quarantine_rows, report_statuses
from framewise.operators.wide import normalize_columns
from framewise.schema import FUNCTION_COLUMN
from framewise.sources import reports
from framewise.sources.file_tree import list_files, concurrent_map
from framewise.sources.file_writer import write_files, write_sorted_lines
from framewise.sources.folder import open_folder
from framewise.sources.scratch import stage, stage_briefly
from tests.awkward import EDGE_CASE_NAMES
from tests.building import (
    HEADER,
    NAN,
    arrow_table,
    at,
    frame,
    line,
    read_tree,
    report,
    write_tree,
)
from tests.comparing import assert_rows_equal, physical_plan


def test_edge_case_names_and_numbers_round_trip(spark, tmp_path):
    names = [
        *EDGE_CASE_NAMES,
        "two\nlines\r",
        r"not\u000a",
        "\\\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "|" * 7,
    ]
    numbers = [None, NAN, 0.0, 0.1 + 0.2, 5e-324, 1e-5, 1.7976931348623157e308, 2e23]
    rows = [
        line(
            "q 1%",
            3,
            1 + n % 2,
            name,
            numbers[n % 8],
            function_short=name,
            module_name=name,
        )
        for n, name in enumerate(names * 2)
    ]
    samples = frame(spark, rows, "profile_samples")

    reports.write_report_tree(samples, str(tmp_path))
    written = read_tree(tmp_path, "**/*")
    assert set(written) == {"q 1%/test3/it1.csv", "q 1%/test3/it2.csv"}
    assert all(text.startswith(HEADER + "\n") for text in written.values())
    assert_rows_equal(reports.read_report_tree(spark, str(tmp_path)), samples.collect())

    reports.write_report_tree(samples.repartition(3), str(tmp_path))
    assert read_tree(tmp_path, "**/*") == written


def test_series_keys_round_trip_without_escaping_root(spark, tmp_path):
    queries = [
        "",
        ".",
        "..",
        "../q1",
        "/q+ 1",
        "%%q1",
        "%2F",
        "a\0",
        "_hidden",
        "audit",
    ]
    rows = [
        line(query, test, 1, "f", 1) for query in queries for test in (-(2**63), -3, 0)
    ]
    samples = frame(spark, rows, "profile_samples")
    reports.write_report_tree(samples, str(tmp_path / "tree"))
    assert_rows_equal(
        reports.read_report_tree(spark, str(tmp_path / "tree")), samples.collect()
    )
    assert [path.name for path in tmp_path.iterdir()] == ["tree"]


@pytest.mark.parametrize("block_bytes", [1, 97, 500])
def test_block_reads_return_each_line_exactly_once(spark, tmp_path, block_bytes):
    times = [(f"größe{'ß' * n}", n) for n in range(25)]
    # The malformed last line is synthetic.
    files = {
        "q1/it1.csv": "\n \n" + report(*times).replace("\n", "\r\n"),
        "q1/it2.csv": report(*times, ("bad", "1.5s")).rstrip(),
    }
    root = write_tree(tmp_path, files)
    parsed = stage(reports.read_reports(list_files(spark, root), root, block_bytes))
    lines = reports.select_valid_lines(parsed).select(
        FUNCTION_COLUMN, col("cpu_time").cast("int")
    )
    assert_rows_equal(lines, times * 2)
    statuses = report_statuses(parsed).select("status", "n_lines")
    assert_rows_equal(statuses, [("ok", 25), ("bad_lines", 26)])


@pytest.mark.parametrize("block_bytes", [7, 300, 1 << 20])
def test_quarantined_rows_are_independent_of_block_size(spark, tmp_path, block_bytes):
    # The malformed lines are synthetic.
    body = report(*[("f", 1)] * 20).partition("\n")[2]
    files = {
        "q/it1.csv": f"\n{HEADER}\n{body}\n \nbad\n{body}worse",
        "q/it2.csv": f"Error\n{body}",
    }
    root = write_tree(tmp_path, {**files, "q/it3.csv": " \n" * 200})
    assert_rows_equal(
        quarantine_rows(
            stage(reports.read_reports(list_files(spark, root), root, block_bytes))
        ),
        [
            ("q/it1.csv", "field_count", 21, "bad"),
            ("q/it1.csv", "field_count", 42, "worse"),
            ("q/it2.csv", "bad_header", 0, "Error"),
            ("q/it3.csv", "empty", 0, None),
        ],
    )


@pytest.mark.parametrize(
    ("lines_per_part", "n_partitions"), [(3, 2), (10, 3), (1000, 3)]
)
def test_file_contents_are_independent_of_part_count(
    spark, tmp_path, lines_per_part, n_partitions
):
    schema = "file_path string, line string"
    bodies = {
        "a/long.csv": ["same"] * 30 + [*"é0123456789"],
        "b/one.csv": ["x"],
        "c/bare.csv": [],
    }
    headers = frame(spark, [(path, "the header") for path in bodies], schema)
    lines = frame(
        spark, [(path, text) for path, body in bodies.items() for text in body], schema
    )
    lines = lines.repartition(n_partitions)
    written = write_files(
        headers, lines, str(tmp_path), seal=True, lines_per_part=lines_per_part
    )
    assert_rows_equal(
        written, [(path, (tmp_path / path).stat().st_size) for path in bodies]
    )
    for path, text in read_tree(tmp_path).items():
        assert text.split("\n") == ["the header", *sorted(bodies[path]), ""]
    assert len(read_tree(tmp_path, "*/_SUCCESS")) == 3


def test_missing_root_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "nowhere"))


def test_reads_only_requested_tests(spark, tmp_path):
    folders = ("q1", "q1/test1", "q1/test2", "q2/test2")
    root = write_tree(
        tmp_path, {f"{folder}/it1.csv": report((folder, 1)) for folder in folders}
    )
    lines = reports.read_test_reports(spark, root, tests=[0, 2])
    assert_rows_equal(lines.select(FUNCTION_COLUMN), [("q1/test2",), ("q2/test2",)])


def test_read_report_preserves_source_columns(spark, tmp_path):
    text = 'Function (Full)|||CPU Time|||Spin Count\n"a|||b"|||0.5|||3\n'
    write_tree(tmp_path, {"it2.csv": text})
    df = reports.read_report(spark, str(tmp_path / "it2.csv"))
    assert_rows_equal(df, [("a|||b", 0.5, 3)])
    assert normalize_columns(df).columns == [
        "Function_(Full)",
        "CPU_Time",
        "Spin_Count",
    ]
    assert normalize_columns(df, 2).dtypes == [
        ("Function_(Full)", "string"),
        ("CPU_Time_2", "double"),
        ("Spin_Count_2", "int"),
    ]


def test_write_rejects_multiple_runs_per_series(spark, tmp_path):
    samples = frame(
        spark, [line("q1", 1, i, "f", 1) for i in (1, 2)], "profile_samples"
    )
    runs = samples.withColumn("run_name", concat(lit("run"), "iteration"))
    with pytest.raises(ValueError, match="run1 and run2"):
        reports.write_report_tree(runs, str(tmp_path))
    assert not read_tree(tmp_path)


def test_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        open_folder(spark, tmp_path / "tree").write("q1/../../it1.csv")


def test_interrupted_write_preserves_existing_file(spark, tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("executor lost")

    folder = open_folder(spark, tmp_path)
    folder.write("q1/it1.csv", [b"whole"])
    with pytest.raises(OSError, match="executor lost"):
        folder.write("q1/it1.csv", failing_chunks())
    assert read_tree(tmp_path / "q1", "*") == {"it1.csv": "whole"}


def test_file_with_truncated_input_is_not_published(spark, tmp_path):
    rows = [
        ("a/f", 0, "head\n"),
        ("a/f", 1, "line\n"),
        ("a/f", 2, ""),
        ("b/f", 0, "head\n"),
    ]
    table = arrow_table(rows, "file_path string, section int, text string")
    with pytest.raises(EOFError):
        list(
            write_sorted_lines(open_folder(spark, tmp_path), True, table.to_batches(2))
        )
    assert read_tree(tmp_path, "*/*") == {"a/f": "head\nline\n", "a/_SUCCESS": ""}


def test_temporary_staging_cleans_up_only_its_own_files(spark):
    staged_df = stage(spark.range(3))
    with stage_briefly(spark.range(2), spark) as temp_df:
        file = Path.from_uri(temp_df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()
    assert staged_df.count() == 3


def test_staging_does_not_modify_session_config(spark):
    before = spark.conf.getAll, spark.sparkContext.getCheckpointDir()
    stage(spark.range(3))
    assert (spark.conf.getAll, spark.sparkContext.getCheckpointDir()) == before


def test_numbers_are_parsed_strictly_without_per_cell_regex(spark):
    # The malformed numbers are synthetic.
    valid = ["007", "-0.5", "1E+2", "1e999", "1e-999", "4.9E-324", "0." + "3" * 400]
    invalid = ["+1", " 1", "1.", ".5", "1d", "nan", "Infinity", "0x1p3", "1\r", "٣"]
    times = [(name, text) for text in valid + invalid for name in ("f", '"f"')] * 300
    files = [
        (f"q/it{n}.csv", at(0), text)
        for n, text in enumerate([report(*times), None] * 3)
    ]
    parsed = reports.parse_reports(frame(spark, files, "report_files").coalesce(1))
    assert NUMBER not in physical_plan(parsed)
    actual = parsed.filter("line_no > 0").orderBy("iteration", "line_no")
    expected = [
        ("f", None, float(t)) if t in valid else ("f", "bad_number", None)
        for _, t in times
    ]
    assert (
        actual.select(FUNCTION_COLUMN, "problem", "cpu_time").collect() == expected * 3
    )
    assert_rows_equal(
        parsed.filter("line_no = 0").select("problem"), [(None,), ("empty",)] * 3
    )


def test_concurrent_map_uses_threads_only_for_slow_io():
    def simulate_io(item):
        index, delay = item
        if delay:
            time.sleep(delay)
        return index, threading.get_ident()

    indices, thread_ids = zip(
        *concurrent_map(simulate_io, enumerate([0] * 20 + [0.005] * 20 + [0] * 40), 4)
    )
    assert indices == tuple(range(80))
    assert {*thread_ids[:20], *thread_ids[-20:]} == {threading.get_ident()}
    assert threading.get_ident() not in thread_ids[25:35]


def test_writer_temp_dirs_are_unique_and_not_parsed_as_series(spark, tmp_path):
    rows = [("q/it1.csv", 0, "head\n"), ("q/it1.csv", 2, "")]
    batches = arrow_table(
        rows, "file_path string, section int, text string"
    ).to_batches()
    list(write_sorted_lines(open_folder(spark, tmp_path / "done"), False, batches))
    assert [path.name for path in (tmp_path / "done").iterdir()] == ["q"]

    # A directory at the report path makes each writer fail and leave its temporary file behind.
    blocked_root = tmp_path / "blocked"
    (blocked_root / "q/it1.csv").mkdir(parents=True)
    for _ in range(2):
        with pytest.raises(OSError):
            list(write_sorted_lines(open_folder(spark, blocked_root), False, batches))
    assert len({temp_file.parent for temp_file in blocked_root.rglob("*.draft")}) == 2
    assert reports.parse_report_paths(list_files(spark, str(blocked_root))).isEmpty()


def test_parses_reports_without_quotes(spark):
    files = [(f"q/it{n}.csv", at(0), report(*[("f", n)] * n)) for n in range(40)]
    parsed = reports.parse_reports(frame(spark, files, "report_files").repartition(8))
    expected = [("f", float(n)) for n in range(40) for _ in range(n)]
    assert_rows_equal(
        reports.select_valid_lines(parsed).select(FUNCTION_COLUMN, "cpu_time"), expected
    )
