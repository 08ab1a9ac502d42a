"""Discovery, parsing, validation and writing of profiler reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    when,
)

from framewise.functions import delimited
from framewise.functions.paths import (
    SERIES_FILE_PATTERN,
    decode_query,
    decode_test,
    report_path,
)
from framewise.operators.relational import null_safe_join, with_computed_columns
from framewise.schema import (
    FUNCTION_COLUMN,
    LINE_COLUMNS,
    METRICS,
    NAME_COLUMNS,
    REPORT_KEYS,
    REPORT_HEADERS,
    SERIES_KEYS,
)
from framewise.sources.file_tree import BLOCK_BYTES, read_files
from framewise.sources.file_writer import write_files
from framewise.sources.report_lines import parse_typed_lines
from framewise.sources.scratch import stage
from framewise.sources.series_runs import list_current_files

REQUIRED_HEADERS = sorted(
    REPORT_HEADERS[column] for column in (FUNCTION_COLUMN, *METRICS)
)


def read_report(
    spark: SparkSession, path: str, sep: str = delimited.DELIMITER
) -> DataFrame:
    """Read a single raw report with all of its original columns and an inferred schema."""
    return spark.read.csv(
        path, sep=sep, header=True, inferSchema=True, enforceSchema=False
    )


def parse_report_paths(files: DataFrame) -> DataFrame:
    """Filter to files that belong to a series, and add the columns parsed from their paths.

    Adds query_name, test_id (0 if is_flat), is_flat, iteration (reports only) and role. The role is
    'report', 'output' for earlier analysis output, or 'stray' for anything else in a series folder.
    """
    group_names = ("folder", "test", "output", "number")
    parts = {
        name: regexp_extract("file_path", SERIES_FILE_PATTERN, n)
        for n, name in enumerate(group_names, 1)
    }
    folder, test, output, number = map(col, group_names)
    iteration = when((output == "") & (number != ""), number.try_cast("int"))
    parsed = with_computed_columns(
        with_computed_columns(files, **parts).filter(folder != ""),
        query_name=decode_query(folder),
        test_id=when(test == "", 0).otherwise(decode_test(test)),
        is_flat=test == "",
        iteration=iteration,
        role=when(output != "", "output")
        .when(iteration.isNull(), "stray")
        .otherwise("report"),
    )
    return parsed.filter(isnotnull("query_name") & isnotnull("test_id")).drop(
        *group_names
    )


def find_reports(files: DataFrame) -> DataFrame:
    """Filter to report files, and add their query, test and iteration."""
    return parse_report_paths(files).filter(isnotnull("iteration")).drop("role")


def split_header(files: DataFrame) -> DataFrame:
    """Replace file_text with an array of lines, and split the first line, if any, into header."""
    lines = with_computed_columns(files, lines=delimited.split_lines("file_text")).drop(
        "file_text"
    )
    return with_computed_columns(lines, header=delimited.split_fields(get("lines", 0)))


def _resolve_column_positions(reports: DataFrame) -> DataFrame:
    """Validate each report's header, and resolve the position of every known column."""
    header = coalesce("header", array())
    missing = array_except(lit(REQUIRED_HEADERS), header)
    is_invalid = (size(missing) > 0) | (size(array_distinct(header)) < size(header))
    return with_computed_columns(
        reports,
        missing_columns=missing,
        header_problem=when(isnull("header"), "empty").when(is_invalid, "bad_header"),
        width=size(header),
        **{
            f"{name}_at": delimited.index_of(header, REPORT_HEADERS[name])
            for name in LINE_COLUMNS
        },
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse each report in ``files`` (file_path, file_text) using its own header.

    Returns one row per line. Line 0 is the header and represents the report, even an empty one.
    Its problem is 'empty', 'bad_header' or null; data lines can also have 'field_count' or
    'bad_number'. Valid data lines get typed columns, and malformed ones keep their raw text.
    Parsing is stateless and needs no shuffle, so it also works on streaming DataFrames.

    If `read_files` split a report into blocks, line_no is relative to the block at block_start,
    and only the first block has a line 0.
    """
    block_start = (
        "block_start" if "block_start" in files.columns else "0L AS block_start"
    )
    files = files.selectExpr("file_path", block_start, "file_text")
    reports = _resolve_column_positions(split_header(find_reports(files)))
    return parse_typed_lines(reports).filter("block_start = 0 OR line_no > 0")


def _is_valid_data_line() -> Column:
    return (col("line_no") > 0) & isnull("problem")


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return valid data lines in the archive schema, including those from reports with errors."""
    available_columns = (column for column in LINE_COLUMNS if column in parsed.columns)
    return parsed.filter(_is_valid_data_line()).select(*REPORT_KEYS, *available_columns)


def prune_line_columns(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop parse details and any line columns not in ``columns``, keeping the problem codes."""
    unused_columns = (column for column in LINE_COLUMNS if column not in columns)
    return parsed.drop("missing_columns", "block_start", "text", *unused_columns)


def select_intact_report_lines(parsed: DataFrame) -> DataFrame:
    """Return the data lines of reports that parsed without any errors."""
    invalid_files = parsed.filter(isnotnull("problem")).select("file_path").distinct()
    return select_valid_lines(
        null_safe_join(parsed, invalid_files, ["file_path"], "left_anti")
    )


def read_reports(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the reports in a file listing (file_path, size), and parse them with `parse_reports`."""
    return parse_reports(read_files(find_reports(files), root, block_bytes))


def read_report_tree(
    spark: SparkSession, root: str, include: Sequence[str] = ()
) -> DataFrame:
    """Read all valid data lines from the reports under ``root``, in the flat or per-test layout."""
    return select_valid_lines(
        read_reports(list_current_files(spark, root, include), root)
    )


def find_test_reports(files: DataFrame, tests: Sequence[int] = ()) -> DataFrame:
    """Return the reports for the given tests (all by default), excluding the flat layout."""
    reports = find_reports(files).filter(~col("is_flat"))
    return reports.filter(col("test_id").isin(*tests)) if tests else reports


def read_test_reports(
    spark: SparkSession, root: str, tests: Sequence[int] = ()
) -> DataFrame:
    """Read the data lines of error-free reports in the per-test folders under ``root``."""
    files = find_test_reports(list_current_files(spark, root), tests)
    return select_intact_report_lines(stage(read_reports(files, root)))


def parse_test_reports(report_files: DataFrame, tests: Sequence[int] = ()) -> DataFrame:
    """Like `read_test_reports`, but for a report tree stored as a table with one row per file."""
    return select_intact_report_lines(
        stage(parse_reports(find_test_reports(report_files, tests)))
    )


def write_reports(manifest: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Write lines to their report_path. Reports in ``manifest`` with no lines get only a header.

    ``manifest`` may include each report's n_lines. Returns each written file's file_path and size.
    """
    columns = [column for column in REPORT_HEADERS if column in lines.columns]
    header = lit(delimited.DELIMITER.join(REPORT_HEADERS[column] for column in columns))
    fields = (
        (delimited.text_field if column in NAME_COLUMNS else delimited.number_field)(
            col(column)
        )
        for column in columns
    )
    path = col("report_path").alias("file_path")
    count_columns = ["n_lines"] if "n_lines" in manifest.columns else []
    return write_files(
        manifest.select(path, header.alias("line"), *count_columns),
        lines.select(path, delimited.join_fields(*fields).alias("line")),
        root,
    )


def write_report_tree(samples: DataFrame, root: str) -> DataFrame:
    """Write samples as one report per query, test and iteration, and return the written files.

    Raises ValueError if a series has samples from multiple runs, as they would share report files.
    """
    if "run_name" in samples.columns:
        runs = samples.groupBy(*SERIES_KEYS).agg(
            F.min("run_name").alias("one"), F.max("run_name").alias("other")
        )
        if conflict := runs.filter(col("one") != col("other")).first():
            raise ValueError(
                f"Runs {conflict['one']} and {conflict['other']} share their reports"
            )
    manifest = samples.groupBy(*REPORT_KEYS).agg(count("*").alias("n_lines"))
    manifest = stage(manifest.select(report_path().alias("report_path"), "n_lines"))
    return write_reports(
        manifest, samples.withColumn("report_path", report_path()), root
    )
