"""Report tree validation: directory layout, report contents, schemas and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    translate,
    unhex,
    when,
)

from framewise.functions import delimited
from framewise.functions.metrics import totals
from framewise.functions.paths import expected_report_path
from framewise.functions.vectors import one_to
from framewise.operators.iterations import iteration_counts
from framewise.operators.relational import null_safe_join, with_computed_columns
from framewise.schema import REPORT_KEYS
from framewise.sources.reports import (
    find_reports,
    parse_report_paths,
    parse_reports,
    split_header,
)
from framewise.sources.scratch import stage


def validate_reports(listing: DataFrame) -> DataFrame:
    """Find stray files, zero-byte reports and missing iterations in a listing (file_path, size)."""
    role = col("role")
    problem = when(role == "stray", "stray_file")
    problem = problem.when((role == "report") & (col("size") == 0), "empty_report")
    existing = parse_report_paths(listing).select(
        "file_path", *REPORT_KEYS, problem.alias("problem")
    )

    reports = find_reports(listing).select(*REPORT_KEYS)
    expected = iteration_counts(reports).withColumn(
        "iteration", explode(one_to("n_iterations"))
    )
    missing = expected.join(reports, list(REPORT_KEYS), "left_anti").select(
        expected_report_path().alias("file_path"),
        *REPORT_KEYS,
        lit("missing_iteration").alias("problem"),
    )
    return existing.filter(isnotnull("problem")).unionByName(missing)


def find_problems(listing: DataFrame, parsed: DataFrame) -> DataFrame:
    """Find problems that block analysis of a series: `validate_reports` plus malformed reports."""
    problem = when(col("problem") == "empty", "empty_report")
    problem = problem.otherwise(coalesce("header_problem", lit("bad_lines")))
    malformed = parsed.filter(isnotnull("problem")).select(
        "file_path", *REPORT_KEYS, problem
    )
    return validate_reports(listing).union(malformed).distinct()


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Return the path, reason and text of each malformed line and each unreadable report's header.

    line_no is the index among the non-blank lines of the whole file, with the header at 0.
    """
    block_keys = ["file_path", "block_start"]
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    blocks = parsed.groupBy(*block_keys).agg(F.max("line_no").alias("n_lines"))
    blocks = blocks.select(
        *block_keys, (running_total - col("n_lines")).alias("n_before")
    )
    is_reportable = isnull("header_problem") | (col("line_no") == 0)
    bad_lines = null_safe_join(
        parsed.filter(isnotnull("problem") & is_reportable), blocks, block_keys
    )
    return bad_lines.selectExpr(
        "file_path", "problem AS reason", "n_before + line_no AS line_no", "text"
    )


def report_statuses(parsed: DataFrame) -> DataFrame:
    """Return each parsed report's status, line and bad line counts, missing columns and CPU time.

    The status is the first match among 'empty', 'bad_header', 'bad_lines' and 'ok'. Lines cannot
    be validated without a valid header, so n_bad_lines is null in that case.
    """
    n_bad_lines = when(isnull("header_problem"), count("problem"))
    status = coalesce("header_problem", when(n_bad_lines > 0, "bad_lines"), lit("ok"))
    summary = parsed.groupBy(
        "file_path", *REPORT_KEYS, "header_problem", "missing_columns"
    ).agg(
        status.alias("status"),
        count_if(col("line_no") > 0).alias("n_lines"),
        n_bad_lines.alias("n_bad_lines"),
        *totals(["cpu_time"]),
    )
    return summary.select(
        "file_path",
        *REPORT_KEYS,
        "status",
        "n_lines",
        "n_bad_lines",
        "missing_columns",
        "cpu_time",
    )


def validate_report_contents(files: DataFrame) -> DataFrame:
    """Validate each report's header and lines to detect failed, truncated or corrupt exports."""
    return report_statuses(parse_reports(files)).drop("cpu_time")


def _explode_fields(files: DataFrame) -> DataFrame:
    """Explode lines that match the header's field count into one row per field.

    The field value is null for empty fields and for the header line.
    """
    reports = split_header(find_reports(files))
    lines = reports.select("*", posexplode("lines").alias("line_no", "text"))
    lines = with_computed_columns(lines, fields=delimited.split_fields(col("text")))
    return (
        lines.filter(size("fields") == size("header"))
        .select("*", posexplode("header").alias("place", "raw_name"))
        .withColumn(
            "field", when(col("line_no") > 0, delimited.field_at("fields", "place"))
        )
    )


def report_schema_catalog(files: DataFrame) -> DataFrame:
    """List each report's columns with normalised names and inferred types to show schema drift."""

    def all_match(pattern: str) -> Column:
        return bool_and(delimited.matches_fully(col("field"), pattern))

    raw_name = col("raw_name")
    suffix = when(~raw_name.contains("Function"), col("iteration").cast("string"))
    inferred_type = when(all_match(delimited.INTEGER), "integer")
    inferred_type = inferred_type.when(all_match(delimited.NUMBER), "double").otherwise(
        "string"
    )
    return (
        _explode_fields(files)
        .groupBy(
            "file_path", "iteration", (col("place") + 1).alias("column_no"), raw_name
        )
        .agg(
            concat_ws("_", translate(raw_name, " ", "_"), suffix).alias(
                "normalized_name"
            ),
            inferred_type.alias("inferred_type"),
            count("field").alias("n_filled"),
        )
        .drop("iteration")
    )


def duplicate_reports(files: DataFrame) -> DataFrame:
    """Find reports with identical text and map each to the oldest report in its duplicate group.

    Reports without data lines are ignored. SHA-256 digests are shuffled instead of the text, and
    duplicate groups are never self-joined.
    """
    reports = find_reports(files).filter(size(delimited.split_lines("file_text")) > 1)
    digest = unhex(sha2("file_text", 256)).alias("digest")
    digests = stage(reports.select("file_path", "modified_at", digest))
    groups = digests.groupBy("digest").agg(
        F.min(struct("modified_at", "file_path"))["file_path"].alias("original_path"),
        count("*").alias("n_copies"),
    )
    duplicates = null_safe_join(digests, groups.filter(col("n_copies") > 1), ["digest"])
    return duplicates.select("file_path", "original_path", "n_copies")
