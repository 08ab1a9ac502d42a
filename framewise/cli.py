"""Command-line interface: ``python -m framewise <command>``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, struct, to_json

from framewise.catalog import all_queries
from framewise.plans.analysis import (
    AnalysisOptions,
    analyze_report_tree,
    resume_analysis,
)
from framewise.plans.archive import Archive, load_report_tree
from framewise.plans.extraction import (
    extract_all_dates,
    extract_reports,
    extraction_decisions,
)
from framewise.plans.workflow import deliver_runs, runs_to_results
from framewise.schema import SERIES_KEYS
from framewise.session import build_session
from framewise.sources.packed import pack_tree
from framewise.sources.tables import read_tables
from framewise.streaming.job import StreamHome

QUERIES = all_queries()
STREAMS = [name for name in QUERIES if name.startswith("stream_")]
LOG_LEVELS = ("ALL", "TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL", "OFF")

_ARGUMENTS = {
    "name": {"choices": sorted(QUERIES), "metavar": "name", "help": "the query to run"},
    "job": {
        "choices": STREAMS,
        "metavar": "job",
        "help": f"one of {', '.join(STREAMS)}",
    },
    "data": {"help": "the folder of Parquet tables"},
    "root": {"help": "the root of the report tree"},
    "target": {"help": "the folder to write to"},
    "--output": {"help": "where to write the results, or the lists of a dry run"},
    "--pattern": {
        "default": "",
        "help": "a regular expression for run names, usually a date",
    },
    "--include": {"nargs": "+", "default": (), "help": "only these queries"},
    "--exclude": {"nargs": "+", "default": (), "help": "never these queries"},
    "--wall-time": {"action": "store_true", "help": "add the wall time estimate"},
    "--drop-tiers": {"action": "store_true", "help": "leave out the utilisation tiers"},
    "--min-cpu": {"type": float, "help": "drop lines of at most this many CPU seconds"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--dry-run": {"action": "store_true", "help": "show what would be written"},
    "--write": {
        "action": "store_true",
        "help": "write the reports; without it, this is a dry run",
    },
}
_ANALYSIS = "--include --wall-time --drop-tiers --min-cpu"


def _build_analysis_options(args: argparse.Namespace) -> AnalysisOptions:
    return AnalysisOptions(
        args.include, args.wall_time, args.drop_tiers, min_cpu=args.min_cpu
    )


def _read_profiler_tables(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    return read_tables(spark, args.data, "profiler_runs", "raw_samples")


def _write_json_lines(
    name: str, df: DataFrame, sort_cols: Sequence[str], output_dir: str | None = None
) -> None:
    """Write sorted JSON Lines to ``<output_dir>/<name>/``, or to stdout one partition at a time."""
    df = df.orderBy(*sort_cols)
    if output_dir:
        df.write.json(f"{output_dir}/{name}")
        print(f"{name}: see {output_dir}/{name}")
        return
    print(f"{name}:")
    for (line,) in df.select(to_json(struct("*"))).toLocalIterator():
        print(line)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the per-iteration reports for matching profiler runs; use --write to generate them."""
    runs_df, samples_df = _read_profiler_tables(spark, args)
    run_filters = (args.pattern, args.include, args.exclude)
    decisions_df = extraction_decisions(runs_df, *run_filters)
    if args.write:
        extract_reports(runs_df, samples_df, args.root, *run_filters)
    if args.output or not args.write:
        _write_json_lines(
            "decisions", decisions_df, ["outcome", "run_name"], args.output
        )
    count_exprs = count("*").alias("n_entries"), F.sum(size("report_paths")).alias(
        "n_reports"
    )
    _write_json_lines(
        "outcomes", decisions_df.groupBy("outcome").agg(*count_exprs), ["outcome"]
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report tree for every date that does not have a finished one."""
    manifest_df = extract_all_dates(*_read_profiler_tables(spark, args), args.target)
    _write_json_lines("dates", manifest_df.groupBy("run_date").count(), ["run_date"])


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a result for each series of a report tree."""
    analysis = analyze_report_tree(
        spark, args.root, _build_analysis_options(args), args.output, args.dry_run
    )
    if args.dry_run:
        analysis.show_schemas()
        _write_json_lines(
            "schemas", analysis.schemas(), [*SERIES_KEYS, "column_no"], args.output
        )
        _write_json_lines(
            "rows", analysis.preview(), [*SERIES_KEYS, "row_no"], args.output
        )
        _write_json_lines(
            "skipped_series", analysis.problems, ["file_path"], args.output
        )
    _write_json_lines(
        "problems", analysis.problems.groupBy("problem").count(), ["problem"]
    )


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish only the results that are missing, partially written or stale."""
    resume_analysis(spark, args.root, _build_analysis_options(args)).groupBy(
        "state"
    ).count().show()


def workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run extraction, analysis and publishing end to end."""
    tables = _read_profiler_tables(spark, args)
    runs_to_results(
        *tables, args.root, args.pattern, _build_analysis_options(args), args.exclude
    ).files.show()


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a report tree and its results from the latest run of each series."""
    analysis = deliver_runs(
        *_read_profiler_tables(spark, args), args.root, _build_analysis_options(args)
    )
    print(f"{analysis.files.count()} results published")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a report tree into a Parquet table, quarantining malformed lines."""
    load_report_tree(spark, args.root, args.target)


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report tree to the report_files table in the data directory for querying."""
    pack_tree(spark, args.root).write.parquet(f"{args.data}/report_files.parquet")


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge re-exported reports into an archive, creating it if it does not exist."""
    samples_df, reexports_df = read_tables(
        spark, args.data, "profile_samples", "report_reexports"
    )
    archive = Archive(spark, args.target)
    archive.create(samples_df)
    archive.merge(reexports_df)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job, storing tables and checkpoints in the target directory."""
    QUERIES[args.job](
        spark, args.data, StreamHome(spark, args.target, args.interval)
    ).show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query and show its result or write it as Parquet."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], str] = {
    extract: "data root --pattern --include --exclude --write --output",
    backfill: "data target",
    analyze: f"root --output {_ANALYSIS} --dry-run",
    resume: f"root {_ANALYSIS}",
    workflow: f"data root --pattern {_ANALYSIS} --exclude",
    deliver: f"data root {_ANALYSIS}",
    load: "root target",
    pack: "root data",
    merge: "data target",
    stream: "job data target --interval",
    query: "name data --output",
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, setting ``run`` to the selected subcommand's handler."""
    parser = argparse.ArgumentParser("framewise")
    parser.add_argument(
        "--log-level", choices=LOG_LEVELS, default="WARN", help="Spark's log level"
    )
    subparsers = parser.add_subparsers(required=True)
    for func, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = parse_arguments(argv)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    args.run(spark, args)


if __name__ == "__main__":
    main()
