"""The Parquet tables of a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.schema import METRICS, NAME_COLUMNS

_METRICS_DDL = ", ".join(f"{metric} double" for metric in METRICS)
_LINE_DDL = ", ".join(f"{name} string" for name in NAME_COLUMNS) + f", {_METRICS_DDL}"
_REPORT_KEYS_DDL = "query_name string, test_id bigint, iteration int"
_FRAME_KEYS_DDL = "run_name string, frame_domain string, frame int"

TABLE_SCHEMAS = {
    # Directory listing of the profiler's result folder.
    "profiler_runs": "run_name string, is_dir boolean, modified_at timestamp",
    # Begin and end markers emitted by the benchmark for each frame.
    "frame_marks": f"{_FRAME_KEYS_DDL}, mark_kind string, marked_at timestamp",
    # CPU time samples recorded by the profiler.
    "raw_samples": (
        f"{_FRAME_KEYS_DDL}, thread_id bigint, sampled_at timestamp, received_at timestamp, "
        f"module_name string, function_full string, {_METRICS_DDL}"
    ),
    # A report tree stored as a table, one row per file.
    "report_files": "file_path string, modified_at timestamp, file_text string",
    # The archive of report lines.
    "profile_samples": f"{_REPORT_KEYS_DDL}, {_LINE_DDL}",
    # Re-exported reports, each intended to replace one iteration in the archive.
    "report_reexports": (
        f"export_id bigint, exported_at timestamp, {_REPORT_KEYS_DDL}, entries array<struct<{_LINE_DDL}>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a table's size in bytes without opening its files, or 0 if it does not exist yet."""
    try:
        files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return files.agg(F.sum("length")).first()[0] or 0


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Stream a table's existing and new files in micro-batches of ``max_bytes_per_trigger``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # The file source requires a directory unless the path is a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def overwrite_partitions(
    df: DataFrame, path: str, partition_column: str, mode: str = "dynamic"
) -> None:
    """Write partitioned Parquet, overwriting only the partitions present in ``df``.

    In 'static' mode, all other existing partitions are removed as well.
    """
    writer = df.write.option("partitionOverwriteMode", mode)
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)
