"""Intermediate tables, stored in the shared folder configured by ``spark.checkpoint.dir``.

Each process uses its own subfolder and removes it on exit.
"""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from framewise.session import setting
from framewise.sources.folder import Folder, open_folder

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@cache
def _private_subfolder(shared: Folder) -> Folder:
    cleanup_stack = ExitStack()
    atexit.register(cleanup_stack.close)
    try:
        name = cleanup_stack.enter_context(shared.temporary("framewise"))
    except (OSError, ValueError) as error:
        # Staging only requires Spark, which may have access to file systems that pyarrow does not.
        name = f"framewise-{uuid.uuid4().hex}"
        log.warning("%s/%s will not be removed at exit: %s", shared.uri, name, error)
    return Folder(f"{shared.uri}/{name}")


def _scratch_folder(spark: SparkSession) -> Folder:
    return _private_subfolder(open_folder(spark, _checkpoint_dir(spark)))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary output that need not outlive this process."""
    return f"{_scratch_folder(spark).uri}/{prefix}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    """Write the rows to a new Parquet table and read it back.

    Shuffle files are cleaned up as soon as the write finishes, since the table replaces them.
    Otherwise a multi-step job would keep the shuffle files of every step on disk at once.
    """
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, True):
        rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet in scratch space and return the stored table.

    This truncates the lineage in a way that survives executor loss. Downstream reads get column
    pruning, and joins get accurate size statistics.
    """
    return store(rows, scratch_path(rows.sparkSession, "stage"))


def stage_bucketed(rows: DataFrame, bucket_key: str, n_buckets: int) -> DataFrame:
    """Like `stage`, but zstd-compressed and bucketed to group by ``bucket_key`` without a shuffle.

    Spark keeps bucketing metadata only in its catalog, so the table is registered there for the
    write. It is an external table, so dropping it leaves the files in place.
    """
    spark = rows.sparkSession
    table_name = f"framewise_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, bucket_key)
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark, "stage"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def staging_area(reader: SparkSession) -> Iterator[Stage]:
    """Yield a function like `stage` whose tables are removed when the context exits."""
    folder = _scratch_folder(reader)
    with folder.temporary("stage") as name:
        yield lambda rows: store(
            rows, f"{folder.uri}/{name}/{uuid.uuid4().hex}", reader
        )


@contextmanager
def stage_briefly(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Like `stage`, but read the table with the given session and remove it on context exit."""
    with staging_area(reader) as stage_temp:
        yield stage_temp(rows)
