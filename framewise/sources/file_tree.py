"""Distributed listing and reading of directory trees with many text files.

Spark's file sources are unsuitable for report trees: they hold the entire listing on the driver,
and they skip the zero-byte and underscore-prefixed files that validation needs to see.
"""

import io
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
)

from framewise.session import task_count
from framewise.sources.folder import Folder, open_folder

BLOCK_BYTES = 4 << 20
READS_IN_FLIGHT = 16
# Storage is considered slow while this many consecutive calls have exceeded the latency threshold.
_SLOW_CALLS, _SLOW_SECONDS = 4, 0.0005
# A task flushes its buffered blocks to Spark once they reach this many characters.
_BATCH_CHARS = 1 << 19

FILE_SIZE_SCHEMA = "file_path string, size bigint"
_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, size bigint, modified_micros bigint"
)

Batches = Iterable[pa.RecordBatch]


def repartition_files(files: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores. Path rows are tiny, so AQE would coalesce them to one task."""
    return files.repartition(task_count(files.sparkSession), *keys)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of the record batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def concurrent_map(func: Callable, items: Iterable, max_workers: int) -> Iterator:
    """Apply ``func`` to each item, preserving order and using a thread pool while calls are slow.

    Access to small files on remote storage is latency-bound, so threads help. On low-latency
    storage, dispatching a file to a thread costs more than processing it inline.
    """
    pending, n_slow_calls = deque(), 0

    def timed_call(item: object) -> object:
        nonlocal n_slow_calls
        start_time = time.perf_counter()
        result = func(item)
        n_slow_calls = (
            n_slow_calls + 1 if time.perf_counter() - start_time > _SLOW_SECONDS else 0
        )
        return result

    with ThreadPoolExecutor(max_workers) as pool:
        for item in items:
            is_slow = n_slow_calls >= _SLOW_CALLS
            while len(pending) > (max_workers if is_slow else 0):
                yield pending.popleft().result()
            if is_slow:
                pending.append(pool.submit(timed_call, item))
            else:
                yield timed_call(item)
        yield from (future.result() for future in pending)


def _expand_folders(folder: Folder, recursive: bool, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        children = [
            {
                "file_path": path,
                "is_folder": info.type == fs.FileType.Directory,
                "size": info.size,
                "modified_micros": (info.mtime_ns or 0) // 1000,
            }
            for parent in batch.filter(batch["is_folder"])["file_path"].to_pylist()
            for path, info in folder.entries(parent, recursive)
        ]
        yield pa.RecordBatch.from_pylist(children, batch.schema)


def list_files(
    spark: SparkSession, root: str, top_folders: Sequence[str] = ()
) -> DataFrame:
    """List the files (file_path, size, modified_at) under ``root`` or the given top-level folders.

    The listing is repartitioned at each of the top two levels, so the series folders of a single
    large query are listed in parallel.
    """
    folder = open_folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(folder.uri)
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("file_path"),
        lit(True).alias("is_folder"),
        col("id").alias("size"),
        col("id").alias("modified_micros"),
    )
    entries = entries.mapInArrow(
        partial(_expand_folders, folder, False), _LISTING_SCHEMA
    )
    if top_folders:
        entries = entries.filter(col("file_path").isin(*top_folders))
    for recursive in (False, True):
        list_partition = partial(_expand_folders, folder, recursive)
        entries = repartition_files(entries, "file_path").mapInArrow(
            list_partition, _LISTING_SCHEMA
        )
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return entries.filter(~col("is_folder")).select("file_path", "size", modified_at)


def _look_up_sizes(folder: Folder, batches: Batches) -> Batches:
    for batch in batches:
        sizes = [folder.info(path).size for path in batch["file_path"].to_pylist()]
        yield batch.append_column("size", pa.array(sizes, pa.int64()))


def find_files(paths: DataFrame, root: str) -> DataFrame:
    """Return the file_path and size of each given file that exists, without listing the tree."""
    add_sizes = partial(_look_up_sizes, open_folder(paths.sparkSession, root))
    return (
        repartition_files(paths.select("file_path"), "file_path")
        .mapInArrow(add_sizes, FILE_SIZE_SCHEMA)
        .dropna()
    )


def _read_header_and_block(stream: io.BufferedReader, start: int, end: int) -> bytes:
    """Return the header line followed by the data lines that start within the byte range."""
    header = next((line for line in stream if line.strip(b" \r\n")), b"")
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    body = stream.read(max(end - stream.tell(), 0))
    rest_of_line = stream.readline() if body and not body.endswith(b"\n") else b""
    return header + body + rest_of_line


def _read_block(folder: Folder, block: dict) -> dict:
    path = block["file_path"]
    if block["is_whole"]:
        content = folder.read(path)
    else:
        with folder.open(path) as stream:
            content = _read_header_and_block(stream, block["start"], block["end"])
    text = content.decode(errors="replace")
    return {"file_path": path, "block_start": block["start"], "file_text": text}


def _read_blocks(folder: Folder, batches: Batches) -> Batches:
    blocks, n_chars = [], 0
    for block in concurrent_map(
        partial(_read_block, folder), iter_rows(batches), READS_IN_FLIGHT
    ):
        blocks.append(block)
        n_chars += len(block["file_path"]) + len(block["file_text"])
        if n_chars >= _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(blocks)
            blocks, n_chars = [], 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


def read_files(
    files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files (file_path, size) into rows of file_path, block_start and file_text.

    Files larger than ``block_bytes`` are split across tasks, with one row per block. Each row holds
    the file's header line and the data lines that start in the block at byte offset block_start.
    """
    size = col("size")
    offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(block_bytes))
    blocks = files.select(
        "file_path",
        (size <= block_bytes).alias("is_whole"),
        explode(offsets).alias("start"),
    ).withColumn("end", col("start") + block_bytes)
    read_partition = partial(_read_blocks, open_folder(files.sparkSession, root))
    return repartition_files(blocks, "file_path", "start").mapInArrow(
        read_partition, "file_path string, block_start bigint, file_text string"
    )
