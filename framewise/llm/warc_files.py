"""Read and write standard WARC files as DataFrames of raw records."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from framewise.llm.warc import BLANK_LINE
from framewise.sources.folder import open_folder
from framewise.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
_RECORDS_PER_BATCH = 256


def _split_records(content: bytes, path: str) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{path} holds something other than WARC records")
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        body = (
            stream.read(int(length_match[1]) + len(BLANK_LINE)) if length_match else b""
        )
        if not length_match or body[int(length_match[1]) :] != BLANK_LINE:
            raise ValueError(
                f"{path} holds a record that is cut off or has a wrong length"
            )
        yield header + body


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all .warc and .warc.gz files under ``path`` into a ``record`` column.

    Each task holds a whole file in memory in its on-disk form. A corrupt file raises an error that
    includes its path.
    """

    def parse_records(batches: Batches) -> Batches:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            for records in batched(
                _split_records(file["content"], file["path"]), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(path, format="binaryFile").select("path", "content")
    return files.mapInArrow(parse_records, "record binary")


def write_warc_files(records: DataFrame, path: str, n_files: int) -> DataFrame:
    """Write the ``record`` column to at most ``n_files`` new files and return their names.

    Each record is a separate gzip member, as the standard recommends. Records are hash-partitioned
    by content and files are written atomically, so a retried task only overwrites its own file.
    """
    folder = open_folder(records.sparkSession, path)
    if folder.entries():
        raise FileExistsError(f"{path} is not empty")

    def write_partition(batches: Batches) -> Batches:
        record_iter = chain.from_iterable(
            batch["record"].to_pylist() for batch in batches
        )
        if (first := next(record_iter, None)) is not None:
            file_name = f"records-{TaskContext.get().partitionId():05}.warc.gz"
            members = (
                gzip.compress(record, 6, mtime=0)
                for record in chain([first], record_iter)
            )
            folder.write(file_name, members)
            yield pa.record_batch({"file_name": [file_name]})

    partitioned = records.select("record").dropna().repartition(n_files, "record")
    return stage(partitioned.mapInArrow(write_partition, "file_name string"))
