"""Distributed writing of text files with exact names, which Spark's writers do not support."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    format_string,
    lit,
    spark_partition_id,
)

from framewise.functions.paths import SUCCESS_MARKER
from framewise.operators.relational import null_safe_join
from framewise.sources.file_tree import (
    FILE_SIZE_SCHEMA,
    Batches,
    concurrent_map,
    iter_rows,
    repartition_files,
)
from framewise.sources.folder import Chunks, Folder, open_folder
from framewise.sources.scratch import scratch_path, stage, staging_area

LINES_PER_PART = 50_000
WRITES_IN_FLIGHT = 8

# File sections in sort order. _END is an empty marker used to detect truncated input.
_HEADER, _DATA, _END = range(3)


class _FileFragment(NamedTuple):
    """The lines of one file within a single record batch."""

    path: str
    text: pa.Buffer
    is_last: bool


def _iter_fragments(batches: Batches) -> Iterator[_FileFragment]:
    for batch in batches:
        encoded_paths = pc.run_end_encode(batch["file_path"])
        run_ends = encoded_paths.run_ends.to_pylist()
        lines = pa.ListArray.from_arrays([0, *run_ends], batch["text"])
        texts = pc.binary_join(lines, pa.scalar("", batch["text"].type))
        sections = batch["section"].to_numpy()
        for path, text, end in zip(
            encoded_paths.values.to_pylist(), texts, run_ends, strict=True
        ):
            yield _FileFragment(path, text.as_buffer(), sections.item(end - 1) == _END)


def _read_until_end_marker(fragments: Iterable[_FileFragment]) -> Chunks:
    """Yield a file's text. Require an end marker, as executor failure looks like end of input."""
    for fragment in fragments:
        yield fragment.text
        if fragment.is_last:
            return
    raise EOFError("The input stopped in the middle of a file")


def _commit_file(folder: Folder, path: str, temp_dir: str) -> None:
    """Archive the other data files in this file's folder, then write the success marker."""
    parent = posixpath.dirname(path)
    marker = f"{parent}/{SUCCESS_MARKER}"
    superseded_dir = f"{parent}.superseded/{uuid.uuid4().hex}"
    for entry_path, info in folder.entries(parent):
        if info.is_file and entry_path not in (path, marker):
            folder.move(entry_path, f"{superseded_dir}/{info.base_name}")
    folder.write(marker, drafts=temp_dir)


def _write_files_concurrently(
    folder: Folder, seal: bool, files: Iterable[tuple[str, Chunks]]
) -> Batches:
    def write_file(temp_dir: str, file: tuple[str, Chunks]) -> dict:
        path, chunks = file
        size = folder.write(path, chunks, temp_dir)
        if seal:
            _commit_file(folder, path, temp_dir)
        return {"file_path": path, "size": size}

    with folder.drafting_area() as temp_dir:
        results = concurrent_map(partial(write_file, temp_dir), files, WRITES_IN_FLIGHT)
        for batch in batched(results, 10_000):
            yield pa.RecordBatch.from_pylist(list(batch))


def write_sorted_lines(folder: Folder, seal: bool, batches: Batches) -> Batches:
    """Stream one partition's rows (file_path, section, text) to files. Requires rows sorted by file."""
    files = groupby(_iter_fragments(batches), key=attrgetter("path"))
    return _write_files_concurrently(
        folder,
        seal,
        ((path, [*_read_until_end_marker(fragments)]) for path, fragments in files),
    )


def _write_single_part(
    paths: DataFrame, rows: DataFrame, folder: Folder, seal: bool
) -> DataFrame:
    end_markers = paths.select(
        "file_path", lit(_END).alias("section"), lit("").alias("text")
    )
    return (
        end_markers.unionByName(rows.select(*end_markers.columns))
        .repartition("file_path")
        .sortWithinPartitions(*end_markers.columns)
        .mapInArrow(partial(write_sorted_lines, folder, seal), FILE_SIZE_SCHEMA)
    )


def _write_multipart(
    part_counts: DataFrame, rows: DataFrame, folder: Folder, seal: bool
) -> DataFrame:
    """Write sorted line ranges to scratch space, then concatenate each file's parts in one task."""
    spark = rows.sparkSession
    parts_folder = Folder(scratch_path(spark, "parts"))
    # The source partition ID is only a tiebreaker, so duplicate lines can also span partitions.
    rows = null_safe_join(
        rows.withColumn("source", spark_partition_id()),
        part_counts,
        ["file_path"],
        "semi",
    )
    part_rows = rows.repartitionByRange(
        part_counts.agg(F.sum("n_parts")).first()[0], *rows.columns
    )
    part_path = format_string("%s/%09d", "file_path", spark_partition_id())
    with staging_area(spark) as stage_temp:
        part_rows = stage_temp(part_rows.withColumn("file_path", part_path))
        stage_temp(
            _write_single_part(
                part_rows.select("file_path").distinct(),
                part_rows,
                parts_folder,
                seal=False,
            )
        )

    def read_parts(path: str) -> Chunks:
        return map(
            parts_folder.read, sorted(name for name, _ in parts_folder.entries(path))
        )

    def concat_parts(batches: Batches) -> Batches:
        paths = (row["file_path"] for row in iter_rows(batches))
        return _write_files_concurrently(
            folder, seal, ((path, read_parts(path)) for path in paths)
        )

    return repartition_files(part_counts, "file_path").mapInArrow(
        concat_parts, FILE_SIZE_SCHEMA
    )


def write_files(
    headers: DataFrame,
    lines: DataFrame,
    root: str,
    seal: bool = False,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Write one text file per header, and return the file_path and size of each.

    Both inputs have the columns file_path and line. Files are replaced atomically, so task retries
    and reruns are idempotent. Files longer than ``lines_per_part`` are split across tasks. Lines
    are always sorted, so the output is deterministic. An optional n_lines column in ``headers``
    avoids an extra pass to count the lines.

    With ``seal``, each file is committed as the only output of its folder. Leftover output files
    are moved to ``<folder>.superseded/``, and ``_SUCCESS`` is written last.
    """
    folder = open_folder(headers.sparkSession, root)
    folder.create()
    text = concat("line", lit("\n")).alias("text")
    rows = headers.select("file_path", lit(_HEADER).alias("section"), text).union(
        lines.select("file_path", lit(_DATA), text)
    )
    line_counts = headers
    if "n_lines" not in headers.columns:
        line_counts = lines.groupBy("file_path").agg(count("*").alias("n_lines"))
    n_parts = ceil(col("n_lines") / lines_per_part).alias("n_parts")
    large_files = line_counts.select("file_path", n_parts).filter("n_parts > 1")
    if large_files.isEmpty():
        return stage(_write_single_part(headers, rows, folder, seal))
    large_files = stage(large_files)
    small_file_inputs = (
        null_safe_join(df, large_files, ["file_path"], "left_anti")
        for df in (headers, rows)
    )
    small_file_results = _write_single_part(*small_file_inputs, folder, seal)
    return stage(
        small_file_results.union(_write_multipart(large_files, rows, folder, seal))
    )
