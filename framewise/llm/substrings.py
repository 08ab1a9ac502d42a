"""Deduplication of long repeated substrings using recompression.

1. Recompression assigns each window of words an anchor, a high-level symbol shared by many adjacent
   windows. Identical windows have identical anchors, so if an anchor occurs only once in the
   corpus, all of its windows are unique.
2. The remaining candidate windows are hashed in full to find the first occurrence of each hash.
3. A window that is neither unique nor a first occurrence is a duplicate, and its words are removed.

Both global steps are plain aggregations. A passage common to most documents is therefore reduced to
one row per task before any shuffle, and is never used as a join key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from framewise.llm.arrays import (
    to_list_array,
    range_coverage_mask,
    enumerate_groups,
    hash_windows,
    run_starts,
    prefix_sums,
)
from framewise.llm.recompression import window_anchors
from framewise.llm.words import Words, split_batches, encode_utf8
from framewise.operators.relational import ensure_min_partitions
from framewise.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text binary, "
    "removed array<struct<start: int, stop: int>>"
)


class _Windows:
    """Sliding word windows over a chunk, each with its row, start in the row and chunk position."""

    def __init__(self, chunk: pa.RecordBatch, width: int):
        self.chunk = chunk
        self.words = Words.split(chunk["text"])
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        self.counts = np.maximum(self.words.counts - width + 1, 0) * has_id
        self.row, self.start = enumerate_groups(self.counts)
        self.position = self.words.offsets[self.row] + self.start

    def __len__(self) -> int:
        return len(self.row)

    def places(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Return the doc_id and start columns for the selected windows."""
        doc_ids = self.chunk["doc_id"].take(self.row[indices])
        return {"doc_id": doc_ids, "start": pa.array(self.start[indices], pa.int32())}

    def listed(self, starts_col: str, lengths_col: str | None = None) -> np.ndarray:
        """Return a mask of windows in the ranges given by two list columns (default length 1)."""
        row = pc.list_parent_indices(self.chunk[starts_col]).to_numpy()
        start = self.chunk[starts_col].flatten().to_numpy()
        stop = start + (
            self.chunk[lengths_col].flatten().to_numpy() if lengths_col else 1
        )
        offset = prefix_sums(self.counts)[row]
        count = self.counts[row]
        return range_coverage_mask(
            offset + start.clip(0, count), offset + stop.clip(0, count), len(self)
        )


def _compute_anchors(batches: Batches, width: int) -> Batches:
    """Emit one row per run of consecutive windows anchored to the same symbol occurrence."""
    for chunk in split_batches(batches):
        if windows := _Windows(chunk, width):
            word_bytes = pc.binary_length(windows.words.values).to_numpy()
            symbols, occurrences = window_anchors(
                windows.words.hashes(), word_bytes, width
            )
            starts = run_starts(occurrences[windows.position])
            anchors = {
                "symbol": symbols[windows.position[starts]].view(np.int64),
                "n_windows": np.diff(starts, append=len(windows)).astype(np.int32),
            }
            yield pa.record_batch(anchors | windows.places(starts))


def _candidate_windows(batches: Batches, width: int) -> Batches:
    """Emit one row with a 96-bit content hash for each window not already known to be unique."""
    for chunk in split_batches(batches):
        windows = _Windows(chunk, width)
        candidates = np.flatnonzero(
            ~windows.listed("cleared_starts", "cleared_lengths")
        )
        word_hashes = windows.words.hashes()
        positions = windows.position[candidates]
        hash_columns = {
            "name": hash_windows(word_hashes, width, seed=1)[positions].view(np.int64),
            "check": hash_windows(word_hashes, width, seed=2)[positions].astype(
                np.int32
            ),
        }
        yield pa.record_batch(hash_columns | windows.places(candidates))


def _mask_to_spans(mask: np.ndarray, words: Words) -> pa.ListArray:
    """Convert a word mask to a list of [start, stop) spans for each text."""
    row, position = enumerate_groups(words.counts)
    starts = run_starts(2 * row + mask)
    lengths = np.diff(starts, append=len(mask))[mask[starts]]
    starts = starts[mask[starts]]
    bounds = [
        pa.array(bound, pa.int32())
        for bound in (position[starts], position[starts] + lengths)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    return to_list_array(spans, np.searchsorted(starts, words.offsets))


def _remove_duplicate_windows(batches: Batches, width: int) -> Batches:
    for chunk in split_batches(batches):
        windows = _Windows(chunk, width)
        words = windows.words
        keep_mask = windows.listed(
            "cleared_starts", "cleared_lengths"
        ) | windows.listed("first_starts")
        duplicate_starts = windows.position[~keep_mask]
        is_removed = range_coverage_mask(
            duplicate_starts, duplicate_starts + width, len(words)
        )
        retained_offsets = prefix_sums(~is_removed)[words.offsets]
        retained_words = to_list_array(
            words.values.filter(~is_removed).cast(pa.binary()), retained_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "text": pc.binary_join(retained_words, b" "),
                "removed": _mask_to_spans(is_removed, words),
            }
        )


def _collect_lists_by_document(df: DataFrame, **columns: str) -> DataFrame:
    """Collect columns into per-document lists and stage them. Document length bounds list size."""
    aggregates = [collect_list(column).alias(name) for name, column in columns.items()]
    # A document's rows are spread across all tasks, so map-side aggregation would not help.
    return stage(df.repartition("doc_id").groupBy("doc_id").agg(*aggregates))


def dedup_substrings(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove all words covered by a ``width``-word window that duplicates an earlier window.

    ``docs`` requires doc_id and text columns. Words are split on ASCII whitespace and compared
    exactly. Windows are ordered by doc_id, then start position, and are evaluated against the
    original input. Returns one row per input row: doc_id, n_words, n_removed, text (the remaining
    words, joined by spaces) and removed (half-open ranges of zero-based word positions).

    Null text is treated as empty. Duplicate rows get the same result. Rows with a null doc_id are
    excluded from deduplication and keep all their words.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))

    anchors = ensure_min_partitions(texts).mapInArrow(
        partial(_compute_anchors, width=width),
        "symbol long, n_windows int, doc_id long, start int",
    )
    aggregates = [
        F.min(column).alias(column) for column in ("doc_id", "start", "n_windows")
    ]
    unique_anchors = (
        anchors.groupBy("symbol")
        .agg(F.count("*").alias("n"), *aggregates)
        .filter("n = 1")
    )
    unique_ranges = _collect_lists_by_document(
        unique_anchors, cleared_starts="start", cleared_lengths="n_windows"
    )
    texts = texts.join(unique_ranges, "doc_id", "left")

    candidates = texts.mapInArrow(
        partial(_candidate_windows, width=width),
        "name long, check int, doc_id long, start int",
    )
    first_occurrences = candidates.groupBy("name", "check").agg(
        F.min(struct("doc_id", "start")).alias("at")
    )
    first_occurrences = _collect_lists_by_document(
        first_occurrences.select("at.*"), first_starts="start"
    )
    texts = texts.join(first_occurrences, "doc_id", "left")

    result = texts.mapInArrow(
        partial(_remove_duplicate_windows, width=width), _RESULT_SCHEMA
    )
    return result.withColumn("text", col("text").cast("string"))
