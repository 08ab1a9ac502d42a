"""Detect training documents that contain benchmark test items.

Items are indexed with BM25, and every passage of every document is used as a query. Candidates are
verified by the document's n-gram overlap with the question and answer. A short quotation of a long
item gets a low BM25 score, so items also have an exact-match n-gram index. Both indexes are sent
to the executors, so the corpus is scanned without a shuffle.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    split,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from framewise.llm.arrays import (
    range_coverage_mask,
    enumerate_groups,
    hash_windows,
    prefix_sums,
    sorted_distinct,
)
from framewise.llm.bm25 import Bm25Index
from framewise.llm.words import Words, build_byte_classes, split_batches
from framewise.operators.relational import ensure_min_partitions
from framewise.sources.scratch import stage

# Items are indexed in chunks of at most this many words. Passages use this stride and are twice
# as long, so a copy of any chunk is fully contained in one passage.
_STRIDE = 64

_DELIMITER_BYTE_CLASSES = build_byte_classes(string.whitespace + string.punctuation)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_ANSWER_WORDS = ("answer", "solution")
_ANSWER_MARKER_PATTERN = rf"(?i)\s(?:{'|'.join(_ANSWER_WORDS)})\s*:"
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage retrieves an item if it reaches ``min_score`` times the item's BM25 self-score.
    Overlap is the fraction of question or answer words covered by n-grams of length ``ngram``
    found near that passage; a shorter question or answer must match in full. Both overlaps must
    reach their minimum. Set ``min_answer_overlap`` to 0 to detect question-only leaks.

    Regardless of score and overlap, a document also matches if it contains ``min_run`` consecutive
    words of the item, whether from the question, the answer or spanning both.
    """

    min_score: float = 0.4
    ngram: int = 4
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    min_run: int = 8

    def __post_init__(self):
        if self.min_run < self.ngram:
            raise ValueError("min_run must be at least ngram")


def split_answers(benchmark: DataFrame) -> DataFrame:
    """Split the text column into question and answer at the first 'Answer:' or 'Solution:'.

    If there is no marker, the entire text is treated as the question.
    """
    parts = split("text", _ANSWER_MARKER_PATTERN, 2)
    return benchmark.select(
        "item_id", get(parts, 0).alias("question"), get(parts, 1).alias("answer")
    )


def _sanitize_text(column: str) -> Column:
    return make_valid_utf8(coalesce(column, lit(""))).alias(column)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return Words.split(texts, _DELIMITER_BYTE_CLASSES)


def _hash_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = _tokenize(texts.combine_chunks())
    return np.split(words.hashes(), words.offsets[1:-1])


def _ngram_overlap(
    reference: np.ndarray, text: np.ndarray, ngram: int
) -> tuple[float | None, np.ndarray]:
    """Return the fraction of ``reference`` found in ``text`` and a mask of matching text words."""
    if len(reference) == 0:
        return None, np.zeros(len(text), bool)
    width = min(ngram, len(reference))
    ref_ngrams = hash_windows(reference, width)
    text_ngrams = hash_windows(text, width)
    ref_starts = np.flatnonzero(np.isin(ref_ngrams, text_ngrams))
    text_starts = np.flatnonzero(np.isin(text_ngrams, ref_ngrams))
    return range_coverage_mask(
        ref_starts, ref_starts + width, len(reference)
    ).mean(), range_coverage_mask(text_starts, text_starts + width, len(text))


class _NgramIndex:
    """An inverted index from n-grams of ``width`` words to the items that contain them."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], width: int):
        # A quotation may span the question and answer, with or without the marker between them.
        markers = _hash_words(pa.chunked_array([["", *_ANSWER_WORDS]]))
        item_ngrams = []
        for _, question, answer in items:
            variants = (
                [np.r_[question, marker, answer] for marker in markers]
                if len(answer)
                else [question]
            )
            item_ngrams.append(
                sorted_distinct(
                    np.concatenate([hash_windows(x, width) for x in variants])
                )
            )
        ngram_ids, distinct_ngrams = pd.factorize(np.concatenate(item_ngrams))
        self._width = width
        self._runs = pd.Index(distinct_ngrams)
        self._items = np.repeat(np.arange(len(items)), list(map(len, item_ngrams)))[
            np.argsort(ngram_ids)
        ]
        self._offsets = prefix_sums(np.bincount(ngram_ids))

    def find(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and item index of each n-gram match, once per matching item."""
        ngram_ids = self._runs.get_indexer(hash_windows(word_hashes, self._width))
        starts = np.flatnonzero(ngram_ids >= 0)
        posting_starts = self._offsets[ngram_ids[starts]]
        posting_stops = self._offsets[ngram_ids[starts] + 1]
        hit_idx, posting_offset = enumerate_groups(posting_stops - posting_starts)
        return starts[hit_idx], self._items[posting_starts[hit_idx] + posting_offset]


class _BenchmarkIndex:
    """BM25 and n-gram indexes over test items given as (id, question hashes, answer hashes)."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], rule: LeakRule):
        self._items, self._rule = items, rule
        lengths = np.array(
            [len(question) + len(answer) for _, question, answer in items]
        )
        n_chunks = -(-lengths // _STRIDE)
        item_idx, position = enumerate_groups(lengths)
        chunk_ids = (
            prefix_sums(n_chunks)[item_idx]
            + position * n_chunks[item_idx] // lengths[item_idx]
        )
        self._item_of_part = enumerate_groups(n_chunks)[0]
        self._index = Bm25Index(
            chunk_ids, np.concatenate([x for _, *fields in items for x in fields])
        )
        self._first_part = prefix_sums(n_chunks)
        self._runs = _NgramIndex(items, rule.min_run)

    def _retrieve(self, words: Words, terms: np.ndarray) -> dict[tuple[int, int], list]:
        """Map each (row, item index) pair to the (start, score) of its BM25-matching passages."""
        n_passages = np.maximum(-(-words.counts // _STRIDE) - 1, 1)
        in_vocab_idx = np.flatnonzero(terms >= 0)
        rows, position = (
            column[in_vocab_idx] for column in enumerate_groups(words.counts)
        )
        first_passage = prefix_sums(n_passages)[rows]
        stride_idx = position // _STRIDE
        passages = [
            np.maximum(stride_idx - 1, 0),
            np.minimum(stride_idx, n_passages[rows] - 1),
        ]
        query_ids = (np.stack(passages) + first_passage).ravel()

        rows, passage_idx = enumerate_groups(n_passages)
        candidates = defaultdict(list)
        for matches in self._index.search(
            query_ids, np.tile(terms[in_vocab_idx], 2), self._rule.min_score
        ):
            for query_id, chunk_id, score in zip(*matches):
                start = passage_idx[query_id] * _STRIDE
                candidates[rows[query_id], self._item_of_part[chunk_id]].append(
                    (start, score)
                )
        return candidates

    def _quotations(
        self, words: Words, hashes: np.ndarray, terms: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return passages where an exact n-gram match starts, in the same format as `_retrieve`."""
        starts, item_indices = self._runs.find(hashes)
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        last_passage = np.maximum(-(-words.counts[rows] // _STRIDE) - 2, 0)
        passages = np.minimum((starts - words.offsets[rows]) // _STRIDE, last_passage)
        is_within_doc = starts + self._rule.min_run <= words.offsets[rows + 1]
        hits = np.column_stack([rows, item_indices, passages * _STRIDE])[is_within_doc]
        candidates = defaultdict(list)
        for row, item_idx, start in np.unique(hits, axis=0):
            passage = terms[words.offsets[row] + start : words.offsets[row + 1]][
                : 2 * _STRIDE
            ]
            chunk_ids = np.arange(*self._first_part[item_idx : item_idx + 2])
            candidates[row, item_idx].append(
                (start, self._index.scores(passage[passage >= 0], chunk_ids).max())
            )
        return candidates

    def _verify(
        self, item_idx: int, text: np.ndarray, passages: list, has_exact_match: bool
    ) -> dict | None:
        """Return match details if the text contains the item near the given passages, else None."""
        item_id, question, answer = self._items[item_idx]
        (starts, scores), margin = zip(*passages), len(question) + len(answer)
        offset = max(min(starts) - margin, 0)
        context = text[offset : max(starts) + 2 * _STRIDE + margin]
        question_overlap, question_mask = _ngram_overlap(
            question, context, self._rule.ngram
        )
        answer_overlap, answer_mask = _ngram_overlap(answer, context, self._rule.ngram)
        matched_positions = np.flatnonzero(question_mask | answer_mask)
        if not has_exact_match and (
            len(matched_positions) == 0
            or (len(question) and question_overlap < self._rule.min_question_overlap)
            or (len(answer) and answer_overlap < self._rule.min_answer_overlap)
        ):
            return None
        return {
            "item_id": item_id,
            "score": min(max(scores), 1.0),
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
            "start": offset + matched_positions[0],
            "stop": offset + matched_positions[-1] + 1,
        }

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified leaks found in record batches with doc_id and text columns."""
        for batch in split_batches(batches):
            words = _tokenize(batch["text"])
            hashes, leaks = words.hashes(), []
            terms = self._index.terms(hashes)
            bm25_hits = self._retrieve(words, terms)
            exact_hits = self._quotations(words, hashes, terms)
            for row, item_idx in bm25_hits | exact_hits:
                text = hashes[words.offsets[row] : words.offsets[row + 1]]
                passages = bm25_hits[row, item_idx] + exact_hits[row, item_idx]
                if leak := self._verify(
                    item_idx, text, passages, bool(exact_hits[row, item_idx])
                ):
                    leaks.append({"doc_id": batch["doc_id"][row].as_py(), **leak})
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)


def _build_index_shards(
    items: DataFrame, rule: LeakRule, shard_bytes: int
) -> Iterator[_BenchmarkIndex]:
    """Hash-partition items into shards of about ``shard_bytes`` and yield one index at a time."""
    items = items.select(
        col("item_id").cast("long"), *map(_sanitize_text, ("question", "answer"))
    )
    total_bytes = F.sum(octet_length("question") + octet_length("answer") + 64)
    n_shards = math.ceil((items.agg(total_bytes).first()[0] or 0) / shard_bytes)
    for shard in range(n_shards):
        rows = items.where(pmod(xxhash64(*items.columns), n_shards) == shard)
        if rows := rows.distinct().toArrow():
            hashed_items = zip(
                rows["item_id"].to_pylist(), *map(_hash_words, rows.columns[1:])
            )
            if valid_items := [
                item
                for item in hashed_items
                if len(item[1]) + len(item[2]) >= rule.ngram
            ]:
                yield _BenchmarkIndex(valid_items, rule)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per (document, test item) pair that matches under the given `LeakRule`.

    ``docs`` requires doc_id and text; ``items`` requires item_id, question and answer. Matching
    ignores case and punctuation. Output columns are doc_id, item_id, score, question_overlap,
    answer_overlap (null if the item has no answer), and the zero-based word offsets start and stop.

    Each index covers about ``shard_bytes`` of item text, which limits the data sent to tasks.
    Larger benchmarks are searched one shard at a time, with one pass over the documents per shard.

    Null texts never match. Items with fewer than ``rule.ngram`` words, including null items, are
    skipped because their matches are indistinguishable from chance. Duplicate rows count once,
    and null ids are preserved.
    """
    texts = ensure_min_partitions(
        docs.select(col("doc_id").cast("long"), _sanitize_text("text"))
    )
    schema = from_arrow_schema(_LEAK_SCHEMA)
    shard_results = [
        stage(texts.mapInArrow(shard.leaks, schema))
        for shard in _build_index_shards(items, rule, shard_bytes)
    ]
    if not shard_results:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, shard_results).distinct()
