"""Word vectors from random indexing (Kanerva et al., 2000), with document-level pooling.

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of
its neighbours' index vectors over all occurrences in the corpus. Runs of punctuation count as words
and case is preserved, since both are strong signals of text quality.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from framewise.llm.arrays import mix, matrix_to_list_array
from framewise.llm.words import (
    Words,
    build_byte_classes,
    chunk_slices,
    split_batches,
    encode_utf8,
)
from framewise.operators.relational import ensure_min_partitions

_PUNCTUATION_BYTE_CLASSES = build_byte_classes(
    string.whitespace, apart=string.punctuation
)
# The nonzero values of an index vector. Each value's position comes from 16 bits of a hash.
_INDEX_VECTOR_VALUES = (1, 1, -1, -1)
_WORDS_PER_BATCH = 1 << 14
# Maximum lookback, in words, when checking for repeated vectors during pooling.
_NUM_LAGS = 8


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _accumulate_context_vectors(table: np.ndarray, words: Words) -> None:
    """Add adjacent words' index vectors to each word's row, rotating the next word's by one."""
    n_buckets, dimensions = table.shape
    hashes = words.hashes()
    row_offsets = (hashes % n_buckets).astype(np.int64) * dimensions
    positions = (
        mix(hashes).view(np.uint16).reshape(-1, len(_INDEX_VECTOR_VALUES)) % dimensions
    )
    has_previous = np.ones(len(words) + 1, table.dtype)
    has_previous[words.offsets] = 0
    for sign, position in zip(_INDEX_VECTOR_VALUES, positions.T):
        values = sign * has_previous[1:-1]
        np.add.at(table.ravel(), row_offsets[1:] + position[:-1], values)
        np.add.at(
            table.ravel(), row_offsets[:-1] + (position[1:] + 1) % dimensions, values
        )


def _recurrence_rates(buckets: np.ndarray) -> np.ndarray:
    """Return, per lag, the fraction of words whose bucket occurs in the previous ``lag`` words."""
    is_repeat = np.zeros(len(buckets), bool)
    counts = []
    for lag in range(1, _NUM_LAGS + 1):
        is_repeat[lag:] |= buckets[lag:] == buckets[:-lag]
        counts.append(np.count_nonzero(is_repeat))
    return np.array(counts) / len(buckets)


@dataclass(frozen=True)
class WordVectors:
    """Unit vectors indexed by hash bucket, so no word is out of vocabulary."""

    table: np.ndarray

    @property
    def n_features(self) -> int:
        return 2 * self.table.shape[1] + _NUM_LAGS + 2

    def _pool_text(self, buckets: np.ndarray) -> np.ndarray:
        total = sum_squares = 0
        for start in range(0, len(buckets), _WORDS_PER_BATCH):
            vectors = self.table.take(buckets[start : start + _WORDS_PER_BATCH], axis=0)
            total += np.einsum("ij->j", vectors)
            sum_squares += np.einsum("ij,ij->j", vectors, vectors)
        mean = total / len(buckets)
        std = np.sqrt(np.maximum(sum_squares / len(buckets) - mean**2, 0))
        return np.hstack(
            [mean, std, _recurrence_rates(buckets), mean @ mean, np.log1p(len(buckets))]
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into a feature row. Texts with no words get all zeros.

        The features are the vectors' mean and standard deviation, short-range recurrence rates,
        mean pairwise cosine similarity and log word count.
        """
        features = np.zeros((len(texts), self.n_features), np.float32)
        for rows in chunk_slices(texts):
            words = Words.split(texts[rows], _PUNCTUATION_BYTE_CLASSES)
            buckets = (words.hashes() % len(self.table)).astype(np.intp)
            for row, (start, stop) in enumerate(pairwise(words.offsets), rows.start):
                if stop > start:
                    features[row] = self._pool_text(buckets[start:stop])
        return features


def learn_word_vectors(
    docs: DataFrame, n_buckets: int = 1 << 15, dimensions: int = 48
) -> WordVectors:
    """Learn word vectors by summing each word's contexts across the ``text`` column.

    The table has a fixed size, so it can be sent to every task regardless of vocabulary size. Words
    that hash to the same bucket share a vector, which is dominated by the most frequent one. The
    sums are integers, so the result does not depend on partitioning.
    """

    def sum_partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n_buckets, dimensions), np.int64)
        for chunk in split_batches(batches):
            _accumulate_context_vectors(
                table, Words.split(chunk["text"], _PUNCTUATION_BYTE_CLASSES)
            )
        nonzero_buckets = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            {
                "slot": nonzero_buckets,
                "context": matrix_to_list_array(table[nonzero_buckets]),
            }
        )

    texts = ensure_min_partitions(docs.select(encode_utf8("text").alias("text")))
    partial_sums = texts.mapInArrow(
        sum_partition_contexts, "slot long, context array<long>"
    )
    context = expr(
        f"array({', '.join(f'sum(context[{i}])' for i in range(dimensions))})"
    )
    sums = (
        partial_sums.groupBy("slot")
        .agg(context.alias("context"))
        .toArrow()
        .sort_by("slot")
    )
    table = np.zeros((n_buckets, dimensions), np.float32)
    if sums:
        contexts = sums["context"].combine_chunks().flatten().to_numpy()
        vectors = _l2_normalize(contexts.reshape(len(sums), dimensions))
        # Frequent words dominate every context, so subtract the mean to keep the distinctive part.
        table[sums["slot"].to_numpy()] = _l2_normalize(vectors - vectors.mean(axis=0))
    return WordVectors(table)
