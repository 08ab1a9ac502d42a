"""Vectorised tokenisation of text batches, without creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from framewise.llm.arrays import run_starts

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this many bytes of text at a time so their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64


def build_byte_classes(separators: str, apart: str = "") -> np.ndarray:
    """Build a byte-to-class lookup table. A word is a run of bytes with the same nonzero class.

    ``separators`` are excluded from words, and runs of characters in ``apart`` form separate words.
    """
    classes = np.ones(256, np.uint8)
    classes[list(separators.encode())] = 0
    classes[list(apart.encode())] = 2
    return classes


WHITESPACE_BYTE_CLASSES = build_byte_classes(string.whitespace)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of about `CHUNK_BYTES` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
    boundaries = [*run_starts(ends // CHUNK_BYTES).tolist(), len(texts)]
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of the ``text`` column."""
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            yield batch[rows]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and the offsets delimiting each text. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """A flat array of words from several texts. Text i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, classes: np.ndarray = WHITESPACE_BYTE_CLASSES
    ) -> "Words":
        """Tokenise non-null texts using a lookup table from `build_byte_classes`."""
        data, text_offsets = get_bytes_and_offsets(texts)
        class_ids = classes[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        word_indices = np.flatnonzero(class_ids[boundaries[:-1]])
        return cls(
            runs.take(word_indices),
            np.searchsorted(boundaries[word_indices], text_offsets),
        )

    def __len__(self) -> int:
        return len(self.values)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]
