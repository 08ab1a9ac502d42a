"""Helpers for building small, task-local dense matrices from batches of sparse rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ROWS_PER_BLOCK = 1024


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices small enough to densify in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            yield batch.slice(start, ROWS_PER_BLOCK)


def to_dense_matrix(sparse_rows: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Convert sparse rows (lists of (name, value) structs) to column names and a dense matrix."""
    names, values = sparse_rows.flatten().flatten()
    encoded_names = names.dictionary_encode()
    row_indices = np.repeat(np.arange(len(sparse_rows)), sparse_rows.value_lengths())
    matrix = np.zeros((len(sparse_rows), len(encoded_names.dictionary)))
    matrix[row_indices, encoded_names.indices.to_numpy()] = values.to_numpy()
    return encoded_names.dictionary, matrix
