"""Numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one-to-one, with the constants of SplitMix64's finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each ordered pair of unsigned 64-bit values."""
    return mix(mix(left + np.uint64(seed)) + right)


def doubling_shifts(width: int) -> Iterator[int]:
    """The shifts that grow spans of 1 to ``width``, if each joins a span with its shifted self."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        yield shift
        span += shift


def hash_windows(hashes: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    for shift in doubling_shifts(width):
        hashes = hash_pairs(hashes[:-shift], hashes[shift:], seed)
    return hashes


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal values begin."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; on integers, far faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of the given sizes: each member's group, and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, ..., n values."""
    return np.concatenate([[0], np.cumsum(values)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Cut values into lists at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
