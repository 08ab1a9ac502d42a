"""Locally consistent parsing of text using recompression (Jeż, 2015).

Phases alternate between compressing runs of one symbol and compressing adjacent pairs. A new
symbol's name is a hash of what it replaces, and a hash of that name determines whether it can be
the left or right half of a pair. All tasks thus share one global grammar without exchanging a
dictionary.

Whether a symbol is created depends only on the nearby words, called its context, so the symbol
appears wherever that context does. Identical windows therefore agree on all symbols whose context
lies inside the window, and select the same anchor.
"""

from dataclasses import dataclass

import numpy as np

from framewise.llm.arrays import hash_pairs, mix, run_starts, prefix_sums

# Symbols of this many bytes rarely repeat by chance, so longer ones are no better as anchors.
_DISTINCTIVE_BYTES = 24


@dataclass(frozen=True)
class Symbols:
    """Parallel arrays of symbol hashes, inclusive word spans and inclusive context spans."""

    name: np.ndarray
    first: np.ndarray
    last: np.ndarray
    context_first: np.ndarray
    context_last: np.ndarray

    def __len__(self) -> int:
        return len(self.name)

    def __getitem__(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in vars(self).values()))

    def merged(self, starts: np.ndarray) -> tuple["Symbols", np.ndarray]:
        """Return one merged symbol per group beginning at ``starts``, and the group sizes."""
        sizes = np.diff(starts, append=len(self))
        groups = self[starts]
        non_starts = np.ones(len(self), bool)
        non_starts[starts] = False
        non_starts = np.flatnonzero(non_starts)
        group_ids = non_starts - np.arange(1, len(non_starts) + 1)
        np.maximum.at(groups.last, group_ids, self.last[non_starts])
        np.minimum.at(groups.context_first, group_ids, self.context_first[non_starts])
        np.maximum.at(groups.context_last, group_ids, self.context_last[non_starts])
        return groups, sizes

    def depend_on_neighbours(
        self, previous_mask: np.ndarray, next_mask: np.ndarray
    ) -> None:
        """Extend each masked symbol's context in place to cover the previous or next symbol's."""
        # Pad both ends with a sentinel context that cannot fit in any window.
        for context, sentinel, extend in (
            (self.context_first, -1, np.minimum),
            (self.context_last, self.last[-1] + 1, np.maximum),
        ):
            padded = np.pad(context, 1, constant_values=sentinel)
            extend(context, np.where(previous_mask, padded[:-2], context), out=context)
            extend(context, np.where(next_mask, padded[2:], context), out=context)


def _replace_runs(
    symbols: Symbols, words: np.ndarray, seed: int
) -> tuple[Symbols, np.ndarray]:
    """Compress runs of identical symbols. Return all symbols and the indices of the new ones."""
    # One adjacent word usually determines a run boundary; otherwise the whole neighbour is needed.
    # Depend on that symbol only, not its run, whose length depends on words outside the context.
    symbols = Symbols(*(column.copy() for column in vars(symbols).values()))
    symbols.depend_on_neighbours(
        words.take(symbols.first - 1, mode="clip") == words[symbols.last],
        words.take(symbols.last + 1, mode="clip") == words[symbols.first],
    )
    runs, sizes = symbols.merged(run_starts(symbols.name))
    previous_word = runs.first - 1
    next_word = runs.last + 1
    np.minimum(runs.context_first, previous_word, out=runs.context_first)
    np.maximum(runs.context_last, next_word, out=runs.context_last)
    new_idx = np.flatnonzero(sizes > 1)
    runs.name[new_idx] = hash_pairs(
        runs.name[new_idx], sizes[new_idx].astype(np.uint64), seed
    )
    return runs, new_idx


def _replace_pairs(symbols: Symbols, seed: int) -> tuple[Symbols, np.ndarray]:
    """Compress adjacent left-right pairs. Return all symbols and the indices of the new ones."""
    is_left = mix(symbols.name + np.uint64(seed)) < 1 << 63
    symbols.depend_on_neighbours(~is_left, is_left)
    starts = np.flatnonzero(np.append(True, is_left[1:] | ~is_left[:-1]))
    pairs, sizes = symbols.merged(starts)
    new_idx = np.flatnonzero(sizes > 1)
    pairs.name[new_idx] = hash_pairs(
        pairs.name[new_idx], symbols.name[starts[new_idx] + 1], seed
    )
    return pairs, new_idx


def _symbols_within_window(words: np.ndarray, width: int) -> Symbols:
    """Return the symbols whose context fits in a window, ordered by phase and then position."""
    symbols = Symbols(words, *(np.arange(len(words), dtype=np.int32) for _ in range(4)))
    levels = [symbols]
    # Symbols grow by about a third per phase, so few from later phases would fit in a window.
    for phase in range(int(np.log(width / 4) / np.log(4 / 3)) + 1):
        symbols, new_idx = _replace_runs(symbols, words, seed=2 * phase + 1)
        levels.append(symbols[new_idx])
        symbols, new_idx = _replace_pairs(symbols, seed=2 * phase + 2)
        levels.append(symbols[new_idx])
    all_symbols = Symbols(
        *map(np.concatenate, zip(*(vars(level).values() for level in levels)))
    )
    return all_symbols[
        np.flatnonzero(all_symbols.context_last - all_symbols.context_first < width)
    ]


def _max_over_covering_ranges(
    values: np.ndarray, first: np.ndarray, last: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the inclusive ranges covering each position."""
    levels = np.log2(last - first + 1).astype(np.int64)
    sparse_table = np.zeros((levels.max() + 1, size), values.dtype)
    np.maximum.at(sparse_table.ravel(), levels * size + first, values)
    np.maximum.at(
        sparse_table.ravel(), levels * size + last + 1 - (1 << levels), values
    )
    for level in range(len(sparse_table) - 1, 0, -1):
        parent = sparse_table[level]
        child = sparse_table[level - 1]
        half = 1 << level - 1
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return sparse_table[0]


def window_anchors(
    words: np.ndarray, word_bytes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and occurrence id for each window of ``width`` hashed words.

    The anchor is the longest symbol whose context lies within the window, with ties broken by hash,
    phase and position. Identical windows at different positions get the same hash but different
    occurrence ids. The input must contain at least one full window.
    """
    symbols = _symbols_within_window(words, width)
    n_windows = len(words) - width + 1
    offsets = prefix_sums(word_bytes)
    length = np.minimum(
        offsets[symbols.last + 1] - offsets[symbols.first], _DISTINCTIVE_BYTES
    )
    priority = (
        length << 56
        | (symbols.name >> 40).astype(np.int64) << 32
        | np.arange(len(symbols))
    )
    first_window = np.maximum(symbols.context_last - width + 1, 0)
    last_window = np.minimum(symbols.context_first, n_windows - 1)
    valid = np.flatnonzero(first_window <= last_window)
    max_priority = _max_over_covering_ranges(
        priority[valid], first_window[valid], last_window[valid], n_windows
    )
    occurrence_ids = max_priority & 0xFFFFFFFF
    return symbols.name[occurrence_ids], occurrence_ids
