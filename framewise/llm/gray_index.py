"""A hierarchical index for Hamming search over bit patterns in Gray order (Tang et al., 2015).

Adjacent patterns in Gray order share many bits. Each internal node stores the bits common to all
patterns in its subtree, and its children store only the remaining bits. A search accumulates the
Hamming distance as it descends and prunes a subtree once the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
# Maximum number of (query, node) pairs processed in one search step.
_MAX_FRONTIER_SIZE = 1 << 15

# Successive XORs with these right shifts convert a Gray code to its rank.
RANK_SHIFTS = (1, 2, 4, 8, 16, 32)


def gray_ranks(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in RANK_SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


def _group_by_parent(values: np.ndarray) -> np.ndarray:
    """Reshape values to one row per parent, padding the last row by repeating the last child."""
    return np.pad(values, (0, -len(values) % _FAN_OUT), mode="edge").reshape(
        -1, _FAN_OUT
    )


class GrayIndex:
    """An index of one or more Gray-ordered patterns. Only bits set in their masks are compared."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self._levels = []
        while len(patterns) > 1:
            size = len(patterns)
            patterns = _group_by_parent(patterns)
            masks = _group_by_parent(masks)
            shared_ones = np.bitwise_and.reduce(patterns & masks, axis=1)
            shared_mask = shared_ones | np.bitwise_and.reduce(~patterns & masks, axis=1)
            self._levels.insert(0, (size, patterns, masks & ~shared_mask[:, None]))
            patterns, masks = shared_ones, shared_mask
        self._levels.insert(0, (1, _group_by_parent(patterns), _group_by_parent(masks)))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all query-pattern pairs within Hamming distance ``max_distance``.

        Matches are yielded in batches of bounded size.
        """
        n = len(queries)
        stack = [(0, np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.uint8))]
        while stack:
            depth, query, node, distances = stack.pop()
            if depth == len(self._levels):
                yield query, node
                continue
            size, patterns, masks = self._levels[depth]
            diff_bits = (
                patterns.take(node, axis=0) ^ queries[query, None]
            ) & masks.take(node, 0)
            distances = (np.bitwise_count(diff_bits) + distances[:, None]).ravel()
            candidates = np.flatnonzero(distances <= max_distance)
            parent, branch = np.divmod(candidates, _FAN_OUT)
            child = node[parent] * _FAN_OUT + branch
            valid_idx = np.flatnonzero(child < size)
            for start in range(0, len(valid_idx), _MAX_FRONTIER_SIZE):
                batch = valid_idx[start : start + _MAX_FRONTIER_SIZE]
                stack.append(
                    (
                        depth + 1,
                        query[parent[batch]],
                        child[batch],
                        distances[candidates[batch]],
                    )
                )
