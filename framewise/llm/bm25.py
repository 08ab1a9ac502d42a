"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Scores are normalised so that an entry scores 1 against its own terms. A search returns all entries
that reach a fixed threshold. WAND steps are vectorised across batches of queries. A pruning pass
first uses maximum weights over fixed entry ranges to find each query's live ranges
(Dimopoulos et al., 2013). Only posting lists that intersect a live range get a cursor.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from framewise.llm.arrays import enumerate_groups, run_starts, sorted_distinct

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Upper bounds and scores are summed in different orders; rounding error must not prune a match.
_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 2048


class Bm25Index:
    """An inverted index built from parallel arrays of entry ids and word hashes.

    Entry ids must be contiguous and start at 0. Entries are traversed in ascending order of
    self-score, so normalised weights tend to decrease along each posting list, which tightens the
    upper bound on the remaining postings.
    """

    def __init__(
        self, entry_ids: np.ndarray, word_hashes: np.ndarray, block_size: int = 4
    ):
        terms, vocabulary = pd.factorize(word_hashes)
        self._vocabulary = pd.Index(vocabulary)
        lengths = np.bincount(entry_ids)
        self._end = len(lengths)
        pairs, term_freq = np.unique(terms << 32 | entry_ids, return_counts=True)
        term, entry = pairs >> 32, pairs & 0xFFFFFFFF
        n_postings = np.bincount(term)
        idf = np.log(1 + (self._end - n_postings + 0.5) / (n_postings + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weight = idf[term] * term_freq * (K1 + 1) / (term_freq + length_norm[entry])
        self_score = np.bincount(entry, weight)
        self._numbers = np.argsort(self_score, kind="stable")
        self._places = np.argsort(self._numbers)

        # Terminate each posting list with a zero-weight sentinel one past the last entry.
        sentinels = np.arange(len(vocabulary)) << 32 | self._end
        keys = np.concatenate([term << 32 | self._places[entry], sentinels])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._term, self._entry = self._keys >> 32, self._keys & 0xFFFFFFFF
        self._weight = np.append(weight / self_score[entry], np.zeros(len(sentinels)))[
            order
        ]
        reversed_weights = pd.Series(self._weight[::-1]).groupby(self._term[::-1])
        self._rest_max = reversed_weights.cummax().to_numpy()[::-1].copy()
        self._by_entry = np.argsort(self._entry, kind="stable")
        self._entry_rank = np.argsort(self._by_entry)

        block_starts = np.flatnonzero(
            enumerate_groups(n_postings + 1)[1] % block_size == 0
        )
        self._block_max = np.maximum.reduceat(self._weight, block_starts)
        self._block_last_key = np.maximum.reduceat(self._keys, block_starts)

        # A span is the slice of one posting list that falls within one entry range.
        self._n_ranges = self._end // block_size + 1
        self._span_start = run_starts(self._term << 32 | self._entry // block_size)
        self._span_start = self._span_start[self._entry[self._span_start] < self._end]
        self._span_range = self._entry[self._span_start] // block_size
        self._span_max = np.maximum.reduceat(self._weight, self._span_start)
        self._n_spans = np.bincount(self._term[self._span_start])
        self._first_span = run_starts(self._term[self._span_start])

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 for out-of-vocabulary words."""
        return self._vocabulary.get_indexer(word_hashes)

    def scores(self, terms: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Score the given entries against one query's terms, without applying a threshold."""
        lookup_keys = sorted_distinct(terms) << 32 | self._places[entry_ids, None]
        posting = np.searchsorted(self._keys, lookup_keys)
        return (self._weight[posting] * (self._keys[posting] == lookup_keys)).sum(
            axis=1
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Yield all matches as (query id, entry id, score) arrays, given (query id, term) pairs."""
        pairs = sorted_distinct(query_ids << 32 | terms)
        for start, stop in pairwise(
            [*run_starts((pairs >> 32) // _QUERY_BATCH_SIZE), len(pairs)]
        ):
            query, cursor = self._live_cursors(pairs[start:stop], threshold)
            while len(query):
                query, cursor, pivot = self._pivots(query, cursor, threshold)
                if len(query):
                    yield self._step(query, cursor, pivot, threshold)
                    active = np.flatnonzero(self._entry[cursor] < self._end)
                    query, cursor = query[active], cursor[active]

    def _live_cursors(
        self, pairs: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query id and first live posting of each list that intersects a live range."""
        query, term = pairs >> 32, pairs & 0xFFFFFFFF
        sizes = self._n_spans[term]
        ends = np.cumsum(sizes)
        span = np.repeat(self._first_span[term] - ends + sizes, sizes) + np.arange(
            ends[-1]
        )
        query_range = (
            np.repeat((query - query[0]) * self._n_ranges, sizes)
            + self._span_range[span]
        )
        is_live = (
            np.bincount(query_range, self._span_max[span]) >= threshold - _TOLERANCE
        )
        live_idx = np.flatnonzero(is_live[query_range])
        pair_idx = np.searchsorted(ends, live_idx, side="right")
        first_live = run_starts(pair_idx)
        return query[pair_idx[first_live]], self._span_start[span[live_idx[first_live]]]

    def _pivots(
        self, query: np.ndarray, cursor: np.ndarray, threshold: float
    ) -> Matches:
        """Sort cursors by entry and find each query's pivot, the first entry that can still match.

        Cursors of queries without a pivot are dropped.
        """
        packed = np.sort(query << 32 | self._entry_rank[cursor])
        query = packed >> 32
        cursor = self._by_entry[packed & 0xFFFFFFFF]
        starts = run_starts(query)
        sizes = np.diff(starts, append=len(query))
        cumulative_bound = np.cumsum(self._rest_max[cursor])
        bound_offset = cumulative_bound[starts] - self._rest_max[cursor[starts]]
        pivot_idx = np.maximum(
            np.searchsorted(cumulative_bound, bound_offset + threshold - _TOLERANCE),
            starts,
        )
        has_pivot = pivot_idx < starts + sizes
        is_active = np.repeat(has_pivot, sizes)
        return (
            query[is_active],
            cursor[is_active],
            self._entry[cursor[pivot_idx[has_pivot]]],
        )

    def _step(
        self, query: np.ndarray, cursor: np.ndarray, pivot: np.ndarray, threshold: float
    ) -> Matches:
        """Score pivots that pass the block-max check and advance cursors past every pivot."""
        starts = run_starts(query)
        sizes = np.diff(starts, append=len(query))
        entry = self._entry[cursor]
        needs_advance = entry <= np.repeat(pivot, sizes)
        advance_idx = np.flatnonzero(needs_advance)
        query_idx = np.repeat(np.arange(len(starts)), sizes)[advance_idx]
        term_key = self._term[cursor[advance_idx]] << 32
        lookup_keys = term_key | pivot[query_idx]

        block = np.searchsorted(self._block_last_key, lookup_keys)
        is_candidate = (
            np.bincount(query_idx, self._block_max[block]) >= threshold - _TOLERANCE
        )
        candidate_idx = np.flatnonzero(is_candidate[query_idx])
        posting = np.searchsorted(self._keys, lookup_keys[candidate_idx])
        weight = self._weight[posting] * (
            self._keys[posting] == lookup_keys[candidate_idx]
        )
        score = np.bincount(query_idx[candidate_idx], weight, len(starts))

        # If the check fails, nothing matches before a current block ends or the next list begins.
        block_end = np.minimum.reduceat(
            self._block_last_key[block] & 0xFFFFFFFF, run_starts(query_idx)
        )
        next_list_entry = np.minimum.reduceat(
            np.where(needs_advance, self._end, entry), starts
        )
        target = np.where(
            is_candidate, pivot + 1, np.minimum(block_end + 1, next_list_entry)
        )
        cursor[advance_idx] = np.searchsorted(self._keys, term_key | target[query_idx])

        is_match = score >= threshold
        return query[starts[is_match]], self._numbers[pivot[is_match]], score[is_match]
