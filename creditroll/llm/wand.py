"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Queries are processed as a batch, so each step of the algorithm is a few vectorized array operations. Each query has
one cursor per term, pointing into that term's posting list.
"""

import numpy as np

from creditroll.llm.arrays import (
    changes,
    look_up,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
)

BLOCK_POSTINGS = 16
# Floating-point sums of the same impacts can differ slightly depending on summation order.
_ROUNDING_TOLERANCE = 1e-7
_FILTER_BITS = 22


class ImpactIndex:
    """Inverted index of ``(entry, impact)`` postings by term, with the maximum impact per list and per block.

    An entry's score for a query is the sum of its impacts for the query's distinct terms. Postings are sorted by the
    key ``term id * stride + entry``, and each list ends with a sentinel whose entry is ``n_entries``.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block: int = BLOCK_POSTINGS,
    ):
        """Index one or more postings. Terms are uniformly distributed ``uint64`` hashes; entries are zero-based."""
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[_filter_slots(self._terms)] = True
        self._n_entries = int(entries.max()) + 1
        self._stride = self._n_entries + 1

        sentinels = np.arange(len(self._terms)) * self._stride + self._n_entries
        keys = np.append(term_ids * self._stride + entries, sentinels)
        self._keys = np.sort(keys)
        self._impacts = np.append(impacts, np.zeros(len(sentinels)))[np.argsort(keys)]
        self._entries = self._keys % self._stride
        list_offsets = run_offsets(changes(self._keys // self._stride))
        self._list_starts, self._list_maxima = list_offsets[:-1], np.maximum.reduceat(
            self._impacts, list_offsets[:-1]
        )
        block_offsets = run_offsets(
            (ranges(0, np.diff(list_offsets)) % block == 0)
            | (self._entries == self._n_entries)
        )
        self._block_ends = self._keys[block_offsets[1:] - 1]
        self._block_maxima = np.maximum.reduceat(self._impacts, block_offsets[:-1])

    def known_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the term hashes that exist in the index."""
        positions = np.flatnonzero(self._maybe_known[_filter_slots(terms)])
        term_ids = look_up(
            self._terms, np.arange(len(self._terms)), terms[positions], -1
        )
        return positions[term_ids >= 0], term_ids[term_ids >= 0]

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Given (query, term id) pairs, return the query, entry and score of hits reaching a positive ``threshold``."""
        pairs = np.sort(queries * len(self._terms) + term_ids)
        queries, term_ids = np.divmod(pairs[changes(pairs)], len(self._terms))
        cursors = self._list_starts[term_ids]
        hits = [(queries[:0], queries[:0], np.empty(0))]
        while len(cursors):
            queries, cursors, pivots = self._choose_pivots(queries, cursors, threshold)
            offsets = run_offsets(changes(queries))
            starts = offsets[:-1]
            query_idx = offsets_to_segment_ids(offsets)
            to_advance = np.flatnonzero(self._entries[cursors] <= pivots[query_idx])
            list_keys = (
                self._keys[cursors[to_advance]] - self._entries[cursors[to_advance]]
            )
            pivot_keys = list_keys + pivots[query_idx[to_advance]]

            # The block maxima give an upper bound on every score from the pivot to the earliest block end.
            blocks = np.searchsorted(self._block_ends, pivot_keys)
            is_candidate = (
                np.bincount(query_idx[to_advance], self._block_maxima[blocks])
                >= threshold - _ROUNDING_TOLERANCE
            )
            skip_limits = self._entries[cursors]
            skip_limits[to_advance] = np.minimum(
                self._block_ends[blocks] - list_keys + 1, self._n_entries
            )
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(skip_limits, starts)
            )

            to_score = is_candidate[query_idx[to_advance]]
            impacts = look_up(self._keys, self._impacts, pivot_keys[to_score], 0.0)
            scores = np.bincount(query_idx[to_advance][to_score], impacts, len(starts))
            is_hit = scores >= threshold - _ROUNDING_TOLERANCE / 2
            hits.append((queries[starts][is_hit], pivots[is_hit], scores[is_hit]))
            cursors[to_advance] = np.searchsorted(
                self._keys, list_keys + targets[query_idx[to_advance]]
            )
        return tuple(map(np.concatenate, zip(*hits)))

    def _choose_pivots(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the queries that can still reach the threshold, their cursors and their first candidate entries."""
        is_active = self._entries[cursors] < self._n_entries
        order = np.flatnonzero(is_active)[
            np.argsort((queries * self._stride + self._entries[cursors])[is_active])
        ]
        queries, cursors = queries[order], cursors[order]
        offsets = run_offsets(changes(queries))
        upper_bounds = np.append(
            0, np.cumsum(self._list_maxima[self._keys[cursors] // self._stride])
        )
        pivot_idx = (
            np.searchsorted(
                upper_bounds,
                upper_bounds[offsets[:-1]] + threshold - _ROUNDING_TOLERANCE,
            )
            - 1
        )
        has_pivot = pivot_idx < offsets[1:]
        remaining_idx = ranges(offsets[:-1][has_pivot], np.diff(offsets)[has_pivot])
        return (
            queries[remaining_idx],
            cursors[remaining_idx],
            self._entries[cursors[pivot_idx[has_pivot]]],
        )


def _filter_slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
