"""Exact Jaccard self-join within a single task, using relations between sets to prune work.

Both optimizations are from Wang, Qin, Lin, Zhang and Chang (2017). Index-level skipping groups each
posting list into blocks by set size, sorted by token position, so a block scan stops at the first
entry that fails the position filter. Answer-level skipping reuses the overlaps of a very similar
set that was already probed, adjusted for the few tokens in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor

import numpy as np

from tillwatch.llm.texts import concat_ranges, sort_unique_segments


class SetIndex:
    """Inverted index over non-empty sets, identified by zero-based IDs."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        """Index the concatenated sets, re-encoding tokens in order of ascending frequency."""
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        frequency_order = np.argsort(counts, kind="stable")
        token_ranks = np.empty_like(frequency_order)
        token_ranks[frequency_order] = np.arange(len(counts))
        self._tokens, self._bounds = sort_unique_segments(token_ranks[inverse], bounds)
        self._sizes = sizes = np.diff(bounds)
        self._list_lengths = counts[frequency_order]
        self._list_starts = self._list_lengths.cumsum() - self._list_lengths

        # Pack two integers into one binary search key. The second must be less than this radix.
        self._radix = int(sizes.max()) + 1
        set_ids = np.arange(len(sizes)).repeat(sizes)
        positions = np.arange(len(tokens)) - bounds[set_ids]
        token_size_keys = self._tokens * self._radix + sizes[set_ids]
        order = np.lexsort((positions, token_size_keys))
        is_block_start = np.diff(token_size_keys[order], prepend=-1) > 0
        self._owners = set_ids[order]
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = token_size_keys[order[self._block_starts]]
        self._entry_keys = (is_block_start.cumsum() - 1) * self._radix + positions[
            order
        ]

    def answers(
        self, threshold: Fraction, n_queries: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of the first ``n_queries`` set IDs with its matches, including itself."""
        # By the triangle inequality, probing the pivot at the relaxed threshold finds every match
        # of any neighbor that meets the reuse threshold.
        reuse_threshold = max(threshold, 1 - threshold / 2)
        relaxed_threshold = threshold + reuse_threshold - 1
        is_pending = np.arange(len(self._sizes)) < n_queries
        for pivot in range(n_queries):
            if not is_pending[pivot]:
                continue
            is_pending[pivot] = False
            candidates, overlaps = self._probe(pivot, threshold)
            yield pivot, self._similar(pivot, candidates, overlaps, threshold)

            neighbors = self._similar(pivot, candidates, overlaps, reuse_threshold)
            neighbors = neighbors[is_pending[neighbors]]
            is_pending[neighbors] = False
            if len(neighbors):
                candidates, overlaps = self._probe(pivot, relaxed_threshold)
            for neighbor in neighbors.tolist():
                delta = self._holders(neighbor, but=pivot) - self._holders(
                    pivot, but=neighbor
                )
                neighbor_overlaps = overlaps + delta[candidates]
                yield neighbor, self._similar(
                    neighbor, candidates, neighbor_overlaps, threshold
                )

    def _probe(self, set_id: int, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets passing the prefix, length and position filters, with exact overlaps."""
        size = int(self._sizes[set_id])
        radix = self._radix
        min_size = ceil(size * threshold)
        max_size = min(floor(size / threshold), radix - 1)
        prefix = self._set(set_id)[: size - min_size + 1] * radix
        first_blocks = self._block_keys.searchsorted(prefix + min_size)
        n_blocks = (
            self._block_keys.searchsorted(prefix + max_size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        query_positions = np.arange(len(prefix)).repeat(n_blocks)

        sizes = self._block_keys[blocks] % radix
        min_overlaps = _min_overlap(size + sizes, threshold)
        starts = self._block_starts[blocks]
        stops = self._entry_keys.searchsorted(
            blocks * radix + sizes - min_overlaps, "right"
        )
        entries = concat_ranges(
            starts, (stops - starts) * (size - query_positions >= min_overlaps)
        )
        candidates = np.flatnonzero(np.bincount(self._owners[entries]))

        in_query = np.zeros(len(self._list_lengths), bool)
        in_query[self._set(set_id)] = True
        sizes = self._sizes[candidates]
        is_shared = in_query[
            self._tokens[concat_ranges(self._bounds[candidates], sizes)]
        ]
        return candidates, np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )

    def _holders(self, set_id: int, but: int) -> np.ndarray:
        """Count each set's overlap with the tokens in set ``set_id`` and not in set ``but``."""
        included = self._set(set_id)
        excluded = self._set(but)
        tokens = included[excluded[excluded[:-1].searchsorted(included)] != included]
        entries = concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        return np.bincount(self._owners[entries], minlength=len(self._sizes))

    def _similar(
        self,
        set_id: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        size_sums = self._sizes[set_id] + self._sizes[candidates]
        return candidates[overlaps >= _min_overlap(size_sums, threshold)]

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]


def _min_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
