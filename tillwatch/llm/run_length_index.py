"""A run-length Burrows-Wheeler transform (BWT) index of the passages in one task.

Like the r-index (Gagie, Navarro and Prezza, 2018), it stores a few integers per run of equal BWT
symbols, and samples the suffix array only at run ends. More repetitive passages produce fewer
runs. Neither the text nor the full suffix array is retained.
"""

from collections.abc import Sequence

import numpy as np

# Symbols: 0 pads the end of the text, 1 ends a passage, and bytes start at 2.
_TERMINATOR, _FIRST_BYTE, _SYMBOL_BITS = 1, 2, 9

# Prefix length, in symbols, for the initial suffix sort.
_INITIAL_PREFIX_WIDTH = 4


class RunLengthIndex:
    """An index whose positions refer to the concatenated passages, each followed by a terminator."""

    def __init__(self, passages: Sequence[bytes]) -> None:
        """Build the index. Every passage must be non-empty."""
        self.sizes = np.array([len(passage) for passage in passages])
        self._ends = (self.sizes + 1).cumsum() - 1
        self.starts = self._ends - self.sizes
        text = (
            np.frombuffer(b"\0".join([*passages, b""]), np.uint8).astype(np.int16)
            + _FIRST_BYTE
        )
        text[self._ends] = _TERMINATOR
        suffix_array = _SuffixArray(text)
        self._end_rows = np.argsort(suffix_array.positions[: len(passages)])

        bwt = text[suffix_array.positions - 1]
        is_head = np.diff(bwt, prepend=-1) != 0
        # Give each terminator row its own run so that a backward traversal can start there.
        is_head[: len(passages) + 1] = True
        self._heads = np.flatnonzero(is_head)
        self._head_bits = _pack_bits(is_head)
        popcounts = np.bitwise_count(self._head_bits).astype(np.int64)
        self._heads_before = popcounts.cumsum() - popcounts

        # Runs sorted by symbol partition the first column, which gives each run's LF mapping.
        run_lengths = np.diff(self._heads, append=len(text))
        symbol_order = np.argsort(bwt[self._heads], kind="stable")
        self._targets = np.empty_like(self._heads)
        self._targets[symbol_order] = (
            run_lengths[symbol_order].cumsum() - run_lengths[symbol_order]
        )
        # The row above a run's LF target is the LF image of the previous run's sampled end.
        end_samples = suffix_array.positions[self._heads + run_lengths - 1]
        self._above = np.empty_like(self._heads)
        self._above[symbol_order] = (end_samples[np.roll(symbol_order, 1)] - 1) % len(
            text
        )
        target_positions = (suffix_array.positions[self._heads] - 1) % len(text)
        self._shared = suffix_array.common_prefix(target_positions, self._above)

    @property
    def runs(self) -> int:
        """The number of BWT runs. The index size is proportional to this."""
        return len(self._heads)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each suffix's longest match among those sorting before it.

        All passages are scanned together from right to left, one LF step per byte. Within a run,
        the match extends by that byte; at a run head, it restarts from a sampled run end.
        """
        match_starts, match_lengths = np.zeros((2, self._ends[-1] + 1), np.int32)
        longest_first = np.argsort(-self.sizes)
        rows = self._end_rows[longest_first]
        ends = self._ends[longest_first]
        start = length = np.zeros_like(rows)
        active_counts = len(rows) - np.bincount(self.sizes).cumsum()[:-1]
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            runs = self._run_of(rows)
            run_offsets = rows - self._heads[runs]
            start = np.where(run_offsets, start[:n_active] - 1, self._above[runs])
            length = np.where(
                run_offsets, length[:n_active] + 1, np.minimum(self._shared[runs], step)
            )
            rows = self._targets[runs] + run_offsets
            positions = ends[:n_active] - step
            match_starts[positions], match_lengths[positions] = start, length
        return match_starts, match_lengths

    def repeats(self, length: int) -> np.ndarray:
        """Return a mask of positions whose ``length``-byte substring also starts at an earlier one.

        Matches of at least that length link all occurrences of a substring into one chain.
        """
        match_starts, match_lengths = self.matching_statistics()
        positions = np.arange(len(match_starts), dtype=np.int32)
        parents = np.where(match_lengths >= length, match_starts, positions)
        active = np.flatnonzero(parents != positions)
        while len(active := active[parents[parents[active]] != parents[active]]):
            parents[active] = parents[parents[active]]
        earliest = positions.copy()
        np.minimum.at(earliest, parents, positions)
        return earliest[parents] < positions

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._head_bits[word_indices] << (63 - (rows & 63)).view(
            np.uint64
        )
        return self._heads_before[word_indices] + np.bitwise_count(prefix_bits) - 1


class _SuffixArray:
    """A suffix array built by prefix doubling, re-sorting only the suffixes that are still tied."""

    def __init__(self, text: np.ndarray) -> None:
        size, bits = len(text), len(text).bit_length()
        self._text = np.concatenate([text, np.zeros(_INITIAL_PREFIX_WIDTH, text.dtype)])
        self._ranks: list[np.ndarray] = []
        self.positions = np.empty(size, np.int64)
        keys = np.zeros(size, np.int64)
        for offset in range(_INITIAL_PREFIX_WIDTH):
            keys = keys << _SYMBOL_BITS | self._text[offset : size + offset]

        ranks = np.zeros(size + 1, np.int32)
        tied = rows = np.arange(size)
        while len(tied):
            keys, tied = _sort_by_key(keys, tied, bits)
            is_boundary = np.ones(len(keys) + 1, bool)
            is_boundary[1:-1] = keys[1:] != keys[:-1]
            group_ranks = np.maximum.accumulate(rows * is_boundary[:-1]) + 1
            self.positions[rows], ranks[tied] = tied, group_ranks
            width = _INITIAL_PREFIX_WIDTH << len(self._ranks)
            self._ranks.append(ranks.copy())
            unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            tied, rows = tied[unresolved], rows[unresolved]
            keys = group_ranks[unresolved] << bits | ranks[tied + width]

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct suffixes."""
        cursors, offsets = left.copy(), right - left
        # Most pairs differ early, so each level checks only those that matched at the level below.
        matches_by_level = [np.arange(len(left))]
        for ranks in self._ranks:
            pairs = matches_by_level[-1]
            matches_by_level.append(pairs[ranks[left[pairs]] == ranks[right[pairs]]])
        for level in reversed(range(len(self._ranks))):
            ranks = self._ranks[level]
            pairs = matches_by_level[level + 1]
            positions = cursors[pairs]
            is_match = ranks[positions] == ranks[positions + offsets[pairs]]
            cursors[pairs] = positions + is_match * (_INITIAL_PREFIX_WIDTH << level)
        for _ in range(_INITIAL_PREFIX_WIDTH - 1):
            cursors += self._text[cursors] == self._text[cursors + offsets]
        return cursors - left


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key. Packing each pair into an int64, if it fits, is several times faster than argsort."""
    if 3 * bits < 64:
        packed = np.sort(keys << bits | values)
        return packed >> bits, packed & ((1 << bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
        "<u8"
    )
