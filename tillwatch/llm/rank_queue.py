"""Vectorized BPE merging of many pre-tokens, driven by a priority queue of merge ranks.

The tokens of all pre-tokens form one linked list, and each adjacent pair is queued in the bucket
for its rank. Each step merges a whole bucket, so the number of steps scales with the ranks in use.
A million-byte pre-token therefore costs no more than a million bytes of short pre-tokens.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

_WORD_BITS = 64

# Sentinel: the rank of a pair not in the vocabulary, and the id of an empty linked-list slot.
_NO_RANK = 2**31 - 1


class RankQueue:
    """A bucket queue of positions keyed by rank, with a hierarchical bitmap of non-empty buckets.

    Each bit in a higher level represents one word of the level below, so finding the lowest
    non-empty bucket takes one find-first-set per level: three for 50,000 ranks.
    """

    def __init__(self, size: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while size > 1 or not self._levels:
            size = -(-size // _WORD_BITS)
            self._levels.append([0] * size)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping those with ``_NO_RANK``."""
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != _NO_RANK])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._flip(rank)
            self._buckets[rank].append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until empty. Pushing while iterating is safe."""
        while self._buckets:
            rank = 0
            for words in reversed(self._levels):
                rank = rank * _WORD_BITS + (words[rank] & -words[rank]).bit_length() - 1
            self._flip(rank)
            yield rank, np.concatenate(self._buckets.pop(rank), dtype=np.int64)

    def _flip(self, index: int) -> None:
        """Toggle a bucket's bit, propagating upward while words switch between zero and nonzero."""
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] ^= 1 << bit
            if words[index] & ~(1 << bit):
                break


class PairMerger:
    """Merges the lowest-ranked adjacent pair, leftmost first, until no mergeable pair remains."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._rank_count = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)]
        ).T.copy()
        byte_pairs = self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        self._byte_pair_ranks = (
            self._rank_of(*byte_pairs).astype(np.int32).reshape(256, 256)
        )

    def merge(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each pre-token.

        A pre-token already in the vocabulary maps directly to its id, without merging.
        """
        direct_ids = np.array(
            [self._ranks.get(pre_token, _NO_RANK) for pre_token in pre_tokens], np.int32
        )
        pre_tokens = [
            pre_token[:1] if pre_token in self._ranks else pre_token
            for pre_token in pre_tokens
        ]
        data = np.frombuffer(b"\0".join([b"", *pre_tokens, b""]), np.uint8)
        separators = np.cumsum([0, *map(len, pre_tokens)]) + np.arange(
            len(pre_tokens) + 1
        )
        ids = self._byte_ids[data]
        pair_ranks = self._byte_pair_ranks[data, np.roll(data, -1)]
        ids[separators] = pair_ranks[separators] = pair_ranks[separators - 1] = _NO_RANK
        ids[separators[:-1][direct_ids != _NO_RANK] + 1] = direct_ids[
            direct_ids != _NO_RANK
        ]

        self._merge_in_place(ids, pair_ranks, separators)
        token_positions = np.flatnonzero(ids != _NO_RANK)
        return ids[token_positions], token_positions.searchsorted(separators)

    def _merge_in_place(
        self, ids: np.ndarray, pair_ranks: np.ndarray, separators: np.ndarray
    ) -> None:
        """Apply all merges. A token's id and right-hand pair rank are stored at its first byte."""
        positions = np.arange(len(ids), dtype=np.int32)
        next_pos = positions + 1
        prev_pos = positions - 1
        queue = RankQueue(self._rank_count)
        queue.push(pair_ranks, positions)
        for rank, entries in queue.drain():
            # Skip stale entries whose pair was changed by an adjacent merge after being queued.
            starts = np.sort(entries[pair_ranks[entries] == rank])
            if not len(starts):
                continue
            starts = _drop_overlapping_pairs(starts, next_pos)
            left_pos = prev_pos[starts]
            right_pos = next_pos[next_pos[starts]]
            adjacent = np.flatnonzero(right_pos[:-1] == starts[1:])
            left_ids = ids[left_pos]
            left_pos[adjacent + 1], left_ids[adjacent + 1] = starts[adjacent], rank
            left_ranks = self._rank_of(left_ids, rank)
            right_ranks = self._rank_of(rank, ids[right_pos])

            # A new lower-ranked pair takes priority, so defer the later merges in its pre-token.
            if (has_lower_rank := np.minimum(left_ranks, right_ranks) < rank).any():
                pre_token_ids = separators.searchsorted(starts)
                is_ready = np.append(
                    True,
                    np.maximum.accumulate(pre_token_ids * has_lower_rank)[:-1]
                    != pre_token_ids[1:],
                )
                # A deferred pair may be invalidated meanwhile, so also requeue the pair it overlaps.
                deferred = np.concatenate(
                    [starts[~is_ready], next_pos[starts[~is_ready]]]
                )
                deferred = deferred[pair_ranks[deferred] == rank]
                queue.push(pair_ranks[deferred], deferred)
                starts = starts[is_ready]
                left_pos = left_pos[is_ready]
                right_pos = right_pos[is_ready]
                left_ranks = left_ranks[is_ready]
                right_ranks = right_ranks[is_ready]

            removed_pos = next_pos[starts]
            ids[removed_pos] = pair_ranks[removed_pos] = _NO_RANK
            ids[starts], next_pos[starts], prev_pos[right_pos] = rank, right_pos, starts
            pair_ranks[starts] = right_ranks
            pair_ranks[left_pos] = left_ranks
            queue.push(
                np.concatenate([left_ranks, right_ranks]),
                np.concatenate([left_pos, starts]),
            )

    def _rank_of(
        self, left_ids: np.ndarray | int, right_ids: np.ndarray | int
    ) -> np.ndarray:
        pairs = np.asarray(left_ids, np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )


def _drop_overlapping_pairs(starts: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of sorted overlapping pairs (e.g. "aaaa")."""
    overlaps = next_pos[starts[:-1]] == starts[1:]
    if not overlaps.any():
        return starts
    indices = np.arange(len(starts))
    run_starts = np.maximum.accumulate(indices * np.append(True, ~overlaps))
    return starts[(indices - run_starts) % 2 == 0]
