"""Per-task steps of the Jaccard join, each run on a bounded group of a bucket's members."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tillwatch.llm.set_index import SetIndex
from tillwatch.llm.shingles import Shingler

CLIQUE_SCHEMA = pa.schema(
    {"key": pa.int64(), "copies": pa.int64(), "clique": pa.int64()}
)
FOREST_SCHEMA = pa.schema(
    dict.fromkeys(["bucket", "node", "parent", "links"], pa.int64())
)
MEMBER_DIGEST_SCHEMA = pa.schema(
    dict.fromkeys(["bucket", "key", "copies", "digest"], pa.int64())
    | {"tokens": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class TileProcessor:
    """Processes bucket members: rows with a ``key``, a ``text`` and a position in the bucket."""

    shingler: Shingler
    threshold: Fraction

    def near_consensus(self, members: list[dict]) -> Iterator[dict]:
        """Yield the members within half the allowed distance of the consensus set.

        If two sets together omit r tokens from a consensus of size p and add a others, their
        similarity is at least (p - r) / (p + a).
        """
        tokens, bounds = self._sets(members)
        sizes = np.diff(bounds)
        is_voter = np.array([member["votes"] for member in members])
        voter_tokens, counts = np.unique(
            tokens[is_voter.repeat(sizes)], return_counts=True
        )
        consensus = voter_tokens[2 * counts > is_voter.sum()]
        overlaps = np.add.reduceat(
            np.isin(tokens, consensus), bounds[:-1], dtype=np.int64
        )
        min_overlap = 2 * overlaps - len(consensus)
        max_union = len(consensus) + 2 * (sizes - overlaps)
        is_near = (
            min_overlap * self.threshold.denominator
            >= max_union * self.threshold.numerator
        )
        for member in (members[index] for index in np.flatnonzero(is_near)):
            if member["own"] == member["chunk"]:
                yield {
                    "key": member["key"],
                    "copies": member["copies"],
                    "clique": member["bucket"],
                }

    def marks(self, members: list[dict]) -> Iterator[dict]:
        """Yield each member's ``digest`` and the ``tokens`` unique to it within the chunk.

        The digest is the XOR of all the member's tokens, so any token can be removed from it later.
        One extra row without a key holds the tokens shared by multiple members.
        """
        tokens, bounds = self._sets(members)
        distinct, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        yield {"bucket": members[0]["bucket"], "tokens": distinct[counts > 1]}
        is_unique = counts[inverse] == 1
        digests = np.bitwise_xor.reduceat(tokens, bounds[:-1])
        for member, digest, (start, stop) in zip(
            members, digests.tolist(), pairwise(bounds)
        ):
            fields = {name: member[name] for name in ("bucket", "key", "copies")}
            yield fields | {
                "digest": digest,
                "tokens": tokens[start:stop][is_unique[start:stop]],
            }

    def join(self, members: list[dict]) -> Iterator[dict]:
        """Yield each matched member with its component's smallest key and link count in the tile.

        To avoid double counting, a pair is counted only in its clique or its first common bucket.
        """
        members.sort(key=itemgetter("chunk", "key"))
        n_low = sum(member["chunk"] == member["low"] for member in members)
        first_candidate = 0 if members[0]["low"] == members[0]["high"] else n_low
        keys, copies = (
            np.array([member[name] for member in members]) for name in ("key", "copies")
        )
        already_compared = _already_compared_members(members)
        # For a small cluster, most later buckets contain only pairs covered by an earlier bucket.
        if any(len(group) == len(members) for group in already_compared[0]):
            return

        parents = keys.copy()
        link_counts = np.zeros_like(copies)
        for set_id, matches in SetIndex(*self._sets(members)).answers(
            self.threshold, n_low
        ):
            is_match = np.zeros(len(members), bool)
            is_match[matches] = True
            is_match[: max(set_id + 1, first_candidate)] = False
            for group in already_compared[set_id]:
                is_match[group] = False
            link_counts[set_id] += copies[is_match].sum()
            link_counts[is_match] += copies[set_id]
            roots = parents[is_match]
            if (roots != parents[set_id]).any():
                roots = np.append(roots, parents[set_id])
                parents[np.isin(parents, roots)] = roots.min()
        for row in np.column_stack([keys, parents, link_counts])[
            link_counts > 0
        ].tolist():
            yield dict(zip(FOREST_SCHEMA.names, [members[0]["bucket"], *row]))

    def _sets(self, members: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        return self.shingler.sets(
            pa.array([member["text"] for member in members]).view(pa.string())
        )


def _already_compared_members(members: list[dict]) -> list[list[np.ndarray]]:
    """For each member, return the member indices of its clique and each of its earlier buckets."""
    groups_by_member = [
        member["earlier_buckets"]
        + ([] if member["clique"] is None else [(member["clique"],)])
        for member in members
    ]
    members_by_group = defaultdict(list)
    for index, groups in enumerate(groups_by_member):
        for group in groups:
            members_by_group[group].append(index)
    index_arrays = {
        group: np.array(indices) for group, indices in members_by_group.items()
    }
    return [[index_arrays[group] for group in groups] for groups in groups_by_member]
