"""Brute-force reference implementations of the corpus operators."""

import base64
import os
import re
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise
from pathlib import Path

import tiktoken

from tillwatch.llm.bpe import MULTILINGUAL_RANKS, SPLIT_PATTERN


def shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def components(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def jaccard_groups(docs: list[tuple], shingle_size: int, threshold: str) -> list[tuple]:
    sets = {doc_id: shingle_set(text, shingle_size) for doc_id, text in docs}
    min_similarity = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if is_similar(sets[a], sets[b], min_similarity)
    ]
    component_ids = components(list(sets), edges)
    return [
        (i, len(sets[i]), component_ids[i], sum(i in edge for edge in edges))
        for i in sets
    ]


def find_duplicate_windows(passages: list[bytes], window_size: int) -> list[list[int]]:
    """Return, for each passage, the start offsets of windows that duplicate an earlier window."""
    seen, duplicate_starts = set(), []
    for data in passages:
        duplicate_starts.append([])
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_starts[-1].append(start)
            seen.add(data[start : start + window_size])
    return duplicate_starts


def dedup_passages(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return each document's id, remaining bytes and removed spans. ``docs`` must already be ordered."""
    passages = [(text or "").encode() for _, text in docs]
    results = []
    for (doc_id, _), data, starts in zip(
        docs, passages, find_duplicate_windows(passages, window_size)
    ):
        removal_mask = bytearray(len(data))
        for start in starts:
            removal_mask[start : start + window_size] = b"\1" * window_size
        runs = [
            (is_removed, list(run))
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
        ]
        remaining = b"".join(
            data[run[0] : run[-1] + 1] for is_removed, run in runs if not is_removed
        )
        results.append(
            (
                doc_id,
                remaining,
                [(run[0], run[-1] + 1) for is_removed, run in runs if is_removed],
            )
        )
    return results


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@cache
def published_tokenizer() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([value]) for value in piece]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]
