"""Task-local minimizers over sliding byte windows (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor (minimizer) is the minimum hash of its fixed-width substrings. Identical windows
have the same anchor regardless of position, and adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.texts import GOLDEN_GAMMA, get_bytes_and_offsets, sliding_uint64

# Hash windows in batches so that the arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an ``anchor``, with its occurrence count per run."""

    passage: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    passages: pa.Array, window_size: int, anchor_size: int, block: int
) -> AnchorRuns:
    """Group all ``window_size``-byte windows into runs by their ``anchor_size``-byte anchor.

    In periodic text the same anchor repeats. Consecutive occurrences are merged into one run as
    long as they start in the same ``block``-byte block of their passage.
    """
    data, offsets = get_bytes_and_offsets(passages)
    n_windows = max(len(data) - window_size + 1, 0)
    batches = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        changes = _minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
            anchor_size,
        )
        batches.append(changes + [[batch_start], [batch_start], [0]])
    changes, positions, anchors = np.concatenate(batches, axis=1)

    # Exclude windows that cross a passage boundary.
    last_stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    splits = np.concatenate(
        [changes[np.diff(positions, prepend=-1) != 0], offsets, last_stops]
    )
    splits.sort()
    starts = splits[:-1]
    window_counts = np.diff(splits)
    passage = offsets[:-1].searchsorted(starts, "right") - 1
    is_valid = (starts < last_stops[passage]) & (window_counts > 0)
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    passage = passage[is_valid]
    anchors = anchors[changes.searchsorted(starts, "right") - 1]
    starts = starts - offsets[passage]

    run_keys = np.stack([passage, starts // block, anchors])
    run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1).any(axis=0))
    return AnchorRuns(
        passage[run_starts],
        starts[run_starts].astype(np.int32),
        np.add.reduceat(window_counts, run_starts).astype(np.int32),
        anchors[run_starts],
        np.diff(run_starts, append=len(starts)).astype(np.int32),
    )


def _minimizers(data: np.ndarray, window_size: int, anchor_size: int) -> np.ndarray:
    """Return three rows: the windows where the anchor moves, its new position, and its hash."""
    covered = min(anchor_size, 8)
    hashes = sliding_uint64(data)[: len(data) - covered + 1] & np.uint64(
        2 ** (8 * covered) - 1
    )
    hashes *= GOLDEN_GAMMA
    while shift := min(covered, anchor_size - covered):
        prefix_hashes = hashes[:-shift]
        hashes = (prefix_hashes ^ (prefix_hashes >> 32)) * GOLDEN_GAMMA + hashes[shift:]
        covered += shift

    # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
    position_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + window_size).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while shift := min(covered, window_size - anchor_size + 1 - covered):
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered += shift
    changes = np.concatenate([[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1])
    positions = (minima[changes] & position_mask).view(np.int64)
    return np.stack([changes, positions, hashes[positions].view(np.int64)])
