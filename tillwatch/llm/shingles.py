"""Hashed word shingles and signatures for finding candidate pairs of similar texts."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.texts import (
    GOLDEN_GAMMA,
    Words,
    to_string_array,
    mix64,
    concat_ranges,
    sort_unique_segments,
)

# A token stores the shingle hash in its low bits and a four-bit frequency level above them.
_HASH_BITS = 59
_MAX_LEVEL = 15
_LEVEL_SLOTS = 2**22

# A signature stores a hash in its low bits and encodes its weight above them. Rare tokens have
# weight _RARE_WEIGHT and common tokens have weight 1.
_SIGNATURE_BITS = 56
_MAX_WEIGHT = 127
_RARE_WEIGHT = 12


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of tokens whose high bits encode shingle frequency."""

    words: int

    levels: np.ndarray | None = None
    """Frequency levels from ``build_frequency_table``. They do not affect token equality."""

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' sorted token sets, concatenated, and their boundary offsets.

        ASCII letters are lowercased. A text shorter than the shingle size produces one shingle,
        and a text with no words produces none.
        """
        words = Words.of(pc.ascii_lower(to_string_array(texts)))
        n_words = np.diff(words.bounds)
        padding = self.words - 1
        starts = words.bounds + padding * np.arange(len(words.bounds))
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes
        hashes = padded[: starts[-1]]
        for offset in range(1, self.words):
            hashes = hashes * GOLDEN_GAMMA + padded[offset : starts[-1] + offset]

        counts = np.maximum(n_words - padding, n_words > 0)
        tokens = (
            mix64(hashes[concat_ranges(starts[:-1], counts)]) >> (64 - _HASH_BITS)
        ).view(np.int64)
        if self.levels is not None:
            tokens |= (
                self.levels[tokens & (_LEVEL_SLOTS - 1)].astype(np.int64) << _HASH_BITS
            )
        return sort_unique_segments(tokens, np.concatenate([[0], counts.cumsum()]))


def build_frequency_table(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a fixed-size lookup table of log-scaled token counts, indexed by hash."""
    levels = np.zeros(_LEVEL_SLOTS, np.uint8)
    magnitudes = np.minimum(np.ceil(np.log2(counts) / 2), _MAX_LEVEL).astype(np.uint8)
    np.maximum.at(levels, tokens & (_LEVEL_SLOTS - 1), magnitudes)
    return levels


def compute_signatures(
    tokens: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Compute each set's signatures, so that any pair meeting ``threshold`` shares at least one.

    Tokens are hash-partitioned into parts. Two sets that differ in at most d tokens differ in at
    most d parts, so their first d + 1 parts in any fixed order include a match. Parts with the most
    rare tokens are ordered first, because unrelated sets almost never match on those.

    The number of parts depends on the size class, the next power of two above the smaller set's
    size. Each set gets signatures for every size class that it or a smaller match can have.
    """
    max_diff_ratio = (1 - threshold) / threshold
    layouts = [(0, 0, 0, 0)]
    for set_id, size in enumerate(np.diff(bounds).tolist()):
        min_size = -(-size * threshold.numerator // threshold.denominator)
        for size_class in range(max(min_size.bit_length(), 1), size.bit_length() + 1):
            class_max_diff, set_max_diff = (
                limit * max_diff_ratio.numerator // max_diff_ratio.denominator
                for limit in (2**size_class, min(size, 2**size_class))
            )
            layouts.append(
                (set_id, size_class, 2 * class_max_diff + 1, set_max_diff + 1)
            )
    set_ids, size_classes, n_parts, n_signatures = np.array(layouts)[1:].T

    sizes = np.diff(bounds)[set_ids]
    part_bounds = np.concatenate([[0], n_parts.cumsum()])
    tokens = tokens[concat_ranges(bounds[set_ids], sizes)]
    part_ids = part_bounds[:-1].repeat(sizes) + (
        (tokens & 0xFFFFFFFF) * n_parts.repeat(sizes) >> 32
    )
    checksums = mix64(concat_ranges(size_classes << 32, n_parts).view(np.uint64))
    np.add.at(checksums, part_ids, tokens.view(np.uint64))
    weights = np.zeros(len(checksums), np.int64)
    np.add.at(weights, part_ids, np.where(tokens >> _HASH_BITS, 1, _RARE_WEIGHT))

    hashes = (mix64(checksums) >> (64 - _SIGNATURE_BITS)).view(np.int64)
    inverted_weights = np.maximum(_MAX_WEIGHT - weights, 0)
    signatures, part_bounds = sort_unique_segments(
        inverted_weights << _SIGNATURE_BITS | hashes, part_bounds
    )
    offsets = np.concatenate([[0], n_signatures.cumsum()])[
        set_ids.searchsorted(np.arange(len(bounds)))
    ]
    return pa.ListArray.from_arrays(
        offsets, signatures[concat_ranges(part_bounds[:-1], n_signatures)]
    )
