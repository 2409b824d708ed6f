"""NumPy utilities for tokenizing and hashing Arrow text batches within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size so that the arrays fit in the CPU cache.
SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace (space and bytes 9 to 13)."""

    data: np.ndarray
    """The concatenated text bytes, with a space after each text."""

    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts. A null text has no words."""
        data, text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(to_string_array(texts), "", " ")
        )
        in_word = (data != ord(" ")) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls(data, text_starts, edges[::2].copy(), edges[1::2] - edges[::2])

    @cached_property
    def bounds(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in eight-byte blocks."""
        windows = sliding_uint64(self.data)
        head = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(head + self.lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_word_ids = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        masks = _LOW_BYTE_MASKS[np.minimum(self.lengths[word_ids] - offsets, 8)]
        tail_blocks = windows[self.starts[word_ids] + offsets] & masks
        np.add.at(
            hashes,
            word_ids,
            mix64(tail_blocks - offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes


def to_string_array(texts: pa.Array) -> pa.Array:
    """Cast to a string array with 32-bit offsets, replacing nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each about ``max_bytes`` unless a text is longer."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and n + 1 boundary offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    stops = lengths.cumsum()
    return (starts + lengths - stops).repeat(lengths) + np.arange(
        stops[-1] if len(stops) else 0
    )


def sort_unique_segments(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their updated bounds."""
    values, offsets = values.copy(), bounds.tolist()
    for start, stop in zip(offsets, offsets[1:]):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)
