"""Word tokenisation for batches of texts, and 64-bit fingerprints of words and n-grams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    StringArrayLike,
    lengths_to_offsets,
    array_from_offsets,
    to_list_array,
    lengths_to_row_indices,
    concat_ranges,
    unpack_binary,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash with full avalanche."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two fingerprints into one. The result depends on their order."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of `width` values, using O(log width) array operations."""
    if width == 1 or len(values) < width:
        return values[: max(len(values) - width + 1, 0)]
    half_windows = reduce_sliding_windows(values, width // 2, combine)
    even_windows = combine(half_windows[: -(width // 2)], half_windows[width // 2 :])
    return (
        combine(even_windows[:-1], values[width - 1 :]) if width % 2 else even_windows
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordIndex:
    """Byte offsets of the words in a batch of texts, indexed consecutively across the batch.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, starting at word `firsts[t]`.
    """

    def __init__(
        self, texts: StringArrayLike, word_byte_predicate: Callable = is_word_byte
    ):
        self.data, lengths = unpack_binary(texts)
        offsets = lengths_to_offsets(lengths)
        word_mask = word_byte_predicate(self.data)
        is_boundary = np.ones(len(word_mask) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[offsets] = True
        self.starts = np.flatnonzero(word_mask & is_boundary[:-1])
        self.ends = np.flatnonzero(word_mask & is_boundary[1:]) + 1
        word_offsets = np.searchsorted(self.starts, offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def bytes_at(self, offsets: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        """Read `num_bytes` bytes (at most eight) at each offset as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        lengths = self.ends - self.starts
        hashes = chain(lengths.view(np.uint64), self.bytes_at(self.starts, lengths))
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = long_word_idx[lengths_to_row_indices(extra_chunk_counts)]
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self.bytes_at(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            chain(mix64(chunk_offsets), chunks),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word n-gram within a text, and counts per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.firsts, counts), counts

    def join(self, word_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at `word_indices` into space-separated texts of `lengths` words each."""
        offsets = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        return pc.binary_join(
            to_list_array(
                array_from_offsets(self.data, offsets).take(2 * word_indices + 1),
                lengths,
            ),
            " ",
        )
