"""Task-local steps of the Jaccard join: shingling, signature generation and overlap counting."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    StringArrayLike,
    lengths_to_offsets,
    find_matching_indices,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    unpack_binary,
)
from farehouse.llm.words import WordIndex, chain, mix64, reduce_sliding_windows

# Parallel arrays of fingerprints and the index of the set containing each one.
Postings = tuple[np.ndarray, np.ndarray]

# Approximate cost of enumerating one pair of sets, in matrix multiplication steps.
_PAIR_COST = 1024
_DENSE_COLUMNS = 2048


def compute_shingles(texts: StringArrayLike, width: int) -> Postings:
    """Return distinct shingles per text, unordered. A text under `width` words is one shingle."""
    words = WordIndex(pc.ascii_lower(texts))
    fingerprints = words.fingerprints()
    window_starts, counts = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for offset in range(width - 1):
        has_word = words.counts[short_rows] > offset
        short_hashes[has_word] = chain(
            short_hashes[has_word],
            fingerprints[words.firsts[short_rows[has_word]] + offset],
        )
    shingles = np.concatenate(
        (reduce_sliding_windows(fingerprints, width)[window_starts], short_hashes)
    )
    row_indices = np.concatenate((lengths_to_row_indices(counts), short_rows))
    dedup_keys = shingles + mix64(np.arange(len(counts)))[row_indices]
    order = np.argsort(dedup_keys)
    distinct_indices = order[find_runs(dedup_keys[order])[0]]
    return shingles[distinct_indices], row_indices[distinct_indices]


@dataclass(frozen=True)
class SignatureScheme:
    """Prefix-filter signatures for finding sets with Jaccard similarity of at least `threshold`.

    Shingles are sorted in a global order, rarest first. Similar sets share at least one shingle in
    their prefixes, and two if the prefixes are extended by one. Sets smaller than `boundary` use
    every pair in the extended prefix as a signature; the others use single shingles. A small set
    that could match a large one emits both kinds.

    Sets are passed as tables with the columns `size` and `shared` (shingles that also occur in
    other documents). Unique shingles sort first in the prefix but cannot match, so are omitted.
    """

    threshold: Fraction
    boundary: int = 0

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs to reach the similarity threshold."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefix_lengths(
        self, sizes: np.ndarray, shared_counts: np.ndarray
    ) -> np.ndarray:
        return np.maximum(shared_counts - self.needed(sizes) + 1, 0)

    def of(self, sets: pa.Table | pa.RecordBatch) -> Postings:
        sizes = sets["size"].to_numpy()
        shared, counts = unpack_binary(sets["shared"], np.uint64)
        starts = lengths_to_offsets(counts)[:-1]
        prefix_lengths = self.prefix_lengths(sizes, counts)

        emits_singles = (sizes >= self.needed(np.int64(self.boundary))) | (
            self.needed(sizes) < 2
        )
        single_counts = prefix_lengths * emits_singles
        pair_prefix_lengths = np.minimum(prefix_lengths, counts - 1) * (
            sizes < self.boundary
        )
        first_indices = concat_ranges(starts, pair_prefix_lengths)
        row_indices = lengths_to_row_indices(pair_prefix_lengths)
        pair_counts = (starts + pair_prefix_lengths)[row_indices] - first_indices
        pair_signatures = chain(
            np.repeat(shared[first_indices], pair_counts),
            shared[concat_ranges(first_indices + 1, pair_counts)],
        )
        return (
            np.concatenate(
                (shared[concat_ranges(starts, single_counts)], pair_signatures)
            ),
            np.concatenate(
                (
                    lengths_to_row_indices(single_counts),
                    np.repeat(row_indices, pair_counts),
                )
            ),
        )

    def similar_pairs(self, left: pa.Table, right: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the left row, right row and exact overlap of each pair meeting the threshold."""
        sizes = [sets["size"].to_numpy() for sets in (left, right)]
        unpacked = (unpack_binary(sets["shared"], np.uint64) for sets in (left, right))
        postings = [
            (shared, lengths_to_row_indices(counts)) for shared, counts in unpacked
        ]
        overlaps = count_overlaps(*postings, shape=(len(left), len(right)))
        union_sizes = sizes[0][:, None] + sizes[1] - overlaps
        is_similar = (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        return *np.nonzero(is_similar), overlaps[is_similar]


def count_overlaps(
    left: Postings, right: Postings, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets using inverted indexes.

    Short posting lists are scanned entry by entry; long ones use dense matrix multiplication.
    """
    (left_keys, *left_lists), (right_keys, *right_lists) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    left_matches, right_matches = find_matching_indices(right_keys, left_keys)
    pair_counts = left_lists[2][left_matches] * right_lists[2][right_matches]
    is_dense = pair_counts * _PAIR_COST > shape[0] * shape[1]

    rows, list_indices = _gather_postings(left_lists, left_matches[~is_dense])
    columns, left_positions = _gather_postings(
        right_lists, right_matches[~is_dense][list_indices]
    )
    flat_counts = np.bincount(
        rows[left_positions] * shape[1] + columns, minlength=shape[0] * shape[1]
    )
    counts = flat_counts.reshape(shape)

    dense_indices = np.flatnonzero(is_dense)
    for start in range(0, len(dense_indices), _DENSE_COLUMNS):
        chunk = dense_indices[start : start + _DENSE_COLUMNS]
        left_matrix, right_matrix = (
            np.zeros((size, len(chunk)), np.float32) for size in shape
        )
        left_matrix[_gather_postings(left_lists, left_matches[chunk])] = 1
        right_matrix[_gather_postings(right_lists, right_matches[chunk])] = 1
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _build_inverted_index(postings: Postings) -> tuple[np.ndarray, ...]:
    """Return distinct fingerprints, flattened posting lists, and each list's start and length."""
    fingerprints, set_indices = postings
    order = np.argsort(fingerprints)
    starts, lengths = find_runs(fingerprints[order])
    return fingerprints[order[starts]], set_indices[order], starts, lengths


def _gather_postings(
    posting_lists: list[np.ndarray], selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set indices in the selected lists, each with its list's position in `selected`."""
    set_indices, starts, lengths = posting_lists
    return set_indices[
        concat_ranges(starts[selected], lengths[selected])
    ], lengths_to_row_indices(lengths[selected])
