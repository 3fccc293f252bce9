"""Provide each block of a corpus with the corpus-wide counts of its fingerprints.

Most shingles, anchors or variants in a corpus occur once and can be skipped when searching for
matches. Finding them normally takes a group-by on the fingerprint and a join back, at one row per
word. This module does the same on arrays: each block pre-aggregates its fingerprints, so a hot key
is shuffled only once per block, and emits one packed row per bucket. Only repeated fingerprints
are shuffled back.

Within a bucket, fingerprints are truncated to 32 bits. The number of buckets scales with the
corpus, so the collision rate stays low. Collisions can overcount but never undercount, and every
block receives the same count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    find_matching_indices,
    pack_binary,
    sum_by_row,
    find_runs,
    count_values,
    unpack_binary,
)
from farehouse.llm.corpus import get_shuffle_partitions, hash_bucket

CountLookup = Callable[[np.ndarray], np.ndarray]

_BLOCKS_PER_BUCKET = 4
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_PACKED_COUNTS_SCHEMA = "block long, bucket long, keys binary, counts binary"


def map_blocks_with_global_counts(
    rows: DataFrame,
    block_keys: list[str],
    num_blocks: int,
    fingerprint_fn: Callable[[pa.Table], np.ndarray],
    map_fn: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Count the output of `fingerprint_fn` across all blocks, then apply `map_fn` to each block.

    Rows with equal `block_keys` share a block. `map_fn` receives the block and a function that
    looks up the global counts of its fingerprints. The rows are shuffled once and read twice.
    """
    num_buckets = max(
        num_blocks // _BLOCKS_PER_BUCKET, get_shuffle_partitions(rows.sparkSession)
    )

    def to_bucketed_keys(fingerprints: np.ndarray) -> np.ndarray:
        return (
            (fingerprints >> 32) * np.uint64(num_buckets)
        ) & ~_LOW_32_BITS_MASK | fingerprints & _LOW_32_BITS_MASK

    def compute_partial_counts(block: pa.Table) -> pa.Table:
        bucketed_keys, counts = count_values(to_bucketed_keys(fingerprint_fn(block)))
        starts, lengths = find_runs(bucketed_keys >> 32)
        block_ids = pa.repeat(block["block"][0], len(starts))
        return _build_packed_counts(
            block_ids,
            (bucketed_keys[starts] >> 32).view(np.int64),
            bucketed_keys,
            counts,
            lengths,
        )

    def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("bucket")
        keys, lengths = unpack_binary(global_counts["keys"], np.uint32)
        repeated_keys = (
            np.repeat(global_counts["bucket"].to_numpy().view(np.uint64) << 32, lengths)
            | keys
        )
        totals, _ = unpack_binary(global_counts["counts"], np.uint32)

        def lookup_counts(fingerprints: np.ndarray) -> np.ndarray:
            counts = np.ones(len(fingerprints), np.int64)
            matched, key_indices = find_matching_indices(
                repeated_keys, to_bucketed_keys(fingerprints)
            )
            counts[matched] = totals[key_indices]
            return counts

        return map_fn(block, lookup_counts)

    by_block = rows.withColumn("block", hash_bucket(num_blocks, *block_keys)).groupBy(
        "block"
    )
    global_counts = (
        by_block.applyInArrow(compute_partial_counts, _PACKED_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_repeated_keys, _PACKED_COUNTS_SCHEMA)
    )
    return by_block.cogroup(global_counts.groupBy("block")).applyInArrow(
        process_block, schema
    )


def _aggregate_repeated_keys(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return each block's repeated keys with their totals."""
    keys, lengths = unpack_binary(reports["keys"], np.uint32)
    counts, _ = unpack_binary(reports["counts"], np.uint32)
    sorted_entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    sort_indices = (sorted_entries & _LOW_32_BITS_MASK).view(np.int64)
    starts, blocks_per_key = find_runs(sorted_entries >> 32)
    sums = np.add.reduceat(counts[sort_indices], starts, dtype=np.uint64)
    totals = np.empty_like(counts)
    totals[sort_indices] = np.repeat(
        np.minimum(sums, _LOW_32_BITS_MASK).astype(np.uint32), blocks_per_key
    )
    is_repeated = totals > 1
    repeated_lengths = sum_by_row(is_repeated, lengths)
    packed_counts = _build_packed_counts(
        reports["block"],
        reports["bucket"],
        keys[is_repeated],
        totals[is_repeated],
        repeated_lengths,
    )
    return packed_counts.filter(repeated_lengths > 0)


def _build_packed_counts(
    block_ids, bucket_ids, keys: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    keys, counts = (
        pack_binary(values.astype(np.uint32), lengths) for values in (keys, counts)
    )
    return pa.table(
        {"block": block_ids, "bucket": bucket_ids, "keys": keys, "counts": counts}
    )
