"""Pack tokenised documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed independently with
best-fit decreasing. Nearly full bins are finalised. Each underfilled bin becomes a single item in
the parent group, where it is packed with those of neighbouring groups, and so on up the tree.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary,
    concat_ranges,
    split_batches,
)
from farehouse.llm.corpus import materialize_with_row_ids, hash_bucket, stored, texts
from farehouse.llm.pretokens import distribute_tokenizer

_PLACEMENT_SCHEMA = "item long, group long, bin long, offset long, fill long"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each row and split it into pieces: `doc_id, piece, start, length, ids`.

    `eos_id` is appended to every document, so a null or empty text yields only that token. Only
    documents longer than `capacity` are split, and every piece after the first is full. `start` is
    the piece's token offset in the document, and `ids` holds little-endian 32-bit token ids.
    Duplicate rows and rows with a null id are processed like any other row.
    """
    tokenizer_factory = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_factory()
        for batch in split_batches(batches):
            ids, counts = tokenizer.encode(batch["text"])
            ids = np.insert(ids, lengths_to_offsets(counts)[1:], eos_id)
            piece_counts = counts // capacity + 1
            first_length = counts % capacity + 1
            doc_idx = lengths_to_row_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = first_length[doc_idx] + piece_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pack_binary(ids, length),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts(docs).drop("row_key").mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_size: int = 50_000,
    nearly_full: float = 0.998,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, preserving the other columns.

    Fails unless every `length` is between 1 and `capacity`. Each row is assigned exactly once, and
    sequences have no gaps. Each task packs about `group_size` items, and a bin is finalised once
    its fill ratio reaches `nearly_full`. Merging stops at the root, or when the underfilled bins
    cannot be repartitioned into fewer groups, for example when no two of them fit together.
    """
    id_col = "_" + max(pieces.columns, key=len)
    pieces = materialize_with_row_ids(pieces.drop("sequence_id", "offset"), id_col)
    is_valid_length = F.col("length").between(1, capacity)
    length_error = F.raise_error(
        f"The length of a piece must be between 1 and {capacity}"
    )
    num_groups = max(math.ceil(pieces.count() / group_size), 1)
    items = pieces.select(
        F.col(id_col).alias("item"),
        hash_bucket(num_groups, id_col).alias("group"),
        F.when(is_valid_length, F.col("length").cast("long"))
        .otherwise(length_error)
        .alias("length"),
    )

    levels = []
    while True:
        level_placements = items.groupBy("group").applyInArrow(
            lambda group: _assign_bins(group, capacity), _PLACEMENT_SCHEMA
        )
        levels.append(stored(level_placements))
        underfilled_bins = levels[-1].filter(
            (F.col("offset") == 0) & (F.col("fill") < nearly_full * capacity)
        )
        num_parent_groups = math.ceil(underfilled_bins.count() / group_size)
        if not 0 < num_parent_groups < num_groups:
            break
        items = underfilled_bins.select(
            "item",
            F.floor(F.col("group") * num_parent_groups / num_groups).alias("group"),
            F.col("fill").alias("length"),
        )
        num_groups = num_parent_groups

    placements = _resolve_placements(levels).toDF(id_col, "sequence_id", "offset")
    return pieces.join(placements, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: `sequence_id, length, ids` and piece `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin, identified by the index of its first item, and its offset in that bin.
    """
    free_sizes: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        bin_id, free_space = item_idx, capacity
        if (best_fit_idx := bisect_left(free_sizes, length)) < len(free_sizes):
            free_space = free_sizes[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_sizes[best_fit_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bins, offsets


def _assign_bins(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
    return pa.table(
        {
            "item": items["item"],
            "group": items["group"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "fill": np.bincount(bins, lengths).astype(np.int64)[bins],
        }
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve the final `bin` and `offset` of each first-level `item`, from the root down."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placements
