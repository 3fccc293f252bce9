"""Exact deduplication by sorting the content and comparing adjacent rows in full.

Spark samples range boundaries and range-partitions the normalised texts; its external sort then
makes equal texts adjacent. The sort key starts with a prefix and a hash of the text, so the sampled
boundaries stay small regardless of text length. The id is part of the range key, so a heavily
duplicated text is spread over as many partitions as it needs.

A run of equal texts at a batch boundary is "open": it may continue in another batch. These few
runs are merged by grouping on their full text. Equality is never decided by hash alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import lengths_to_row_indices, find_runs, split_batches
from farehouse.llm.corpus import (
    aggregate_for_skew_join,
    select_rows_by_identity,
    stored,
    texts,
)

_PREFIX_BYTES = 24
_RUN_SCHEMA = (
    "doc_id long, row_key long, content binary, keep_id long, group_size long, leads boolean, "
    "open_run long"
)


def find_duplicate_groups(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[pa.Array], pa.Array] = pc.ascii_lower,
    derive: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's duplicate group as `doc_id, row_key, keep_id, group_size, kept`.

    Texts are equal if `normalise` (ASCII lowercasing by default) gives the same bytes; null is
    treated as empty. Exactly one row per group is marked `kept`, even among identical rows: the
    one with the "smallest" or "largest" id, according to `keep`. A null id is kept only if its
    group has no non-null id. `derive` adds columns computed from `content`, the normalised text
    in UTF-8.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    derive = dict(derive or {})

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.set_column(
                2, "content", normalise(batch["text"]).cast(pa.binary())
            )

    doc_id = F.col("doc_id")
    keep_order = [
        doc_id.isNull(),
        doc_id if keep == "smallest" else F.bitwise_not(doc_id),
    ]
    sorted_docs = (
        texts(docs)
        .mapInArrow(normalise_batches, "doc_id long, row_key long, content binary")
        .withColumn("head", F.substring("content", 1, _PREFIX_BYTES))
        .withColumn("hash", F.xxhash64("content"))
        .repartitionByRange("head", "hash", "doc_id")
        .sortWithinPartitions("head", "hash", "content", *keep_order)
    )
    is_open = F.col("open_run").isNotNull()
    rows = stored(
        sorted_docs.mapInArrow(_find_duplicate_runs, _RUN_SCHEMA)
        .select("*", *(column.alias(name) for name, column in derive.items()))
        .withColumn("content", F.when(is_open & F.col("leads"), F.col("content")))
    )
    merged_runs = _merge_open_runs(rows.filter(is_open & F.col("leads")), keep_order)
    open_run_rows = (
        rows.filter(is_open).drop("keep_id", "group_size").join(merged_runs, "open_run")
    )
    is_kept = (F.col("leads") & F.col("wins")).alias("kept")
    return (
        rows.filter(~is_open)
        .withColumn("wins", F.lit(True))
        .unionByName(open_run_rows)
        .select("doc_id", "row_key", "keep_id", "group_size", is_kept, *derive)
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Deduplicate `docs`, returning the full row that `find_duplicate_groups` keeps per group."""
    return select_rows_by_identity(
        docs, find_duplicate_groups(docs, keep).filter("kept")
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal content in sorted rows, and assign ids to those that may span batches."""
    row_offset = TaskContext.get().partitionId() << 36
    for batch in split_batches(batches, "content"):
        content = batch["content"]
        hashes = batch["hash"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(([True], content_changed))
        starts, sizes = find_runs(np.cumsum(is_run_start))
        run_indices = lengths_to_row_indices(sizes)
        is_closed = (hashes != hashes[0]) & (hashes != hashes[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "content": content,
                "keep_id": batch["doc_id"].take(starts[run_indices]),
                "group_size": sizes[run_indices],
                "leads": is_run_start,
                "open_run": pa.array(row_offset + starts[run_indices], mask=is_closed),
            }
        )
        row_offset += len(batch)


def _merge_open_runs(first_rows: DataFrame, keep_order: list[Column]) -> DataFrame:
    """Return each open run's overall `keep_id` and `group_size`, and whether it has the kept row."""
    kept_row = F.min_by(
        F.struct("doc_id", "open_run"), F.struct(*keep_order, "open_run")
    )
    groups = aggregate_for_skew_join(
        first_rows, "content", best=kept_row, group_size=F.sum("group_size")
    )
    return (
        first_rows.select("content", "open_run")
        .join(groups, "content")
        .select(
            "open_run",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (F.col("open_run") == F.col("best.open_run")).alias("wins"),
        )
    )
