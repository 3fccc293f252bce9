"""Remove repeated passages by compacting the de Bruijn graph of the corpus.

Each k-word window is an edge from its first k - 1 words to its last k - 1, so a text is a walk
through the graph. A node is a junction if walks enter or leave it by different edges, or if a walk
starts or ends there. Paths between junctions do not branch, so a walk that uses one edge of a path
uses them all, and a single comparison covers every window on that path.

1. A window can repeat only if its minimizer (the shorter n-gram in it with the smallest hash) does.
   Global minimizer counts select the candidate regions for the graph; all other edges are unique.
2. Group by node to find junctions, then join them back to the node positions to split each region
   into nonbranching paths. This takes one step regardless of path length (Minkin et al., 2017).
3. Hash each path's source text with SHA-256. A path is a repeated span only if its digest occurs
   more than once, so fingerprint collisions cannot cause text to be removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    lengths_to_row_indices,
    concat_ranges,
    sum_by_row,
    find_runs,
    split_batches,
)
from farehouse.llm.census import CountLookup, map_blocks_with_global_counts
from farehouse.llm.corpus import (
    join_on_row_identity,
    estimate_block_count,
    materialize_with_row_ids,
    stored,
    texts,
)
from farehouse.llm.words import WordIndex, chain, reduce_sliding_windows


def find_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return `doc_id, row_key, start, stop` for the word spans covered by repeated windows.

    Word offsets are zero-based, `stop` is exclusive, and a document's spans may overlap. A window
    is repeated if its words occur at any other position, even in the same text or a duplicate row.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    regions = materialize_with_row_ids(_find_candidate_regions(docs, window), "region")
    node_visits = _extract_node_visits(regions, window)
    is_junction = (F.min("passage") != F.max("passage")) | (
        F.count("passage") < F.count("*")
    )
    junctions = (
        node_visits.groupBy("node")
        .agg(is_junction.alias("branches"))
        .filter("branches")
    )
    split_points = (
        node_visits.join(stored(junctions.select("node")), "node", "left_semi")
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("place")).alias("cuts"))
    )
    paths = stored(_digest_paths(regions.join(split_points, "region"), window))
    duplicate_digests = stored(
        paths.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return paths.join(duplicate_digests, "digest", "left_semi").drop("digest")


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return `doc_id, n_words, n_removed, text` for each row, with repeated spans removed.

    Every occurrence found by `find_repeated_spans` is removed, including the first. The remaining
    words are joined with single spaces. Texts shorter than `window` words keep all their words,
    null text becomes empty, and duplicate rows count as repeats of each other. Ids may be null.
    """
    spans = (
        find_repeated_spans(docs, window)
        .groupBy("doc_id", "row_key")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    docs_with_spans = join_on_row_identity(texts(docs), spans, "left").drop("row_key")
    return docs_with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _compute_minimizers(
    words: WordIndex, window: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return half-window n-gram hashes, window minimizers, and the n-gram count per window."""
    ngram_size = (window + 1) // 2
    ngram_hashes = reduce_sliding_windows(words.fingerprints(), ngram_size)
    ngrams_per_window = window - ngram_size + 1
    return (
        ngram_hashes,
        reduce_sliding_windows(ngram_hashes, ngrams_per_window, np.minimum),
        ngrams_per_window,
    )


def _find_candidate_regions(docs: DataFrame, window: int) -> DataFrame:
    """Find the maximal regions in which every window's minimizer occurs more than once."""

    def extract_minimizers(block: pa.Table) -> np.ndarray:
        words = WordIndex(block["text"])
        ngram_hashes, minimizers, ngrams_per_window = _compute_minimizers(words, window)
        window_starts, _ = words.windows(window)
        padded = np.zeros(len(ngram_hashes) + ngrams_per_window - 1, np.uint64)
        padded[window_starts + ngrams_per_window - 1] = minimizers[window_starts]
        return ngram_hashes[
            ngram_hashes
            == reduce_sliding_windows(padded, ngrams_per_window, np.maximum)
        ]

    def extract_regions(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        words = WordIndex(block["text"])
        window_starts, _ = words.windows(window)
        candidate_starts = window_starts[
            lookup_counts(_compute_minimizers(words, window)[1][window_starts]) > 1
        ]
        run_starts, window_counts = find_runs(
            candidate_starts - np.arange(len(candidate_starts))
        )
        region_starts = candidate_starts[run_starts]
        lengths = window_counts + window - 1
        row_indices = np.searchsorted(words.firsts, region_starts, side="right") - 1
        return pa.table(
            {
                "doc_id": block["doc_id"].take(row_indices),
                "row_key": block["row_key"].take(row_indices),
                "start": region_starts - words.firsts[row_indices],
                "text": words.join(concat_ranges(region_starts, lengths), lengths),
            }
        )

    schema = "doc_id long, row_key long, start long, text string"
    keys = ["doc_id", "row_key"]
    return map_blocks_with_global_counts(
        texts(docs),
        keys,
        estimate_block_count(docs),
        extract_minimizers,
        extract_regions,
        schema,
    )


def _extract_node_visits(regions: DataFrame, window: int) -> DataFrame:
    """Return a row per node visit. `passage` hashes its in/out edges and is null at region ends."""

    def extract_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordIndex(batch["text"])
            fingerprints = words.fingerprints()
            nodes = reduce_sliding_windows(fingerprints, window - 1)
            edges = np.pad(chain(nodes[:-1], fingerprints[window - 1 :]), 1)
            node_starts, counts = words.windows(window - 1)
            region_indices = lengths_to_row_indices(counts)
            positions = concat_ranges(0, counts)
            is_endpoint = (positions == 0) | (positions == counts[region_indices] - 1)
            yield pa.record_batch(
                {
                    "node": nodes[node_starts].view(np.int64),
                    "passage": pa.array(
                        reduce_sliding_windows(edges, 2)[node_starts].view(np.int64),
                        mask=is_endpoint,
                    ),
                    "region": batch["region"].take(region_indices),
                    "place": positions,
                }
            )

    schema = "node long, passage long, region long, place long"
    return regions.select("region", "text").mapInArrow(extract_visits, schema)


def _digest_paths(regions: DataFrame, window: int) -> DataFrame:
    """Return the word offsets and SHA-256 digest of each path between consecutive `cuts`."""

    def hash_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordIndex(batch["text"])
            split_points = batch["cuts"].flatten().to_numpy()
            region_indices = lengths_to_row_indices(
                pc.list_value_length(batch["cuts"]).to_numpy()
            )
            same_region = region_indices[1:] == region_indices[:-1]
            region_indices = region_indices[1:][same_region]
            start = split_points[:-1][same_region]
            stop = split_points[1:][same_region]
            stop = stop + window - 1
            region_starts = words.firsts[region_indices]
            doc_offsets = batch["start"].to_numpy()[region_indices]
            byte_ranges = zip(
                words.starts[region_starts + start],
                words.ends[region_starts + stop - 1],
            )
            digests = [
                hashlib.sha256(words.data[byte_start:byte_end]).digest()
                for byte_start, byte_end in byte_ranges
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(region_indices),
                    "row_key": batch["row_key"].take(region_indices),
                    "start": start + doc_offsets,
                    "stop": stop + doc_offsets,
                    "digest": pa.array(digests, pa.binary()),
                }
            )

    schema = "doc_id long, row_key long, start long, stop long, digest binary"
    return regions.mapInArrow(hash_paths, schema)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, spans = WordIndex(batch["text"]), batch["spans"].flatten()
        doc_starts = np.repeat(
            words.firsts, pc.list_value_length(batch["spans"]).fill_null(0)
        )
        start_counts, stop_counts = (
            np.bincount(
                doc_starts + spans.field(field_name).to_numpy(),
                minlength=len(words.starts) + 1,
            )
            for field_name in ("start", "stop")
        )
        keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
        kept_counts = sum_by_row(keep_mask, words.counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - kept_counts,
                "text": words.join(np.flatnonzero(keep_mask), kept_counts),
            }
        )
