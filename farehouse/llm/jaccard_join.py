"""Exact size-aware Jaccard similarity join on word shingles.

Small sets are joined on the two-element subsets of their prefixes, which stay selective even when
the individual shingles are common. Large sets would generate too many subsets, so they scan the
posting lists of their prefix shingles. The size boundary minimises the estimated cost (Deng, Tao
and Li, 2018). Both strategies produce posting lists of sets that share a signature.

Identical sets are deduplicated before the join, and posting lists are never exploded into pairs.
Sets are partitioned into shards of bounded size. Each task compares the sets of two shards that
share a posting list and emits only enough edges to connect the matches. The first pass compares
each shard of a list with itself and the list's first shard, which connects a cluster of near
duplicates in linear time. The second pass checks every shard pair that could still merge two
components, so no edge that affects the result is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    sum_by_row,
    split_batches,
)
from farehouse.llm.census import CountLookup, map_blocks_with_global_counts
from farehouse.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
)
from farehouse.llm.corpus import (
    estimate_block_count,
    materialize_with_row_ids,
    aggregate_for_skew_join,
    select_rows_by_identity,
    hash_bucket,
    stored,
    texts,
)
from farehouse.llm.shingle_sets import SignatureScheme, compute_shingles

# Shuffling one signature costs about as much as scanning this many posting list entries.
_SIGNATURE_COST = 512
# Each set takes one slot in its shard, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1024
_SET_COLUMNS = ("node", "size", "shared")


def find_similarity_components(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    boundary: int | None = None,
    shard_size: int = 768,
) -> DataFrame:
    """Return `doc_id, row_key, n_shingles, component_id, leads` for each input row.

    Each text is represented by its distinct `width`-word shingles after ASCII lowercasing; a
    shorter text is a single shingle. Two rows are connected if their Jaccard similarity is at
    least `threshold`. `component_id` is the minimum id in the connected component, and `leads`
    flags the row with that id. Null texts and texts without words never match. Duplicate rows
    match like any other identical texts, and `component_id` is null only if every id in the
    component is null. Shingles are compared by 64-bit fingerprints.

    `boundary` overrides the minimum size of a large set, and `shard_size` is the number of sets
    that a task compares at once. Neither affects the result.
    """
    profiles, sets, scheme = _build_distinct_sets(docs, threshold, width, boundary)
    sort_key = _row_sort_key()
    is_candidate = F.col("digest").isNotNull()
    clustered = _with_component(sets, _cluster_sets(sets, scheme, shard_size))
    representatives = aggregate_for_skew_join(
        clustered, "component", leader=F.min("name")
    )
    set_representatives = clustered.join(representatives, "component").select(
        "digest", "leader"
    )

    candidates = profiles.filter(is_candidate).join(set_representatives, "digest")
    return candidates.unionByName(
        profiles.filter(~is_candidate).withColumn("leader", sort_key)
    ).select(
        "doc_id",
        "row_key",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("leads"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the minimum id in each similarity component, with all its columns."""
    representatives = find_similarity_components(docs, **options).filter("leads")
    return select_rows_by_identity(
        docs, representatives.select("doc_id", "row_key").distinct()
    )


def similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    boundary: int | None = None,
    shard_size: int = 768,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the mapping from rows to sets.

    The pairs are `doc_id, other_id, overlap, similarity`, with each set identified by its minimum
    document id. The mapping has `doc_id, class_id` for each row. Options and edge cases are as in
    `find_similarity_components`, which is much cheaper when many texts are similar, because the
    number of pairs grows quadratically.
    """
    profiles, sets, scheme = _build_distinct_sets(docs, threshold, width, boundary)

    def build_pair_table(
        left: np.ndarray, right: np.ndarray, overlap: np.ndarray
    ) -> pa.Table:
        return pa.table({"node": left, "other_node": right, "overlap": overlap})

    shard_pairs = _pair_across_components(
        _shard_posting_lists(_build_postings(sets, scheme), shard_size)
    )
    node_lookup = sets.select("node", "name.doc_id", "size")
    pairs = (
        _verify_candidates(
            shard_pairs,
            sets,
            scheme,
            build_pair_table,
            "node long, other_node long, overlap long",
        )
        .join(node_lookup, "node")
        .join(node_lookup.toDF("other_node", "other_id", "other_size"), "other_node")
        .selectExpr(
            "least(doc_id, other_id) AS doc_id",
            "if(doc_id <=> least(doc_id, other_id), other_id, doc_id) AS other_id",
            "overlap",
            "overlap / (size + other_size - overlap) AS similarity",
        )
    )
    members = profiles.join(sets.select("digest", "name"), "digest")
    singletons = profiles.filter(F.col("digest").isNull()).select("doc_id", "doc_id")
    return pairs, members.select(
        "doc_id", F.col("name.doc_id").alias("class_id")
    ).union(singletons)


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the set size below which subset enumeration is cheaper overall than list scans."""
    prefix_length = F.col("prefix").cast("double")
    enumeration_cost = _SIGNATURE_COST * prefix_length * (prefix_length + 1) / 2
    scan_cost = _SIGNATURE_COST * prefix_length + F.col("list_entries")
    size_buckets = sets.groupBy(F.floor(8 * F.log2("size"))).agg(
        F.max("size"), F.sum(scan_cost - enumeration_cost)
    )
    boundary, total_savings, max_savings = 0, 0.0, 0.0
    for _, max_size, savings in sorted(size_buckets.collect()):
        total_savings += savings
        if total_savings > max_savings:
            boundary = max_size + 1
            max_savings = total_savings
    return boundary


def _row_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")


def _build_distinct_sets(
    docs: DataFrame, threshold: float, width: int, boundary: int | None
) -> tuple[DataFrame, DataFrame, SignatureScheme]:
    """Return row profiles, distinct candidate sets keyed by `node`, and the signature scheme."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("threshold must lie in (0, 1] and width must be positive")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    profiles = stored(_build_shingle_profiles(docs, SignatureScheme(ratio), width))
    sets = materialize_with_row_ids(
        profiles.filter(F.col("digest").isNotNull())
        .groupBy("digest", "size", "prefix", "list_entries")
        .agg(F.min(_row_sort_key()).alias("name"), F.first("shared").alias("shared")),
        "node",
    )
    boundary = choose_size_boundary(sets) if boundary is None else boundary
    return profiles, sets, SignatureScheme(ratio, boundary)


def _build_shingle_profiles(
    docs: DataFrame, scheme: SignatureScheme, width: int
) -> DataFrame:
    """Return each row's set size and its shared shingles, rarest first, if enough are shared."""

    def profile_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        fingerprints, row_idx = compute_shingles(block["text"], width)
        counts = lookup_counts(fingerprints)
        sizes = np.bincount(row_idx, minlength=len(block))
        shared_counts = np.bincount(row_idx[counts > 1], minlength=len(block))
        prefix_lengths = scheme.prefix_lengths(sizes, shared_counts) * (sizes > 0)
        is_candidate = prefix_lengths > 0
        shared_counts *= is_candidate

        candidate_idx = np.flatnonzero(is_candidate[row_idx])
        candidate_idx = candidate_idx[
            np.lexsort(
                (
                    fingerprints[candidate_idx],
                    counts[candidate_idx],
                    row_idx[candidate_idx],
                )
            )
        ]
        packed_sets = pack_binary(
            fingerprints[candidate_idx], sizes * is_candidate
        ).to_pylist()
        digests = [
            hashlib.sha256(content).digest() if content else None
            for content in packed_sets
        ]
        shared_idx = candidate_idx[counts[candidate_idx] > 1]
        prefix_idx = shared_idx[
            concat_ranges(lengths_to_offsets(shared_counts)[:-1], prefix_lengths)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "row_key": block["row_key"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": pack_binary(fingerprints[shared_idx], shared_counts),
                "prefix": prefix_lengths,
                "list_entries": sum_by_row(counts[prefix_idx], prefix_lengths),
            }
        )

    return map_blocks_with_global_counts(
        texts(docs),
        ["doc_id", "row_key"],
        estimate_block_count(docs),
        lambda block: compute_shingles(block["text"], width)[0],
        profile_block,
        "doc_id long, row_key long, size long, digest binary, shared binary, prefix long, "
        "list_entries long",
    )


def _build_postings(sets: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Build posting lists of two or more sets, with each set starting in its own component."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "shared"):
            signatures, row_idx = scheme.of(batch)
            postings = batch.drop_columns("shared").take(row_idx)
            yield postings.append_column(
                "signature", pa.array(signatures.view(np.int64))
            )

    postings = sets.select(*_SET_COLUMNS).mapInArrow(
        emit_postings, "node long, size long, signature long"
    )
    return _filter_unresolved_postings(postings.withColumn("component", F.col("node")))


def _cluster_sets(
    sets: DataFrame, scheme: SignatureScheme, shard_size: int
) -> DataFrame:
    """Find the connected components of the distinct sets."""

    def build_spanning_edges(
        left: np.ndarray, right: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        return pa.table(build_star_edges(left, right))

    def find_edges(shard_pairs: DataFrame) -> DataFrame:
        # Materialise to avoid a second Python worker per task in the first connected components pass.
        return stored(
            _verify_candidates(
                shard_pairs, sets, scheme, build_spanning_edges, EDGE_SCHEMA
            )
        )

    postings = _build_postings(sets, scheme)
    components = find_connected_components(
        find_edges(_pair_with_first_shard(_shard_posting_lists(postings, shard_size)))
    )
    postings = _filter_unresolved_postings(
        _with_component(postings.drop("component", "length"), components)
    )
    return find_connected_components(
        components.union(
            find_edges(
                _pair_across_components(_shard_posting_lists(postings, shard_size))
            )
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("parent", "node")).drop("parent")


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose list spans multiple components, and add the list's `length`."""
    is_unresolved = F.min("component") != F.max("component")
    list_stats = aggregate_for_skew_join(
        postings, "signature", length=F.count("*"), open=is_unresolved
    )
    return stored(postings.join(list_stats.filter("open").drop("open"), "signature"))


def _shard_posting_lists(postings: DataFrame, shard_size: int) -> DataFrame:
    """Split posting lists into one segment per shard: `signature, shard, side, nodes`.

    Sets are grouped by their longest posting list, since those that share it are likely to be
    compared. A component larger than one shard forms its own group. Each group is split into as
    many shards as it needs. The shards of such a component share a `side`; every other shard has
    its own.
    """
    members = stored(
        postings.groupBy("node", "component", "size")
        .agg(F.max(F.struct("length", "signature"))["signature"].alias("longest"))
        .withColumn("load", F.col("size") + _SHINGLES_PER_PLACE)
    )
    num_shards = F.ceil(F.sum("load") / (shard_size * _SHINGLES_PER_PLACE))

    def find_oversized_groups(key: str, count_col: str) -> DataFrame:
        return aggregate_for_skew_join(members, key, **{count_col: num_shards}).filter(
            F.col(count_col) > 1
        )

    is_large_component = F.col("own_shards").isNotNull()
    group_key = F.when(is_large_component, F.col("component")).otherwise(
        F.col("longest")
    )
    salt = hash_bucket(F.coalesce("own_shards", "list_shards", F.lit(1)), "node")
    shard = F.xxhash64(is_large_component, group_key, salt)
    side = F.when(is_large_component, F.col("component")).otherwise(
        shard.bitwiseOR(-(2**63))
    )
    shards = (
        members.join(
            find_oversized_groups("component", "own_shards"), "component", "left"
        )
        .join(find_oversized_groups("longest", "list_shards"), "longest", "left")
        .select("node", shard.alias("shard"), side.alias("side"))
    )
    return stored(
        postings.join(shards, "node")
        .groupBy("signature", "shard", "side")
        .agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    )


def _with_other_prefix(segments: DataFrame) -> DataFrame:
    return segments.toDF("signature", "other_shard", "other_side", "other_nodes")


def _add_self_pairs(segments: DataFrame, shard_pairs: DataFrame) -> DataFrame:
    self_pairs = segments.filter(F.size("nodes") > 1).select(
        "shard", "nodes", "shard", "nodes"
    )
    return shard_pairs.select("shard", "nodes", "other_shard", "other_nodes").union(
        self_pairs
    )


def _pair_with_first_shard(segments: DataFrame) -> DataFrame:
    """Pair each posting list segment with itself and with the first segment of its list."""
    first = F.min(F.struct("shard", "side", "nodes"))
    multi_shard_lists = aggregate_for_skew_join(
        segments, "signature", first=first, parts=F.count("*")
    ).filter("parts > 1")
    first_segments = _with_other_prefix(
        multi_shard_lists.select("signature", "first.*")
    )
    return _add_self_pairs(
        segments,
        segments.join(first_segments, "signature").filter("shard != other_shard"),
    )


def _pair_across_components(segments: DataFrame) -> DataFrame:
    """Pair each segment with itself and with all segments of its list with a different `side`."""
    sides = _with_other_prefix(segments).select("signature", "other_side").distinct()
    side_pairs = segments.join(sides, "signature").filter("side < other_side")
    return _add_self_pairs(
        segments,
        side_pairs.join(_with_other_prefix(segments), ["signature", "other_side"]),
    )


def _verify_candidates(
    shard_pairs: DataFrame,
    sets: DataFrame,
    scheme: SignatureScheme,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    """Group sets that share a posting list by shard pair, and find the similar pairs among them.

    `build_output` converts the two nodes and the overlap of those pairs into rows of `schema`.
    """

    def collect_distinct(column: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)

    def verify_shard_pair(group: pa.Table) -> pa.Table:
        left = group.filter(group["on_left"])
        right = group.filter(group["on_right"])
        left_idx, right_idx, overlap = scheme.similar_pairs(left, right)
        left_nodes = left["node"].to_numpy()[left_idx]
        right_nodes = right["node"].to_numpy()[right_idx]
        dedup_mask = (left_nodes < right_nodes) | (
            group["shard"][0] != group["other_shard"][0]
        )
        return build_output(
            left_nodes[dedup_mask], right_nodes[dedup_mask], overlap[dedup_mask]
        )

    return (
        shard_pairs.groupBy("shard", "other_shard")
        .agg(collect_distinct("nodes"), collect_distinct("other_nodes"))
        .withColumn("node", F.explode(F.array_union("nodes", "other_nodes")))
        .select(
            "shard",
            "other_shard",
            "node",
            F.array_contains("nodes", F.col("node")).alias("on_left"),
            F.array_contains("other_nodes", F.col("node")).alias("on_right"),
        )
        .join(sets.select(*_SET_COLUMNS), "node")
        .groupBy("shard", "other_shard")
        .applyInArrow(verify_shard_pair, schema)
    )
