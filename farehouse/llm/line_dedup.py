"""Remove near-duplicate lines by joining on their deletion neighbourhoods.

Two lines are within d edits only if deleting at most d words from each makes them equal. Every
distinct line therefore emits all such variants, and their hashes serve as join keys.

A single variant may be shared by a third of the corpus, so its lines are never compared pairwise.
Each deletion is emitted both plain and tagged with its position; a matching tag on both sides is
one substitution. The distance between two lines with the same key then depends only on their plain
deletion counts, so a line only needs to be compared with the earliest line for each count. These
candidate pairs are verified by word-level edit distance.

Long lines with few words, as in scripts without spaces, are handled the same way per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    StringArrayLike,
    lengths_to_offsets,
    to_list_array,
    nullify_unless,
    lengths_to_row_indices,
    concat_ranges,
    sum_by_row,
    split_batches,
    unpack_binary,
)
from farehouse.llm.census import CountLookup, map_blocks_with_global_counts
from farehouse.llm.corpus import (
    join_on_row_identity,
    estimate_block_count,
    materialize_with_row_ids,
    stored,
    texts,
)
from farehouse.llm.words import GOLDEN_RATIO_64, WordIndex, chain, mix64

_ORDER_COLUMNS = ("doc_id", "row_key", "line_no")
_LINE_SCHEMA = "doc_id long, row_key long, line_no long, line string"


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines across the corpus, returning `doc_id, n_lines, n_removed, text` per row.

    Texts are split on line feeds, and lines are compared as word sequences. A line is removed if
    it equals an earlier input line, or if either has at least `min_words` words and they are within
    `max_edits` word insertions, deletions or substitutions. When both have fewer words, one word
    may carry all the meaning, so characters are compared instead, with whitespace collapsed: the
    line is removed if either has at least `min_chars` characters and they are within `max_edits`
    character edits. Lines are ordered by id, nulls first, then by line number. Blank lines are
    always kept, and kept lines are unchanged.

    A null or empty text has no lines. Rows with the same id are ordered by a hash of their text,
    and exact duplicate rows count as one document and get the same result. A line of n words has
    about n ** max_edits variants, so values above 1 are only practical for corpora of short lines.
    """
    if not 0 <= max_edits < min(min_words, min_chars):
        raise ValueError(
            "max_edits must be at least 0 and less than min_words and min_chars"
        )
    rule = _NearDuplicateRule(max_edits, min_words, min_chars)
    lines = materialize_with_row_ids(_find_distinct_lines(docs, rule), "line_id")
    retained_lines = (
        lines.join(_find_near_duplicate_lines(lines, rule), "line_id", "left_anti")
        .groupBy("doc_id", "row_key")
        .agg(F.collect_list("line_no").alias("kept"))
    )
    joined = join_on_row_identity(texts(docs), stored(retained_lines), "left").drop(
        "row_key"
    )
    return joined.mapInArrow(
        _rebuild_documents, "doc_id long, n_lines long, n_removed long, text string"
    )


def is_within_edit_distance(left: list, right: list, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_idx = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_idx is None:
        return True
    suffixes = (
        (left[mismatch_idx + a :], right[mismatch_idx + b :])
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
    return max_edits > 0 and any(
        is_within_edit_distance(a, b, max_edits - 1) for a, b in suffixes
    )


@dataclass(frozen=True)
class _NearDuplicateRule:
    """Thresholds that determine whether two lines are near duplicates."""

    max_edits: int
    min_words: int
    min_chars: int

    def joins(self, left: str, right: str) -> bool:
        words = left.split(" "), right.split(" ")
        if max(map(len, words)) >= self.min_words:
            return is_within_edit_distance(*words, self.max_edits)
        is_long = max(len(left), len(right)) >= self.min_chars
        return is_long and is_within_edit_distance(left, right, self.max_edits)


@dataclass
class _DeletionVariants:
    """All variants of a batch of lines with a fixed number of word or character deletions."""

    keys: np.ndarray
    line: np.ndarray
    # Position of each deletion, as the number of retained tokens before it.
    gaps: list[np.ndarray]
    # False where deleting an identical preceding token produces the same variant.
    novel: np.ndarray


def _generate_deletion_neighbourhoods(
    lines: StringArrayLike, rule: _NearDuplicateRule
) -> Iterator[_DeletionVariants]:
    """Yield word-level variants of all lines, then character-level ones if they have few words."""
    words = WordIndex(lines)
    yield from _generate_deletion_variants(
        words.fingerprints(), words.counts, rule.max_edits, rule.min_words
    )
    characters = _fingerprint_characters(lines, words.counts < rule.min_words)
    yield from _generate_deletion_variants(*characters, rule.max_edits, rule.min_chars)


def _fingerprint_characters(
    lines: StringArrayLike, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return character fingerprints for the lines selected by `mask`, and their count per line."""
    data, lengths = unpack_binary(lines.filter(mask))
    is_char_start = data & 0xC0 != 0x80
    starts = np.flatnonzero(is_char_start)
    sizes = np.diff(starts, append=len(data))
    shifted = data[concat_ranges(starts, sizes)].astype(np.int64) << 8 * concat_ranges(
        0, sizes
    )
    counts = np.zeros(len(lines), np.int64)
    counts[mask] = sum_by_row(is_char_start, lengths)
    # Invert the bits, since 0 hashes to 0 and would not contribute to a polynomial hash.
    return mix64(~sum_by_row(shifted, sizes)), counts


def _generate_deletion_variants(
    fingerprints: np.ndarray, counts: np.ndarray, max_edits: int, min_tokens: int
) -> Iterator[_DeletionVariants]:
    """Yield variants with 0 to `max_edits` deletions, keyed by a polynomial hash of `fingerprints`.

    A line shorter than `min_tokens` emits only variants it could share with a line of that length.
    """
    powers = np.cumprod(np.full(counts.max(initial=0), GOLDEN_RATIO_64))
    prefix_sums = np.pad(
        np.cumsum(fingerprints * powers[concat_ranges(0, counts)]), (1, 0)
    )
    offsets = lengths_to_offsets(counts)
    line_starts, line_ends = offsets[:-1], offsets[1:]

    line_idx = np.flatnonzero(counts >= min_tokens - max_edits)
    start = line_starts[line_idx]
    prefix_hash = np.zeros(len(line_idx), np.uint64)
    gaps, is_distinct = [], np.ones(len(line_idx), bool)
    for num_deleted in range(max_edits + 1):
        shift = np.uint64(pow(int(GOLDEN_RATIO_64), -num_deleted, 2**64))
        suffix_hash = (prefix_sums[line_ends[line_idx]] - prefix_sums[start]) * shift
        yield _DeletionVariants(
            mix64(prefix_hash + suffix_hash), line_idx, gaps, is_distinct
        )
        if num_deleted < max_edits:
            child_counts = (line_ends[line_idx] - start) * (
                counts[line_idx] - num_deleted > min_tokens - max_edits
            )
            parent, token_idx = lengths_to_row_indices(child_counts), concat_ranges(
                start, child_counts
            )
            line_idx, start = line_idx[parent], start[parent]
            prefix_hash = (
                prefix_hash[parent]
                + (prefix_sums[token_idx] - prefix_sums[start]) * shift
            )
            is_distinct = is_distinct[parent] & (
                (token_idx == start)
                | (fingerprints[token_idx] != fingerprints[token_idx - 1])
            )
            gaps = [gap[parent] for gap in gaps] + [
                token_idx - line_starts[line_idx] - num_deleted
            ]
            start = token_idx + 1


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of a batch and the line count of each text."""
    non_empty_texts = nullify_unless(
        pc.binary_length(batch["text"]).to_numpy() > 0, batch["text"]
    )
    lines = pc.split_pattern(non_empty_texts, "\n")
    return lines.flatten(), pc.list_value_length(lines).fill_null(0).to_numpy().astype(
        np.int64
    )


def _keep_first_occurrences(lines: pa.Table) -> pa.Table:
    """Return the first occurrence of each distinct line."""
    sort_keys = [(name, "ascending") for name in _ORDER_COLUMNS]
    order = pc.sort_indices(lines, sort_keys, null_placement="at_start").to_numpy()
    line_codes = lines["line"].combine_chunks().dictionary_encode().indices.to_numpy()
    return lines.take(order[np.unique(line_codes[order], return_index=True)[1]])


def _extract_non_blank_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines, counts = _split_lines(batch)
        words = WordIndex(lines)
        row_idx = lengths_to_row_indices(counts)
        table = pa.table(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "row_key": batch["row_key"].take(row_idx),
                "line_no": concat_ranges(0, counts),
                "line": words.join(np.arange(len(words.starts)), words.counts),
            }
        )
        yield from _keep_first_occurrences(table.filter(words.counts > 0)).to_batches()


def _find_distinct_lines(docs: DataFrame, rule: _NearDuplicateRule) -> DataFrame:
    """Return each distinct line's first position, plus its text and `variants` if it shares any."""

    def extract_variant_keys(block: pa.Table) -> np.ndarray:
        levels = _generate_deletion_neighbourhoods(pc.unique(block["line"]), rule)
        return np.concatenate([level.keys[level.novel] for level in levels])

    def find_shared_variants(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        lines, parts = _keep_first_occurrences(block), []
        for level in _generate_deletion_neighbourhoods(lines["line"], rule):
            num_deleted = len(level.gaps)
            shared_idx = np.flatnonzero(lookup_counts(level.keys) > 1)
            for num_tagged in range(num_deleted + 1):
                for tagged_gaps in combinations(level.gaps, num_tagged):
                    keys = level.keys[shared_idx]
                    for gap in tagged_gaps:
                        keys = chain(keys, gap[shared_idx].view(np.uint64))
                    costs = (
                        np.full(len(keys), count)
                        for count in (num_deleted, num_deleted - num_tagged)
                    )
                    parts.append((level.line[shared_idx], keys.view(np.int64), *costs))
        line_idx, *fields = map(np.concatenate, zip(*parts))
        order = np.argsort(line_idx)
        counts = np.bincount(line_idx, minlength=len(lines))
        variants = pa.StructArray.from_arrays(fields, ["key", "deleted", "plain"]).take(
            order
        )
        return (
            lines.select(_ORDER_COLUMNS)
            .append_column("line", nullify_unless(counts > 0, lines["line"]))
            .append_column("variants", to_list_array(variants, counts))
        )

    lines = texts(docs).mapInArrow(_extract_non_blank_lines, _LINE_SCHEMA)
    schema = (
        f"{_LINE_SCHEMA}, variants array<struct<key: long, deleted: long, plain: long>>"
    )
    return map_blocks_with_global_counts(
        lines,
        ["line"],
        estimate_block_count(docs),
        extract_variant_keys,
        find_shared_variants,
        schema,
    )


def _find_near_duplicate_lines(lines: DataFrame, rule: _NearDuplicateRule) -> DataFrame:
    """Return the `line_id` of the distinct lines that are near duplicates of an earlier line.

    Lines with the same key and plain deletion count have the same length, so the earliest one is
    below the rule's minimum length only if all of them are.
    """
    candidates = lines.filter(F.col("line").isNotNull())
    position = F.struct(*_ORDER_COLUMNS, "line_id")
    variants = candidates.select(position.alias("place"), F.inline("variants"))
    earliest = stored(
        variants.groupBy("key", F.col("plain").alias("other_plain")).agg(
            F.min("place").alias("other")
        )
    )
    pairs = (
        variants.join(earliest, "key")
        .filter(F.col("other") < F.col("place"))
        .filter(F.col("deleted") + F.col("other_plain") <= rule.max_edits)
        .select("place.line_id", F.col("other.line_id").alias("other_id"))
        .distinct()
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "line"):
            line_pairs = zip(batch["line"].to_pylist(), batch["other_line"].to_pylist())
            is_match = [rule.joins(a, b) for a, b in line_pairs]
            yield batch.select(["line_id"]).filter(pa.array(is_match))

    line_texts = candidates.select("line_id", "line")
    pairs = pairs.join(line_texts.toDF("other_id", "other_line"), "other_id")
    return pairs.join(line_texts, "line_id").mapInArrow(verify_pairs, "line_id long")


def _rebuild_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines, counts = _split_lines(batch)
        keep_mask = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() == 0
        doc_offsets = np.repeat(
            lengths_to_offsets(counts)[:-1],
            pc.list_value_length(batch["kept"]).fill_null(0),
        )
        keep_mask[doc_offsets + batch["kept"].flatten().to_numpy()] = True
        retained_counts = sum_by_row(keep_mask, counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_lines": counts,
                "n_removed": counts - retained_counts,
                "text": pc.binary_join(
                    to_list_array(lines.filter(keep_mask), retained_counts), "\n"
                ),
            }
        )
