"""Count the tokens in each document without materialising its token ids.

Each distinct pre-token in the corpus is encoded once to get its piece count. A document's token
count is the sum of those counts weighted by its pre-token frequencies. The join is split by
frequency to avoid skew: the most common pre-tokens (hot keys) use a map-side join against a
broadcast table of bounded size, and the rest use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    to_list_array,
    lengths_to_row_indices,
    sum_by_row,
    split_batches,
    count_values,
)
from farehouse.llm.corpus import materialize_with_row_ids, stored, texts
from farehouse.llm.pretokens import distribute_tokenizer

_MAX_COMMON_PRE_TOKEN_BYTES = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_limit: int = 400_000
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens` for each row, matching the tokenizer library's counts.

    No special tokens are added; any that appear literally in a text get the library's default
    handling. Null or empty text has zero bytes and tokens. Duplicate rows and rows with null ids
    are counted like any other row.
    At most `broadcast_limit` pre-tokens of up to 32 bytes are broadcast; this never affects counts.
    """
    spark = docs.sparkSession
    tokenizer_factory = distribute_tokenizer(spark, tokenizer_path)
    doc_texts = texts(docs).drop("row_key")
    vocabulary = stored(_build_vocabulary(doc_texts, tokenizer_factory))
    common_broadcast = spark.sparkContext.broadcast(
        _collect_common_pre_tokens(vocabulary, broadcast_limit)
    )
    partial_counts = materialize_with_row_ids(
        _count_common_tokens(doc_texts, tokenizer_factory, common_broadcast), "row"
    )
    rare_counts = (
        partial_counts.select("row", F.inline(F.arrays_zip("pre_token", "frequency")))
        .join(vocabulary.select("pre_token", "pieces"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_vocabulary(docs: DataFrame, tokenizer_factory: Callable) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and number of `pieces`."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_factory()
        for batch in split_batches(batches):
            dictionary, indices, _ = tokenizer.split(batch["text"])
            yield pa.record_batch(
                {"pre_token": dictionary, "frequency": np.bincount(indices)}
            )

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_factory()
        for batch in batches:
            piece_counts = tokenizer.piece_counts(batch["pre_token"])
            yield batch.append_column("pieces", pa.array(piece_counts))

    return (
        docs.select("text")
        .mapInArrow(count_pre_tokens, "pre_token string, frequency long")
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(add_piece_counts, "pre_token string, frequency long, pieces long")
    )


def _collect_common_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect short pre-tokens from the top frequency bands that together fit in `limit` rows."""
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES
    )
    candidates = candidates.withColumn("band", F.floor(4 * F.log2("frequency")))
    selected_bands, cumulative_count = [], 0
    for band, count in sorted(
        candidates.groupBy("band").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            selected_bands.append(band)
    return (
        candidates.filter(F.col("band").isin(selected_bands))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_common_tokens(
    docs: DataFrame, tokenizer_factory: Callable, common_broadcast: Broadcast
) -> DataFrame:
    """Return each document's token count from common pre-tokens and frequencies of rare ones."""

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_factory()
        lookup_table = common_broadcast.value
        common_piece_counts = lookup_table["pieces"].to_numpy()
        for batch in split_batches(batches):
            dictionary, indices, counts = tokenizer.split(batch["text"])
            matches = (
                pc.index_in(lookup_table["pre_token"], dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            piece_counts = np.zeros(len(dictionary), np.int64)
            piece_counts[matches[matches >= 0]] = common_piece_counts[matches >= 0]

            packed_keys, frequencies = count_values(
                lengths_to_row_indices(counts) << 32 | indices
            )
            distinct_per_doc = np.bincount(packed_keys >> 32, minlength=len(batch))
            pre_token_indices = packed_keys & 0xFFFFFFFF
            is_rare = piece_counts[pre_token_indices] == 0
            rare_per_doc = sum_by_row(is_rare, distinct_per_doc)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": sum_by_row(
                        frequencies * piece_counts[pre_token_indices], distinct_per_doc
                    ),
                    "pre_token": to_list_array(
                        dictionary.take(pre_token_indices[is_rare]), rare_per_doc
                    ),
                    "frequency": to_list_array(frequencies[is_rare], rare_per_doc),
                }
            )

    return docs.mapInArrow(
        join_common,
        "doc_id long, n_bytes long, common_tokens long, "
        "pre_token array<string>, frequency array<long>",
    )
