"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but
the last preserve the columns and values of `docs`, including extra columns. Every stage treats
null text as empty, accepts null and duplicate ids, processes texts without truncation, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.corpus import stored
from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.jaccard_join import drop_near_duplicates
from farehouse.llm.mixing import mix_sources
from farehouse.llm.packing import pack_pieces, tokenize_into_pieces
from farehouse.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on `docs` and the labels in `sf_dir`, then drop toxic documents.

    Identical texts are kept or dropped together, and empty text gets the lowest score.
    """
    model = fit_toxicity(docs, queries.read_training_labels(spark, sf_dir))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts collapse to one row, as do identical rows. Non-null ids take precedence.
    """
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Texts with no words never match and are always kept. Non-null ids take precedence.
    """
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id.

    Null is treated as a separate source and ordered last. Sources with no words are excluded.
    """
    return mix_sources(docs, queries.SOURCE_WEIGHTS)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into training sequences.

    Each piece includes its token `ids` and their checksum, so `packing.assemble_sequences` needs
    no other input. Empty text produces one piece containing only the end-of-document id.
    """
    capacity = queries.SEQUENCE_TOKENS
    pieces = tokenize_into_pieces(
        docs, queries.get_tokenizer_path(), capacity, queries.END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces, capacity).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("source_mixing", mixed_by_source),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
