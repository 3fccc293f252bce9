"""Queries that run each corpus operator with production settings on a table in a data directory."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.exact_dedup import find_duplicate_groups
from farehouse.llm.html_extraction import extract_main_text
from farehouse.llm.jaccard_join import find_similarity_components
from farehouse.llm.line_dedup import remove_duplicate_lines
from farehouse.llm.mixing import plan_mix
from farehouse.llm.packing import pack_pieces, tokenize_into_pieces
from farehouse.llm.substring_dedup import remove_repeated_spans
from farehouse.llm.token_counts import count_tokens
from farehouse.llm.top_k import quantise, find_top_k_inner_products
from farehouse.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids held out for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to training sequences, replacing their token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def get_duckdb_sql(query_name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return (resources.files("farehouse.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    components = find_similarity_components(
        read_table(spark, data_dir, "documents"), 0.8, 5
    )
    return components.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th embedding, quantised to 8 fractional bits."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    return find_top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document.

    Matching lines may differ by one word if either has at least five words, or otherwise by one
    character if either has at least twenty characters. Shorter lines must match exactly.
    """
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and hash the remaining text of each document."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"), 35)
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate documents, ignoring ASCII case, and keep the largest id in each group."""
    docs = read_table(spark, data_dir, "documents")
    derived_columns = {"text_sha256": F.sha2("content", 256)}
    return find_duplicate_groups(docs, keep="largest", derive=derived_columns).drop(
        "row_key"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the sequence length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix that preserves corpus size, cycling through source weights 1, 2 and 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
