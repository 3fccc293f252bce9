"""Preview, audit and sample archived export files without collecting a whole file in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.running import with_running_total
from farehouse.plans.bronze import PREVIEW_BYTES
from farehouse.schema import RAW_SCHEMA
from farehouse.sources.delimited import HEADER, field_count, is_header
from farehouse.sources.scratch import materialize
from farehouse.sources.storage import Storage
from farehouse.sources.transfer import write_lines

SAMPLE_LINES = 1000
_LINES_PER_BLOCK = 4096
_MAX_UTF8_CHAR_BYTES = 4


def _with_offsets(
    lines_df: DataFrame, weight: Column, until: int | None = None
) -> DataFrame:
    block_id = F.expr(f"line_no div {_LINES_PER_BLOCK}")
    return with_running_total(lines_df, ["file_id"], "line_no", block_id, weight, until)


def preview_files(lines_df: DataFrame, max_bytes: int = PREVIEW_BYTES) -> DataFrame:
    """Return each file's size and the complete UTF-8 characters in its first `max_bytes` bytes."""
    line_bytes = F.substring(
        F.concat("line_text", F.lit("\n")).cast("binary"), 1, max_bytes
    )
    leading_lines_df = _with_offsets(
        lines_df, F.octet_length("line_text") + 1, until=max_bytes
    )
    chunks = F.sort_array(
        F.collect_list(F.struct("line_no", line_bytes.alias("bytes")))
    )
    head = F.aggregate(
        chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk.bytes)
    )
    heads_df = leading_lines_df.groupBy(
        "file_id", F.col("total").alias("size_bytes")
    ).agg(head.alias("head"))
    utf8_prefixes = (
        F.try_validate_utf8(
            F.substring("head", 1, max_bytes - trim_bytes).cast("string")
        )
        for trim_bytes in range(_MAX_UTF8_CHAR_BYTES)
    )
    return heads_df.select(
        "file_id", "size_bytes", F.coalesce(*utf8_prefixes).alias("preview")
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's headers and malformed lines, and the earliest file it duplicates."""
    text = F.col("line_text")
    first_header_line_no = F.min(F.when(is_header(text), F.col("line_no")))
    has_header = first_header_line_no.eqNullSafe(F.min("line_no"))
    file_stats_df = materialize(
        lines_df.withColumn("fields", field_count(text))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            has_header.alias("has_header"),
            (F.count_if(is_header(text)) - has_header.cast("int")).alias(
                "extra_headers"
            ),
            F.count_if(text == "").alias("empty_lines"),
            F.count_if((text != "") & (F.col("fields") < len(RAW_SCHEMA))).alias(
                "short_lines"
            ),
            F.count_if(F.col("fields") > len(RAW_SCHEMA)).alias("long_lines"),
            F.count_if(text.contains('"')).alias("quoted_lines"),
            F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64(text))).alias("signature"),
        )
    )
    return file_stats_df.drop("signature").join(
        _find_duplicate_files(lines_df, file_stats_df), "file_id", "left"
    )


def _find_duplicate_files(lines_df: DataFrame, file_stats_df: DataFrame) -> DataFrame:
    """Return `duplicate_of` for each file that matches an earlier file line for line.

    Only files that share their order-independent `signature` with another are rescanned. Each line
    is hashed with SHA-256 together with its position and the hashes are combined per file, which
    distinguishes reordered files without any pairwise comparison.
    """
    shared_signatures_df = (
        file_stats_df.groupBy("signature").count().filter(F.col("count") > 1)
    )
    candidates_df = materialize(
        file_stats_df.join(shared_signatures_df, "signature", "left_semi").select(
            "file_id"
        )
    )
    line_digests_df = lines_df.join(candidates_df, "file_id", "left_semi").select(
        "file_id", "line_no", F.sha2("line_text", 256).alias("digest")
    )
    digest_words = (
        F.bit_xor(F.conv(F.substring("digest", start, 16), 16, -10).cast("bigint"))
        for start in range(1, 64, 16)
    )
    file_digests_df = (
        _with_offsets(line_digests_df, F.lit(1))
        .withColumn("digest", F.sha2(F.concat_ws(":", "before", "digest"), 256))
        .groupBy("file_id")
        .agg(F.array(*digest_words).alias("content"))
    )
    originals_df = file_digests_df.groupBy("content").agg(
        F.min("file_id").alias("duplicate_of")
    )
    return (
        file_digests_df.join(originals_df, "content")
        .filter(F.col("duplicate_of") < F.col("file_id"))
        .select("file_id", "duplicate_of")
    )


def sample_lines(
    lines_df: DataFrame, sample_size: int = SAMPLE_LINES, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of lines, excluding the first line of each file.

    The lines with the lowest seeded hash of their position are selected, so the sample does not
    depend on input order or partitioning. The scan prefilters to about twice the sample size; the
    probability that this leaves too few lines is below 1e-40.
    """
    line_key = ["file_id", "line_no"]
    file_stats_df = lines_df.groupBy("file_id").agg(F.min("line_no"), F.count("*") - 1)
    first_lines_df = materialize(file_stats_df.toDF(*line_key, "later_lines"))
    population_size = first_lines_df.agg(F.sum("later_lines")).first()[0] or 1
    sample_hash = F.xxhash64(F.lit(seed), *line_key)
    return (
        lines_df.filter(
            sample_hash / 2.0**64 + 0.5 <= (2 * sample_size + 100) / population_size
        )
        .join(first_lines_df, line_key, "left_anti")
        .orderBy(sample_hash, *line_key)
        .limit(sample_size)
        .select(*line_key, "line_text")
    )


def write_sample(
    sample_df: DataFrame, output_dir: str, file_name: str = "sample.csv"
) -> None:
    """Write sampled lines to a single new CSV file with a header, as the daily job expects."""
    storage = Storage(sample_df.sparkSession, output_dir)
    if storage.exists(f"{output_dir}/{file_name}"):
        raise FileExistsError(f"{output_dir}/{file_name} already exists")
    storage.make_folder(output_dir)
    header_df = sample_df.sparkSession.range(1).select(F.lit(HEADER).alias("line_text"))
    lines_df = (
        header_df.unionByName(sample_df, allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions(F.asc_nulls_first("file_id"), "line_no")
    )
    write_lines(
        lines_df.withColumn("name", F.lit(file_name)), storage.resolve(output_dir)
    )
