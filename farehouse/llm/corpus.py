"""DataFrame helpers shared by the operators: row identity, block sizing and materialisation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def row_identity_columns(*extra_columns: str) -> list[Column]:
    """Return `doc_id` and a `row_key` content hash that distinguishes rows sharing an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(), *extra_columns).alias("row_key"),
    ]


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `row_key` and `text`, replacing null text with an empty string."""
    return docs.select(*row_identity_columns(), text_or_empty())


def join_on_row_identity(
    rows: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on `doc_id` and `row_key`, using null-safe equality for the id."""
    other = other.withColumnsRenamed({"doc_id": "found_id", "row_key": "found_key"})
    condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("row_key") == F.col("found_key")
    )
    return rows.join(other, condition, how).drop("found_id", "found_key")


def select_rows_by_identity(
    docs: DataFrame, selection: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one full row of `docs` for each row of `selection`.

    Rows are matched on `row_identity_columns(*extra_columns)`.
    """
    rows = docs.select(
        *row_identity_columns(*extra_columns), F.struct("*").alias("row")
    )
    deduplicated = rows.groupBy(F.struct("doc_id", "row_key").alias("key")).agg(
        F.first("row").alias("row")
    )
    selected_keys = selection.select(F.struct("doc_id", "row_key").alias("key"))
    return deduplicated.join(selected_keys, "key").select("row.*")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to shared storage and clean up the upstream shuffle files immediately.

    Spark would otherwise keep those files until the application's next garbage collection,
    and a multi-step job would need enough disk space for all its steps at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_row_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id and materialise, so that downstream task retries cannot change it."""
    return stored(rows.withColumn(id_column, F.monotonically_increasing_id()))


def aggregate_for_skew_join(
    rows: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Aggregate by `key`, for joining back to rows that may be skewed on that key.

    Adaptive query execution splits a hot key only if both sides are shuffled for the join.
    Wrapping the grouping key in a struct stops Spark from reusing this side's partitioning.
    """
    grouped = rows.groupBy(F.struct(key).alias("wrapped"))
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return grouped.agg(*agg_columns).select(f"wrapped.{key}", *aggregates)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_block_count(docs: DataFrame) -> int:
    """Estimate how many blocks to split the texts into so that each fits in a task's memory.

    The target block size is an eighth of `spark.sql.files.maxPartitionBytes`, since that setting
    already reflects how much data the cluster's tasks can handle.
    """
    spark = docs.sparkSession
    max_partition_size = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", max_partition_size).groups()
    block_bytes = int(number) * 1024 ** " kmgtp".index(unit) / 8
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(text_bytes / block_bytes), get_shuffle_partitions(spark))


def sample_by_hash(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the rows for at most `limit` values of `key`, sampled by hash.

    The sample does not depend on partitioning. A prefilter keeps only about twice as many hashes
    as are needed.
    """
    key_hash = F.xxhash64(key)
    candidates = rows.filter(
        key_hash / 2.0**64 + 0.5 <= 2 * limit / max(rows.count(), 1)
    )
    sampled_hashes = (
        candidates.select(key_hash.alias("lot")).distinct().orderBy("lot").limit(limit)
    )
    return rows.filter(key_hash <= sampled_hashes.agg(F.max("lot")).first()[0])


def hash_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash `keys` to a uniformly distributed bucket id in `[0, num_buckets)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
